"""Exact substring deduplication: find and remove byte ranges that occur in an earlier document."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from subpop.llm.expressions import map_gaps, let, merge_spans, span
from subpop.llm.repeats.matching import find_repeated_spans
from subpop.llm.repeats.routing import Search, route_segments
from subpop.operators.lookup import (
    lookup_join,
    checkpoint_and_estimate_size,
    shuffle_lookup_join,
)
from subpop.settings import IntSetting
from subpop.sources.workspace import checkpoint, shuffle_cleanup

# Target bytes of input text per task when processing anchors or segments.
TEXT_BYTES_PER_TASK = IntSetting("spark.subpop.llm.textBytesPerTask", 8 << 20)


def find_repeats(
    docs: DataFrame, search: Search = Search(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``repeats``: the maximal UTF-8 byte spans ``(start, end)`` covered by repeated windows.

    A window of ``search.length`` bytes is repeated if it also occurs in a text with a smaller
    integer ``key``. Repetition within a text or between rows with the same key does not count, and
    rows with a null key are excluded from matching. Texts that are null, empty or shorter than a
    window have no repeats, and empty input yields empty output. The input is scanned several times
    and must not change between scans.
    """
    spark = docs.sparkSession
    doc_id = col(key).cast("bigint")
    content = col(text).cast("binary")
    id_cols = [doc_id.alias("doc"), xxhash64(doc_id, content).alias("row")]
    eligible_df = docs.select(*id_cols, content.alias("content")).filter(
        col("doc").isNotNull() & (F.length("content") >= search.length)
    )
    total_bytes = eligible_df.agg(F.sum(F.length("content"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, math.ceil(total_bytes / TEXT_BYTES_PER_TASK.get(spark))
    )

    with shuffle_cleanup(spark):
        routes_df = checkpoint(route_segments(eligible_df, search, num_tasks))
        routed_df = shuffle_lookup_join(eligible_df, routes_df, ["row"], "inner")
        repeats = checkpoint_and_estimate_size(
            find_repeated_spans(routed_df, search.length, num_tasks)
            .groupBy("doc", "row")
            .agg(flatten(collect_list("spans")).alias("repeats"))
            .withColumn("repeats", merge_spans(col("repeats")))
        )
    joined_df = lookup_join(
        docs.select(struct("*").alias("given"), *id_cols), repeats, ["doc", "row"]
    )
    output_row = col("given").withField("repeats", coalesce("repeats", array()))
    return joined_df.select(output_row.alias("given")).select("given.*")


def remove_repeats(
    docs: DataFrame, search: Search = Search(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats`, expanded to UTF-8 character boundaries.

    All rows and columns are preserved, though a text may become empty. A null text stays null.
    """
    packed_df = docs.select(struct("*"), key, text).toDF("given", "key", "text")

    def strip_repeats(content: Column) -> Column:
        def expand_span(repeat: Column) -> Column:
            return span(
                _snap_to_char_boundary(content, repeat["start"], -1),
                _snap_to_char_boundary(content, repeat["end"], 1),
            )

        return without_spans(
            content, let(transform("repeats", expand_span), merge_spans)
        )

    deduplicated_text = let(col("text").cast("binary"), strip_repeats).cast("string")
    output_row = col("given").withField(text, deduplicated_text)
    return (
        find_repeats(packed_df, search, "key")
        .select(output_row.alias("given"))
        .select("given.*")
    )


def without_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` outside ``spans``, which must be sorted and disjoint."""

    def remove_spans(args: Column) -> Column:
        def extract_gap(position: Column, length: Column) -> Column:
            return substring(args["content"], position, length).cast("string")

        remaining = array_join(
            map_gaps(args["runs"], F.length(args["content"]), extract_gap), ""
        )
        return when(size(args["runs"]) > 0, remaining.cast("binary")).otherwise(
            args["content"]
        )

    return let(struct(content.alias("content"), spans.alias("runs")), remove_spans)


def _snap_to_char_boundary(content: Column, offset: Column, step: int) -> Column:
    """Move an offset inside a UTF-8 character to the next boundary in the direction of ``step``."""

    def advance(position: Column, _: Column) -> Column:
        is_continuation = substring(content, position + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when(is_continuation, position + step).otherwise(position)

    return aggregate(sequence(lit(1), lit(3)), offset, advance)
