"""I/O for headerless text files with one number per line and LF, CR or CRLF line endings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from subpop.functions.literals import (
    BLANK,
    MALFORMED,
    NON_FINITE,
    NUMBER,
    classify_line,
    parse_number,
)
from subpop.sources.tables import write_table
from subpop.sources.workspace import cached

_LINE_KIND_BY_COUNT_COLUMN = {
    "n_numbers": NUMBER,
    "n_non_finite": NON_FINITE,
    "n_blank": BLANK,
    "n_malformed": MALFORMED,
}


class MalformedLinesError(ValueError):
    """Raised when a strict load encounters a blank or malformed line."""


class LoadedValues(NamedTuple):
    values: DataFrame
    quarantine: DataFrame
    n_rejected: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` into columns ``file`` (source path) and ``line`` (raw text)."""
    return _select_file_and_line(spark.read.text(path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Like :func:`read_lines`, but return a stream that processes each new file once."""
    return _select_file_and_line(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )


def write_text(df: DataFrame, path: str) -> None:
    """Write a DataFrame with a single string column to a path that must not exist yet."""
    df.write.mode("errorifexists").text(path)


def _select_file_and_line(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed value ``x`` (null if unparsable) and the ``kind`` of each ``line``."""
    # The explode blocks predicate pushdown, which would re-evaluate the parse in later filters.
    parsed = lines.withColumn("x", explode(array(parse_number(col("line")))))
    return parsed.withColumn("kind", classify_line(col("line"), col("x")))


def select_valid_values(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("kind") == NUMBER).select("x")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("kind") != NUMBER).drop("x")


def load_value_files(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> LoadedValues:
    """Write the finite numbers to ``output/values``, and all other lines to ``output/quarantine``.

    In ``strict`` mode, a blank or malformed line fails the load before any values are written. The
    input is read and parsed once; file paths and raw text are cached only for rejected lines.
    """
    rejected_only_cols = {
        name: when(col("kind") != NUMBER, col(name)) for name in ("file", "line")
    }
    with cached(
        parse_lines(read_lines(spark, path)).withColumns(rejected_only_cols)
    ) as parsed:
        return _write_parsed_lines(parsed, output, strict)


def _write_parsed_lines(parsed: DataFrame, output: str, strict: bool) -> LoadedValues:
    is_unparsable = col("kind") != NON_FINITE
    observation = Observation()
    rejected = select_rejected_lines(parsed).observe(
        observation,
        count("*").alias("rejected"),
        count_if(is_unparsable).alias("unreadable"),
        F.min(when(is_unparsable, col("file"))).alias("file"),
    )
    quarantine = write_table(rejected, f"{output}/quarantine")
    metrics = observation.get
    if strict and metrics["unreadable"]:
        raise MalformedLinesError(
            f"{metrics['unreadable']} blank or malformed lines, for one in {metrics['file']}; "
            f"all are listed in {output}/quarantine"
        )
    values = write_table(select_valid_values(parsed), f"{output}/values")
    return LoadedValues(values, quarantine, metrics["rejected"])


def validate_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count lines by kind for each file, as identified by ``keys``.

    ``first_bad_line`` is the lowest ``line_no`` without a finite number, and ``readable`` indicates
    whether a strict load would accept the file.
    """
    return parse_lines(lines).groupBy(*keys).agg(*_line_count_aggregates())


def check_files(spark: SparkSession, path: str) -> DataFrame:
    """Compute the same summary as :func:`validate_lines` for the files under ``path``.

    Large files are validated in parallel, block by block. Lines are numbered within each block,
    then offset by the line counts of the preceding blocks to get file-level line numbers.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )
    block_stats = (
        parse_lines(lines)
        .groupBy("file", "block")
        .agg(*_line_count_aggregates(), F.min("line_no").alias("first_line"))
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce(F.sum("n_lines").over(preceding_blocks), lit(0))
        - col("first_line")
        + 1
    )
    return (
        block_stats.withColumn("first_bad_line", col("first_bad_line") + offset)
        .groupBy("file")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ["n_lines", *_LINE_KIND_BY_COUNT_COLUMN]
            ],
            F.min("first_bad_line").alias("first_bad_line"),
            bool_and("readable").alias("readable"),
        )
    )


def _line_count_aggregates() -> list[Column]:
    kind_col = col("kind")
    return [
        count("*").alias("n_lines"),
        *[
            count_if(kind_col == kind).alias(name)
            for name, kind in _LINE_KIND_BY_COUNT_COLUMN.items()
        ],
        F.min(when(kind_col != NUMBER, col("line_no"))).alias("first_bad_line"),
        bool_and(col("x").isNotNull()).alias("readable"),
    ]
