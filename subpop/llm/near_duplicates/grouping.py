"""Group near-duplicates using MinHash, LSH banding, exact verification and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct

from subpop.llm.near_duplicates.components import components, with_component
from subpop.llm.near_duplicates.signatures import (
    Similarity,
    shingles,
    minhash_signature,
)
from subpop.llm.near_duplicates.verification import (
    find_pivot_edges,
    find_remaining_edges,
)
from subpop.operators.lookup import (
    SizedTable,
    lookup_join,
    checkpoint_and_estimate_size,
)
from subpop.sources.workspace import checkpoint, shuffle_cleanup, stored


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split into words on ASCII whitespace, and only A-Z are lowercased. ``component_id`` is
    the smallest key in the connected component, and the row with that key is kept.

    Null or blank text has no shingles and matches nothing. Rows with the same key are treated as
    one document, which matches if any of its texts does. A row with a null key matches nothing, has
    a null component and is kept. Other columns are dropped, and empty input produces empty output.
    The input is read twice and must not change between reads.
    """
    texts = docs.select(col(key).cast("bigint").alias("doc"), col(text).alias("text"))
    with shuffle_cleanup(docs.sparkSession):
        signatures = texts.select(
            "doc", minhash_signature("text", similarity).alias("signed")
        )
        signatures = stored(signatures.select("doc", "signed.*"), "signatures")
        forest = _compute_components(
            texts, signatures.filter("doc IS NOT NULL AND n_shingles > 0"), similarity
        )
    return with_component(signatures.select("doc", "n_shingles"), forest).select(
        col("doc").alias(key),
        "n_shingles",
        col("component").alias("component_id"),
        col("doc").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with their original columns.

    Rows with the same key and text are deduplicated to a single row.
    """
    wrapped_df = docs.select(struct("*"), key, text).toDF("given", "doc", "text")
    key_counts = (
        group_near_duplicates(wrapped_df, similarity, "doc")
        .groupBy("doc", "kept")
        .count()
    )
    affected_keys = checkpoint_and_estimate_size(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    result_df = lookup_join(
        wrapped_df, affected_keys, ["doc"], "left_anti", nulls_match=True
    )
    if not (duplicate_keys := affected_keys.table.filter("kept")).isEmpty():
        duplicates_df = lookup_join(
            wrapped_df, duplicate_keys, ["doc"], "left_semi", nulls_match=True
        )
        result_df = result_df.unionByName(duplicates_df.dropDuplicates(["doc", "text"]))
    return result_df.select("given.*")


def _compute_components(
    texts: DataFrame, signatures: DataFrame, similarity: Similarity
) -> SizedTable:
    """Compute the components of all documents, running LSH once per distinct shingle set."""
    joined_df = lookup_join(
        signatures, _find_duplicate_keys(signatures, "digest").drop("size"), ["digest"]
    )
    exact_match_edges = joined_df.filter("doc != other").select("doc", "other")
    representatives = joined_df.filter("other IS NULL OR doc = other")

    doc_buckets = representatives.select("doc", explode("bands").alias("bucket"))
    shared_buckets = _find_duplicate_keys(doc_buckets, "bucket").drop("other")
    members = checkpoint(
        lookup_join(doc_buckets, shared_buckets, ["bucket"], "inner").distinct()
    )
    candidates = lookup_join(
        texts, members.select("doc").distinct(), ["doc"], "left_semi"
    ).distinct()
    doc_shingles = stored(
        candidates.select("doc", shingles("text", similarity).alias("shingles")), "sets"
    )

    forest = components(
        exact_match_edges.union(find_pivot_edges(members, doc_shingles, similarity))
    )
    return components(
        forest.table.union(
            find_remaining_edges(members, doc_shingles, forest, similarity)
        )
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key`` value with its row count and smallest document ID."""
    key_counts = df.groupBy(key).agg(
        F.min("doc").alias("other"), count("*").alias("size")
    )
    return key_counts.filter("size > 1")
