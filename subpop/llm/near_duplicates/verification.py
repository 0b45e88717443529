"""Verify LSH candidates against their full shingle sets without materializing all pairs.

Each document is first compared with a single pivot, which connects almost every group of
near-duplicates in linear time. Buckets whose members then fall in one component need no further
work. The rest are resolved exactly: documents with too few shingles in common with other components
are pruned, and the remainder are compared in bounded-size tiles, each of which emits only a
spanning forest.

``members`` has columns ``(bucket, size, doc)`` and ``doc_shingles`` has ``(doc, shingles)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from subpop.llm.arrays import lengths_to_offsets, parent_indices, runs
from subpop.llm.near_duplicates.components import (
    EDGE_SCHEMA,
    components,
    union_find,
    with_component,
)
from subpop.llm.near_duplicates.signatures import Similarity
from subpop.operators.lookup import (
    SizedTable,
    lookup_join,
    checkpoint_and_estimate_size,
)
from subpop.settings import IntSetting
from subpop.sources.workspace import checkpoint

# Target number of shingles per block. Each tile compares two blocks.
BLOCK_SHINGLES = IntSetting("spark.subpop.llm.blockShingles", 250_000)

# Fixed weight added to each document's shingle count, so documents per tile are bounded too.
_DOC_WEIGHT = 512
_SHINGLE_BATCH_SIZE = 2048

# Maximum bucket size for which the pivot is not replicated.
_DOCS_PER_PIVOT_COPY = 16


def choose_pivots(members: DataFrame) -> DataFrame:
    """Assign each ``doc`` the pivot ``other`` that is most frequent across its buckets.

    A bucket's pivot is the member whose buckets have the largest total ``size``, which is typically
    the original that the others were copied from. ``copy`` is a salt that selects a replica of the
    pivot. The replica count grows with the square root of the bucket size, so neither replication
    nor verification concentrates a large group of duplicates in a single task.
    """
    scored_members = members.withColumn(
        "reach", F.sum("size").over(Window.partitionBy("doc"))
    )
    pivots = scored_members.groupBy("bucket").agg(
        F.max(struct("reach", "doc"))["doc"].alias("other")
    )
    num_replicas = ceil(sqrt(col("best.size") / _DOCS_PER_PIVOT_COPY))
    return (
        lookup_join(members, pivots, ["bucket"], "inner")
        .filter("doc != other")
        .groupBy("doc", "other")
        .agg(count("*").alias("buckets"), F.max("size").alias("size"))
        .groupBy("doc")
        .agg(F.max(struct("buckets", "other", "size")).alias("best"))
        .select("doc", "best.other", pmod(xxhash64("doc"), num_replicas).alias("copy"))
    )


def find_pivot_edges(
    members: DataFrame, doc_shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return an edge for each document that matches its pivot.

    Only the pivots' shingle sets are shuffled a second time.
    """
    pairs = checkpoint_and_estimate_size(choose_pivots(members))
    replicas = pairs.table.select("other", "copy").distinct()
    pivot_shingles = lookup_join(
        doc_shingles.toDF("other", "theirs"), replicas, ["other"], "inner"
    )
    joined_df = lookup_join(doc_shingles, pairs, ["doc"], "inner").join(
        pivot_shingles.hint("merge"), ["other", "copy"]
    )
    intersection_size = F.size(array_intersect("shingles", "theirs")).cast("bigint")
    return joined_df.filter(
        similarity.links(intersection_size, F.size("shingles"), F.size("theirs"))
    ).select("doc", "other")


def find_remaining_edges(
    members: DataFrame,
    doc_shingles: DataFrame,
    forest: SizedTable,
    similarity: Similarity,
) -> DataFrame:
    """Return edges that merge all ``forest`` components with matching members in a shared bucket."""
    unresolved = checkpoint(
        _filter_multi_component_keys(with_component(members, forest), "bucket")
    )
    if unresolved.isEmpty():
        return forest.table.limit(0)
    doc_shingles = lookup_join(
        doc_shingles, unresolved.select("doc", "component").distinct(), ["doc"], "inner"
    )
    candidates = lookup_join(
        unresolved, _filter_candidates(doc_shingles, similarity), ["doc"], "left_semi"
    )
    unresolved = checkpoint(_filter_multi_component_keys(candidates, "bucket"))

    # Near-duplicates share many buckets. Merge those into one cluster to shuffle their sets once.
    representatives = unresolved.groupBy("bucket").agg(F.min("doc").alias("other"))
    clusters = components(lookup_join(unresolved, representatives, ["bucket"], "inner"))
    doc_clusters = with_component(unresolved.select("doc").distinct(), clusters).toDF(
        "doc", "cluster"
    )
    tiles = _assign_to_tiles(
        checkpoint(lookup_join(doc_shingles, doc_clusters, ["doc"], "inner"))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_tile_edges(tile, similarity)])

    return tiles.groupBy("cluster", "tile").applyInArrow(verify_tile, EDGE_SCHEMA)


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    is_multi_component = (F.min("component") < F.max("component")).alias("mixed")
    multi_component_keys = (
        df.groupBy(key).agg(is_multi_component).filter("mixed").select(key)
    )
    return lookup_join(df, multi_component_keys, [key], "left_semi")


def _filter_candidates(doc_shingles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return documents that share enough shingles with all other components combined to match."""
    size = F.size("shingles").cast("bigint").alias("size")
    exploded_df = doc_shingles.select("doc", "component", size, "shingles").select(
        "doc", "component", "size", explode("shingles").alias("shingle")
    )
    overlap_counts = (
        _filter_multi_component_keys(exploded_df, "shingle")
        .groupBy("doc", "size")
        .count()
    )
    max_overlap = col("count")
    return overlap_counts.filter(
        similarity.links(max_overlap, col("size"), max_overlap)
    ).select("doc")


def _assign_to_tiles(doc_shingles: DataFrame) -> DataFrame:
    """Replicate documents so each pair in a cluster shares a tile, unless both are in its core.

    The core is the cluster's largest component by weight. Its blocks are numbered last.
    """
    block_shingles = BLOCK_SHINGLES.get(doc_shingles.sparkSession)

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_shingles).cast("int")

    layouts = (
        doc_shingles.groupBy("cluster", "component")
        .agg(F.sum(F.size("shingles") + _DOC_WEIGHT).alias("weight"))
        .groupBy("cluster")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("core"),
            count_blocks(F.max("weight")).alias("core_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("rest_blocks"),
        )
    )
    in_core = col("component") == col("core")
    core_blocks = col("core_blocks")
    rest_blocks = col("rest_blocks")
    doc_hash = F.hash("doc")
    block = when(in_core, rest_blocks + pmod(doc_hash, core_blocks)).otherwise(
        pmod(doc_hash, rest_blocks)
    )
    other_blocks = sequence(
        lit(0), when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks) - 1
    )
    tiles = transform(
        other_blocks, lambda other_block: sort_array(array(block, other_block))
    )
    joined_df = lookup_join(doc_shingles, layouts, ["cluster"], "inner")
    return joined_df.select(
        "cluster", "component", "shingles", explode(tiles).alias("tile")
    )


def _find_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.RecordBatch:
    shingle_sets = tile["shingles"].combine_chunks()
    component_ids = tile["component"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(shingle_sets.flatten().to_numpy(), sizes)
    is_match = similarity.links(overlaps, sizes[:, None], sizes) & (
        component_ids[:, None] < component_ids
    )
    return union_find(*component_ids[np.argwhere(is_match).T])


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets via incidence matrix products."""
    order = np.argsort(elements)
    counts = np.diff(runs(elements[order]))
    set_indices = parent_indices(lengths_to_offsets(sizes))[order][
        np.repeat(counts > 1, counts)
    ]
    offsets = lengths_to_offsets(counts[counts > 1])
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        batch_offsets = offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((len(sizes), len(batch_offsets) - 1), np.float32)
        incidence[
            set_indices[batch_offsets[0] : batch_offsets[-1]],
            parent_indices(batch_offsets),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
