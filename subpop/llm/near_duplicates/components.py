"""Distributed connected components for graphs too large to fit in a single task.

Each task runs union-find on a bounded partition of the edges. While the edges span multiple tasks,
the resulting forests are merged with large-star and small-star steps (Kiveris et al., 2014). These
use only aggregations and lookup joins, so they tolerate skew from high-degree nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from subpop.operators.lookup import (
    SizedTable,
    lookup_join,
    checkpoint_and_estimate_size,
)
from subpop.settings import ROWS_PER_TASK
from subpop.sources.workspace import checkpoint_with_metrics

EDGE_SCHEMA = "doc bigint, other bigint"


def components(edges: DataFrame) -> SizedTable:
    """Map each non-root ``doc`` to its root ``other``, the smallest ID in its component."""
    while True:
        oriented_edges = edges.filter("doc != other").select(
            greatest("doc", "other").alias("doc"), least("doc", "other").alias("other")
        )
        oriented_edges, metrics = checkpoint_with_metrics(
            oriented_edges.distinct(), links=count("*")
        )
        num_partitions = math.ceil(
            metrics["links"] / ROWS_PER_TASK.get(edges.sparkSession)
        )
        if num_partitions <= 1:
            return checkpoint_and_estimate_size(
                oriented_edges.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
            )
        partitioned_edges = oriented_edges.repartitionByRange(
            num_partitions, "other", "doc"
        )
        forest = checkpoint_and_estimate_size(
            partitioned_edges.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _has_converged(forest.table):
            return forest
        edges = _small_star(_large_star(forest.table))


def with_component(df: DataFrame, forest: DataFrame | SizedTable) -> DataFrame:
    """Add a ``component`` column with the component ID of each row's ``doc``."""
    joined_df = lookup_join(df, forest, ["doc"])
    return joined_df.withColumn("component", coalesce("other", "doc")).drop("other")


def union_find(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parents]
    return pa.record_batch(
        {"doc": nodes[roots != nodes], "other": roots[roots != nodes]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield union_find(
            *(column.to_numpy() for column in pa.concat_batches(edge_batches).columns)
        )


def _has_converged(edges: DataFrame) -> bool:
    """Check that the edges form stars: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, doc, true, other, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("is_upper").alias("upper")
    )
    return degrees.filter("upper AND n > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("doc", "other")
    return lookup_join(edges, min_neighbours, ["other"]).select(
        "doc", least("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_src = when(col("other") == col("lowest"), col("doc")).otherwise(col("other"))
    joined_df = lookup_join(edges, _min_neighbours(edges), ["doc"])
    return joined_df.select(new_src.alias("doc"), col("lowest").alias("other"))
