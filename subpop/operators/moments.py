"""Numerically stable, mergeable weighted means and variances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from subpop.operators.lookup import lookup_join
from subpop.sources.workspace import checkpoint_with_metrics

# A variance computed from shifted sums loses precision as the mean moves away from their center.
# It is accepted while the squared distance is at most this multiple of the variance.
MAX_SQUARED_SHIFT = 1e4

MOMENTS_TYPE = "struct<weight: double, mean: double, variance: double>"


def compute_weighted_moments(
    df: DataFrame,
    keys: Sequence[str],
    x: Column,
    weight: Column,
    center: Column | float = 0.0,
) -> DataFrame:
    """Compute each group's row count ``n`` and ``moments``: total weight, mean and variance.

    One scan sums weighted deviations from ``center``, an estimate of the mean that must be constant
    within a group. A second scan, centered on the computed means, runs only if an estimate was too
    far off. Mean and variance are null where the total weight is 0.
    """
    terms = df.select(
        *keys, x.alias("_x"), weight.alias("_weight"), lit(center).alias("_anchor")
    )
    shift = col("moments.mean") - col("_anchor")
    is_imprecise = shift * shift > col("moments.variance") * MAX_SQUARED_SHIFT
    moments, metrics = checkpoint_with_metrics(
        _compute_shifted_moments(terms, keys), imprecise=count_if(is_imprecise)
    )
    if metrics["imprecise"]:
        means = moments.select(*keys, col("moments.mean").alias("_anchor"))
        moments = _compute_shifted_moments(
            lookup_join(terms.drop("_anchor"), means, keys), keys
        )
    return moments.drop("_anchor")


def _compute_shifted_moments(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = col("_weight")
    deviation = col("_x") - col("_anchor")
    total_weight = F.sum(weight)
    center = F.max("_anchor")
    shift = try_divide(F.sum(weight * deviation), total_weight)
    variance = (
        try_divide(F.sum(weight * deviation * deviation), total_weight) - shift * shift
    )
    moments = moments_struct(
        total_weight, center + shift, when(variance < 0, 0.0).otherwise(variance)
    )
    return terms.groupBy(*keys).agg(
        count("*").alias("n"), moments.alias("moments"), center.alias("_anchor")
    )


def moments_struct(weight: Column, mean: Column, variance: Column) -> Column:
    fields = {"weight": weight, "mean": mean, "variance": variance}
    return struct(*[value.cast("double").alias(name) for name, value in fields.items()])


def merge_moments(moments: Column) -> Column:
    """Aggregate the moments of a few disjoint subsets, such as stored batches, into one struct.

    Uses the pairwise update of Chan, Golub and LeVeque (1979), which avoids subtracting large sums.
    """

    def combine(a: Column, b: Column) -> Column:
        weight = a.weight + b.weight
        delta = b.mean - a.mean
        share_a = a.weight / weight
        share_b = b.weight / weight
        variance = (
            share_a * a.variance
            + share_b * b.variance
            + share_a * share_b * delta * delta
        )
        merged = moments_struct(weight, a.mean + share_b * delta, variance)
        return when(b.weight == 0, a).when(a.weight == 0, b).otherwise(merged)

    empty_moments = moments_struct(lit(0), lit(None), lit(None))
    return aggregate(collect_list(moments), empty_moments, combine)
