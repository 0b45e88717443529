"""The exact Kolmogorov-Smirnov distance between a column and a model, without sorting the column.

Values are counted in buckets. A bucket's counts and bounds give the exact CDF gap at those bounds,
and an upper bound on the gap anywhere inside. Only buckets whose upper bound exceeds the largest
gap so far are split again, so a few scans with small shuffles converge on the maximum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from subpop.model import Mixture
from subpop.operators.lookup import lookup_join
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import with_tail_probability
from subpop.sources.tables import create_small_table
from subpop.sources.workspace import checkpoint_with_metrics

PARTS_PER_RANGE = 16_384

# Beyond this many standard deviations from every mean, the model's CDF is effectively constant.
_SUPPORT_STDS = 10


def ks_distance(df: DataFrame, column: str, model: Mixture) -> DataFrame:
    """Return one row with ``n`` and the maximum gaps between the empirical and model CDFs.

    ``d_above`` is the most the empirical CDF exceeds the model's, ``d_below`` the most it falls
    short, and ``ks_distance`` the larger of the two. All three are null if no value is finite.
    """
    n, d_above, d_below = _compute_max_cdf_gaps(select_finite_values(df, column), model)
    return create_small_table(
        df.sparkSession,
        [(n, d_above, d_below, max(d_above, d_below) if n else None)],
        "n bigint, d_above double, d_below double, ks_distance double",
    )


def _compute_max_cdf_gaps(
    values: DataFrame, model: Mixture
) -> tuple[int, float | None, float | None]:
    """Return the value count, collected during the first bucketing pass, and both maximum gaps."""
    low = lit(min(mean - _SUPPORT_STDS * std for mean, std, _ in model.components))
    high = lit(max(mean + _SUPPORT_STDS * std for mean, std, _ in model.components))
    rows = values.withColumns(
        {
            "x": greatest(least("x", high), low),
            "low": low,
            "high": high,
            "size": lit(math.inf),
            "before": lit(0),
        }
    )
    buckets, count_metrics = checkpoint_with_metrics(
        _summarize_buckets(rows := _assign_buckets(rows), model), n=F.sum("size")
    )
    if not (n := count_metrics["n"]):
        return 0, None, None

    ecdf_before = col("before") / n
    ecdf_after = (col("before") + col("size")) / n
    is_splittable = col("low") < col("high")
    above_bound = when(is_splittable, ecdf_after - col("at_low")).otherwise(0.0)
    below_bound = when(is_splittable, col("at_high") - ecdf_before).otherwise(0.0)
    gap_aggs = {
        "above": F.max(ecdf_after - col("at_high")),
        "below": F.max(col("at_low") - ecdf_before),
        "above_limit": F.max(above_bound),
        "below_limit": F.max(below_bound),
    }

    d_above = d_below = 0.0
    gap_metrics = buckets.agg(
        *(agg.alias(name) for name, agg in gap_aggs.items())
    ).first()
    while True:
        d_above = max(d_above, gap_metrics["above"])
        d_below = max(d_below, gap_metrics["below"])
        if (
            gap_metrics["above_limit"] <= d_above
            and gap_metrics["below_limit"] <= d_below
        ):
            return n, d_above, d_below
        candidate_buckets = buckets.filter(
            (above_bound > d_above) | (below_bound > d_below)
        )
        rows = _assign_buckets(
            lookup_join(rows, candidate_buckets, ["parent", "part"], "inner")
        )
        buckets, gap_metrics = checkpoint_with_metrics(
            _summarize_buckets(rows, model), **gap_aggs
        )


def _assign_buckets(rows: DataFrame) -> DataFrame:
    """Assign each row a sub-bucket (``part``) of its ``parent`` bucket, keyed by its row offset."""
    x, low = col("x"), col("low")
    bucket_index = floor(try_divide(x - low, col("high") - low) * PARTS_PER_RANGE)
    bucket_key = when(col("size") <= PARTS_PER_RANGE, x).otherwise(bucket_index)
    return rows.select(x, col("before").alias("parent"), bucket_key.alias("part"))


def _summarize_buckets(rows: DataFrame, model: Mixture) -> DataFrame:
    """Compute each bucket's bounds, the model CDF at them, and the row counts in and before it."""
    buckets = rows.groupBy("parent", "part").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), count("*").alias("size")
    )
    running_count = F.sum("size").over(Window.partitionBy("parent").orderBy("part"))
    buckets = buckets.withColumn("before", col("parent") + running_count - col("size"))
    for bound in ("low", "high"):
        buckets = with_tail_probability(buckets, f"at_{bound}", col(bound), model)
    return buckets
