"""Goodness-of-fit and drift diagnostics for a given model on unlabelled readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lag,
    least,
    trunc,
    when,
    zip_with,
)

from subpop.functions import vectors
from subpop.functions.numbers import floor_to
from subpop.model import Mixture
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import score


def summarize_components(
    df: DataFrame,
    column: str,
    model: Mixture,
    keys: Sequence[str],
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return count, value range and confidence statistics for each group and component."""
    summary_df = (
        score(select_finite_values(df, column, keys), "x", model)
        .groupBy(*keys, "component")
        .agg(
            count("*").alias("n"),
            avg("x").alias("mean_x"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
            avg("confidence").alias("mean_confidence"),
            count_if(col("confidence") < min_confidence).alias("n_uncertain"),
        )
    )
    share = col("n") / F.sum("n").over(Window.partitionBy(*keys))
    stat_columns = ["mean_x", "min_x", "max_x", "mean_confidence", "n_uncertain"]
    return summary_df.select(
        *keys, "component", "n", share.alias("share"), *stat_columns
    )


def compute_histogram(
    df: DataFrame, column: str, model: Mixture, bin_width: float
) -> DataFrame:
    """Return the observed and expected count for each non-empty bin.

    The expected count is based on the model's density at the bin centre.
    """
    if not bin_width > 0:
        raise ValueError(f"bin_width must be positive, got {bin_width}")
    x = col("x")
    edge = floor_to(x / bin_width, 0) * bin_width
    # Floating-point division can round a value just below a bin edge up into the next bin.
    bin_start = when(edge > x, edge - bin_width).otherwise(edge)
    bins_df = (
        select_finite_values(df, column)
        .groupBy(bin_start.alias("bin_start"))
        .agg(count("*").alias("n_observed"))
    )
    n = bins_df.agg(F.sum("n_observed")).scalar()
    scored_df = score(
        bins_df.withColumn("centre", col("bin_start") + bin_width / 2), "centre", model
    )
    expected = col("density") * bin_width * n
    return scored_df.select("bin_start", "n_observed", expected.alias("n_expected"))


def compute_weekly_drift(
    df: DataFrame, column: str, time_column: str, model: Mixture, keys: Sequence[str]
) -> DataFrame:
    """Return the mean log-likelihood and component mix drift per group and week (starting Monday).

    ``mix_overlap`` is 1 if the mean responsibilities equal those of the group's previous non-empty
    week, near 0 if they are disjoint, and null for the group's first week.
    """
    week = trunc(col(time_column).cast("date"), "week").alias("week_start")
    values_df = select_finite_values(
        df.filter(col(time_column).isNotNull()), column, [*keys, week]
    )
    mix = array(*[avg(get("responsibilities", j)) for j in range(model.k)])
    weekly_df = (
        score(values_df, "x", model)
        .groupBy(*keys, "week_start")
        .agg(
            count("*").alias("n"),
            avg("log_likelihood").alias("mean_log_likelihood"),
            mix.alias("mix"),
        )
    )
    previous_mix = lag("mix").over(Window.partitionBy(*keys).orderBy("week_start"))
    overlap = zip_with(
        "mix", "earlier", lambda current, previous: least(current, previous)
    )
    return (
        weekly_df.withColumn("earlier", previous_mix)
        .withColumn("mix_overlap", vectors.total(overlap))
        .drop("mix", "earlier")
    )
