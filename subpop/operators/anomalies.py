"""Detect anomalous readings under a given mixture model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, when

from subpop.functions.numbers import is_finite
from subpop.model import Mixture
from subpop.operators.profile import as_double, select_finite_values
from subpop.operators.scoring import score, with_tail_probability
from subpop.sources.tables import create_small_table


def find_least_likely(
    df: DataFrame,
    column: str,
    model: Mixture,
    keys: Sequence[str],
    id_column: str,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` least likely readings per group, with a 1-based ``anomaly_rank``.

    Duplicate readings share a rank and are returned once. Spark applies the limit within each task
    before the only shuffle, so even a very large group shuffles just a few readings per task.
    """
    readings_df = select_finite_values(df, column, [*keys, id_column])
    rank_window = Window.partitionBy(*keys).orderBy("log_likelihood", id_column, "x")
    return (
        score(readings_df, "x", model)
        .withColumn("anomaly_rank", dense_rank().over(rank_window))
        .filter(col("anomaly_rank") <= top_n)
        .select(*keys, "anomaly_rank", id_column, "x", "log_likelihood")
        .distinct()
    )


def find_tail_outliers(
    df: DataFrame, column: str, model: Mixture, tail: float
) -> DataFrame:
    """Return rows in the model's lower or upper ``tail``, with ``side`` and ``tail_probability``.

    Both quantile thresholds are computed once, so the check is a range filter pushed down to the
    scan, and probabilities are computed only for matching rows.
    """
    if not 0 < tail < 0.5:
        raise ValueError(f"tail must lie between 0 and 0.5, got {tail}")
    x = as_double(df, column)
    is_low = x < model.quantile(tail)
    is_high = x > model.quantile(1 - tail)
    outliers_df = df.filter(is_finite(x) & (is_low | is_high))
    outliers_df = outliers_df.withColumn("side", when(is_high, "high").otherwise("low"))
    return with_tail_probability(
        outliers_df, "tail_probability", x, model, upper=is_high
    )


def compute_likelihood_cutoffs(
    df: DataFrame,
    column: str,
    model: Mixture,
    per_mille: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return the log-likelihood ``cutoff`` at each ``per_mille`` quantile of the ``n`` values.

    Per-task quantile sketches are merged by tree aggregation. The relative rank error is at most
    ``rank_error``.
    """
    values_df = select_finite_values(df, column)
    probabilities = [level / 1000 for level in per_mille]
    cutoffs = score(values_df, "x", model).approxQuantile(
        "log_likelihood", probabilities, rank_error
    )
    n = values_df.count()
    rows = [(level, n, cutoff) for level, cutoff in zip(per_mille, cutoffs)]
    return create_small_table(
        df.sparkSession, rows, "per_mille int, n bigint, cutoff double"
    )
