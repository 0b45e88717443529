"""The E-step as a single Spark aggregation over all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from subpop.fitting.kernel import MIN_SOFT_COUNT, SufficientStatistics
from subpop.model import Mixture
from subpop.operators.moments import MAX_SQUARED_SHIFT
from subpop.operators.scoring import score


def scan_statistics(values: DataFrame, model: Mixture) -> SufficientStatistics:
    """Compute the sufficient statistics of column ``x``, weighted by ``count``, under ``model``.

    Each task emits only 3k + 1 partial sums. They are centred on the current means, so the same
    scan also yields the variances around the new means. If a mean shifts by very many standard
    deviations, catastrophic cancellation occurs and a second scan is centred on the new means.
    """
    scored_df = score(values, "x", model)
    statistics = _centred_statistics(scored_df, model.means)
    is_active = statistics.soft_counts.ravel() >= MIN_SOFT_COUNT
    new_means = np.where(is_active, statistics.means.ravel(), model.means)
    squared_shifts = np.square(new_means - model.means)
    if np.any(
        is_active & (squared_shifts > MAX_SQUARED_SHIFT * statistics.variances.ravel())
    ):
        return _centred_statistics(scored_df, new_means.tolist())
    return statistics


def _centred_statistics(
    scored_df: DataFrame, centres: Sequence[float]
) -> SufficientStatistics:
    sum_exprs = [
        f"sum(count * responsibilities[{j}]{f' * (x - _anchors[{j}])' * power})"
        for power in range(3)
        for j in range(len(centres))
    ]
    df_with_centres = scored_df.withColumn("_anchors", lit(list(centres)))
    log_likelihood, *totals = df_with_centres.selectExpr(
        "sum(count * log_likelihood)", *sum_exprs
    ).first()
    soft_counts, deviation_sums, squared_deviation_sums = np.array(
        totals, dtype=float
    ).reshape(3, -1, 1)
    with np.errstate(all="ignore"):
        mean_shifts = deviation_sums / soft_counts
        return SufficientStatistics(
            log_likelihood=np.array([log_likelihood], dtype=float),
            soft_counts=soft_counts,
            means=np.array(centres)[:, None] + mean_shifts,
            variances=np.maximum(
                squared_deviation_sums / soft_counts - mean_shifts**2, 0
            ),
        )
