"""Single-column EM variants: uniform background, semi-supervised and sample-based fitting."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from subpop.fitting.column import ValueColumn
from subpop.fitting.iteration import Fittable, validate_values
from subpop.fitting.kernel import SufficientStatistics
from subpop.model import Fit, FitOptions, Mixture
from subpop.operators.labels import profile_labels
from subpop.operators.sampling import sample_fixed_size


class ColumnWithBackground(Fittable):
    """A column whose model's last component is a uniform background over the value range.

    The background absorbs spikes and faulty readings that would otherwise widen the normal
    components. Only its weight is fitted; its mean and std in the model are placeholders.
    """

    # A normal density this many times wider than the range is constant over it to double precision.
    _STRETCH = 1e9

    def __init__(self, column: ValueColumn) -> None:
        self._column = column
        self.n, self.std = column.n, column.std

    def start(self, model: Mixture, background_weight: float) -> Mixture:
        """Return ``model`` with the background appended and the other weights scaled down."""
        self._column.check(model.k)
        low, high = self._column.low, self._column.high
        weights = [
            weight * (1 - background_weight) for weight in model.normalized().weights
        ]
        return Mixture(
            (*model.means, (low + high) / 2),
            (*model.stds, (high - low) * self._STRETCH),
            (*weights, background_weight),
        )

    def check(self, k: int) -> None:
        self._column.check(k - 1)

    def statistics(self, model: Mixture) -> SufficientStatistics:
        # Scale the weight so that the wide normal matches the height of the uniform density.
        scaled_weight = model.weights[-1] * self._STRETCH * math.sqrt(2 * math.pi)
        return self._column.statistics(
            replace(model, weights=(*model.weights[:-1], scaled_weight))
        )

    def improve(
        self, model: Mixture, statistics: SufficientStatistics, min_std: float
    ) -> Mixture:
        updated = super().improve(model, statistics, min_std)
        return Mixture(
            (*updated.means[:-1], model.means[-1]),
            (*updated.stds[:-1], model.stds[-1]),
            updated.weights,
        )


class PartiallyLabelledColumn(Fittable):
    """A column in which rows labelled 0 to k - 1 are hard-assigned to that component.

    Labelled rows contribute to each iteration only through their count, mean and variance.
    """

    def __init__(self, df: DataFrame, column: str, label_column: str, k: int) -> None:
        self._df, self._column = df, column
        is_labelled = coalesce(col(label_column).isin(list(range(k))), lit(False))
        self._unlabelled = ValueColumn(df.filter(~is_labelled), column)
        self._anchors = np.zeros((3, k, 1))
        for row in profile_labels(
            df.filter(is_labelled), column, label_column
        ).collect():
            self._anchors[:, int(row[label_column]), 0] = row.n, row.mean, row.std**2

        unlabelled = self._unlabelled
        self.n_labelled = int(self._anchors[0].sum())
        self.n = self.n_labelled + unlabelled.n
        subset_stats = [
            *self._anchors[:, :, 0].T,
            (unlabelled.n, unlabelled.mean or 0.0, (unlabelled.std or 0.0) ** 2),
        ]
        self.std = math.sqrt(_pool(np.array(subset_stats))[2])

    def check(self, k: int) -> None:
        validate_values(self.n, self.std, self.has_distinct, k)

    def has_distinct(self, count: int) -> bool:
        if self._unlabelled.has_distinct(count):
            return True
        return ValueColumn(self._df, self._column).has_distinct(count)

    def statistics(self, model: Mixture) -> SufficientStatistics:
        log_likelihood = sum(
            count * (log_peak - (variance + (label_mean - mean) ** 2) / (2 * std**2))
            for (count, label_mean, variance), mean, std, log_peak in zip(
                self._anchors[:, :, 0].T,
                model.means,
                model.stds,
                model.log_peaks,
                strict=True,
            )
            if count
        )
        if not self._unlabelled.n:
            return SufficientStatistics(np.array([log_likelihood]), *self._anchors)
        unlabelled_stats = self._unlabelled.statistics(model)
        pooled = _pool(np.array([self._anchors, unlabelled_stats[1:]]))
        return SufficientStatistics(
            unlabelled_stats.log_likelihood + log_likelihood, *pooled
        )


def _pool(subset_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Combine per-subset counts, means and variances into those of their union."""
    counts, means, variances = np.where(
        subset_stats[:, :1] > 0, subset_stats, 0
    ).swapaxes(0, 1)
    weights = np.divide(
        counts, counts.sum(axis=0), out=np.zeros_like(counts), where=counts > 0
    )
    mean = (weights * means).sum(axis=0)
    return (
        counts.sum(axis=0),
        mean,
        (weights * (variances + (means - mean) ** 2)).sum(axis=0),
    )


def fit_on_sample(
    df: DataFrame,
    column: str,
    start: Mixture,
    sample_size: int,
    options: FitOptions = FitOptions(),
    seed: int = 0,
) -> Fit:
    """Fit a uniform random sample to convergence, then run one iteration over all rows.

    Returns the result of that final iteration. The sample fit is skipped if the sample has too few
    distinct values.
    """
    full_data = ValueColumn(df, column, max_cells=0)
    full_data.check(start.k)
    sample = ValueColumn(
        sample_fixed_size(full_data.values, sample_size, seed, full_data.n), "x"
    )
    if sample.has_distinct(max(start.k, 2)):
        start = sample.fit(start, options).model
    return full_data.fit(start, replace(options, max_iterations=1))
