"""The E-step and M-step of an EM iteration on a bounded set of weighted points.

Arrays batch several independent fits, so a task amortizes NumPy's call overhead across hundreds
of small groups. Parameter arrays have one row per component and one column per fit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from subpop.model import LOG_SQRT_TWO_PI, Mixture

# A component whose total responsibility is below this keeps its mean and std, and gets weight 0.
MIN_SOFT_COUNT = 1e-9


class Parameters(NamedTuple):
    means: np.ndarray
    stds: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, model: Mixture) -> Parameters:
        """Convert ``model`` to parameter arrays for a single fit."""
        return cls(*np.array([model.means, model.stds, model.weights])[:, :, None])

    def log_peaks(self) -> np.ndarray:
        return np.log(self.weights) - np.log(self.stds) - LOG_SQRT_TWO_PI


class SufficientStatistics(NamedTuple):
    """The sufficient statistics of the data under the current model.

    Each component has its summed responsibility (soft count) and its responsibility-weighted mean
    and variance, which are undefined where the soft count is 0.
    """

    log_likelihood: np.ndarray
    soft_counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray


class Segments:
    """Maps each fit to a contiguous, non-empty segment of a flat array."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    def expand(self, per_fit: np.ndarray) -> np.ndarray:
        return np.repeat(per_fit, self.sizes, axis=-1)

    def sum(self, per_element: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_element, self.starts, axis=-1)

    def positions(self, fit_index: int) -> np.ndarray:
        return self.starts[fit_index] + np.arange(self.sizes[fit_index])


class WeightedPoints(NamedTuple):
    values: np.ndarray
    counts: np.ndarray
    fits: Segments

    @classmethod
    def of_values(cls, values: np.ndarray, sizes: np.ndarray) -> WeightedPoints:
        return cls(values, np.ones(len(values)), Segments(sizes))

    def of_fits(self, fit_mask: np.ndarray) -> WeightedPoints:
        point_mask = self.fits.expand(fit_mask)
        return WeightedPoints(
            self.values[point_mask],
            self.counts[point_mask],
            Segments(self.fits.sizes[fit_mask]),
        )


def e_step(
    points: WeightedPoints, parameters: Parameters, variances: np.ndarray | None = None
) -> SufficientStatistics:
    """Compute responsibilities in log space and aggregate them into sufficient statistics.

    A point with a variance summarizes nearby values, and its responsibilities are based on their
    mean log densities.
    """
    segments = points.fits
    with np.errstate(all="ignore"):
        deviations = points.values - segments.expand(parameters.means)
        log_probs = np.square(
            deviations * segments.expand(np.sqrt(0.5) / parameters.stds)
        )
        if variances is not None:
            log_probs += np.square(
                np.sqrt(variances / 2) / segments.expand(parameters.stds)
            )
        np.subtract(segments.expand(parameters.log_peaks()), log_probs, out=log_probs)
        return accumulate_statistics(
            points, parameters, log_probs, deviations, variances
        )


def accumulate_statistics(
    points: WeightedPoints,
    parameters: Parameters,
    log_probs: np.ndarray,
    deviations: np.ndarray,
    variances: np.ndarray | None,
) -> SufficientStatistics:
    """Compute sufficient statistics from the joint log probability of each component and point.

    ``deviations`` are relative to the component means. Both ``deviations`` and ``log_probs`` are
    overwritten in place.
    """
    segments = points.fits
    max_log_prob = log_probs.max(axis=0)
    log_probs -= max_log_prob
    responsibilities = np.exp(log_probs, out=log_probs)
    normalizer = responsibilities.sum(axis=0)
    responsibilities *= points.counts / normalizer

    soft_counts = segments.sum(responsibilities)
    mean_shifts = segments.sum(responsibilities * deviations) / soft_counts
    deviations -= segments.expand(mean_shifts)
    squared_deviations = np.square(deviations, out=deviations)
    responsibilities *= (
        squared_deviations if variances is None else squared_deviations + variances
    )
    return SufficientStatistics(
        log_likelihood=segments.sum(
            points.counts * (max_log_prob + np.log(normalizer))
        ),
        soft_counts=soft_counts,
        means=parameters.means + mean_shifts,
        variances=segments.sum(responsibilities) / soft_counts,
    )


def pool_moments(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray, segments: Segments
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge partial counts, means and variances per segment, ignoring entries with a count of 0."""
    totals = segments.sum(counts)
    origins = np.fmin.reduceat(means, segments.starts, axis=-1)
    with np.errstate(all="ignore"):
        weights = counts / segments.expand(totals)
        offsets = means - segments.expand(origins)
        mean_shifts = segments.sum(np.where(counts > 0, weights * offsets, 0))
        second_moments = variances + (offsets - segments.expand(mean_shifts)) ** 2
        return (
            totals,
            origins + mean_shifts,
            segments.sum(np.where(counts > 0, weights * second_moments, 0)),
        )


def m_step(
    statistics: SufficientStatistics, previous: Parameters, min_std: np.ndarray
) -> Parameters:
    """Return the maximum-likelihood means, standard deviations and weights for ``statistics``."""
    is_active = statistics.soft_counts >= MIN_SOFT_COUNT
    return Parameters(
        means=np.where(is_active, statistics.means, previous.means),
        stds=np.where(
            is_active, np.maximum(np.sqrt(statistics.variances), min_std), previous.stds
        ),
        weights=np.where(
            is_active, statistics.soft_counts / statistics.soft_counts.sum(axis=0), 0.0
        ),
    )


def m_step_weights_only(
    statistics: SufficientStatistics, previous: Parameters
) -> Parameters:
    """Update only the weights, holding the means and standard deviations fixed."""
    return previous._replace(
        weights=statistics.soft_counts / statistics.soft_counts.sum(axis=0)
    )
