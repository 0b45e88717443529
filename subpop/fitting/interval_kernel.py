"""The E-step for interval-censored values."""

from __future__ import annotations

import numpy as np

from subpop.fitting.kernel import (
    Parameters,
    WeightedPoints,
    SufficientStatistics,
    accumulate_statistics,
)
from subpop.functions.normal import TAIL_POLE, TAIL_TERMS
from subpop.model import LOG_SQRT_TWO_PI

# When the density changes by less than this across an interval, a series expansion is more
# accurate than a difference of tail probabilities.
_NARROW_INTERVAL_THRESHOLD = 1e-3


def interval_expectation(
    points: WeightedPoints, steps: np.ndarray, parameters: Parameters
) -> SufficientStatistics:
    """Like ``e_step``, but treat each value as the centre of an interval one fit ``step`` wide."""
    expand = points.fits.expand
    with np.errstate(all="ignore"):
        stds, deviations = expand(parameters.stds), points.values - expand(
            parameters.means
        )
        half_widths = expand(steps) / 2 / stds
        log_probs, mean_offsets, variances = truncated_normal_moments(
            np.abs(deviations) / stds, half_widths
        )
        log_probs += expand(np.log(parameters.weights))
        deviations -= np.sign(deviations) * mean_offsets * stds
        return accumulate_statistics(
            points, parameters, log_probs, deviations, variances * stds**2
        )


def truncated_normal_moments(
    centre: np.ndarray, half_width: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the moments of a standard normal truncated to ``centre`` +/- ``half_width``.

    ``centre`` must be non-negative. Returns the log probability of the interval (stable even far
    into the tail), ``centre`` minus the truncated mean, and the truncated variance.
    """
    low = centre - half_width
    high = centre + half_width
    # Densities and tail probabilities are scaled by the maximum density within the interval.
    mode = np.maximum(low, 0)
    density_low = np.exp(-np.square(np.minimum(low, 0)) / 2)
    density_high = np.exp(-(high - mode) * (high + mode) / 2)
    tail_low = density_low * _scaled_tail_probability(np.abs(low))
    mass = np.where(
        low < 0, 1 - tail_low, tail_low
    ) - density_high * _scaled_tail_probability(high)

    scale = np.exp(-LOG_SQRT_TWO_PI) / mass
    mean = np.clip((density_low - density_high) * scale, low, centre)
    variance = np.clip(
        1 + ((low - mean) * density_low - (high - mean) * density_high) * scale,
        0,
        half_width**2,
    )
    wide_moments = np.log(mass) - mode**2 / 2, centre - mean, variance

    log_midpoint_mass = np.log(2 * half_width) - centre**2 / 2 - LOG_SQRT_TWO_PI
    narrow_moments = (
        log_midpoint_mass + half_width**2 * (centre**2 - 1) / 6,
        centre * half_width**2 / 3,
        half_width**2 / 3,
    )
    return tuple(
        np.where(
            half_width * (1 + centre) < _NARROW_INTERVAL_THRESHOLD,
            narrow_moments,
            wide_moments,
        )
    )


def _scaled_tail_probability(z: np.ndarray) -> np.ndarray:
    """Return ``P(Z > z) * exp(z * z / 2)`` for a standard normal ``Z`` and non-negative ``z``."""
    z_squared = np.square(z)
    series = sum(weight / (z_squared + node) for weight, node in TAIL_TERMS)
    correction = np.exp(z_squared / 2) / (np.exp(z * TAIL_POLE) + 1)
    return z * series + np.where(z < TAIL_POLE, correction, 0)
