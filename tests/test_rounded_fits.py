"""Compare fits of rounded values with a reference EM that integrates each interval numerically."""

import itertools
import math

import numpy as np
import pytest

from subpop import settings
from subpop.fitting.interval_kernel import truncated_normal_moments
from subpop.fitting.rounded import fit_rounded_groups
from subpop.plans import group_fits
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up_tables import generate_values

NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(64)


def integrate(low, high):
    """Return the log probability, mean and variance of a standard normal on ``[low, high]``."""
    mode = np.clip(0, low, high)
    max_offset = np.minimum(10, 40 / np.maximum(np.abs(mode), 1))
    low = np.maximum(low - mode, -max_offset)[..., None]
    high = np.minimum(high - mode, max_offset)[..., None]
    offsets = (low + high) / 2 + (high - low) / 2 * NODES
    masses = (
        NODE_WEIGHTS
        * (high - low)
        / 2
        * np.exp(-offsets * (mode[..., None] + offsets / 2))
    )
    mean = np.average(offsets, weights=masses, axis=-1)
    variance = np.average((offsets - mean[..., None]) ** 2, weights=masses, axis=-1)
    return (
        np.log(masses.sum(axis=-1) / math.sqrt(2 * math.pi)) - mode**2 / 2,
        mode + mean,
        variance,
    )


def reference_fit(key, values, k, threshold):
    if (values % 1).any() or len(set(values)) < k:
        return []
    step = 1 if (values % 10).any() else 10
    means, stds, weights = map(np.array, brute_force.spread_start(values, k))
    x, counts = (column[:, None] for column in np.unique(values, return_counts=True))
    previous_ll = math.nan
    for iteration in itertools.count():
        low = (x - step / 2 - means) / stds
        high = (x + step / 2 - means) / stds
        log_probs, truncated_means, variances = integrate(low, high)
        with np.errstate(divide="ignore"):
            log_probs += np.log(weights)
        log_totals = np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        if abs((total_ll := (counts * log_totals).sum()) - previous_ll) <= threshold:
            components = enumerate(zip(means, stds, weights))
            return [
                (key, j, step, *params, len(values), iteration, total_ll)
                for j, params in components
            ]
        previous_ll = total_ll
        soft_counts = counts * np.exp(log_probs - log_totals)
        conditional_means = means + stds * truncated_means
        for j, component_counts in enumerate(soft_counts.T):
            weights[j] = (
                component_counts.sum() / len(values)
                if component_counts.sum() >= 1e-9
                else 0
            )
            if weights[j]:
                means[j] = np.average(conditional_means[:, j], weights=component_counts)
                squared_deviations = (
                    variances[:, j] * stds[j] ** 2
                    + (conditional_means[:, j] - means[j]) ** 2
                )
                stds[j] = math.sqrt(
                    np.average(squared_deviations, weights=component_counts)
                )


def expected_rows(groups, k=4, threshold=0.1):
    return [
        row
        for key, values in groups.items()
        for row in reference_fit(key, values, k, threshold)
    ]


def test_truncated_normal_moments_match_quadrature_across_widths_and_centres():
    centre, half_width = np.meshgrid(
        [0, 0.25, 1, 4, 9, 50], 2.0 ** np.arange(-30, 8, 2)
    )
    with np.errstate(all="ignore"):
        log_probs, mean_shifts, variances = truncated_normal_moments(centre, half_width)
    expected = np.array(integrate(centre - half_width, centre + half_width))
    assert np.array([log_probs, centre - mean_shifts, variances]) == pytest.approx(
        expected, abs=1e-9
    )


def test_fit_rounded_values_fits_every_rounded_series(spark, data_dir):
    expected = expected_rows(brute_force.read_values_by_series(data_dir))
    assert expected
    assert_same_rows(group_fits.fit_rounded_values(spark, data_dir), expected, 1e-7)


def test_handles_outliers_wide_ranges_and_unrounded_groups(table):
    groups = {
        "tens": generate_values(400).round(-1),
        "spike": np.r_[generate_values(3000).round(), 1e7],
        "wide": (generate_values(300) * 1e7).round(),
        "four": np.array([-10.0, -0.0, 0.0, 10.0, 500.0]),
        "three": np.array([1.0, 2.0, 3.0, 3.0]),
        "fraction": np.r_[generate_values(50).round(), 0.5],
    }
    rows = [(name, x) for name, values in groups.items() for x in values.tolist()]
    rows += [("tens", None), ("tens", math.nan), *((None, float(x)) for x in range(9))]
    fits = fit_rounded_groups(
        table(rows, "name string, value double"), "name", "value", 4
    )
    assert_same_rows(fits, expected_rows(groups), 1e-6)


def test_groups_split_into_chunks_match_reference_fit(table, configure):
    configure(settings.SMALL_GROUP_ROWS.key, 40)
    groups = {
        1: generate_values(900).round(),
        2: generate_values(150, 1).round(),
        3: generate_values(300).round(-1),
    }
    rows = [(key, x) for key, values in groups.items() for x in values.tolist()]
    fits = fit_rounded_groups(
        table(rows, "key int, x double"), "key", "x", 2, threshold=5
    )
    assert_same_rows(fits, expected_rows(groups, 2, 5))


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert group_fits.fit_rounded_values(spark, empty_dir).collect() == []
