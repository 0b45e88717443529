import math
from collections import Counter

import numpy as np
import pytest

from subpop import FitError
from subpop.operators import supplied
from subpop.operators.profile import profile
from subpop.operators.sampling import sample_distinct_values, sample_fixed_size
from subpop.plans import group_fits, steps
from tests import brute_force
from tests.compare import assert_same_rows


def test_arrays_are_summed_elementwise(table):
    arrays = table(
        [([1, 2, 3.5],), ([2, 3, 4.5],), ([3, 4, 5],), ([1, 2],)], "a array<double>"
    )
    expected = [(0, 6.0, 3, 1), (1, 9.0, 3, 1), (2, 13.0, 3, 1)]
    assert_same_rows(supplied.sum_elementwise(arrays, "a", 3), expected)


def test_log_likelihood_sums_log_of_total_density_per_row(table):
    densities = table([([1, 4, 3],), ([2, 5, 3],), ([3, 6, 12],)], "d array<double>")
    total = supplied.log_likelihood_of_densities(densities, "d")
    assert_same_rows(total, [(3, 0, 0, math.log(1680))])


@pytest.mark.parametrize("offset", [0, 1e12])
def test_offset_shifts_only_estimated_means(table, offset):
    rows = [
        (offset + 1, [1, 0, 0]),
        (offset + 5, [3, 0.3, 0]),
        (offset + 5, [0, 0.4, 0]),
    ]
    estimated = supplied.estimate_components(
        table(rows, "x double, g array<double>"), "x", "g", 3
    )
    expected = [
        (0, 4.0, offset + 4, math.sqrt(3), 4 / 3, 3),
        (1, 0.7, offset + 5, 0.0, 0.7 / 3, 3),
        (2, 0.0, None, None, 0.0, 3),
    ]
    assert_same_rows(estimated, expected, relative=1e-14, absolute=1e-11)


def test_profile_std_is_unaffected_by_large_offset(column_of):
    shifted = column_of([1e12 + value for value in (6, 5, 4, 7)] * 50).repartition(3)
    assert profile(shifted, "x").first().std == pytest.approx(math.sqrt(1.25), rel=1e-9)


def test_constant_column_has_exactly_zero_std(column_of):
    row = profile(column_of([0.1] * 999).repartition(7), "x").first()
    assert (row.mean, row.std) == (0.1, 0.0)


def test_sample_has_exact_size_and_matches_source_distribution(spark, data_dir):
    population_counts = Counter(
        (row["obs_id"], row["series_id"], row["x"])
        for row in brute_force.read_records(data_dir, "observations")
        if brute_force.is_finite(row["x"])
    )
    sample_df = steps.sample_rows(spark, data_dir)
    sample_counts = Counter(map(tuple, sample_df.collect()))
    assert sample_counts.total() == 1000 and sample_counts <= population_counts
    assert sample_counts == Counter(map(tuple, sample_df.collect()))
    for field in (0, 2):
        population = np.sort([row[field] for row in population_counts.elements()])
        sample = np.sort([row[field] for row in sample_counts.elements()])
        ecdfs = [
            np.searchsorted(v, population, "right") / len(v)
            for v in (population, sample)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.08


def test_sample_larger_than_table_returns_all_rows_including_duplicates(column_of):
    assert_same_rows(
        sample_fixed_size(column_of([1.0, 1.0, 2.0]), 10), [(1.0,), (1.0,), (2.0,)]
    )


def test_sample_has_exact_size_when_initial_threshold_selects_too_few_rows(spark):
    assert (
        sample_fixed_size(spark.range(1000), 100, rows=20_000).distinct().count() == 100
    )


def test_sampled_values_are_distinct_when_most_rows_are_duplicates(column_of):
    values = column_of([1.0] * 500 + [2.0, 0.0, -0.0])
    assert [sorted(draw) for draw in sample_distinct_values(values, 3, draws=4)] == [
        [0, 1, 2]
    ] * 4
    with pytest.raises(FitError, match="fewer than 4 distinct"):
        sample_distinct_values(values, 4)


def test_distinct_sample_depends_on_seed_but_not_partitioning(column_of):
    values = column_of(np.arange(200.0))
    draws = sample_distinct_values(values, 4, draws=2, seed=1)
    assert draws[0] != draws[1]
    assert draws == sample_distinct_values(values.repartition(5), 4, draws=2, seed=1)
    assert draws != sample_distinct_values(values, 4, draws=2, seed=2)


def test_every_value_can_be_sampled(column_of):
    draws = sample_distinct_values(column_of(np.arange(8.0)), 1, draws=80)
    assert {value for [value] in draws} == set(range(8))


def test_random_initialization_uses_sampled_means_and_overall_std(spark, data_dir):
    values = brute_force.read_finite_values(data_dir)
    init_df = steps.initial_model(spark, data_dir)
    means = {row.mean for row in init_df.collect()}
    assert len(means) == 4 and means <= set(values)
    assert_same_rows(
        init_df.drop("mean"), [(j, values.std(), 0.25, len(values)) for j in range(4)]
    )


def test_quantile_initialization_uses_values_at_expected_ranks(spark, data_dir):
    series = brute_force.read_values_by_series(data_dir)
    rows = group_fits.quantile_start(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (s, j) for s in sorted(series) for j in range(4)
    ]
    for row in rows:
        values = series[row.series_id]
        quantile_level = (2 * row.component + 1) / 8
        assert row.mean in values
        assert np.mean(values < row.mean) <= quantile_level + 0.01
        assert np.mean(values <= row.mean) >= quantile_level - 0.01
        expected_std = pytest.approx(values.std()) if np.ptp(values) else 0
        assert (row.std, row.weight, row.n) == (expected_std, 0.25, len(values))
