import math
from dataclasses import astuple
from itertools import pairwise
from math import inf, nan

import numpy as np
import pytest

from subpop import FitError, FitOptions, Mixture, ValueColumn, fit, fit_table
from subpop.fitting import column
from subpop.fitting.search import split_and_merge
from subpop.fitting.summary import (
    RESOLUTION,
    Focus,
    Summary,
    cell_count_upper_bound,
    summarize,
)
from subpop.sources.models import FIT_COLUMNS
from tests import brute_force
from tests.compare import assert_same_rows
from tests.hard_columns import EDGE_CASE_COLUMNS
from tests.made_up_tables import generate_values, generate_labelled_values

FOUR_VALUES = [6.0, 5.0, 4.0, 7.0]


@pytest.fixture(params=[column.MAX_CELLS, 0], ids=["from_summary", "from_rows"])
def values_of(request, column_of):
    return lambda values: ValueColumn(column_of(values), "x", max_cells=request.param)


def assert_same_fit(spark, actual, expected, rel_tol=1e-8):
    actual_df = fit_table(spark, actual).select(*FIT_COLUMNS)
    assert_same_rows(
        actual_df, expected.rows(), rel_tol, absolute=1e-9 * min(expected.model[1])
    )


def test_single_iteration_matches_hand_computed_values(values_of):
    start = Mixture([8, 10, 5], [2, 3, 1], [1, 2, 1])
    values = values_of([*FOUR_VALUES, None, nan, inf])
    before, after = values.trace(start, FitOptions(max_iterations=1))
    assert after.model.means == pytest.approx(
        [6.164285000976, 6.057540142918, 4.997636480479]
    )
    assert after.model.stds == pytest.approx(
        [0.991596947817, 1.065318277510, 0.919644184862]
    )
    assert after.model.weights == pytest.approx(
        [0.229172682863, 0.221717837619, 0.549109479518]
    )
    log_likelihoods = [before.log_likelihood, after.log_likelihood]
    assert log_likelihoods == pytest.approx([-3.510750291733, -6.097074235071])
    assert (after.n, after.iterations, after.converged) == (4, 1, False)


def test_single_component_converges_to_mean_and_std_in_one_iteration(values_of):
    values = values_of(FOUR_VALUES)
    result = values.fit(values.spread_start(1))
    assert result.model.components == [pytest.approx((5.5, math.sqrt(1.25), 1))]
    assert (result.iterations, result.converged) == (1, True)
    assert result.log_likelihood == pytest.approx(-6.122041235447)


def test_collapsed_component_is_clamped_to_min_std(values_of):
    values = values_of([0.0, 0.0, 0.0, 10.0, 11.0, 12.0])
    assert (
        values.fit(Mixture([0, 11], [1, 1], [0.5, 0.5])).model.stds[0]
        == values.std * 1e-6
    )


def test_empty_component_keeps_mean_and_std_with_zero_weight(values_of):
    result = values_of(FOUR_VALUES).fit(Mixture([5, 1e6], [1, 1], [0.5, 0.5]))
    assert result.model.components[1] == (1e6, 1, 0)


def test_initialization_far_from_data_preserves_precision(values_of):
    values = values_of([1e9 + value for value in FOUR_VALUES])
    result = values.fit(Mixture([0], [1], [1]), FitOptions(max_iterations=1))
    assert result.model.stds == pytest.approx([math.sqrt(1.25)], rel=1e-9)


@pytest.mark.parametrize(
    ("values", "k", "complaint"),
    [
        ([], 2, "no finite value"),
        ([None, nan], 1, "no finite value"),
        ([5.0] * 4, 1, "constant"),
        ([0.0, -0.0], 1, "constant"),
        ([1.0, 2.0, 2.0], 3, "fewer than 3 distinct"),
        ([1e200, -1e200, 0.0], 2, "not finite"),
    ],
)
def test_degenerate_data_raises_fit_error(column_of, values, k, complaint):
    with pytest.raises(FitError, match=complaint):
        fit(column_of(values), "x", k)


def test_likelihood_overflow_raises_fit_error(values_of):
    with pytest.raises(FitError, match="not finite"):
        values_of(FOUR_VALUES).fit(Mixture([0], [1e-200], [1]))


def test_rejects_invalid_arguments(table, column_of):
    with pytest.raises(TypeError, match="must be numeric"):
        fit(table([("1",), ("2",)], "x string"), "x", 1)
    with pytest.raises(ValueError, match="k must be at least 1"):
        fit(column_of(FOUR_VALUES), "x", 0)


def test_has_distinct_is_exact_beyond_fast_path_limit(column_of):
    values = ValueColumn(column_of(np.arange(70.0).repeat(2)), "x")
    assert values.has_distinct(70) and not values.has_distinct(71)


@pytest.mark.parametrize("name", EDGE_CASE_COLUMNS)
def test_summary_fit_matches_brute_force_fit(spark, column_of, name):
    values = ValueColumn(column_of(EDGE_CASE_COLUMNS[name]), "x")
    for start in [
        values.spread_start(2),
        values.spread_start(5),
        *values.random_starts(3),
    ]:
        expected = brute_force.fit(
            EDGE_CASE_COLUMNS[name], astuple(start), max_iterations=150
        )
        assert_same_fit(
            spark, values.fit(start, FitOptions(max_iterations=150)), expected
        )


def test_std_is_exact_when_component_narrows_abruptly(values_of):
    narrow_cluster = 54.752 + np.arange(50) * 1e-5
    values = values_of([*narrow_cluster, 900.0, 1000.0, 1200.0])
    result = values.fit(Mixture([50, 1000], [10, 50], [1, 1]), FitOptions(0.1, 1, 1e-9))
    assert result.model.stds[0] == pytest.approx(narrow_cluster.std(), rel=1e-10, abs=0)


def test_falls_back_to_row_scan_when_summary_exceeds_max_cells(spark, column_of):
    data = EDGE_CASE_COLUMNS["needle_in_haystack"]
    start = [0, 30], [100, 2], [0.5, 0.5]
    result = ValueColumn(column_of(data), "x", max_cells=400).fit(Mixture(*start))
    assert_same_fit(spark, result, brute_force.fit(data, start))


@pytest.mark.parametrize("name", EDGE_CASE_COLUMNS)
def test_summary_preserves_count_mean_and_variance_within_cell_bound(column_of, name):
    data = EDGE_CASE_COLUMNS[name]
    foci = [Focus(float(data.mean()), float(data.std()))]
    cells = Summary.collect(summarize(column_of(data), [], foci)).cells
    assert len(cells.low) <= cell_count_upper_bound(
        foci, data.min(), data.max(), RESOLUTION
    )
    values, counts, _ = cells.points()
    assert counts.sum() == pytest.approx(len(data), rel=1e-13)
    assert np.average(values, weights=counts) == pytest.approx(
        data.mean(), rel=1e-12, abs=0
    )
    variance = np.average((values - data.mean()) ** 2, weights=counts)
    assert variance == pytest.approx(data.var(), rel=1e-10, abs=0)


def test_cell_count_stays_within_bound_on_dense_data(spark):
    df = spark.range(-500_000, 500_001).selectExpr("sinh(id / 5e4) AS x")
    foci = [Focus(0.3, 0.9), Focus(-200.0, 7.0)]
    bound = cell_count_upper_bound(foci, math.sinh(-10), math.sinh(10), RESOLUTION)
    assert bound / 4 < summarize(df, [], foci).count() <= bound


def test_fit_has_monotonic_likelihood_and_preserves_moments(column_of):
    data = generate_values(2000)
    values = ValueColumn(column_of(data), "x")
    trace = list(values.trace(values.random_starts(4, seed=3)[0]))
    assert all(b.log_likelihood > a.log_likelihood - 1e-8 for a, b in pairwise(trace))
    assert [step.converged for step in trace] == [False] * (len(trace) - 1) + [True]
    means, stds, weights = map(np.array, astuple(trace[-1].model))
    assert weights.sum() == pytest.approx(1)
    assert weights @ means == pytest.approx(data.mean())
    assert weights @ (stds**2 + (means - data.mean()) ** 2) == pytest.approx(data.var())


def test_split_and_merge_escapes_local_optimum_and_recovers_true_components(column_of):
    data, labels = generate_labelled_values(20_000)
    true_groups = [data[labels == label] for label in range(4)]
    values = ValueColumn(column_of(data), "x")
    options = FitOptions(threshold=1e-4)
    local_optimum = values.fit(values.spread_start(4), options)
    assert min(local_optimum.model.means) > 130
    history = split_and_merge(values, local_optimum, options)
    assert split_and_merge(values, history[-1], options) == history[-1:]
    model = Mixture(*zip(*sorted(history[-1].model.components)))
    assert model.means == pytest.approx(
        [group.mean() for group in true_groups], abs=0.5
    )
    assert model.stds == pytest.approx([group.std() for group in true_groups], abs=0.5)
    assert model.weights == pytest.approx(
        [len(group) / len(data) for group in true_groups], abs=0.005
    )


@pytest.mark.parametrize("max_cells", [column.MAX_CELLS, 0])
def test_frequency_weights_match_repeated_rows(spark, table, max_cells):
    data = generate_values(300)
    counts = np.arange(300) % 5
    rows = [
        *zip(data, counts * 0.25),
        *zip(data, counts * 0.75),
        (1.0, None),
        (2.0, -1.0),
    ]
    values = ValueColumn(table(rows, "x double, times double"), "x", "times", max_cells)
    result = values.fit(values.spread_start(3), FitOptions(max_iterations=3))
    repeated = data.repeat(counts)
    expected = brute_force.fit(repeated, brute_force.spread_start(repeated, 3), 3)
    assert values.total_count == pytest.approx(len(repeated))
    assert_same_fit(spark, result, expected._replace(n=values.n))
