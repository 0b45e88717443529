import numpy as np
import pytest

from subpop import Mixture
from subpop.operators import distance
from subpop.operators.diagnostics import compute_histogram
from subpop.operators.labels import compare_with_labels
from subpop.plans import diagnostics
from tests import brute_force
from tests.brute_force import STANDARD_PARAMS
from tests.compare import assert_same_rows
from tests.hard_columns import EDGE_CASE_COLUMNS

MODEL = Mixture(*STANDARD_PARAMS)


def reference_ks_distance(values):
    sorted_values, n = np.sort(values), len(values)
    model_cdf = np.array(
        [brute_force.cdf(value, STANDARD_PARAMS) for value in sorted_values]
    )
    d_plus = (
        np.searchsorted(sorted_values, sorted_values, "right") / n - model_cdf
    ).max()
    d_minus = (
        model_cdf - np.searchsorted(sorted_values, sorted_values, "left") / n
    ).max()
    return [(n, d_plus, d_minus, max(d_plus, d_minus))]


def test_ks_distance_is_exact(spark, data_dir):
    expected = reference_ks_distance(brute_force.read_finite_values(data_dir))
    assert_same_rows(diagnostics.goodness_of_fit(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["a_third_equal", "one_wild_value", "needle_in_haystack", "huge"]
)
def test_ks_distance_is_exact_with_multilevel_range_splitting(
    column_of, monkeypatch, name
):
    monkeypatch.setattr(distance, "PARTS_PER_RANGE", 16)
    values = EDGE_CASE_COLUMNS[name]
    assert_same_rows(
        distance.ks_distance(column_of(values), "x", MODEL),
        reference_ks_distance(values),
    )


def test_ks_distance_handles_perfect_fit_with_no_range_pruning(
    column_of, monkeypatch, as_if_huge
):
    monkeypatch.setattr(distance, "PARTS_PER_RANGE", 32)
    values = [MODEL.quantile((i + 0.5) / 500) for i in range(500)] * 2
    result_df = distance.ks_distance(column_of(values), "x", MODEL)
    assert_same_rows(result_df, [(1000, 0.001, 0.001, 0.001)])


def test_tail_outliers(spark, data_dir):
    expected = [
        (row["obs_id"], row["series_id"], row["x"], side, max(tail_prob, 1e-9))
        for row in brute_force.read_records(data_dir, "observations")
        if brute_force.is_finite(row["x"])
        for side in ("low", "high")
        if (
            tail_prob := brute_force.cdf(
                row["x"], STANDARD_PARAMS, upper=side == "high"
            )
        )
        < 0.001
    ]
    assert_same_rows(diagnostics.tail_outliers(spark, data_dir), expected, absolute=0)


def test_anomaly_cutoffs_flag_target_fraction(spark, data_dir):
    scores = brute_force.log_likelihoods(
        brute_force.read_finite_values(data_dir), STANDARD_PARAMS
    )
    rows = sorted(diagnostics.anomaly_cutoffs(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (per_mille, len(scores)) for per_mille in (1, 10, 50)
    ]
    for per_mille, _, cutoff in rows:
        assert np.mean(scores < cutoff - 1e-9) <= per_mille / 1000 + 0.0002
        assert np.mean(scores <= cutoff + 1e-9) >= per_mille / 1000 - 0.0002


def test_empty_input_returns_null_distance_and_no_cutoffs(spark, empty_dir):
    assert_same_rows(
        diagnostics.goodness_of_fit(spark, empty_dir), [(0, None, None, None)]
    )
    assert diagnostics.anomaly_cutoffs(spark, empty_dir).collect() == []


def test_histogram_bins_are_left_closed_right_open(column_of):
    values = [-3.0, -5e-324, -0.0, 0.0, np.nextafter(30, 0), 30.0]
    histogram_df = compute_histogram(column_of(values), "x", MODEL, 10.0).drop(
        "n_expected"
    )
    assert_same_rows(histogram_df, [(-10.0, 2), (0.0, 2), (20.0, 1), (30.0, 1)])


def test_unmatched_components_have_null_label_columns(table):
    labelled_df = table(
        [(9.0, 0), (1.0, 3), (3.0, 3), (5.0, None)], "x double, label int"
    )
    comparison_df = compare_with_labels(
        labelled_df, "x", "label", Mixture([7, 2, 2], [1, 3, 2], [1, 1, 1])
    )
    expected = [
        (0, 2.0, 3.0, 1.0, 3, 2.0, 1.0, 2 / 3),
        (1, 2.0, 2.0, 1.0, 0, 9.0, 0.0, 1 / 3),
        (2, 7.0, 1.0, 1.0, None, None, None, None),
    ]
    assert_same_rows(comparison_df, expected)
