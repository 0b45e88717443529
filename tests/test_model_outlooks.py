"""Tests for the component overlap of stored models and for simulating data from them."""

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest

from subpop.operators.simulation import sample_from_models
from subpop.plans import stored_models
from tests import brute_force
from tests.compare import assert_same_rows


def test_component_overlap_matches_exact_decision_boundaries(spark, data_dir):
    expected = []
    for version in brute_force.read_valid_versions(data_dir):
        intervals = brute_force.decision_intervals(version["model"])
        for component, normal in enumerate(
            map(NormalDist, version["means"], version["stds"])
        ):
            probabilities = np.zeros(len(version["means"]))
            for start, end, assigned_component in intervals:
                probabilities[assigned_component] += normal.cdf(end) - normal.cdf(start)
            error_rate = np.delete(probabilities, component).sum()
            for other_component, probability in enumerate(probabilities):
                thresholded = [
                    value * (value >= 1e-9) for value in (probability, error_rate)
                ]
                expected.append(
                    (version["model_id"], component, other_component, *thresholded)
                )
    assert_same_rows(stored_models.component_overlap(spark, data_dir), expected, 1e-6)


def test_simulation_outputs_one_sample_per_observation_as_table_and_text(
    spark, data_dir, tmp_path
):
    latest_versions = {
        version["series_id"]: version
        for version in brute_force.read_valid_versions(data_dir)
    }
    expected = [
        (series_id, i + 1, latest_versions[series_id]["model_id"])
        for series_id, values in brute_force.read_values_by_series(data_dir).items()
        for i in range(len(values) * (series_id in latest_versions))
    ]
    samples = stored_models.simulate_from_models(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert sorted(row[:3] for row in samples) == sorted(expected)
    assert all(
        latest_versions[row.series_id]["weights"][row.component] > 0 for row in samples
    )
    lines = [
        line
        for file in tmp_path.glob("values/part-*")
        for line in file.read_text().split()
    ]
    assert sorted(map(float, lines)) == sorted(row.x for row in samples)


def test_samples_follow_model_and_are_independent_and_deterministic(table):
    n = 30_000
    means = [0.0, 50.0, -7.0, 9.0]
    stds = [1.0, 5.0, 0.1, 2.0]
    params_schema = "means array<double>, stds array<double>, weights array<double>"
    rows = [(key, n, means, stds, [0.0, 6.0, 3.0, 1.0]) for key in (1, 2)]
    models_df = table(rows, f"key int, n bigint, {params_schema}")
    samples_df = sample_from_models(models_df, "key", "n").select(
        "key", "draw_no", "component", "x"
    )
    samples = sorted(samples_df.collect())

    proportions = {
        j: count / 2 / n
        for j, count in Counter(row.component for row in samples).items()
    }
    assert proportions == pytest.approx({1: 0.6, 2: 0.3, 3: 0.1}, abs=0.01)
    z = np.array(
        [(row.x - means[row.component]) / stds[row.component] for row in samples]
    )
    cdf_errors = np.array([*map(NormalDist().cdf, np.sort(z))]) - np.linspace(
        0, 1, 2 * n
    )
    assert np.abs(cdf_errors).max() < 2 / math.sqrt(2 * n)
    for lag in (1, n):
        assert abs(np.corrcoef(z[lag:], z[:-lag])[0, 1]) < 4 / math.sqrt(n)
    rerun_df = sample_from_models(models_df.repartition(3), "key", "n").select(
        *samples_df.columns
    )
    assert sorted(rerun_df.collect()) == samples


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert stored_models.component_overlap(spark, empty_dir).collect() == []
    assert stored_models.simulate_from_models(spark, empty_dir).collect() == []
