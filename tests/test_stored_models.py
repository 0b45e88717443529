from collections import defaultdict

import numpy as np
import pytest

from subpop.operators import catalog
from subpop.operators.intervals import compute_decision_intervals
from subpop.operators.quantiles import compute_model_quantiles
from subpop.plans import stored_models, stored_models_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows

EDGE_CASE_MODELS = [
    ([5], [1], [1]),
    ([1, 1], [2, 2], [1, 1]),
    ([1, 1], [2, 2], [1, 2]),
    ([0, 0], [1, 2], [1, 2]),
    ([0, 0, 0], [1, 2, 4], [1, 1, 1]),
    ([2, 0, 1], [1, 1, 1], [1, 1, 1]),
    ([-1, 0, 1], [1, 1, 1], [1, 0.6, 1]),
    ([0, 3, 9], [1, 50, 1], [1, 0, 1]),
    ([1.25e7, 100, 100.5], [40, 0.02, 0.03], [1e-9, 1, 20]),
    ([0, 1], [1, 1 + 1e-12], [1, 1]),
    ([1e9, 1e9 + 1, 1e9 + 2], [0.1, 0.5, 0.1], [1, 1, 1]),
]


@pytest.fixture
def tricky_and_random_models(table):
    rng = np.random.default_rng(0)
    # Sample from a small set of values so that ties in mean, std and weight are common.
    models = EDGE_CASE_MODELS + [
        (
            rng.integers(-4, 5, k),
            rng.choice([0.5, 1, 2, 4], k),
            rng.choice([1, 2, 4], k),
        )
        for k in rng.integers(2, 9, 400)
    ]
    models = [[list(map(float, params)) for params in model] for model in models]
    schema = "id int, means array<double>, stds array<double>, weights array<double>"
    return models, table([(i, *model) for i, model in enumerate(models)], schema)


def expected_intervals(models):
    return [
        (key, interval_no, *interval)
        for key, model in models
        for interval_no, interval in enumerate(brute_force.decision_intervals(model))
    ]


def test_intervals_of_stored_models(spark, data_dir):
    models = [
        (row["model_id"], row["model"])
        for row in brute_force.read_valid_versions(data_dir)
    ]
    assert_same_rows(
        stored_models.decision_intervals(spark, data_dir), expected_intervals(models)
    )


def test_intervals_of_models_with_ties_tangents_and_extremes(tricky_and_random_models):
    models, df = tricky_and_random_models
    assert_same_rows(
        compute_decision_intervals(df, ["id"]), expected_intervals(enumerate(models))
    )


def test_quantiles_of_stored_models(spark, data_dir):
    models = {
        row["model_id"]: row["model"]
        for row in brute_force.read_valid_versions(data_dir)
    }
    rows = stored_models.model_quantiles(spark, data_dir).collect()
    actual = [
        (key, pct, brute_force.cdf(quantile, models[key]))
        for key, pct, quantile in rows
    ]
    expected = [(key, pct, pct / 100) for key in models for pct in (1, 5, 50, 95, 99)]
    assert_same_rows(actual, expected, absolute=1e-8)


def test_quantiles_of_models_with_gaps_and_extremes(tricky_and_random_models):
    models, df = tricky_and_random_models
    for key, pct, quantile in compute_model_quantiles(
        df, ["id"], [0.1, 50.0, 99.9]
    ).collect():
        assert brute_force.cdf(quantile, models[key]) == pytest.approx(
            pct / 100, abs=1e-7
        )


def test_as_of_join_handles_many_versions_per_period(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(catalog, "MAX_UNDIVIDED_VERSIONS", 1)
    monkeypatch.setattr(catalog, "MAX_PERIODS", 5)
    scored = stored_models.score_with_model_in_force(spark, awkward_dir)
    assert_matches_sql(scored, stored_models_sql.SCORED_WITH_AS_OF_MODEL, awkward_dir)


def test_as_of_join_handles_long_version_history(spark):
    timestamp_expr = "timestamp_ntz'2025-03-03' + id * INTERVAL 1 MINUTE"
    model_exprs = ["array(0D) AS means", "array(1D) AS stds", "array(1D) AS weights"]
    versions = spark.range(0, 60_000, 3).selectExpr(
        "id AS model_id",
        "1L AS series_id",
        f"{timestamp_expr} AS valid_from",
        *model_exprs,
    )
    readings = spark.range(60_000).selectExpr(
        "id", "1L AS series_id", f"{timestamp_expr} AS at", "0D AS x"
    )
    scored = catalog.score_as_of(readings, "x", "at", versions).select("id", "model_id")
    assert_same_rows(scored, [(i, i - i % 3) for i in range(60_000)])


def test_empty_catalog_returns_no_intervals_or_quantiles(spark, empty_dir):
    assert stored_models.decision_intervals(spark, empty_dir).collect() == []
    assert stored_models.model_quantiles(spark, empty_dir).collect() == []


def test_valid_models_are_stored_by_component_and_others_quarantined(
    spark, awkward_dir, tmp_path
):
    checks = stored_models.validate_models(spark, awkward_dir, str(tmp_path))
    expected = [
        (row["model_id"], j, *component)
        for row in brute_force.read_valid_versions(awkward_dir)
        for j, component in enumerate(zip(*row["model"]))
    ]
    valid, quarantine = (
        spark.read.parquet(str(tmp_path / t)) for t in ("valid", "quarantine")
    )
    assert_same_rows(valid.drop("series_id", "valid_from"), expected)
    invalid = checks.filter("status != 'valid'")
    assert_same_rows(
        quarantine.select("model_id", "status"), invalid.select("model_id", "status")
    )


def test_written_report_groups_lines_by_model(spark, awkward_dir, tmp_path):
    expected = defaultdict(list)
    lines = stored_models.model_report_lines(spark, awkward_dir, str(tmp_path))
    for row in sorted(lines.collect()):
        expected[f"{row.model_id}:"].append(row.line)
    text = "".join(path.read_text() for path in (tmp_path / "report").glob("part-*"))
    blocks = [block.splitlines() for block in text.split("model ")[1:]]
    assert {heading: lines for heading, *lines in blocks} == expected
