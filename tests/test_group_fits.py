import math
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from subpop import FitOptions, GroupedValues, fit_groups, settings
from subpop.fitting.series import CurrentModelStore
from subpop.plans import group_fits, model_choice
from subpop.plans.shared_sql import PARSED_LINES
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.hard_columns import EDGE_CASE_COLUMNS


@pytest.fixture(params=["sample", "awkward", "awkward_as_if_huge", "empty"])
def any_dir(request):
    if request.param.endswith("as_if_huge"):
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param.split('_')[0]}_dir")


def fit_from_spread_start(values, k, *fit_args):
    return brute_force.fit(values, brute_force.spread_start(values, k), *fit_args)


@pytest.mark.parametrize("small_group_rows", [10, 10_000], ids=["summarized", "whole"])
def test_edge_case_groups_match_reference_fits(table, configure, small_group_rows):
    configure(settings.SMALL_GROUP_ROWS.key, small_group_rows)
    rows = [
        (name, x) for name, values in EDGE_CASE_COLUMNS.items() for x in values.tolist()
    ]
    df = table([*rows, (None, 1.0), (None, 2.0), (None, 4.0)], "name string, x double")
    fitted = fit_groups(df, ["name"], "x", 3, FitOptions(max_iterations=60)).collect()
    assert len(fitted) == 3 * len(EDGE_CASE_COLUMNS)
    for name, values in EDGE_CASE_COLUMNS.items():
        expected = fit_from_spread_start(values, 3, 60)
        group_rows = [row for row in fitted if row.name == name]
        assert_same_rows(
            group_rows, expected.rows(name), 1e-8, 1e-9 * min(expected.model[1])
        )


@pytest.mark.parametrize("small_group_rows", [1, 100], ids=["summarized", "whole"])
def test_fit_returns_status_for_every_group(table, configure, small_group_rows):
    configure(settings.SMALL_GROUP_ROWS.key, small_group_rows)
    cases = {
        ("fitted", 0): [1.0, 2.0, 4.0, 8.0],
        ("fitted", 1): [0.0, 5e-324, 1e-9, 100.0],
        ("too_few_values", 0): [0.0, -0.0, 1e-9, 100.0, 100.0],
        ("constant", 0): [0.1] * 7,
        ("no_values", 0): [None, nan],
        ("not_finite", 0): [1e200, -1e200, 0.0, 1.0],
    }
    rows = [(*key, x) for key, values in cases.items() for x in values]
    groups = GroupedValues(
        table(rows, "wanted string, no int, x double"), ["wanted", "no"], "x"
    )
    fits = groups.fit(groups.spread_starts(4), FitOptions(max_iterations=2))
    assert_same_rows(
        fits.select("wanted", "no", "status"), [(*key, key[0]) for key in cases]
    )


def test_fit_per_series_uses_per_series_settings(spark, any_dir, tmp_path):
    values_by_series = brute_force.read_values_by_series(any_dir)
    readiness = group_fits.series_fit_readiness(spark, any_dir).collect()
    expected = [
        row
        for series in readiness
        if series.status == "ready"
        for row in fit_from_spread_start(
            values_by_series[series.series_id], series.k, 100, series.threshold
        ).rows(series[0])
    ]
    assert_same_rows(
        group_fits.fit_per_series(spark, any_dir, str(tmp_path)), expected, 1e-7
    )
    skipped = [
        (series.series_id, series.status)
        for series in readiness
        if series.status != "ready"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "skipped")), skipped)


def test_fit_weights_per_series_matches_weights_only_reference(spark, any_dir):
    expected = []
    for series_id, values in brute_force.read_values_by_series(any_dir).items():
        reference = brute_force.fit(
            values, brute_force.STANDARD_PARAMS, 100, weights_only=True
        )
        expected += [
            (
                series_id,
                j,
                weight if weight >= 1e-9 else 0.0,
                reference.n,
                reference.iterations,
                reference[-1],
            )
            for j, weight in enumerate(reference.model[2])
        ]
    assert_same_rows(group_fits.fit_weights_per_series(spark, any_dir), expected)


def test_fit_each_file_fits_valid_files_and_skips_invalid_ones(
    spark, any_dir, tmp_path
):
    files = run_sql(
        f"SELECT file_id, list(x) AS numbers FROM {PARSED_LINES} GROUP BY 1", any_dir
    )
    expected, skipped = [], []
    for file_id, numbers in (file.values() for file in files.to_pylist()):
        if None in numbers:
            skipped.append((file_id, "unreadable_line"))
        elif not all(map(math.isfinite, numbers)):
            skipped.append((file_id, "non_finite_line"))
        elif len(set(numbers)) < 4:
            skipped.append(
                (file_id, "constant" if len(set(numbers)) == 1 else "too_few_values")
            )
        else:
            expected += fit_from_spread_start(numbers, 4, 100).rows(file_id)
    assert_same_rows(
        group_fits.fit_each_file(spark, any_dir, str(tmp_path)), expected, 1e-7
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "skipped")), skipped)


def test_select_k_per_series_minimizes_bic(spark, any_dir):
    expected = []
    for series_id, values in brute_force.read_values_by_series(any_dir).items():
        if len(set(values)) >= 20:
            bics = [
                brute_force.bic(fit_from_spread_start(values, k, 50, 0.1, 0.01))
                for k in range(1, 5)
            ]
            expected.append(
                (series_id, len(values), np.argmin(bics) + 1, min(bics), bics[0])
            )
    assert_same_rows(model_choice.select_k_per_series(spark, any_dir), expected)


def expected_current_models(data_dir):
    stored = {
        row["series_id"]: row["model"]
        for row in brute_force.read_valid_versions(data_dir)
    }
    models = {series_id: (model, "kept") for series_id, model in stored.items()}
    for series_id, values in brute_force.read_values_by_series(data_dir).items():
        model, n_distinct = stored.get(series_id), len(set(values))
        if model and n_distinct >= max(len(model[0]), 2):
            models[series_id] = brute_force.fit(values, model, 50).model, "updated"
        elif not model and n_distinct > 1:
            models[series_id] = ([values.mean()], [values.std()], [1.0]), "inserted"
    return [
        (series_id, j, *component, outcome)
        for series_id, (model, outcome) in models.items()
        for j, component in enumerate(zip(*model))
    ]


def test_upsert_updates_keeps_or_inserts_models(spark, any_dir):
    current_df = group_fits.refit_and_upsert_models(spark, any_dir)
    assert_same_rows(current_df, expected_current_models(any_dir), 1e-7)


def test_upsert_is_idempotent_and_recovers_from_interruption(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    with stop_at_commit(2):
        group_fits.refit_and_upsert_models(spark, awkward_dir, str(tmp_path))
    seeded_df = CurrentModelStore(spark, str(tmp_path / "current_models")).read()
    assert seeded_df.agg(collect_set("outcome")).first()[0] == ["kept"]
    for _ in range(2):
        current_df = group_fits.refit_and_upsert_models(
            spark, awkward_dir, str(tmp_path)
        )
        assert_same_rows(current_df, expected_current_models(awkward_dir), 1e-7)
