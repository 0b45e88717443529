"""Scalability tests: few scans, bounded task sizes and no data left cached on executors."""

import itertools
import re
from dataclasses import astuple
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, spark_partition_id

from subpop import (
    FitOptions,
    Mixture,
    ValueColumn,
    fit_groups,
    fit_table,
    score,
    settings,
)
from subpop.fitting import bootstrap, selection
from subpop.fitting.condensed import CondensedColumn
from subpop.fitting.groups import GroupedValues, fitted_components
from subpop.operators.distance import ks_distance
from subpop.operators.lookup import lookup_join, checkpoint_and_estimate_size
from subpop.operators.scoring import MAX_UNROLLED_COMPONENTS
from subpop.plans import diagnostics, group_fits, scores, steps, stored_models
from subpop.sources import text
from subpop.sources.tables import read_table
from subpop.sources.workspace import get_checkpoint_dir
from tests import brute_force
from tests.brute_force import STANDARD_PARAMS
from tests.compare import assert_same_rows
from tests.made_up_tables import generate_values


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def counted(spark):
    """Provide a DataFrame wrapper and an accumulator that counts the rows read through it."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return SimpleNamespace(
        wrap=lambda df: df.mapInArrow(count_rows, df.schema), rows=rows_read
    )


@pytest.mark.parametrize(
    ("max_cells", "iterations", "scans"), [(65_536, 200, 2), (0, 3, 5)]
)
def test_fit_scans_twice_with_summary_and_every_iteration_without(
    column_of, counted, max_cells, iterations, scans
):
    values = ValueColumn(
        counted.wrap(column_of(generate_values(3000))), "x", max_cells=max_cells
    )
    result = values.fit(values.spread_start(4), FitOptions(0.0, iterations))
    assert (result.iterations, counted.rows.value) == (iterations, scans * 3000)


@pytest.mark.parametrize(
    "oddity", [[], [1e6], [3.4e38], [1e150, -1e150], [171.25] * 10_000]
)
def test_condensed_fit_takes_two_scans_despite_outliers_or_duplicates(
    column_of, counted, oddity
):
    values = np.r_[generate_values(20_000), oddity]
    condensed = CondensedColumn(counted.wrap(column_of(values)), "x")
    model = astuple(condensed.fit(Mixture(*STANDARD_PARAMS)).model)
    assert counted.rows.value == 2 * len(values) and len(condensed.cells.low) <= 4096
    total_ll = brute_force.log_likelihoods(values, model).sum()
    assert total_ll >= brute_force.fit(
        values, STANDARD_PARAMS
    ).log_likelihood - 1e-3 * len(values)


def test_cross_validation_takes_two_scans(table, counted):
    df = counted.wrap(
        table(list(enumerate(generate_values(3000).tolist())), "id int, x double")
    )
    cv_results_df = selection.cross_validate(
        df, "x", "id", range(2, 6), 3, FitOptions(max_iterations=30)
    )
    assert (cv_results_df.count(), counted.rows.value) == (12, 2 * 3000)


def test_ks_distance_counts_rows_without_extra_scan(column_of, counted):
    rounded_df = counted.wrap(column_of(generate_values(3000).round()))
    assert ks_distance(rounded_df, "x", Mixture(*STANDARD_PARAMS)).first().n == 3000
    assert counted.rows.value == 3000


def test_replicates_are_generated_once_and_resampled_rows_are_weighted(
    table, counted, monkeypatch
):
    replicates_cls = bootstrap.Replicates
    options = FitOptions(max_iterations=10)
    monkeypatch.setattr(
        bootstrap,
        "Replicates",
        lambda replicates_df, *args: replicates_cls(counted.wrap(replicates_df), *args),
    )
    df = table(list(enumerate(generate_values(1000).tolist())), "id int, x double")
    bootstrap.likelihood_ratio_test(df, "x", 2, 19, options)
    assert counted.rows.value == 19 * 1000
    bootstrap.standard_errors(
        df, "x", "id", Mixture(*STANDARD_PARAMS), 20, options
    ).collect()
    assert counted.rows.value - 19 * 1000 == pytest.approx(
        20 * 1000 * (1 - 1 / np.e), rel=0.03
    )


def test_text_files_are_read_once(spark, text_files, tmp_path, counted, monkeypatch):
    read_lines = text.read_lines
    monkeypatch.setattr(
        text, "read_lines", lambda *args: counted.wrap(read_lines(*args))
    )
    loaded = text.load_value_files(
        spark, text_files({"a": b"1\n\n2\n"}), str(tmp_path / "output")
    )
    assert (loaded.values.count(), loaded.n_rejected, counted.rows.value) == (2, 1, 3)


def test_task_count_scales_with_row_count(spark):
    assert (
        settings.get_task_count(spark, 10**12)
        == 10**12 // settings.ROWS_PER_TASK.default
    )


def test_group_fits_avoid_hash_join_on_input_of_unknown_size(table, monkeypatch):
    groups = GroupedValues(
        table([(1, 1.0), (1, 2.0)], "key int, x double"), ["key"], "x"
    )
    dataframe_cls, plans = type(groups.profile), []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    groups.fit(groups.spread_starts(1), FitOptions())
    assert "SortMergeJoin" in plans[0] and "HashJoin" not in plans[0]


@pytest.mark.parametrize("name", ["status", "n", "Mean", "_data"])
def test_group_keys_with_reserved_column_names_are_rejected_or_renamed(table, name):
    df = table([("a", 1.0), ("a", 2.0)], f"{name} string, value double")
    with pytest.raises(ValueError, match="rename"):
        GroupedValues(df, [name], "value")
    assert fit_groups(df, [name], "value", 1).first()[:3] == ("a", 0, 1.5)


def test_large_and_small_groups_are_fitted_in_three_scans(table, counted, configure):
    configure(settings.SMALL_GROUP_ROWS.key, 500)
    rows = [
        (0 if i % 3 == 0 else i % 40, x)
        for i, x in enumerate(generate_values(6000).tolist())
    ]
    df = counted.wrap(table(rows, "key int, x double"))
    assert len(fit_groups(df, ["key"], "x", 2, FitOptions(0.0, 100)).collect()) == 80
    assert counted.rows.value == 3 * 6000


def test_many_sharp_decision_boundaries_are_refined_in_shared_scans(
    table, counted, configure
):
    configure(settings.SMALL_GROUP_ROWS.key, 500)
    values = generate_values(20_000)
    initial_params = (np.linspace(70, 380, 12), [0.03] * 12, [1] * 12)
    df = counted.wrap(table([(1, x) for x in values.tolist()], "key int, x double"))
    groups = GroupedValues(df, ["key"], "x")
    fits = groups.fit(
        groups.given_starts(Mixture(*initial_params)), FitOptions(max_iterations=5)
    )
    assert_same_rows(
        fitted_components(fits, []), brute_force.fit(values, initial_params, 5).rows()
    )
    assert counted.rows.value <= 4 * len(values)


@pytest.mark.parametrize(
    "job",
    [
        scores.log_likelihood,
        scores.responsibilities,
        steps.column_profile,
        steps.sum_arrays,
        diagnostics.component_summary,
        diagnostics.tail_outliers,
        group_fits.check_value_files,
        stored_models.decision_intervals,
        stored_models.score_with_model_in_force,
        stored_models.model_change_impact,
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, awkward_dir, job):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(job(spark, awkward_dir))
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_executed_plan(scores.log_likelihood(spark, awkward_dir))
    assert "ReadSchema: struct<x:double>" in plan and "LessThan(x,Infinity)" in plan


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    k = MAX_UNROLLED_COMPONENTS
    observations_df = read_table(spark, awkward_dir, "observations")
    scored_df = score(observations_df, "x", Mixture(range(k), [2] * k, [1] * k))
    low_likelihood_df = scored_df.filter("log_likelihood < -10").select(
        "x", "log_likelihood"
    )
    for df in (
        scored_df,
        low_likelihood_df,
        diagnostics.tail_outliers(spark, awkward_dir),
    ):
        code = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "codegen"
        )
        assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_tail_outliers_does_not_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_executed_plan(
        diagnostics.tail_outliers(spark, awkward_dir)
    )


def test_least_likely_per_series_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(diagnostics.least_likely_per_series(spark, awkward_dir))
    shuffle_by_series = r"Exchange hashpartitioning\(series_id#\d+L, \d+\)"
    assert re.search(rf"{shuffle_by_series}.*\n.*WindowGroupLimit", plan)
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_salted_lookup_join_matches_unsalted_join(table, as_if_huge, how, nulls_match):
    keys = itertools.cycle([7, 7, None, 1, 2, 3])
    df = table([(next(keys), i % 5) for i in range(3000)], "key int, value int")
    lookup_df = table(
        [(7, "a"), (7, "b"), (None, "c"), (1, "d"), (9, "e")], "key int, fact string"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_huge, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).select(
        "id", expr("if(id % 3 = 0, 0, id % 1000)").alias("key")
    )
    joined_df = lookup_join(skewed_df, spark.range(1000).toDF("key"), ["key"], "inner")
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert max(row["count"] for row in partition_counts) < 30_000 / 5


def test_results_are_unchanged_by_scan_task_retries(table, as_if_huge):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    def run_fits(df):
        column_fit = ValueColumn(df, "x").fit(Mixture(*STANDARD_PARAMS))
        group_fits_df = fit_groups(df, ["key"], "x", 2, FitOptions(max_iterations=5))
        return fit_table(df.sparkSession, column_fit), group_fits_df

    rows = [
        (0 if i % 3 == 0 else i % 50, x)
        for i, x in enumerate(generate_values(600).tolist())
    ]
    df = table(rows, "key int, x double").coalesce(2)
    for actual, expected in zip(
        run_fits(df.mapInArrow(fail_first_attempt, df.schema)), run_fits(df)
    ):
        assert_same_rows(actual, expected)


def test_size_estimate_includes_arrays_and_strings(table):
    wide_df = table(
        [([1.0] * 10_000, "é" * 10_000), (None, None)], "a array<double>, b string"
    )
    assert 100_000 < checkpoint_and_estimate_size(wide_df).size < 101_000


def test_fits_leave_no_cached_rdds(spark, awkward_dir, column_of):
    ValueColumn(column_of(generate_values(100)), "x").fit(Mixture(*STANDARD_PARAMS))
    group_fits.fit_per_series(spark, awkward_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_get_checkpoint_dir_returns_configured_directory(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_get_checkpoint_dir_raises_on_cluster_when_unset():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
