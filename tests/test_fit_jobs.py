"""Test the fitting jobs that have no SQL equivalent against brute-force EM on the full dataset."""

import math
from dataclasses import astuple

import numpy as np
import pytest

from subpop import FitError, FitOptions, Mixture, ValueColumn, fit_groups, load_model
from subpop.fitting import bootstrap, search, selection, variants
from subpop.fitting.condensed import BlockSummary, CondensedColumn, build_summary_cells
from subpop.plans import fits, model_choice
from subpop.sources.models import FIT_COLUMNS
from tests import brute_force
from tests.brute_force import (
    STANDARD_PARAMS,
    is_finite,
    read_records,
    spread_start,
    read_finite_values,
)
from tests.compare import assert_same_rows
from tests.hard_columns import EDGE_CASE_COLUMNS
from tests.made_up_tables import generate_values


def extract_model(rows):
    sorted_rows = sorted(rows, key=lambda row: row.component)
    return tuple(
        [row[name] for row in sorted_rows] for name in ("mean", "std", "weight")
    )


def refit_from_sampled_means(rows, values, max_iterations):
    means = [row.start_mean for row in sorted(rows, key=lambda row: row.component)]
    assert len(set(means)) == 4 and set(means) <= set(values)
    return brute_force.fit(
        values, (means, [values.std()] * 4, [0.25] * 4), max_iterations
    )


def test_random_start_fit_matches_reference_and_can_be_loaded(
    spark, data_dir, tmp_path
):
    summary_df = fits.fit_column(spark, data_dir, str(tmp_path))
    expected = refit_from_sampled_means(
        summary_df.collect(), read_finite_values(data_dir), 1000
    )
    assert_same_rows(summary_df.select(*FIT_COLUMNS), expected.rows())
    assert load_model(spark, str(tmp_path / "model")) == Mixture(
        *extract_model(summary_df.collect())
    )


def test_multi_start_fit_flags_best_start(spark, data_dir):
    result_df = model_choice.fit_best_of_starts(spark, data_dir)
    rows = result_df.collect()
    values = read_finite_values(data_dir)
    rows_by_start = [
        [row for row in rows if row.start_no == start_no] for start_no in range(5)
    ]
    assert (
        len(
            {
                frozenset(row.start_mean for row in start_rows)
                for start_rows in rows_by_start
            }
        )
        == 5
    )
    ref_fits = [
        refit_from_sampled_means(start_rows, values, 100)
        for start_rows in rows_by_start
    ]
    best_start = np.argmax([fit.log_likelihood for fit in ref_fits])
    expected = [
        row
        for start_no, fit in enumerate(ref_fits)
        for row in fit.rows(start_no, start_no == best_start)
    ]
    assert_same_rows(result_df.select("start_no", "best", *FIT_COLUMNS), expected)


def test_fit_and_classify_classifies_every_observation(spark, data_dir, tmp_path):
    values = read_finite_values(data_dir)
    model = brute_force.fit(values, spread_start(values, 4)).model
    expected = []
    for row in read_records(data_dir, "observations"):
        prediction = None, None
        if is_finite(row["x"]):
            [log_densities] = brute_force.weighted_log_densities([row["x"]], model)
            prediction = (
                log_densities.argmax(),
                1 / np.exp(log_densities - log_densities.max()).sum(),
            )
        expected.append((row["obs_id"], row["x"], *prediction))
    assert_same_rows(fits.fit_and_classify(spark, data_dir, str(tmp_path)), expected)
    assert load_model(spark, str(tmp_path / "model")).means == pytest.approx(model[0])
    assert "received_at" in spark.read.parquet(str(tmp_path / "classified")).columns


def test_recovery_check_joins_components_to_labels_by_rank(spark, data_dir):
    rows = [
        row
        for row in read_records(data_dir, "labelled_values")
        if row["subpopulation"] in range(4)
    ]
    values, labels = np.array(
        [(r["x"], r["subpopulation"]) for r in rows if is_finite(r["x"])]
    ).T
    components = sorted(zip(*brute_force.fit(values, spread_start(values, 4)).model))
    label_means = sorted((values[labels == label].mean(), label) for label in range(4))
    expected = [
        (
            rank,
            *component,
            label,
            mean,
            values[labels == label].std(),
            np.mean(labels == label),
        )
        for rank, (component, (mean, label)) in enumerate(zip(components, label_means))
    ]
    assert_same_rows(fits.fit_recovery_check(spark, data_dir), expected)


def test_semi_supervised_fit_hard_assigns_labelled_rows(spark, data_dir):
    rows = read_records(data_dir, "observations") + read_records(
        data_dir, "labelled_values"
    )
    rows = [row for row in rows if is_finite(row["x"])]
    labels = np.array(
        [j if (j := row.get("subpopulation")) in range(4) else -1 for row in rows]
    )
    ref_fit = brute_force.fit(
        [row["x"] for row in rows], STANDARD_PARAMS, 100, labels=labels
    )
    expected = [
        (*row[:5], (labels >= 0).sum(), ref_fit.iterations, ref_fit[-1])
        for row in ref_fit.rows()
    ]
    assert_same_rows(fits.fit_semi_supervised(spark, data_dir), expected)


@pytest.mark.parametrize("labels", [[-1] * 6, [0, 0, 1, 1, 1, 1], [0, 0, 1, 1, -1, -1]])
def test_semi_supervised_fit_handles_no_labels_all_labels_and_constant_unlabelled_values(
    table, labels
):
    values = [1.0, 2.0, 8.0, 9.5, 7.0, 7.0]
    start = ([0, 9, 4], [2, 2, 2], [0.4, 0.4, 0.2])
    df = table(list(zip(values, labels)), "x double, label int")
    result = variants.PartiallyLabelledColumn(df, "x", "label", 3).fit(Mixture(*start))
    expected = brute_force.fit(values, start, labels=np.array(labels))
    assert_same_rows(result.model.components, zip(*expected.model))
    assert result.log_likelihood == pytest.approx(expected.log_likelihood)


def test_fit_with_uniform_noise_component_matches_reference(spark, data_dir):
    start = (
        [*STANDARD_PARAMS[0], 0],
        [*STANDARD_PARAMS[1], 1],
        [0.099, 0.198, 0.396, 0.297, 0.01],
    )
    *gaussian_rows, noise_row = brute_force.fit(
        read_finite_values(data_dir), start, 100, background=True
    ).rows()
    expected = [*gaussian_rows, (4, None, None, *noise_row[3:])]
    assert_same_rows(fits.fit_with_noise_component(spark, data_dir), expected)


def test_fit_from_summary_matches_full_data_fit(spark, data_dir):
    ref_fit = brute_force.fit(read_finite_values(data_dir), STANDARD_PARAMS)
    expected = [(*row[:5], ref_fit.log_likelihood) for row in ref_fit.rows()]
    assert_same_rows(fits.fit_from_summary(spark, data_dir), expected)


@pytest.mark.parametrize("name", EDGE_CASE_COLUMNS)
def test_fixed_summary_fit_is_within_tolerance_on_edge_cases(column_of, name):
    values = EDGE_CASE_COLUMNS[name]
    start = spread_start(values, 4)
    model = CondensedColumn(column_of(values), "x").fit(Mixture(*start)).model
    log_likelihood = brute_force.log_likelihoods(values, astuple(model)).sum()
    assert log_likelihood >= brute_force.fit(values, start).log_likelihood - 1e-3 * len(
        values
    )


def test_summary_and_row_scans_agree_with_extreme_outlier(column_of):
    values = np.r_[generate_values(2000), 1e150]
    expected = brute_force.fit(values, STANDARD_PARAMS)
    for max_cells in (65_536, 0):
        result = ValueColumn(column_of(values), "x", max_cells=max_cells).fit(
            Mixture(*STANDARD_PARAMS)
        )
        assert result.iterations == expected.iterations
        assert result.log_likelihood == pytest.approx(
            expected.log_likelihood, rel=1e-12
        )
        assert np.array(astuple(result.model)) == pytest.approx(
            np.array(expected.model), rel=1e-9
        )


@pytest.mark.parametrize("max_blocks", [16, 256])
def test_merged_blocks_preserve_moments_and_lower_bound_likelihood(
    column_of, max_blocks
):
    values = EDGE_CASE_COLUMNS["a_third_equal"]
    first, second = (
        BlockSummary.of(build_summary_cells(column_of(half)))
        for half in (values[::2], values[1::2])
    )
    merged = first.pooled_with(second, max_blocks)
    assert len(merged.rows) <= max_blocks
    assert (merged.n, merged.std) == (len(values), pytest.approx(values.std()))
    trace = list(merged.trace(Mixture(*STANDARD_PARAMS)))
    lower_bounds = [fit.log_likelihood for fit in trace]
    log_likelihoods = [
        brute_force.log_likelihoods(values, astuple(fit.model)).sum() for fit in trace
    ]
    assert lower_bounds == sorted(lower_bounds) and np.all(
        np.array(lower_bounds) <= log_likelihoods
    )


def test_newton_acceleration_reaches_em_optimum_in_fewer_iterations(table):
    values = generate_values(3000)
    options = FitOptions(threshold=1e-6, accelerated=True)
    df = table([(1, x) for x in values.tolist()], "key int, x double")
    ref_fit = brute_force.fit(values, spread_start(values, 4), 20_000, threshold=1e-7)
    column = ValueColumn(df, "x")
    log_likelihoods = [
        fit.log_likelihood for fit in column.trace(column.spread_start(4), options)
    ]
    assert (
        np.diff(log_likelihoods).min() > -1e-9
        and len(log_likelihoods) < ref_fit.iterations / 100
    )
    grouped_log_likelihood = (
        fit_groups(df, ["key"], "x", 4, options).first().log_likelihood
    )
    assert [log_likelihoods[-1], grouped_log_likelihood] == pytest.approx(
        [ref_fit.log_likelihood] * 2, abs=1e-3
    )


def test_sample_fit_approximates_full_fit_and_is_evaluated_on_all_rows(spark, data_dir):
    rows = fits.fit_on_sample(spark, data_dir).collect()
    values = read_finite_values(data_dir)
    model = extract_model(rows)
    log_likelihood = brute_force.log_likelihoods(values, model).sum()
    assert rows[0][4:] == (
        len(values),
        min(len(values), 20_000),
        pytest.approx(log_likelihood, rel=1e-12),
    )
    assert log_likelihood > brute_force.fit(
        values, STANDARD_PARAMS
    ).log_likelihood - 0.01 * len(values)
    assert np.dot(model[0], model[2]) == pytest.approx(values.mean(), rel=1e-12)


def test_sample_fit_handles_constant_sample(column_of):
    values = [150.0] * 5000 + [90.0, 210.0, 320.0]
    result = variants.fit_on_sample(
        column_of(values), "x", Mixture(*STANDARD_PARAMS), sample_size=5
    )
    assert result.log_likelihood == pytest.approx(
        brute_force.fit(values, STANDARD_PARAMS, 1)[-1]
    )


def test_every_split_and_merge_move_increases_likelihood(spark, data_dir):
    rows = model_choice.fit_split_and_merge(spark, data_dir).collect()
    values = read_finite_values(data_dir)
    moves = [
        [row for row in rows if row.move == move_no]
        for move_no in range(len(rows) // 4)
    ]
    log_likelihoods = [
        brute_force.log_likelihoods(values, extract_model(move)).sum() for move in moves
    ]
    assert log_likelihoods == sorted(set(log_likelihoods))
    assert [move[0].gain for move in moves] == pytest.approx(
        [ll - log_likelihoods[0] for ll in log_likelihoods]
    )
    assert [row for row in rows if row.final] == moves[-1]


def test_selects_k_by_bic(spark, data_dir):
    values = read_finite_values(data_dir)
    fits_by_k = {
        k: brute_force.fit(values, spread_start(values, k), 50) for k in range(1, 7)
    }
    best_k = min(fits_by_k, key=lambda k: brute_force.bic(fits_by_k[k]))
    expected = [
        (
            k,
            fit.n,
            fit.iterations,
            fit.log_likelihood,
            brute_force.bic(fit),
            k == best_k,
        )
        for k, fit in fits_by_k.items()
    ]
    assert_same_rows(model_choice.select_k_by_bic(spark, data_dir), expected)


def test_bic_comparison_skips_k_above_distinct_count(column_of):
    comparison_df = selection.compare_by_bic(
        column_of([1.0, 2.0, 2.0]), "x", range(1, 7), FitOptions()
    )
    assert sorted(row.k for row in comparison_df.collect()) == [1, 2]


def reference_cross_validation(ids, values, k_values):
    rows, folds = [], np.array(ids) % 3
    for k in k_values:
        for fold in range(3):
            train = values[folds != fold]
            test = values[folds == fold]
            if len(set(train)) >= k:
                model = brute_force.fit(train, spread_start(train, k), 30).model
                log_likelihood = float(brute_force.log_likelihoods(test, model).sum())
                rows.append((k, fold, len(train), len(test), log_likelihood))
    fold_scores = {k: [row[-1] for row in rows if row[0] == k] for k in k_values}
    best_k = max(
        (k for k in k_values if len(fold_scores[k]) == 3),
        key=lambda k: sum(fold_scores[k]),
        default=None,
    )
    return [(*row, row[0] == best_k) for row in rows]


def test_selects_k_by_held_out_likelihood(spark, data_dir):
    ids = [
        row["obs_id"]
        for row in read_records(data_dir, "observations")
        if is_finite(row["x"])
    ]
    expected = reference_cross_validation(
        ids, read_finite_values(data_dir), range(2, 6)
    )
    assert_same_rows(
        model_choice.select_k_by_cross_validation(spark, data_dir), expected
    )


@pytest.mark.parametrize("ids", [[0, 3, 6, 1, -2], [0, 3, 6, 9, 1], []])
def test_cross_validation_handles_empty_and_tiny_folds(table, ids):
    values = np.array([1.0, 2.5, 7.0, 3.0, 11.0])[: len(ids)]
    df = table(list(zip(ids, values)), "id bigint, x double")
    result_df = selection.cross_validate(
        df, "x", "id", [2, 3], 3, FitOptions(max_iterations=30)
    )
    assert_same_rows(result_df, reference_cross_validation(ids, values, [2, 3]))


def test_standard_errors_match_reference_bootstrap(spark, sample_dir):
    values = read_finite_values(sample_dir, "labelled_values")
    rng = np.random.default_rng(0)
    model = brute_force.fit(values, STANDARD_PARAMS, 100).model
    refits = [
        brute_force.fit(rng.choice(values, len(values)), model, 100) for _ in range(300)
    ]
    expected_se = np.std([refit.model for refit in refits], axis=0, ddof=1)
    rows = sorted(model_choice.bootstrap_standard_errors(spark, sample_dir).collect())
    assert_same_rows([row[1:4] for row in rows], zip(*model))
    ratios = np.array([row[4:] for row in rows]).T / expected_se
    assert 0.6 < ratios.min() and ratios.max() < 1.5


def test_single_component_mean_standard_error_matches_closed_form(table):
    values = generate_values(400).round(-1)
    df = table(
        [*enumerate(values), (400, None), (401, math.nan)], "id bigint, x double"
    )
    se_df = bootstrap.standard_errors(
        df, "x", "id", Mixture([0], [1], [1]), 400, FitOptions()
    )
    assert se_df.first().mean_se == pytest.approx(values.std() / 20, rel=0.15)


@pytest.mark.parametrize(("k", "justified"), [(1, True), (2, False)])
def test_likelihood_ratio_is_significant_only_for_true_extra_component(
    column_of, k, justified
):
    rng = np.random.default_rng(1)
    df = column_of([*rng.normal(0, 1, 400), *rng.normal(5, 1.5, 300), None, math.inf])
    options = FitOptions(max_iterations=100)
    row = bootstrap.likelihood_ratio_test(df, "x", k, 39, options).first()
    assert (row.n, row.replicates, row.justified) == (700, 39, justified)
    assert (row.statistic > row.greatest_statistic_by_chance) == justified


def test_likelihood_ratio_statistic_uses_full_data_fits(data_dir, column_of):
    values = read_finite_values(data_dir)
    options = FitOptions(max_iterations=200)
    column = ValueColumn(column_of(values), "x")
    best_fit = search.split_and_merge(
        column, column.fit(column.spread_start(4), options), options
    )[-1]
    null_fit = brute_force.fit(values, astuple(best_fit.start), 200)
    alt_starts = search.starts_with_extra_component(Mixture(*null_fit.model))
    alt_log_likelihood = max(
        brute_force.fit(values, astuple(start), 200).log_likelihood
        for start in alt_starts
    )

    row = bootstrap.likelihood_ratio_test(
        column_of(values), "x", 4, 19, options
    ).first()
    expected = [
        null_fit.log_likelihood,
        alt_log_likelihood,
        2 * (alt_log_likelihood - null_fit.log_likelihood),
    ]
    assert [
        row.log_likelihood,
        row.log_likelihood_one_more,
        row.statistic,
    ] == pytest.approx(expected)
    assert 1 / 20 <= row.p_value <= 1


def test_fifth_component_is_significant_for_data_with_spikes(spark, sample_dir):
    row = model_choice.component_count_test(spark, sample_dir).first()
    assert (row.n, row.p_value, row.justified) == (
        len(read_finite_values(sample_dir)),
        0.01,
        True,
    )
    assert (row.converged, row.replicates, row.replicates_converged) == (True, 99, 99)


@pytest.mark.parametrize("seed", [0, 1])
def test_extra_component_does_not_decrease_likelihood_on_large_sample(column_of, seed):
    options = FitOptions(threshold=0.01, accelerated=True)
    df = column_of(generate_values(300_000, seed))
    row = bootstrap.likelihood_ratio_test(df, "x", 4, 4, options, level=0.2).first()
    assert row.converged and 0 < row.statistic < 20


def test_likelihood_ratio_reports_non_convergence_and_rejects_too_few_replicates(
    column_of,
):
    df = column_of(generate_values(2000))
    options = FitOptions(threshold=0, max_iterations=2)
    row = bootstrap.likelihood_ratio_test(df, "x", 2, 19, options).first()
    assert (row.converged, row.replicates_converged) == (False, 0)
    with pytest.raises(ValueError, match="cannot give a p-value"):
        bootstrap.likelihood_ratio_test(df, "x", 2, 18, options)


@pytest.mark.parametrize(
    "job",
    [
        fits.fit_column,
        fits.fit_and_classify,
        fits.fit_recovery_check,
        fits.fit_on_sample,
        fits.fit_from_summary,
        fits.fit_semi_supervised,
        fits.fit_with_noise_component,
        model_choice.fit_best_of_starts,
        model_choice.select_k_by_bic,
        model_choice.bootstrap_standard_errors,
    ],
)
def test_empty_input_raises_fit_error(spark, empty_dir, job):
    with pytest.raises(FitError, match="no finite value"):
        job(spark, empty_dir)
