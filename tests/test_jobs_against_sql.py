"""Compare each job that can be expressed in SQL with its reference query."""

import pytest

from subpop import FitError
from subpop.plans import (
    diagnostics,
    diagnostics_sql,
    fits,
    fits_sql,
    group_fits,
    group_fits_sql,
    model_choice,
    model_choice_sql,
    scores,
    scores_sql,
    steps,
    steps_sql,
    stored_models,
    stored_models_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

WHOLE_COLUMN_FITS = {
    steps.em_step: steps_sql.ONE_ITERATION,
    fits.fit_from_given_model: fits_sql.FIT_FROM_STANDARD_MODEL,
    fits.fit_by_row_scans: fits_sql.FIT_FROM_STANDARD_MODEL,
    fits.fit_trace: fits_sql.FIT_TRACE,
    fits.fit_resume_after_stop: fits_sql.RESUMED_FIT,
    fits.fit_weighted_values: fits_sql.UNIT_PRICE_TIERS,
}

SIZE_DEPENDENT_JOBS = {
    scores.weighted_density: scores_sql.DENSITY_WITHIN_EVENT_TYPE,
    group_fits.fit_per_day: group_fits_sql.FIT_PER_DAY,
    group_fits.fit_many_columns: group_fits_sql.FIT_PER_COLUMN,
    group_fits.fit_per_dimension: group_fits_sql.FIT_PER_POSITION,
    group_fits.fit_log_scale: group_fits_sql.LOG_SCALE_TIERS,
    stored_models.score_with_model_in_force: stored_models_sql.SCORED_WITH_AS_OF_MODEL,
    stored_models.model_change_impact: stored_models_sql.COMPONENT_TRANSITIONS,
    streams.stream_score_observations: streams_sql.SCORED_WITH_LATEST_MODEL,
    streams.stream_anomaly_bursts: streams_sql.ANOMALY_BURSTS,
}

OTHER_JOBS = {
    steps.column_profile: steps_sql.COLUMN_PROFILE,
    steps.normalize_density_vectors: steps_sql.NORMALIZED_DENSITIES,
    steps.log_likelihood_from_densities: steps_sql.LOG_LIKELIHOOD_FROM_DENSITIES,
    steps.moment_terms: steps_sql.MOMENT_TERMS,
    steps.sum_arrays: steps_sql.ELEMENTWISE_SUM,
    steps.m_step: steps_sql.MAXIMIZATION_STEP,
    steps.trailing_week_models: steps_sql.TRAILING_WEEK_MODELS,
    scores.score_observations: scores_sql.SCORED_OBSERVATIONS,
    scores.component_densities: scores_sql.COMPONENT_DENSITIES,
    scores.responsibilities: scores_sql.RESPONSIBILITIES,
    scores.log_likelihood: scores_sql.TOTAL_LOG_LIKELIHOOD,
    scores.train_labelled_classifier: scores_sql.SUPERVISED_CLASSIFICATION,
    group_fits.series_fit_readiness: group_fits_sql.SERIES_READINESS,
    group_fits.check_value_files: group_fits_sql.FILE_CHECKS,
    model_choice.rank_candidate_models: model_choice_sql.RANKED_PRESETS,
    model_choice.best_candidate_per_series: model_choice_sql.BEST_PRESET_PER_SERIES,
    stored_models.validate_models: stored_models_sql.MODEL_CHECKS,
    stored_models.model_report_lines: stored_models_sql.REPORT_LINES,
    diagnostics.component_summary: diagnostics_sql.COMPONENT_SUMMARY,
    diagnostics.histogram_against_model: diagnostics_sql.HISTOGRAM,
    diagnostics.series_weekly_drift: diagnostics_sql.WEEKLY_DRIFT,
    diagnostics.least_likely_per_series: diagnostics_sql.LEAST_LIKELY,
    diagnostics.confusion_against_labels: diagnostics_sql.CONFUSION,
    diagnostics.responsibility_calibration: diagnostics_sql.CALIBRATION,
    streams.stream_hourly_components: streams_sql.HOURLY_COMPONENTS,
    streams.stream_drift_alerts: streams_sql.DRIFT_ALERTS,
    streams.stream_series_model_update: streams_sql.ADAPTED_MODELS,
}

SQL_BY_JOB = WHOLE_COLUMN_FITS | SIZE_DEPENDENT_JOBS | OTHER_JOBS


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_on_large_data_code_path(spark, awkward_dir, as_if_huge, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS | OTHER_JOBS)
def test_job_matches_sql_on_empty_input(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)


@pytest.mark.parametrize("job", WHOLE_COLUMN_FITS)
def test_fitting_empty_column_raises_fit_error(spark, empty_dir, job):
    with pytest.raises(FitError, match="no finite value"):
        job(spark, empty_dir)
