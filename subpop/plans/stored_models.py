"""Jobs that operate on the catalog of stored model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, inline

from subpop.functions.models import VALID, components
from subpop.operators import catalog, intervals, quantiles, report
from subpop.operators.profile import select_finite_values
from subpop.operators.simulation import sample_from_models
from subpop.sources.tables import read_table, write_table
from subpop.sources.text import write_text
from subpop.sources.workspace import new_temp_path


def validate_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all versions; write valid ones as one row per component and quarantine the rest."""
    output = output or new_temp_path(spark, "models")
    status_df = catalog.with_status(read_table(spark, data_dir, "series_models"))
    is_valid = col("status") == VALID
    key_cols = ["model_id", "series_id", "valid_from"]
    write_table(
        status_df.filter(is_valid).select(*key_cols, inline(components())),
        f"{output}/valid",
    )
    write_table(
        status_df.filter(~is_valid).drop("k", "weight_sum"), f"{output}/quarantine"
    )
    return status_df.select("model_id", "series_id", "status", "k", "weight_sum")


def model_report_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of all valid versions, and return its lines with their parameters."""
    models = _read_valid_versions(spark, data_dir)
    report_df = models.select(
        report.format_report_text(format_string("model %d:", "model_id"))
    )
    write_text(report_df, f"{output or new_temp_path(spark, 'models')}/report")
    return report.build_report_lines(models, ["model_id"])


def decision_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value intervals assigned to each component, for every valid version."""
    return intervals.compute_decision_intervals(
        _read_valid_versions(spark, data_dir), ["model_id"]
    )


def component_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each component's values assigned to each other, per valid version."""
    return intervals.compute_component_overlap(
        _read_valid_versions(spark, data_dir), ["model_id"]
    )


def simulate_from_models(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate synthetic data: one sample per finite reading, from its series' latest model.

    Writes the samples as a table to ``output/draws`` and their values as text to ``output/values``.
    """
    output = output or new_temp_path(spark, "simulation")
    readings = select_finite_values(
        read_table(spark, data_dir, "observations"), "x", ["series_id"]
    )
    models = catalog.get_latest_versions(read_table(spark, data_dir, "series_models"))
    models_with_counts = models.join(readings.groupBy("series_id").count(), "series_id")
    samples = sample_from_models(models_with_counts, "series_id", "count", seed)
    samples = samples.select("series_id", "draw_no", "model_id", "component", "x")
    samples = write_table(samples, f"{output}/draws")
    write_text(samples.select(col("x").cast("string")), f"{output}/values")
    return samples


def model_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and control limits of every valid version."""
    models = _read_valid_versions(spark, data_dir)
    return quantiles.compute_model_quantiles(models, ["model_id"], [1, 5, 50, 95, 99])


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with its series' model version as of the observation time."""
    readings = read_table(spark, data_dir, "observations")
    versions = read_table(spark, data_dir, "series_models")
    scored = catalog.score_as_of(readings, "x", "observed_at", versions)
    return scored.select("obs_id", "x", "model_id", "component", "log_likelihood")


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by component transition between each series' previous and latest version."""
    readings = read_table(spark, data_dir, "observations")
    versions = read_table(spark, data_dir, "series_models")
    return catalog.count_component_transitions(readings, "x", versions)


def _read_valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_valid_models(read_table(spark, data_dir, "series_models"))
