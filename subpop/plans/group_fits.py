"""Jobs that fit one mixture per group: series, file, day, column, dimension or event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log, posexplode

from subpop.fitting import series
from subpop.fitting.files import fit_files_separately
from subpop.fitting.groups import fit_columns, fit_groups
from subpop.fitting.rounded import fit_rounded_groups
from subpop.model import FitOptions
from subpop.operators.quantiles import init_models_from_quantiles
from subpop.plans.defaults import STANDARD_MODEL, DEFAULT_K
from subpop.sources.tables import read_table
from subpop.sources.text import validate_lines
from subpop.sources.workspace import new_temp_path


def series_fit_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series can be fitted with its settings, and the reason if not."""
    settings = read_table(spark, data_dir, "fit_settings")
    return series.check_series_readiness(
        read_table(spark, data_dir, "observations"), "x", settings
    )


def quantile_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial model for each series, with means at quantiles of its readings."""
    readings = read_table(spark, data_dir, "observations").dropna(subset=["series_id"])
    return init_models_from_quantiles(readings, ["series_id"], "x", DEFAULT_K)


def fit_per_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each series with its own settings, write the models and list the skipped series."""
    readings = read_table(spark, data_dir, "observations")
    settings = read_table(spark, data_dir, "fit_settings")
    results = series.fit_with_settings(
        readings, "x", settings, FitOptions(max_iterations=100)
    )
    return results.write(output or new_temp_path(spark, "series"))


def fit_weights_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each standard subpopulation is in every series."""
    readings = read_table(spark, data_dir, "observations")
    weights = series.fit_weights(
        readings, "x", STANDARD_MODEL, FitOptions(max_iterations=100)
    )
    return weights.select(
        "series_id", "component", "weight", "n", "iterations", "log_likelihood"
    )


def fit_rounded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the series rounded to the nearest 1 or 10, treating readings as interval-censored."""
    return fit_rounded_groups(
        read_table(spark, data_dir, "observations"), "series_id", "x", DEFAULT_K
    )


def refit_and_upsert_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit each series from its stored model and upsert into the current models table."""
    model_store = series.CurrentModelStore(
        spark, f"{output or new_temp_path(spark, 'series')}/current_models"
    )
    readings = read_table(spark, data_dir, "observations")
    catalog = read_table(spark, data_dir, "series_models")
    model_store.refresh(readings, "x", catalog, FitOptions(max_iterations=50))
    return model_store.read()


def check_value_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files would fail a strict read or corrupt a fit, and their first bad line."""
    return validate_lines(read_table(spark, data_dir, "value_lines"), ["file_id"])


def fit_each_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each valid file separately, write the models and list the rejected files."""
    lines = read_table(spark, data_dir, "value_lines")
    results = fit_files_separately(
        lines, "file_id", DEFAULT_K, FitOptions(max_iterations=100)
    )
    return results.write(output or new_temp_path(spark, "files"))


def fit_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fit per day of measurement, which shows how the subpopulations move."""
    readings = read_table(spark, data_dir, "observations")
    dated_readings = readings.withColumn(
        "observed_day", col("observed_at").cast("date")
    )
    return fit_groups(
        dated_readings, ["observed_day"], "x", DEFAULT_K, FitOptions(max_iterations=50)
    )


def fit_many_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three components to each numeric line item column, sharing scans across columns."""
    columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    line_items = read_table(spark, data_dir, "lineitem")
    return fit_columns(line_items, columns, 3, FitOptions(max_iterations=20))


def fit_per_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two components to each embedding dimension to find the bimodal ones."""
    embeddings = read_table(spark, data_dir, "embeddings")
    values = embeddings.select(posexplode("embedding").alias("pos", "x"))
    return fit_groups(values, ["pos"], "x", 2, FitOptions(max_iterations=20))


def fit_log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a low and a high tier to each event type's right-skewed amounts on a log scale."""
    log_values = read_table(spark, data_dir, "events").withColumn("x", log("value"))
    tiers = fit_groups(
        log_values, ["event_type"], "x", 2, FitOptions(max_iterations=30)
    )
    return tiers.withColumn("median_value", exp("mean"))
