"""Jobs that evaluate the standard model's goodness of fit and detect anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from subpop.operators import anomalies, diagnostics, labels
from subpop.operators.distance import ks_distance
from subpop.plans.defaults import STANDARD_MODEL
from subpop.sources.tables import read_table


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, range and certainty of each series' subpopulations after classification."""
    readings = read_table(spark, data_dir, "observations")
    return diagnostics.summarize_components(
        readings, "x", STANDARD_MODEL, ["series_id"]
    )


def histogram_against_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the readings with observed and expected counts per bin."""
    readings = read_table(spark, data_dir, "observations")
    return diagnostics.compute_histogram(readings, "x", STANDARD_MODEL, bin_width=10.0)


def goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between all readings and the model."""
    return ks_distance(read_table(spark, data_dir, "observations"), "x", STANDARD_MODEL)


def series_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each series' mix of subpopulations and agreement with the model change by the week."""
    readings = read_table(spark, data_dir, "observations").dropna(subset=["series_id"])
    return diagnostics.compute_weekly_drift(
        readings, "x", "observed_at", STANDARD_MODEL, ["series_id"]
    )


def least_likely_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three readings with the lowest log-likelihood in each series."""
    readings = read_table(spark, data_dir, "observations").dropna(subset=["series_id"])
    return anomalies.find_least_likely(
        readings, "x", STANDARD_MODEL, ["series_id"], "obs_id", 3
    )


def tail_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside the model's central 99.8%, clamping tail probabilities to >= 1e-9."""
    readings = read_table(spark, data_dir, "observations").select(
        "obs_id", "series_id", "x"
    )
    outliers = anomalies.find_tail_outliers(readings, "x", STANDARD_MODEL, tail=0.001)
    return outliers.withColumn(
        "tail_probability", greatest("tail_probability", lit(1e-9))
    )


def anomaly_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood cutoffs that would flag 0.1%, 1% and 5% of the readings."""
    readings = read_table(spark, data_dir, "observations")
    return anomalies.compute_likelihood_cutoffs(
        readings, "x", STANDARD_MODEL, [1, 10, 50]
    )


def confusion_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's confusion matrix on the labelled readings."""
    labelled = read_table(spark, data_dir, "labelled_values")
    return labels.compute_confusion_matrix(
        labelled, "x", "subpopulation", STANDARD_MODEL
    )


def responsibility_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing the model's confidence with its accuracy on labelled data."""
    labelled = read_table(spark, data_dir, "labelled_values")
    return labels.compute_calibration(labelled, "x", "subpopulation", STANDARD_MODEL)
