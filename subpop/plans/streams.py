"""Streaming jobs over the observations table.

Each job processes all available files and then stops. Rerunning with the same ``output`` resumes
from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subpop.plans.defaults import STANDARD_MODEL
from subpop.sources.tables import read_table, stream_table
from subpop.sources.workspace import new_temp_path
from subpop.streaming.bursts import AnomalyBursts
from subpop.streaming.learning import AdaptedModels, OnlineFit
from subpop.streaming.scoring import ScoredReadings
from subpop.streaming.windows import DriftAlerts, HourlyComponents


def stream_score_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each distinct reading with its series' latest stored model."""
    catalog = read_table(spark, data_dir, "series_models")
    job = ScoredReadings(spark, output or new_temp_path(spark, "stream"), catalog)
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_hourly_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hourly counts and levels of each subpopulation."""
    job = HourlyComponents(
        spark, output or new_temp_path(spark, "stream"), STANDARD_MODEL
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect drift by flagging six-hour sliding windows with a low mean log-likelihood."""
    output = output or new_temp_path(spark, "stream")
    job = DriftAlerts(spark, output, STANDARD_MODEL, alert_below=-6.2)
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_anomaly_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of three or more anomalous readings in a series, at most 30 minutes apart."""
    output = output or new_temp_path(spark, "stream")
    job = AnomalyBursts(spark, output, STANDARD_MODEL, unlikely_below=-10.0)
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_series_model_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally adapt the standard model to each series as its readings arrive."""
    job = AdaptedModels(spark, output or new_temp_path(spark, "stream"), STANDARD_MODEL)
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_online_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Fit a single mixture to the whole stream, updating it with every micro-batch."""
    job = OnlineFit(spark, output or new_temp_path(spark, "stream"), STANDARD_MODEL)
    return job.catch_up(stream_table(spark, data_dir, "observations", files_per_batch))
