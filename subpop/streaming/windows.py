"""Event-time window aggregations. State grows with the number of hours, not the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, window

from subpop.model import Mixture
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import score
from subpop.sources.batch_table import upsert_by_keys
from subpop.streaming.job import StreamJob


class HourlyComponents(StreamJob):
    """Compute the count and mean of readings per assigned component in hourly tumbling windows."""

    output_mode = "update"
    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str, model: Mixture) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._hours = self._table(
            "hours",
            "hour_start timestamp_ntz, component int, n bigint, mean_x double",
            upsert_by_keys("hour_start", "component"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            score(select_finite_values(stream, "x", ["observed_at"]), "x", self._model)
            .groupBy(window("observed_at", "1 hour"), "component")
            .agg(count("*").alias("n"), avg("x").alias("mean_x"))
            .withColumn("hour_start", col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.apply(batch_df)

    def result(self) -> DataFrame:
        return self._hours.read()


class DriftAlerts(StreamJob):
    """Monitor the mean log-likelihood over sliding windows that start every hour, on the hour.

    A window with at least ``min_readings`` raises an ``alert`` if its mean is below
    ``alert_below``. Late readings update their windows, and can raise or clear the alert.
    """

    output_mode = "update"
    state_partitions = 4

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Mixture,
        alert_below: float,
        min_readings: int = 20,
        window_hours: int = 6,
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._window_hours = window_hours
        self._alert = (col("n") >= min_readings) & (
            col("mean_log_likelihood") < alert_below
        )
        self._windows = self._table(
            "windows",
            "window_start timestamp_ntz, n bigint, mean_log_likelihood double, alert boolean",
            upsert_by_keys("window_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            score(select_finite_values(stream, "x", ["observed_at"]), "x", self._model)
            .groupBy(window("observed_at", f"{self._window_hours} hours", "1 hour"))
            .agg(
                count("*").alias("n"),
                avg("log_likelihood").alias("mean_log_likelihood"),
            )
            .withColumns({"window_start": col("window.start"), "alert": self._alert})
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.apply(batch_df)

    def result(self) -> DataFrame:
        return self._windows.read()
