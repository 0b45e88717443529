"""Tables updated incrementally from batches of readings, without reprocessing earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    get,
    lit,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    when,
)

from subpop.functions.numbers import finite_or_null
from subpop.model import Mixture
from subpop.operators.moments import (
    MOMENTS_TYPE,
    merge_moments,
    compute_weighted_moments,
)
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import score
from subpop.sources.batch_table import BatchTable


class CurrentScores:
    """One scored row per ``obs_id``, regardless of batching, delivery order or duplicates.

    Deduplication keeps the latest ``received_at``, breaking ties by the greatest finite ``x``. If
    the retained delivery has no finite value, the reading's value and scores are set to null.
    """

    def __init__(self, spark: SparkSession, path: str, model: Mixture) -> None:
        self._model = model
        self.table = BatchTable(
            spark,
            path,
            "obs_id bigint, received_at timestamp_ntz, x double, component int, "
            "log_likelihood double",
            lambda df: _deduplicate_deliveries(df, "component", "log_likelihood"),
        )

    def upsert(self, deliveries: DataFrame, batch_id: str | int | None = None) -> None:
        cleaned = deliveries.withColumn("x", finite_or_null(col("x")))
        self.table.apply(
            score(_deduplicate_deliveries(cleaned), "x", self._model), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _deduplicate_deliveries(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    latest = F.max(struct("received_at", "x", *extra_columns)).alias("winner")
    return deliveries.groupBy("obs_id").agg(latest).select("obs_id", "winner.*")


class DailyStatistics:
    """Each component's soft count, mean and std per observation day, including late-arriving data.

    These are the sufficient statistics for an M-step over any set of days.
    """

    MIN_SOFT_COUNT = 2.0
    _KEYS = ["observed_day", "component"]

    def __init__(self, spark: SparkSession, path: str, model: Mixture) -> None:
        self._model = model
        schema = f"observed_day date, component int, n bigint, moments {MOMENTS_TYPE}"
        self.table = BatchTable(spark, path, schema, self._pool)

    def merge(self, readings: DataFrame, batch_id: str | int) -> None:
        """Merge ``readings`` into the table, unless ``batch_id`` has already been applied."""
        if self.table.has(batch_id):
            return
        day = col("observed_at").cast("date").alias("observed_day")
        values = select_finite_values(
            readings.filter(col("observed_at").isNotNull()), "x", [day]
        )
        weighted = score(values, "x", self._model).select(
            "observed_day",
            "x",
            posexplode_outer("responsibilities").alias("component", "share"),
        )
        center = get(lit(list(self._model.means)), "component")
        moments = compute_weighted_moments(
            weighted, self._KEYS, col("x"), col("share"), center
        )
        self.table.apply(moments, batch_id)

    def read(self) -> DataFrame:
        """Return the statistics, with null ``mean`` and ``std`` below ``MIN_SOFT_COUNT``."""
        return self._described(self.table.read())

    def trailing_models(self, window_days: int) -> DataFrame:
        """For each day with readings, return the model updated on the trailing ``window_days``."""
        day = col("observed_day")
        day_offset = explode(sequence(lit(0), lit(window_days - 1)))
        daily_stats = self.table.read()
        windows = daily_stats.withColumn("later", day_offset)
        windows = windows.withColumn("observed_day", date_add(day, "later"))
        models = self._described(
            self._pool(windows).join(daily_stats, self._KEYS, "left_semi")
        )
        weight = (col("soft_count") / col("n")).alias("weight")
        return models.select(
            day.alias("last_day"), "component", "mean", "std", weight, "n"
        )

    def _described(self, df: DataFrame) -> DataFrame:
        moments = col("moments")
        has_min_count = moments.weight >= self.MIN_SOFT_COUNT
        return df.select(
            *self._KEYS,
            "n",
            moments.weight.alias("soft_count"),
            when(has_min_count, moments.mean).alias("mean"),
            when(has_min_count, sqrt(moments.variance)).alias("std"),
        )

    def _pool(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEYS).agg(
            F.sum("n").alias("n"), merge_moments(col("moments")).alias("moments")
        )
