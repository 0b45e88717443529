"""Incrementally sessionize each series' anomalous readings into bursts.

Session windows would require a watermark, which drops late readings, and would keep all the ids of
a long burst in one state row. Instead, state is stored in two tables: the anomalous readings and
the gap-based sessions (chains) they form. Each micro-batch recomputes only the chains it affects.

Time is bucketed into slots as wide as the maximum gap, so a series' readings in one slot always
belong to the same chain. Sessionization therefore sorts slots rather than readings, and a series
has only a few dozen slots per day regardless of its volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from subpop.functions.clock import wall_clock_seconds
from subpop.model import Mixture
from subpop.operators.lookup import lookup_join, estimate_size
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import score
from subpop.sources.batch_table import upsert_by_keys
from subpop.sources.workspace import cached
from subpop.streaming.job import StreamJob

_SPAN_COLUMNS = ["series_id", "first_at", "last_at"]


class AnomalyBursts(StreamJob):
    """Detect per-series bursts of readings whose log-likelihood is below ``unlikely_below``.

    Consecutive readings in a chain are at most ``max_gap_seconds`` apart. A chain is a burst once
    it has ``min_readings`` distinct ids. A late reading can extend a burst or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Mixture,
        unlikely_below: float,
        max_gap_seconds: int = 1800,
        min_readings: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._unlikely_below = unlikely_below
        self._gap_seconds = max_gap_seconds
        self._gap = lit(timedelta(seconds=max_gap_seconds))
        self._min_readings = min_readings
        self._unlikely = self._table(
            "unlikely",
            "series_id bigint, obs_id bigint, slot bigint, log_likelihood double",
        )
        # A chain merged into an earlier one remains as a tombstone row with null n_readings.
        self._chains = self._table(
            "chains",
            "series_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, n_readings bigint, "
            "min_log_likelihood double, last_slot bigint",
            upsert_by_keys("series_id", "first_at"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = ["series_id", "obs_id", "observed_at"]
        non_null_df = stream.dropna(subset=["series_id", "observed_at"])
        return (
            score(select_finite_values(non_null_df, "x", columns), "x", self._model)
            .filter(col("log_likelihood") < self._unlikely_below)
            .select(*columns, self._slot("observed_at").alias("slot"), "log_likelihood")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._chains.has(batch_id):
            return
        with cached(batch_df):
            min_slot, max_slot = batch_df.agg(F.min("slot"), F.max("slot")).first()
            if min_slot is None:
                return
            self._unlikely.apply(batch_df, batch_id)
            with cached(
                self._chained(self._pieces(batch_df, min_slot, max_slot))
            ) as spans:
                self._chains.apply(self._changes(spans), batch_id)

    def result(self) -> DataFrame:
        bursts = self._chains.read().filter(col("n_readings") >= self._min_readings)
        return bursts.drop("last_slot")

    def _changes(self, spans: DataFrame) -> DataFrame:
        slot_range = spans.agg(
            F.min(self._slot("first_at")), F.max(self._slot("last_at"))
        ).first()
        readings = self._unlikely.read(only=col("slot").between(*slot_range))
        superseded = spans.filter(
            ~col("is_new") & (col("first_at") > col("chain_start"))
        )
        changes = self._recount(spans, readings).unionByName(
            superseded.select(*_SPAN_COLUMNS), allowMissingColumns=True
        )
        return changes.withColumn("last_slot", self._slot("last_at"))

    def _slot(self, timestamp_col: str) -> Column:
        return floor(wall_clock_seconds(timestamp_col) / self._gap_seconds).cast(
            "bigint"
        )

    def _pieces(self, batch_df: DataFrame, min_slot: int, max_slot: int) -> DataFrame:
        """Return the time spans of the batch's slots and of stored chains in or next to its range."""
        new_spans = batch_df.groupBy("series_id", "slot").agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
        recent = self._chains.read(only=col("last_slot") >= min_slot - 1)
        nearby = recent.filter(
            (col("n_readings") > 0) & (self._slot("first_at") <= max_slot + 1)
        )
        existing_spans = nearby.select(*_SPAN_COLUMNS, lit(False).alias("is_new"))
        return existing_spans.union(new_spans.select(*_SPAN_COLUMNS, lit(True)))

    def _chained(self, spans: DataFrame) -> DataFrame:
        """Add each span's chain start and end, keeping only chains that contain a new span."""
        time_window = Window.partitionBy("series_id").orderBy(
            "first_at", "last_at", "is_new"
        )
        prev_end = F.max("last_at").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_chain_start = prev_end.isNull() | (col("first_at") - prev_end > self._gap)
        chain_start = F.max(when(col("opens_chain"), col("first_at"))).over(time_window)
        chain_window = Window.partitionBy("series_id", "chain_start")
        return (
            spans.withColumn("opens_chain", is_chain_start)
            .withColumn("chain_start", chain_start)
            .withColumns(
                {
                    "chain_end": F.max("last_at").over(chain_window),
                    "touched": F.max("is_new").over(chain_window),
                }
            )
            .filter("touched")
        )

    def _recount(self, spans: DataFrame, readings: DataFrame) -> DataFrame:
        """Join readings to chains on series and slot, and recompute each chain's aggregates."""
        chain_slots = sequence(self._slot("chain_start"), self._slot("chain_end"))
        slot_to_chain = spans.filter("opens_chain").select(
            "series_id",
            explode(chain_slots).alias("slot"),
            col("chain_start").alias("first_at"),
            col("chain_end").alias("last_at"),
        )
        return (
            lookup_join(
                readings, estimate_size(slot_to_chain), ["series_id", "slot"], "inner"
            )
            .groupBy(*_SPAN_COLUMNS)
            .agg(
                count_distinct("obs_id").alias("n_readings"),
                F.min("log_likelihood").alias("min_log_likelihood"),
            )
        )
