"""Base class that defines the storage layout and query lifecycle of streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subpop.settings import override_conf
from subpop.sources.batch_table import BatchTable, MergeFunction

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    After a restart, Spark replays the unfinished micro-batch with the same batch id. Writes are
    idempotent: each table either skips a batch id it has already committed or upserts the same
    rows again. No job sets a watermark, because late readings must never be dropped.
    """

    output_mode = "append"

    # Shuffle partition override for small state, where the default would write mostly empty files.
    state_partitions: int | None = None

    # Whether to use the RocksDB state store, for state that may exceed executor memory.
    state_on_disk = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or restart the job with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/_checkpoint")
            .foreachBatch(self.store)
        )
        conf_overrides = dict(_ROCKSDB_STATE_CONF) if self.state_on_disk else {}
        if self.state_partitions:
            conf_overrides[_SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
        # A query copies the session config on start, so the overrides can be reverted immediately.
        with override_conf(stream.sparkSession, conf_overrides):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, merge_fn: MergeFunction | None = None
    ) -> BatchTable:
        return BatchTable(self._spark, f"{self._folder}/{name}", schema, merge_fn)
