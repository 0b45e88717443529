"""A merge-on-read Parquet table with atomic batch commits.

Each batch is written to a new directory and becomes visible once a commit record references it.
Rows with the same key in different batches are merged on read, so write cost scales with the batch
size rather than the table size. Nothing is overwritten or deleted; directories that the latest
commit no longer references can be left to the storage retention policy.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from subpop.sources.records import RecordLog
from subpop.sources.tables import create_small_table

MergeFunction = Callable[[DataFrame], DataFrame]

# Tiered compaction: this many directories of one generation are compacted into one of the next,
# which keeps the directory count logarithmic in the number of batches.
FOLDERS_PER_GENERATION = 8


def upsert_by_keys(*keys: str) -> MergeFunction:
    """Return a merge function that keeps each key's rows from the latest batch containing it."""

    def merge(rows: DataFrame) -> DataFrame:
        commit_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("_commit")))
        return rows.withColumn("_age", commit_rank).filter(col("_age") == 1)

    return merge


class BatchTable:
    """A table stored at ``path`` that supports a single writer and concurrent readers.

    ``merge`` reduces the rows of several batches to the table's rows, and must give the same result
    when applied incrementally to its own output plus later batches. If omitted, batches append.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        merge: MergeFunction | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._merge = merge
        self._schema = StructType.fromDDL(columns)
        self._stored_columns = f"{columns}, _commit bigint"
        self._log = RecordLog(spark, f"{path}/_commits")

    def is_new(self) -> bool:
        return not self._head()["parts"]

    def has(self, batch_id: str | int) -> bool:
        """Return whether a batch is committed. Integer IDs are assumed to be increasing."""
        head = self._head()
        if isinstance(batch_id, int):
            return batch_id <= head["last_number"]
        return batch_id in head["names"] or self._receipt(batch_id).latest() is not None

    def apply(self, rows: DataFrame, batch_id: str | int | None = None) -> None:
        """Commit ``rows``, which must be pre-merged, unless ``batch_id`` is already committed."""
        if batch_id is not None and self.has(batch_id):
            return
        head = self._head_with(batch_id)
        retained_parts, generation, num_peers = (
            head["parts"],
            0,
            FOLDERS_PER_GENERATION - 1,
        )
        while [part["generation"] for part in retained_parts[-num_peers:]] == [
            generation
        ] * num_peers:
            retained_parts, generation = retained_parts[:-num_peers], generation + 1
        if parts_to_compact := head["parts"][len(retained_parts) :]:
            rows = self._merged(
                self._load(parts_to_compact).unionByName(self._stamped(rows))
            )
        self._log.append(
            head | {"parts": [*retained_parts, self._write(rows, generation)]}
        )

    def replace(self, rows: DataFrame, batch_id: str | int | None = None) -> None:
        """Like :meth:`apply`, but replace the entire table with ``rows``."""
        if batch_id is None or not self.has(batch_id):
            self._log.append(
                self._head_with(batch_id) | {"parts": [self._write(rows, 0)]}
            )

    def read(self, only: Column | None = None) -> DataFrame:
        """Return a snapshot of the table as of the latest commit, unaffected by later commits.

        ``only`` is a predicate applied before merging, which lets the scan skip files. If it
        matches a row, it must also match all later rows with the same key.
        """
        parts = self._head()["parts"]
        rows = self._load(parts) if only is None else self._load(parts).filter(only)
        return (self._merged(rows) if len(parts) > 1 else rows).select(
            *self._schema.names
        )

    def compact(self) -> None:
        """Rewrite the table into a single directory so that reads need no merge."""
        head = self._head()
        if len(parts := head["parts"]) > 1:
            compacted_part = self._write(
                self._merged(self._load(parts)), parts[0]["generation"] + 1
            )
            self._log.append(head | {"parts": [compacted_part]})

    def _head(self) -> dict:
        return self._log.latest() or {"parts": [], "names": [], "last_number": -1}

    def _head_with(self, batch_id: str | int | None) -> dict:
        head = self._head()
        if isinstance(batch_id, int):
            head["last_number"] = batch_id
        elif batch_id is not None:
            # Move earlier batch names to separate marker files to keep the commit record small.
            for batch_name in head["names"]:
                if (marker_log := self._receipt(batch_name)).latest() is None:
                    marker_log.append(batch_name)
            head["names"] = [batch_id]
        return head

    def _receipt(self, batch_name: str) -> RecordLog:
        digest = hashlib.sha256(batch_name.encode()).hexdigest()
        return RecordLog(self._spark, f"{self._path}/_batches/{digest}")

    def _load(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return create_small_table(self._spark, [], self._stored_columns)
        part_paths = [f"{self._path}/{part['folder']}" for part in parts]
        return self._spark.read.schema(self._stored_columns).parquet(*part_paths)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows) if self._merge else rows

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.to(self._schema).withColumn(
            "_commit", lit(self._log.length).cast("bigint")
        )

    def _write(self, rows: DataFrame, generation: int) -> dict:
        part_dir = f"part-{self._log.length:010d}-{uuid.uuid4().hex}"
        self._stamped(rows).write.mode("errorifexists").parquet(
            f"{self._path}/{part_dir}"
        )
        return {"folder": part_dir, "generation": generation}
