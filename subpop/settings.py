"""Size thresholds that control partitioning. They affect the execution plan, never the result.

Each can be set like any Spark config, for example ``--conf spark.subpop.rowsPerTask=500000``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class IntSetting(NamedTuple):
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = IntSetting("spark.subpop.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of rows per key that a single task may join or sort.
ROWS_PER_TASK = IntSetting("spark.subpop.rowsPerTask", 1_000_000)

# Maximum size of a group fitted directly from its raw values; larger groups are pre-aggregated.
SMALL_GROUP_ROWS = IntSetting("spark.subpop.smallGroupRows", 8192)


def get_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks to use for compute-bound processing of ``num_rows`` rows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / ROWS_PER_TASK.get(spark)),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition for compute-bound work, only if ``df`` is below the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
