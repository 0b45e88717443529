"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from subpop.settings import override_conf
from subpop.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="subpop-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files when each query ends. Use for steps that materialize their result."""
    return override_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a table, which is smaller than a checkpoint and allows column pruning."""
    return write_table(df, new_temp_path(df.sparkSession, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and collect ``aggregates`` as observed metrics in the same job."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(df.observe(observation, *metrics)), observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
