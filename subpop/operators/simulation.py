"""Synthetic readings whose true subpopulations are known."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    get,
    least,
    lit,
    log,
    sequence,
    sqrt,
    transform,
)

from subpop.functions import vectors
from subpop.functions.numbers import hashed_uniform
from subpop.settings import get_task_count
from subpop.sources.workspace import checkpoint_with_metrics

DRAWS_PER_BLOCK = 10_000


def sample_from_models(
    models: DataFrame, key: str, count_column: str, seed: int = 0
) -> DataFrame:
    """Draw ``count_column`` independent samples from each valid model, identified by ``key``.

    Adds ``draw_no`` (1-based), ``component`` and ``x``. Each model's draws are repartitioned in
    blocks to avoid skew. Random values are derived from a hash of the seed, key and draw number,
    so the output is deterministic across partitionings and task retries.
    """
    models, metrics = checkpoint_with_metrics(
        models.filter(col(count_column) > 0), draws=F.sum(count_column)
    )
    draw_no = col("draw_no")
    block_starts = sequence(
        lit(1).cast("bigint"), col(count_column), lit(DRAWS_PER_BLOCK)
    )
    block = sequence(draw_no, least(draw_no + DRAWS_PER_BLOCK - 1, col(count_column)))

    def uniform(salt: Column | int) -> Column:
        return hashed_uniform(seed, key, draw_no, lit(salt))

    # Gumbel-max trick: the argmax of log weight plus Gumbel noise samples a component by weight.
    gumbel_scores = transform(
        "weights", lambda weight, j: log(weight) - log(-log(uniform(j)))
    )
    z = sqrt(-2 * log(uniform(-1))) * cos(2 * math.pi * uniform(-2))
    return (
        models.withColumn("draw_no", explode(block_starts))
        .repartition(
            get_task_count(models.sparkSession, metrics["draws"] or 0), key, "draw_no"
        )
        .withColumn("draw_no", explode(block))
        .withColumn("component", vectors.argmax(gumbel_scores))
        .withColumn("x", get("means", "component") + get("stds", "component") * z)
    )
