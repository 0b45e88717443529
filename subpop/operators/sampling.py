"""Exact-size random sampling with minimal shuffling."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, rand, when, xxhash64

from subpop.model import FitError
from subpop.sources.workspace import checkpoint_with_metrics


def sample_fixed_size(
    df: DataFrame, size: int, seed: int = 0, rows: int | None = None
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Each row gets a random sort key and the lowest keys are selected. Keys above a threshold are
    filtered out before the shuffle (Meng, 2013); if too few remain, the threshold is raised. The
    sample is checkpointed, so repeated reads return the same rows. Pass the row count of ``df`` as
    ``rows``, if known, to skip counting.
    """
    if size < 0:
        raise ValueError(f"size must not be negative, got {size}")
    rows = df.count() if rows is None else rows
    keyed_df = df.withColumn("_ticket", rand(seed))
    threshold = (size + 6 * math.sqrt(size) + 20) / max(rows, 1)
    while True:
        selected_df = (
            keyed_df.filter(col("_ticket") < threshold).orderBy("_ticket").limit(size)
        )
        sample, metrics = checkpoint_with_metrics(
            selected_df.drop("_ticket"), rows=count("*")
        )
        if metrics["rows"] == size or threshold >= 1:
            return sample
        threshold *= 4


def sample_distinct_values(
    df: DataFrame, k: int, draws: int = 1, seed: int = 0
) -> list[list[float]]:
    """Draw independent samples of ``k`` distinct values of column ``x``, in a shared aggregation.

    Each slot takes the value with the lowest salted hash, so every distinct value is equally likely
    and a seed gives the same result under any partitioning. Duplicates within a sample are redrawn
    from the remaining values.
    """
    x = col("x")
    samples: list[list[float]] = [[] for _ in range(draws)]
    salts = (lit(f"{seed}:{i}") for i in itertools.count())
    while pending := [sample for sample in samples for _ in range(k - len(sample))]:
        sort_keys = [
            when(~x.isin(sample), xxhash64(next(salts), x)) for sample in pending
        ]
        selected_values = df.agg(
            *[min_by(x, sort_key) for sort_key in sort_keys]
        ).first()
        if any(value is None for value in selected_values):
            raise FitError(f"the data holds fewer than {k} distinct values")
        for sample, value in zip(pending, selected_values):
            if value not in sample:
                sample.append(value)
    return samples
