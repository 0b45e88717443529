"""Fit groups of rounded values, treating each value as censored to its rounding interval.

This way a component cannot inflate the likelihood by collapsing onto a single value. Rows are
first aggregated into value counts, which makes most groups small enough to fit within one task.
High-cardinality groups are hash-partitioned and advanced together, one Spark job per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    pmod,
    rint,
    when,
)
from pyspark.sql.types import StructType

from subpop.fitting.interval_kernel import interval_expectation
from subpop.fitting.kernel import (
    Parameters,
    WeightedPoints,
    Segments,
    SufficientStatistics,
    m_step,
    pool_moments,
)
from subpop.fitting.tasks import cache_sized_chunks
from subpop.functions import models
from subpop.functions.numbers import is_finite
from subpop.model import validate_component_count
from subpop.operators.lookup import (
    SizedTable,
    lookup_join,
    estimate_size,
    estimate_row_bytes,
)
from subpop.operators.profile import select_finite_values, summary_aggregates
from subpop.settings import SMALL_GROUP_ROWS, get_task_count
from subpop.sources.models import COMPONENT_COLUMNS
from subpop.sources.workspace import checkpoint, checkpoint_with_metrics


def fit_rounded_groups(
    df: DataFrame, key: str, column: str, k: int, threshold: float = 0.1
) -> DataFrame:
    """Fit each group whose finite values are all integers, at least ``max(k, 2)`` of them distinct.

    A group's ``step`` is 10 if all its values are multiples of 10, and 1 otherwise. Each fit starts
    from the spread initialization and stops after the first iteration that changes its total
    log-likelihood by at most ``threshold``. Termination is guaranteed because the log-likelihood
    increases monotonically and is bounded above by 0. Rows with a null key are dropped.
    """
    validate_component_count(k)
    if not threshold > 0:
        raise ValueError(f"threshold must be positive, got {threshold}")
    values = select_finite_values(df, column, [col(key).alias("key")]).filter(
        "key IS NOT NULL"
    )
    value_counts, fits, metrics = _count_values(values, k)
    partitions = (
        lookup_join(
            value_counts,
            SizedTable(fits.select("key", "parts"), metrics["bytes"] or 0),
            ["key"],
            "inner",
        )
        .withColumn("part", pmod(F.hash("x"), "parts"))
        .repartition(
            get_task_count(df.sparkSession, metrics["values"] or 0), "key", "part"
        )
        .groupBy("key", "part", "parts")
        .agg(collect_list(array("x", "count")).alias("_data"))
    )

    small_groups = partitions.filter("parts = 1").select("key", "_data")
    small_groups = lookup_join(
        small_groups, SizedTable(fits, metrics["bytes"] or 0), ["key"], "inner"
    )
    finished_fits = small_groups.mapInArrow(
        partial(_fit_whole_groups, threshold=threshold), _state_schema(fits)
    )
    if metrics["divided"]:
        partitioned_groups = checkpoint(
            partitions.filter("parts > 1").select("key", "_data")
        )
        finished_fits = finished_fits.union(
            _fit_partitioned_groups(
                partitioned_groups, fits.filter("parts > 1"), threshold
            )
        )
    return (
        finished_fits.select("*", inline(models.components()))
        .select(
            "key",
            "component",
            "step",
            *COMPONENT_COLUMNS[1:],
            "n",
            "iterations",
            "total",
        )
        .toDF(
            key,
            "component",
            "step",
            *COMPONENT_COLUMNS[1:],
            "n",
            "iterations",
            "log_likelihood",
        )
    )


def _count_values(values: DataFrame, k: int) -> tuple[DataFrame, DataFrame, dict]:
    """Return the value counts, initial fit states and size metrics of the rounded groups."""
    x = col("x")
    step = when(bool_and(x % 10 == 0), 10).when(bool_and(x == rint(x)), 1)
    groups = values.groupBy("key").agg(*summary_aggregates(x), step.alias("step"))
    groups = checkpoint(groups.filter(col("step").isNotNull() & is_finite(col("std"))))
    rounded_values = lookup_join(
        values, estimate_size(groups.select("key")), ["key"], "left_semi"
    )
    value_counts = checkpoint(rounded_values.groupBy("key", "x").count())

    distinct_counts = value_counts.groupBy("key").agg(count("*").alias("values"))
    initial_state = {
        **models.spread_start(lit(k), col("mean"), col("std")),
        "iterations": lit(0),
        "total": lit(-np.inf),
        "running": lit(True),
        "parts": ceil(col("values") / SMALL_GROUP_ROWS.get(values.sparkSession)),
    }
    fits = groups.join(
        distinct_counts.filter(col("values") >= max(k, 2)), "key"
    ).withColumns(initial_state)
    metric_exprs = {"values": F.sum("values"), "divided": count_if(col("parts") > 1)}
    return value_counts, *checkpoint_with_metrics(
        fits, bytes=F.sum(estimate_row_bytes(fits)), **metric_exprs
    )


def _state_schema(fits: DataFrame) -> StructType:
    return fits.select(*_FitState.COLUMNS).schema.toNullable()


def _fit_partitioned_groups(
    partitions: DataFrame, fits: DataFrame, threshold: float
) -> DataFrame:
    partial_stats_schema = (
        f"key {fits.schema['key'].dataType.simpleString()}, sums array<double>"
    )
    while True:
        running_fits = fits.filter("running")
        partial_stats = (
            lookup_join(partitions, estimate_size(running_fits), ["key"], "inner")
            .mapInArrow(_compute_partial_statistics, partial_stats_schema)
            .groupBy("key")
            .agg(collect_list("sums").alias("_data"))
        )
        advance = partial(_advance_from_partial_statistics, threshold=threshold)
        updated_fits = running_fits.join(partial_stats, "key").mapInArrow(
            advance, _state_schema(fits)
        )
        fits = updated_fits.union(fits.filter("NOT running").select(*_FitState.COLUMNS))
        fits, metrics = checkpoint_with_metrics(
            fits.hint("rebalance"), running=count_if("running")
        )
        if not metrics["running"]:
            return fits


class _FitState:
    """The state of a batch of fits, held as arrays.

    While a fit is running, ``total`` is the log-likelihood of its previous model.
    """

    COLUMNS = (
        "key",
        "step",
        "n",
        *Parameters._fields,
        "iterations",
        "total",
        "running",
    )

    def __init__(self, fits: pa.RecordBatch) -> None:
        self._fits = fits
        self.running = np.arange(len(fits))
        flat_parameters = np.array(
            [fits[name].flatten().to_numpy() for name in Parameters._fields]
        )
        self._models = flat_parameters.reshape(
            len(flat_parameters), len(fits), -1
        ).transpose(0, 2, 1)
        self._iterations = np.array(fits["iterations"])
        self._totals = np.array(fits["total"])

    def judge(self, points: WeightedPoints) -> SufficientStatistics:
        steps = self._fits["step"].to_numpy()[self.running]
        return interval_expectation(
            points, steps, Parameters(*self._models[:, :, self.running])
        )

    def advance(self, statistics: SufficientStatistics, threshold: float) -> np.ndarray:
        """Apply the M-step to the running fits that have not converged, and return their mask."""
        still_running = (
            np.abs(statistics.log_likelihood - self._totals[self.running]) > threshold
        )
        self._totals[self.running] = statistics.log_likelihood
        updated_parameters = m_step(
            statistics, Parameters(*self._models[:, :, self.running]), 0.0
        )
        self.running = self.running[still_running]
        self._models[:, :, self.running] = np.array(updated_parameters)[
            :, :, still_running
        ]
        self._iterations[self.running] += 1
        return still_running

    def rows(self) -> pa.RecordBatch:
        offsets = np.arange(len(self._fits) + 1) * self._models.shape[1]
        parameter_columns = [
            pa.ListArray.from_arrays(offsets, values.T.ravel())
            for values in self._models
        ]
        is_running = np.isin(np.arange(len(self._fits)), self.running)
        passthrough_columns = self._fits.select(self.COLUMNS[:3]).columns
        columns = [
            *passthrough_columns,
            *parameter_columns,
            self._iterations,
            self._totals,
            is_running,
        ]
        return pa.record_batch(columns, self.COLUMNS)


def _unpack_data(fits: pa.RecordBatch) -> tuple[np.ndarray, Segments]:
    """Stack the equal-length arrays in ``_data`` as matrix columns, with one segment per fit."""
    arrays = fits["_data"].flatten()
    matrix = arrays.flatten().to_numpy().reshape(len(arrays), -1).T
    return matrix, Segments(fits["_data"].value_lengths().to_numpy())


def _iter_chunks_with_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WeightedPoints]]:
    for batch in batches:
        for chunk in cache_sized_chunks(batch):
            (values, counts), segments = _unpack_data(chunk)
            yield chunk, WeightedPoints(values, counts, segments)


def _fit_whole_groups(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for chunk, points in _iter_chunks_with_points(batches):
        state = _FitState(chunk)
        while len(state.running):
            points = points.of_fits(state.advance(state.judge(points), threshold))
        yield state.rows()


def _compute_partial_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, points in _iter_chunks_with_points(batches):
        partial_stats = np.vstack(_FitState(chunk).judge(points)).T
        yield pa.record_batch({"key": chunk["key"], "sums": list(partial_stats)})


def _advance_from_partial_statistics(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_stats, segments = _unpack_data(batch)
        state = _FitState(batch)
        moments = pool_moments(*np.split(partial_stats[1:], 3), segments)
        state.advance(
            SufficientStatistics(segments.sum(partial_stats[0]), *moments), threshold
        )
        yield state.rows()
