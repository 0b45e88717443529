"""Online learning of mixture models in a single pass over a stream."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from subpop.fitting.condensed import BlockSummary, build_summary_cells
from subpop.fitting.search import split_and_merge
from subpop.model import FitOptions, Mixture
from subpop.operators.incremental import DailyStatistics
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import score
from subpop.sources.batch_table import upsert_by_keys
from subpop.sources.models import model_from_table, model_table
from subpop.sources.tables import create_small_table
from subpop.streaming.job import StreamJob

_MODEL_SCHEMA = "component int, mean double, std double, weight double, n bigint"


class AdaptedModels(StreamJob):
    """Maintain per-series models, shrunk toward a shared prior while a series has few readings.

    Responsibilities come from ``prior_model``, which also contributes ``prior_readings``
    pseudo-observations to every series. The state is three sums per series and component.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prior_model: Mixture,
        prior_readings: float = 16.0,
    ) -> None:
        super().__init__(spark, folder)
        self._common = prior_model.normalized()
        self._prior_readings = prior_readings
        self._models = self._table(
            "models", f"series_id bigint, {_MODEL_SCHEMA}", upsert_by_keys("series_id")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        values = select_finite_values(
            stream.dropna(subset=["series_id"]), "x", ["series_id"]
        )
        components = array(*map(self._adapted_component, range(self._common.k)))
        return (
            score(values, "x", self._common)
            .groupBy("series_id")
            .agg(components.alias("components"), count("*").alias("n"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._models.apply(batch_df.select("series_id", inline("components"), "n"))

    def result(self) -> DataFrame:
        return self._models.read()

    def _adapted_component(self, index: int) -> Column:
        mean, std, weight = self._common.components[index]
        prior_count = self._prior_readings * weight
        responsibility = get("responsibilities", index)
        deviation = col("x") - mean
        soft_count = F.sum(responsibility) + prior_count
        shift = coalesce(
            try_divide(F.sum(responsibility * deviation), soft_count), lit(0.0)
        )
        sum_sq = F.sum(responsibility * deviation * deviation) + prior_count * std**2
        variance = coalesce(try_divide(sum_sq, soft_count), lit(std**2)) - shift * shift
        return struct(
            lit(index).alias("component"),
            (shift + mean).alias("mean"),
            sqrt(variance).alias("std"),
            (soft_count / (count("*") + self._prior_readings)).alias("weight"),
        )


class OnlineFit(StreamJob):
    """Fit one mixture to the whole stream and publish it after every micro-batch.

    The state is a fixed number of blocks that summarize all values so far (see
    :mod:`subpop.fitting.condensed`). Each batch is split into blocks at its own quantiles and
    merged in. EM runs on the blocks, warm-started from the last published model. Split-and-merge
    moves then reinitialize unused components, so that an unrepresentative first batch cannot leave
    the model stuck in a local optimum.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: Mixture,
        options: FitOptions = FitOptions(max_iterations=50),
    ) -> None:
        super().__init__(spark, folder)
        self._start = start.normalized()
        self._options = options
        self._blocks = self._table("blocks", BlockSummary.COLUMNS)
        self._model = self._table("model", _MODEL_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_finite_values(stream, "x")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._model.has(batch_id):
            return
        summary = BlockSummary(np.column_stack(self._blocks.read().toArrow().columns))
        if not self._blocks.has(batch_id):
            summary = summary.pooled_with(
                BlockSummary.of(build_summary_cells(batch_df))
            )
            blocks_df = create_small_table(
                self._spark, summary.rows.tolist(), BlockSummary.COLUMNS
            )
            self._blocks.replace(blocks_df.coalesce(1), batch_id)
        model = self._carried_on(model_from_table(self.result()), summary)
        self._model.replace(self._published(model, summary.n).coalesce(1), batch_id)

    def result(self) -> DataFrame:
        """Return the published model and its sample size ``n``, or the initial model if none."""
        return (
            self._published(self._start, 0)
            if self._model.is_new()
            else self._model.read()
        )

    def _published(self, model: Mixture, n: int) -> DataFrame:
        return model_table(self._spark, model).withColumn("n", lit(n).cast("bigint"))

    def _carried_on(self, model: Mixture, summary: BlockSummary) -> Mixture:
        if len(summary.rows) < model.k or summary.std == 0:
            return model
        # Raise the std floor for small samples, or a component could collapse onto a single value
        # and never recover.
        min_std_ratio = max(self._options.min_std_ratio, 1 / summary.n)
        options = replace(self._options, min_std_ratio=min_std_ratio)
        return split_and_merge(summary, summary.fit(model, options), options)[-1].model


class TrailingModels(StreamJob):
    """For each day, run one EM iteration from ``model`` on the trailing ``days``-day window."""

    def __init__(
        self, spark: SparkSession, folder: str, model: Mixture, days: int
    ) -> None:
        super().__init__(spark, folder)
        self._statistics = DailyStatistics(spark, f"{folder}/daily_statistics", model)
        self._days = days

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("observed_at", "x")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._statistics.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._statistics.trailing_models(self._days)
