"""Streaming classification of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subpop.functions.models import curves
from subpop.operators.catalog import get_latest_versions
from subpop.operators.lookup import lookup_join, checkpoint_and_estimate_size
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import score_with_row_model
from subpop.streaming.job import StreamJob


class ScoredReadings(StreamJob):
    """Deduplicate readings, score each with its series' latest model in ``catalog``, and append.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every reading. It is
    stored on executor disks, and each micro-batch only looks up and writes its own rows. The
    catalog is read once, when the job is created.
    """

    state_on_disk = True

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        latest_models = get_latest_versions(catalog)
        self._models = checkpoint_and_estimate_size(
            latest_models.select("series_id", "model_id", curves().alias("curves"))
        )
        self._scored = self._table(
            "scored",
            "obs_id bigint, series_id bigint, x double, model_id bigint, component int, "
            "confidence double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_finite_values(
            stream, "x", ["obs_id", "series_id"]
        ).dropDuplicates()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._scored.has(batch_id):
            # The batch is already committed, but must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        joined_df = lookup_join(batch_df, self._models, ["series_id"])
        self._scored.apply(score_with_row_model(joined_df, "x", "curves"), batch_id)

    def result(self) -> DataFrame:
        return self._scored.read()
