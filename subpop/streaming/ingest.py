"""Streaming ingestion of numeric text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

from subpop.functions.literals import NUMBER
from subpop.operators.moments import MOMENTS_TYPE, moments_struct, merge_moments
from subpop.operators.profile import profile
from subpop.sources.text import select_rejected_lines, select_valid_values, parse_lines
from subpop.streaming.job import StreamJob


class ValueIngest(StreamJob):
    """Append valid lines to ``values`` and rejects to ``quarantine``, and keep a running profile.

    The input is a stream from :func:`subpop.sources.text.stream_lines`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.values = self._table("values", "x double")
        self.quarantine = self._table(
            "quarantine", "file string, line string, kind string"
        )
        self._profile = self._table(
            "profile",
            f"n bigint, n_rejected bigint, moments {MOMENTS_TYPE}, min_x double, max_x double",
            _merge_profiles,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Only rejected lines need their raw text. Null it elsewhere to keep the cached batch small.
        is_rejected = col("kind") != NUMBER
        text_columns = {name: when(is_rejected, col(name)) for name in ("file", "line")}
        return parse_lines(stream).withColumns(text_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        n, std = col("n"), col("std")
        batch_profile = profile(batch_df, "x").withColumns(
            {
                "n_rejected": col("n_rows") - n,
                "moments": moments_struct(n, col("mean"), std * std),
            }
        )
        batch_df.persist()
        try:
            self.values.apply(select_valid_values(batch_df), batch_id)
            self.quarantine.apply(select_rejected_lines(batch_df), batch_id)
            self._profile.apply(batch_profile, batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return one row with valid and rejected line counts and statistics of the valid values."""
        std = sqrt("moments.variance").alias("std")
        merged_profile = _merge_profiles(self._profile.read())
        return merged_profile.select(
            "n", "n_rejected", "moments.mean", std, "min_x", "max_x"
        )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in ("n", "n_rejected")],
        merge_moments(col("moments")).alias("moments"),
        F.min("min_x").alias("min_x"),
        F.max("max_x").alias("max_x"),
    )
