"""Fit one model per series, either from per-series settings or by refreshing a stored model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, when

from subpop.fitting import status
from subpop.fitting.groups import GroupedValues, FitResults, fitted_components
from subpop.fitting.kernel import MIN_SOFT_COUNT
from subpop.functions.models import MODEL_COLUMNS, components, spread_start
from subpop.functions.numbers import finite_or_null, is_finite
from subpop.model import FitOptions, Mixture
from subpop.operators.catalog import get_latest_versions
from subpop.operators.profile import as_double
from subpop.sources.batch_table import BatchTable, upsert_by_keys
from subpop.sources.workspace import checkpoint

DEFAULT_K = 4
DEFAULT_THRESHOLD = 0.1


def check_series_readiness(
    readings: DataFrame, column: str, settings: DataFrame
) -> DataFrame:
    """Return the settings, counts and ``status`` of every series in either table.

    ``status`` is ``ready`` or the reason the series cannot be fitted.
    """
    x, row_count = col("x"), col("rows")
    # Pre-aggregate by value to avoid skew: a very large series is spread across all tasks.
    counts = (
        readings.filter(col("series_id").isNotNull())
        .groupBy("series_id", finite_or_null(as_double(readings, column)).alias("x"))
        .agg(count("*").alias("rows"))
        .groupBy("series_id")
        .agg(
            F.sum(when(x.isNotNull(), row_count)).alias("n"),
            F.sum(when(x.isNull(), row_count)).alias("n_unusable"),
            count(x).alias("n_distinct"),
        )
    )
    n_distinct = col("n_distinct")
    reason = _rejection_reason(constant=n_distinct == 1, too_few=n_distinct < col("k"))
    return (
        _join_settings(counts, settings)
        .fillna(0, ["n_unusable", "n_distinct"])
        .select("series_id", "k", "threshold", "n", "n_unusable", "n_distinct")
        .withColumn("status", coalesce(reason, lit(status.READY)))
    )


def fit_with_settings(
    readings: DataFrame, column: str, settings: DataFrame, options: FitOptions
) -> FitResults:
    """Fit every series with its own ``k`` and ``threshold`` from ``settings``."""
    groups = GroupedValues(readings, ["series_id"], column)
    reason = _rejection_reason(constant=col("std") == 0, too_few=col("n") < col("k"))
    series = checkpoint(
        _join_settings(groups.profile, settings).withColumn("status", reason)
    )
    is_fittable = col("status").isNull()
    start = spread_start(*map(col, ["k", "mean", "std"]))
    fits = groups.fit(series.filter(is_fittable).withColumns(start), options)
    return FitResults.of(fits, series.filter(~is_fittable), "series_id")


def fit_weights(
    readings: DataFrame, column: str, model: Mixture, options: FitOptions
) -> DataFrame:
    """Fit only the component weights of ``model`` for each series. A single value is enough."""
    groups = GroupedValues(readings, ["series_id"], column)
    requests = groups.given_starts(model).withColumn("min_distinct", lit(1))
    weight = col("weight")
    fits = groups.fit(requests, options, weights_only=True)
    return fitted_components(fits, groups.keys).withColumn(
        "weight", when(weight < MIN_SOFT_COUNT, 0.0).otherwise(weight)
    )


class CurrentModelStore:
    """Persisted table of each series' current model. A model is one row, so updates are atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(
            spark,
            path,
            "series_id bigint, means array<double>, stds array<double>, weights array<double>, "
            "outcome string",
            upsert_by_keys("series_id"),
        )

    def refresh(
        self, readings: DataFrame, column: str, catalog: DataFrame, options: FitOptions
    ) -> None:
        """Refit each series from its latest version in ``catalog`` and upsert the results.

        ``outcome`` is ``updated`` after a refit, ``kept`` if the values cannot be refitted, and
        ``inserted`` for a series that had no model and gets a single-component one. The refresh is
        idempotent because fits are initialized from the catalog rather than from this table.
        """
        stored = get_latest_versions(catalog).select("series_id", *MODEL_COLUMNS)
        stored = checkpoint(stored.withColumn("outcome", lit("kept")))
        if self.table.is_new():
            self.table.apply(stored)

        groups = GroupedValues(readings, ["series_id"], column)
        non_constant = groups.profile.filter(col("std") > 0)
        fits = groups.fit(non_constant.join(stored, "series_id"), options)
        refitted = fits.filter(col("status") == status.FITTED)
        updated = refitted.withColumn("outcome", lit("updated"))
        single_component = spread_start(lit(1), col("mean"), col("std"))
        inserted = non_constant.withColumns(
            single_component | {"outcome": lit("inserted")}
        )

        # Deduplicate by series, in priority order: updated, stored, inserted.
        candidates = [
            candidate.select(*stored.columns, lit(rank).alias("rank"))
            for rank, candidate in enumerate([updated, stored, inserted])
        ]
        row_number = F.row_number().over(
            Window.partitionBy("series_id").orderBy("rank")
        )
        ranked = reduce(DataFrame.union, candidates).withColumn("place", row_number)
        self.table.apply(ranked.filter(col("place") == 1))

    def read(self) -> DataFrame:
        """Read the table as one row per series and component."""
        return self.table.read().select("series_id", inline(components()), "outcome")


def _join_settings(counts: DataFrame, settings: DataFrame) -> DataFrame:
    defaults = {"k": DEFAULT_K, "threshold": DEFAULT_THRESHOLD, "n": 0}
    series = counts.join(
        settings.select("series_id", "k", "threshold"), "series_id", "full"
    )
    return series.withColumns(
        {name: coalesce(name, lit(v)) for name, v in defaults.items()}
    )


def _rejection_reason(constant: Column, too_few: Column) -> Column:
    """Return the first reason a series cannot be fitted, or null if there is none."""
    threshold = col("threshold")
    return (
        when(col("k") < 1, status.BAD_K)
        .when(~is_finite(threshold) | (threshold <= 0), status.BAD_THRESHOLD)
        .when(col("n") == 0, status.NO_VALUES)
        .when(constant, status.CONSTANT)
        .when(too_few, status.TOO_FEW_VALUES)
    )
