"""Query a catalog of model versions: ``model_id``, ``series_id``, ``valid_from`` and model arrays.

Versions are ordered by ``valid_from`` and then by ``model_id``. Invalid versions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    desc,
    explode,
    get,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from subpop.functions import vectors
from subpop.functions.models import VALID, curves, model_status
from subpop.operators.lookup import (
    SizedTable,
    lookup_join,
    checkpoint_and_estimate_size,
    estimate_row_bytes,
)
from subpop.operators.profile import select_finite_values
from subpop.operators.scoring import score_with_row_model
from subpop.sources.workspace import checkpoint_with_metrics

# The as-of join compares a reading with every version of its series only up to this many versions.
# Longer histories are bucketed into periods with equal numbers of versions.
MAX_UNDIVIDED_VERSIONS = 64
MAX_PERIODS = 8192


def with_status(models_df: DataFrame) -> DataFrame:
    """Add each model's ``status`` and, if it is valid, component count ``k`` and ``weight_sum``."""
    is_valid = col("status") == VALID
    return models_df.withColumn("status", model_status()).withColumns(
        {
            "k": when(is_valid, array_size("means")),
            "weight_sum": when(is_valid, vectors.total(col("weights"))),
        }
    )


def filter_valid_models(models_df: DataFrame) -> DataFrame:
    return models_df.filter(model_status() == VALID)


def get_latest_versions(catalog_df: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` versions of each series, with ``age`` 1 for the newest.

    Spark applies the limit within each task before the shuffle, so long histories cause no skew.
    """
    newest_first = Window.partitionBy("series_id").orderBy(
        desc("valid_from"), desc("model_id")
    )
    ranked_df = filter_valid_models(catalog_df).withColumn(
        "age", row_number().over(newest_first)
    )
    return ranked_df.filter(col("age") <= count)


def score_as_of(
    df: DataFrame, column: str, time_column: str, catalog_df: DataFrame
) -> DataFrame:
    """Add the ``model_id`` and scores of each reading's series model as of ``time_column``."""
    model = struct("model_id", curves().alias("curves"))
    versions_df = (
        filter_valid_models(catalog_df)
        .groupBy("series_id", col("valid_from").alias("_from"))
        .agg(max_by(model, "model_id").alias("_model"))
    )
    join_keys = ["series_id"]
    counts_df = catalog_df.groupBy("series_id").count()
    long_histories = checkpoint_and_estimate_size(
        counts_df.filter(col("count") > MAX_UNDIVIDED_VERSIONS)
    )
    if long_histories.size:
        periods = _VersionPeriods(
            lookup_join(versions_df, long_histories, join_keys, "left_semi")
        )
        df = periods.assign(df, time_column)
        versions_df = periods.assign(versions_df, "_from")
        join_keys = ["series_id", "_period"]

    event_time = col(time_column)
    start = col("_from")
    end = col("_until")
    next_start = lead(start).over(Window.partitionBy(join_keys).orderBy(start))
    intervals_df = versions_df.withColumn("_until", next_start)
    is_effective = (start <= event_time) & (end.isNull() | (event_time < end))
    joined_df = lookup_join(df, intervals_df, join_keys, "left", is_effective)
    joined_df = joined_df.withColumn("model_id", col("_model.model_id"))
    scored_df = score_with_row_model(joined_df, column, "_model.curves")
    return scored_df.drop("_period", "_from", "_until", "_model")


class _VersionPeriods:
    """Buckets each series' version history into periods at quantiles of the version start times.

    Every period begins at a version's start time, so the version in effect at any timestamp is in
    the same period as that timestamp.
    """

    def __init__(self, versions_df: DataFrame) -> None:
        probabilities = vectors.constant(
            period / MAX_PERIODS for period in range(MAX_PERIODS)
        )
        quantiles = percentile_approx("_from", probabilities, 2 * MAX_PERIODS)
        starts_df = versions_df.groupBy("series_id").agg(
            array_distinct(quantiles).alias("_starts")
        )
        starts_df, metrics = checkpoint_with_metrics(
            starts_df,
            size=F.sum(estimate_row_bytes(starts_df)),
            most=F.max(array_size("_starts")),
        )
        self._starts = SizedTable(starts_df, metrics["size"] or 0)
        self._most = metrics["most"] or 0

    def assign(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add ``_period``, the number of the series' periods started by ``time_column``.

        Uses a binary search over the period start times.
        """
        period = col("_period")
        df = lookup_join(df, self._starts, ["series_id"]).withColumn("_period", lit(0))
        for power in reversed(range(self._most.bit_length())):
            probe = period + 2**power
            has_started = get("_starts", probe - 1) <= col(time_column)
            df = df.withColumn("_period", when(has_started, probe).otherwise(period))
        # Spark traces a join key's lineage by inlining aliases, which would triple the expression
        # size at each search step. The explode acts as a barrier, as inlining stops at a generator.
        return df.drop("_starts").withColumn("_period", explode(array(period)))


def count_component_transitions(
    df: DataFrame, column: str, catalog_df: DataFrame
) -> DataFrame:
    """Count transitions in component assignment between each series' previous and latest model.

    Components are renumbered by ascending mean so that the two models are comparable.
    """
    keyed_curves = transform(
        curves(), lambda curve, i: struct(curve.mean, i, curve.alias("curve"))
    )
    sorted_curves = sort_array(keyed_curves).curve
    pairs_df = (
        get_latest_versions(catalog_df, 2)
        .groupBy("series_id")
        .agg(
            max_by(sorted_curves, "age").alias("old"),
            min_by(sorted_curves, "age").alias("new"),
            F.count("*").alias("versions"),
        )
        .filter(col("versions") == 2)
    )
    values_df = lookup_join(
        select_finite_values(df, column, ["series_id"]),
        pairs_df,
        ["series_id"],
        "inner",
    )
    for version in ("old", "new"):
        scored_df = score_with_row_model(values_df, "x", version)
        values_df = scored_df.select(
            *values_df.columns, col("component").alias(f"{version}_component")
        )
    transitions_df = values_df.groupBy(
        "series_id", "old_component", "new_component"
    ).agg(F.count("*").alias("n"))
    return transitions_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("series_id"))
    )
