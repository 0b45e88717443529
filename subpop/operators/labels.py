"""Working with readings whose true subpopulation is known."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched, zip_longest

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from subpop.model import Mixture
from subpop.operators.profile import select_finite_values, summary_aggregates
from subpop.operators.scoring import SCORE_COLUMNS, score
from subpop.sources.tables import create_small_table
from subpop.sources.workspace import checkpoint, checkpoint_with_metrics

LABELS_PER_SCAN = 1024


def labelled_values(df: DataFrame, column: str, label: str) -> DataFrame:
    """Select ``label`` and the value ``x`` from rows with a non-null label and a finite value."""
    return select_finite_values(df.filter(col(label).isNotNull()), column, [label])


def profile_labels(df: DataFrame, column: str, label: str) -> DataFrame:
    """Compute each label's count ``n``, ``mean``, population ``std`` and range."""
    return (
        labelled_values(df, column, label)
        .groupBy(label)
        .agg(*summary_aggregates(col("x")))
    )


def compute_confusion_matrix(
    df: DataFrame, column: str, label: str, model: Mixture
) -> DataFrame:
    """Count rows per label and predicted component, also as a share of each one's total."""
    counts = (
        score(labelled_values(df, column, label), "x", model)
        .groupBy(label, "component")
        .agg(count("*").alias("n"))
    )
    n, component = col("n"), col("component")
    totals = counts.agg(
        array(*[F.sum(when(component == j, n)) for j in range(model.k)])
    )
    return counts.withColumns(
        {
            "share_of_label": n / F.sum(n).over(Window.partitionBy(label)),
            "share_of_component": n / get(totals.scalar(), component),
        }
    )


def compute_calibration(
    df: DataFrame, column: str, label: str, model: Mixture, bins: int = 10
) -> DataFrame:
    """Compute mean confidence and observed accuracy per predicted component and confidence bin."""
    bin_index = least(floor(col("confidence") * bins), lit(bins - 1)).cast("int")
    return (
        score(labelled_values(df, column, label), "x", model)
        .groupBy("component", bin_index.alias("confidence_bin"))
        .agg(
            count("*").alias("n"),
            avg("confidence").alias("mean_confidence"),
            avg((col(label) == col("component")).cast("double")).alias("accuracy"),
        )
    )


def compare_with_labels(
    df: DataFrame, column: str, label: str, model: Mixture
) -> DataFrame:
    """Pair each component with the label that has the same ``mean_rank`` by ascending mean."""
    profiles, metrics = checkpoint_with_metrics(
        profile_labels(df, column, label), n=F.sum("n")
    )
    lowest_k = profiles.orderBy("mean", label).head(model.k)
    label_stats = [
        (row[label], row.mean, row.std, row.n / metrics["n"]) for row in lowest_k
    ]
    components = sorted(model.components, key=lambda component: component[0])
    pairs = enumerate(zip_longest(components, label_stats, fillvalue=(None,) * 4))
    return create_small_table(
        df.sparkSession,
        [(rank, *component, *stats) for rank, (component, stats) in pairs],
        "mean_rank int, mean double, std double, weight double, "
        f"`{label}` {dict(df.dtypes)[label]}, "
        "label_mean double, label_std double, label_weight double",
    )


def classify_supervised(
    df: DataFrame, train_df: DataFrame, column: str, label: str
) -> DataFrame:
    """Fit one normal component per label on ``train_df``; append ``label`` and ``confidence``.

    Labels with fewer than two distinct values are dropped, and ties go to the lowest label. Labels
    are fetched in batches, and each row keeps its best label so far across batches.
    """
    profiles = profile_labels(train_df, column, label).filter(col("std") > 0)
    null_label = lit(None).cast(train_df.schema[label].dataType)
    rows = df.withColumns({label: null_label, "_top": lit(-math.inf), "_sum": lit(0.0)})
    batches = batched(profiles.orderBy(label).toLocalIterator(), LABELS_PER_SCAN)
    for batch_index, batch in enumerate(batches):
        rows = _update_log_sum_exp(
            checkpoint(rows) if batch_index else rows, column, label, batch
        )
    return rows.withColumn("confidence", try_divide(lit(1.0), "_sum")).drop(
        "_top", "_sum"
    )


def _update_log_sum_exp(
    rows: DataFrame, column: str, label: str, batch: Sequence[Row]
) -> DataFrame:
    """Update the best label, its log density (``_top``) and the density sum relative to it."""
    model = Mixture(
        *zip(*[(profile.mean, profile.std, profile.n) for profile in batch])
    )
    old_max = col("_top")
    batch_max = col("log_likelihood") + log("confidence")
    new_max = greatest(old_max, batch_max)
    best_label = get(lit([profile[label] for profile in batch]), "component")
    updates = {
        label: when(batch_max > old_max, best_label).otherwise(col(label)),
        "_top": new_max,
        "_sum": col("_sum") * exp(old_max - new_max)
        + exp(batch_max - new_max) / col("confidence"),
    }
    return score(rows, column, model).withColumns(updates).drop(*SCORE_COLUMNS)
