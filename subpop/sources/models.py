"""Convert, save and load models and fits as tables with one row per component."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from subpop.model import Fit, Mixture
from subpop.sources.tables import create_small_table, write_table

MAX_STORED_COMPONENTS = 100_000

COMPONENT_COLUMNS = ["component", "mean", "std", "weight"]
FIT_COLUMNS = [*COMPONENT_COLUMNS, "n", "iterations", "converged", "log_likelihood"]


def model_table(spark: SparkSession, model: Mixture) -> DataFrame:
    rows = [(index, *component) for index, component in enumerate(model.components)]
    return create_small_table(
        spark, rows, "component int, mean double, std double, weight double"
    )


def fit_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the summary of a fit, with fit-level metrics repeated on each component's row."""
    return fits_table(spark, [fit]).drop("fit_no")


def fits_table(spark: SparkSession, fits: Iterable[Fit]) -> DataFrame:
    """Return the summaries of several fits, indexed by a zero-based ``fit_no``."""
    rows = [
        (fit_no, index, fit.start.means[index], *component)
        + (fit.n, fit.threshold, fit.iterations, fit.converged, fit.log_likelihood)
        for fit_no, fit in enumerate(fits)
        for index, component in enumerate(fit.model.components)
    ]
    return create_small_table(
        spark,
        rows,
        "fit_no int, component int, start_mean double, mean double, std double, weight double, "
        "n bigint, threshold double, iterations int, converged boolean, log_likelihood double",
    )


def model_from_table(components_df: DataFrame) -> Mixture:
    """Build a single model from the columns ``component``, ``mean``, ``std`` and ``weight``."""
    rows = components_df.select(*COMPONENT_COLUMNS).head(MAX_STORED_COMPONENTS + 1)
    if len(rows) > MAX_STORED_COMPONENTS:
        raise ValueError(f"a table of over {MAX_STORED_COMPONENTS} rows is not a model")
    if not rows or {row.component for row in rows} != set(range(len(rows))):
        raise ValueError(
            "a model's table holds each component from 0 upward exactly once"
        )
    _, means, stds, weights = zip(*sorted(rows))
    return Mixture(means, stds, weights)


def save_fit(spark: SparkSession, fit: Fit, path: str) -> DataFrame:
    """Write a fit summary as Parquet. Use :func:`load_model` to load the model from it."""
    return write_table(fit_table(spark, fit).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> Mixture:
    """Load a model from a model table or fit summary stored as Parquet."""
    return model_from_table(spark.read.parquet(path))
