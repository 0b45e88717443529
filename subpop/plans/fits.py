"""Jobs that fit a single mixture model to an entire column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, least, lit, try_divide, when

from subpop.fitting import variants
from subpop.fitting.column import ValueColumn, fit
from subpop.fitting.condensed import CondensedColumn
from subpop.fitting.resumable import fit_with_checkpoints
from subpop.functions.models import components, model_literal
from subpop.model import FitOptions
from subpop.operators.labels import compare_with_labels
from subpop.operators.scoring import score, total_log_likelihood
from subpop.plans.defaults import STANDARD_MODEL, DEFAULT_K
from subpop.sources.models import (
    COMPONENT_COLUMNS,
    FIT_COLUMNS,
    fit_table,
    fits_table,
    save_fit,
)
from subpop.sources.tables import read_table, write_table
from subpop.sources.workspace import new_temp_path


def fit_column(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Fit the readings with random initialization and save the fit summary as a loadable model."""
    result = fit(read_table(spark, data_dir, "observations"), "x", DEFAULT_K, seed=seed)
    return save_fit(spark, result, f"{output or new_temp_path(spark, 'fit')}/model")


def fit_from_given_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the readings, initializing from the standard model for a reproducible result."""
    values = ValueColumn(read_table(spark, data_dir, "observations"), "x")
    return fit_table(spark, values.fit(STANDARD_MODEL)).select(*FIT_COLUMNS)


def fit_by_row_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`fit_from_given_model`, but aggregate over all rows on every iteration.

    This skips pre-aggregation, so it can be used to validate a fit computed from a summary.
    """
    values = ValueColumn(read_table(spark, data_dir, "observations"), "x", max_cells=0)
    with values.cached():
        return fit_table(spark, values.fit(STANDARD_MODEL)).select(*FIT_COLUMNS)


def fit_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace parameters, log-likelihood and convergence per iteration from the standard model."""
    values = ValueColumn(read_table(spark, data_dir, "observations"), "x")
    return fits_table(spark, values.trace(STANDARD_MODEL)).select(
        col("iterations").alias("iteration"),
        *COMPONENT_COLUMNS,
        "log_likelihood",
        "converged",
    )


def fit_and_classify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the subpopulations, assign every reading to one, and store model and readings."""
    output = output or new_temp_path(spark, "classified")
    readings = read_table(spark, data_dir, "observations")
    values = ValueColumn(readings, "x")
    result = values.fit(values.spread_start(DEFAULT_K))
    save_fit(spark, result, f"{output}/model")
    prediction_columns = ["component", "confidence"]
    classified = score(readings, "x", result.model).select(
        *readings.columns, *prediction_columns
    )
    return write_table(classified, f"{output}/classified").select(
        "obs_id", "x", *prediction_columns
    )


def fit_recovery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the labelled readings unsupervised and compare each component with its expected label."""
    labelled = read_table(spark, data_dir, "labelled_values")
    labelled = labelled.filter(col("subpopulation").between(0, DEFAULT_K - 1))
    values = ValueColumn(labelled, "x")
    model = values.fit(values.spread_start(DEFAULT_K)).model
    return compare_with_labels(labelled, "x", "subpopulation", model)


def fit_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Fit in two runs: pause after ``stop_after`` iterations, then resume from the checkpoint."""
    checkpoint_dir = f"{output or new_temp_path(spark, 'fit')}/progress"
    readings = read_table(spark, data_dir, "observations")
    partial_fit = fit_with_checkpoints(
        readings, "x", DEFAULT_K, checkpoint_dir, pause_after=stop_after
    )
    final_fit = fit_with_checkpoints(readings, "x", DEFAULT_K, checkpoint_dir)
    resumed_from = lit(partial_fit.iterations).alias("resumed_from")
    return fit_table(spark, final_fit).select(*FIT_COLUMNS, resumed_from)


def fit_on_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20_000
) -> DataFrame:
    """Fit a sample to convergence, then refine and evaluate the model on all readings."""
    readings = read_table(spark, data_dir, "observations")
    result = variants.fit_on_sample(readings, "x", STANDARD_MODEL, sample_size)
    n_sample = least("n", lit(sample_size)).alias("n_sample")
    return fit_table(spark, result).select(
        *COMPONENT_COLUMNS, "n", n_sample, "log_likelihood"
    )


def fit_from_summary(
    spark: SparkSession, data_dir: str, max_cells: int = 4096
) -> DataFrame:
    """Fit from one summary of at most ``max_cells`` cells, then evaluate on the raw rows."""
    readings = read_table(spark, data_dir, "observations")
    model = CondensedColumn(readings, "x", max_cells).fit(STANDARD_MODEL).model
    evaluation = total_log_likelihood(readings, "x", model).withColumns(
        model_literal(model)
    )
    return evaluation.select(inline(components()), "n", "log_likelihood")


def fit_semi_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit labelled and unlabelled readings together, using the labels to identify components."""
    unlabelled = read_table(spark, data_dir, "observations").select("x")
    labelled = read_table(spark, data_dir, "labelled_values").select(
        "x", "subpopulation"
    )
    combined = labelled.unionByName(unlabelled, allowMissingColumns=True)
    values = variants.PartiallyLabelledColumn(combined, "x", "subpopulation", DEFAULT_K)
    result = values.fit(STANDARD_MODEL, FitOptions(max_iterations=100))
    n_labelled = lit(values.n_labelled).cast("bigint").alias("n_labelled")
    return fit_table(spark, result).select(
        *COMPONENT_COLUMNS, "n", n_labelled, "iterations", "log_likelihood"
    )


def fit_with_noise_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with a uniform noise component, listed last, that absorbs spikes and faulty readings."""
    values = variants.ColumnWithBackground(
        ValueColumn(read_table(spark, data_dir, "observations"), "x")
    )
    result = values.fit(
        values.start(STANDARD_MODEL, 0.01), FitOptions(max_iterations=100)
    )
    gaussian_params = {
        name: when(col("component") < DEFAULT_K, col(name)) for name in ("mean", "std")
    }
    return fit_table(spark, result).withColumns(gaussian_params).select(*FIT_COLUMNS)


def fit_weighted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three unit price tiers, weighting each line item by the quantity sold."""
    line_items = read_table(spark, data_dir, "lineitem")
    prices = line_items.withColumn(
        "unit_price", try_divide("l_extendedprice", "l_quantity")
    )
    values = ValueColumn(prices, "unit_price", count_column="l_quantity")
    result = values.fit(values.spread_start(3), FitOptions(max_iterations=20))
    total_quantity = lit(values.total_count).alias("total_quantity")
    return fit_table(spark, result).select(
        *COMPONENT_COLUMNS, total_quantity, "iterations", "converged", "log_likelihood"
    )
