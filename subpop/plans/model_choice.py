"""Jobs that select among fits, component counts and candidate models, and estimate uncertainty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from subpop.fitting import bootstrap, search, selection
from subpop.fitting.column import ValueColumn
from subpop.model import FitOptions
from subpop.operators.candidates import select_best_candidates, rank_candidates
from subpop.plans.defaults import STANDARD_MODEL, DEFAULT_K
from subpop.sources.models import FIT_COLUMNS, fits_table
from subpop.sources.tables import read_table


def fit_best_of_starts(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit from five random initializations and flag the fit with the highest likelihood."""
    readings = read_table(spark, data_dir, "observations")
    options = FitOptions(max_iterations=100)
    return search.fit_from_random_starts(
        readings, "x", DEFAULT_K, 5, options, seed
    ).drop("threshold")


def fit_split_and_merge(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a randomly initialized fit (``move`` 0) and each split-and-merge improvement on it.

    ``gain`` is the log-likelihood increase over move 0, and ``final`` flags the model to use.
    """
    values = ValueColumn(read_table(spark, data_dir, "observations"), "x")
    [initial_model] = values.random_starts(DEFAULT_K, seed=seed)
    history = search.split_and_merge(values, values.fit(initial_model))
    return fits_table(spark, history).select(
        col("fit_no").alias("move"),
        *FIT_COLUMNS,
        (col("log_likelihood") - history[0].log_likelihood).alias("gain"),
        (col("fit_no") == len(history) - 1).alias("final"),
    )


def select_k_by_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One to six subpopulations, compared by the Bayesian information criterion."""
    readings = read_table(spark, data_dir, "observations")
    return selection.compare_by_bic(
        readings, "x", range(1, 7), FitOptions(max_iterations=50)
    )


def select_k_by_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two to five subpopulations, compared by the likelihood of held-out readings."""
    readings = read_table(spark, data_dir, "observations")
    options = FitOptions(max_iterations=30)
    return selection.cross_validate(readings, "x", "obs_id", range(2, 6), 3, options)


def select_k_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subpopulations, up to four, each series with enough different readings holds."""
    readings = read_table(spark, data_dir, "observations")
    # Without a variance floor, a short series would always favour collapsing onto one reading.
    options = FitOptions(max_iterations=50, min_std_ratio=0.01)
    return selection.best_k_per_group(
        readings, ["series_id"], "x", DEFAULT_K, 20, options
    )


def component_count_test(
    spark: SparkSession, data_dir: str, replicates: int = 99
) -> DataFrame:
    """Whether a fifth subpopulation gains more likelihood than chance would give it."""
    readings = read_table(spark, data_dir, "observations")
    options = FitOptions(threshold=0.01, accelerated=True)
    return bootstrap.likelihood_ratio_test(
        readings, "x", DEFAULT_K, replicates, options
    )


def bootstrap_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the labelled readings and estimate standard errors from 50 bootstrap resamples."""
    readings = read_table(spark, data_dir, "labelled_values")
    options = FitOptions(max_iterations=100)
    return bootstrap.standard_errors(
        readings, "x", "sample_id", STANDARD_MODEL, 50, options
    )


def rank_candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate models by BIC over all readings."""
    candidates = read_table(spark, data_dir, "candidate_models")
    return rank_candidates(read_table(spark, data_dir, "observations"), "x", candidates)


def best_candidate_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate model with the highest log-likelihood for each series."""
    candidates = read_table(spark, data_dir, "candidate_models")
    readings = read_table(spark, data_dir, "observations").dropna(subset=["series_id"])
    return select_best_candidates(readings, "x", candidates, ["series_id"])
