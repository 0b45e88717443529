"""The individual steps of the EM algorithm, each as a standalone job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, lit, posexplode, posexplode_outer

from subpop.fitting.column import ValueColumn
from subpop.model import FitOptions, Mixture
from subpop.operators import supplied
from subpop.operators.profile import select_finite_values, profile
from subpop.operators.sampling import sample_fixed_size
from subpop.plans.defaults import STANDARD_MODEL, DEFAULT_K
from subpop.sources.models import model_table
from subpop.sources.tables import read_table, stream_table
from subpop.sources.workspace import new_temp_path
from subpop.streaming.learning import TrailingModels


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the readings, including null and non-finite counts."""
    return profile(read_table(spark, data_dir, "observations"), "x")


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` finite readings uniformly, without replacement."""
    readings = read_table(spark, data_dir, "observations")
    return sample_fixed_size(
        select_finite_values(readings, "x", ["obs_id", "series_id"]), size, seed
    )


def initial_model(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Initialize a model with sampled readings as means, the overall std and equal weights."""
    values = ValueColumn(read_table(spark, data_dir, "observations"), "x")
    [model] = values.random_starts(DEFAULT_K, seed=seed)
    return model_table(spark, model).withColumn("n", lit(values.n).cast("bigint"))


def normalize_density_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize precomputed weighted densities into responsibilities, one row per component."""
    vectors = read_table(spark, data_dir, "density_vectors")
    responsibilities = posexplode_outer("responsibilities").alias(
        "component", "responsibility"
    )
    return (
        supplied.normalize_densities(vectors, "densities")
        .select("vector_id", "x", "total", responsibilities)
        .select("vector_id", "x", "component", "total", "responsibility")
    )


def log_likelihood_from_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of each series from precomputed weighted densities."""
    vectors = read_table(spark, data_dir, "density_vectors")
    return supplied.log_likelihood_of_densities(vectors, "densities", ["series_id"])


def moment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each soft-assigned value's contribution to every component's mean and variance."""
    memberships = read_table(spark, data_dir, "membership_vectors")
    terms = posexplode(arrays_zip("weighted_values", "weighted_sq_devs"))
    return (
        supplied.with_moment_terms(memberships, "x", "gammas", STANDARD_MODEL.means)
        .select("membership_id", terms.alias("component", "terms"))
        .select("membership_id", "component", "terms.*")
        .toDF("membership_id", "component", "weighted_value", "weighted_sq_dev")
    )


def sum_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of all complete embeddings."""
    return supplied.sum_elementwise(
        read_table(spark, data_dir, "embeddings"), "embedding", 64
    )


def m_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weights, means and standard deviations from precomputed soft assignments."""
    memberships = read_table(spark, data_dir, "membership_vectors")
    return supplied.estimate_components(memberships, "x", "gammas", DEFAULT_K)


def em_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one row-level EM iteration from an initial guess, with log-likelihood before and after."""
    values = ValueColumn(read_table(spark, data_dir, "observations"), "x", max_cells=0)
    values.check(DEFAULT_K)
    initial_guess = Mixture(
        (90, 160, 210, 320), [values.std] * DEFAULT_K, [1 / DEFAULT_K] * DEFAULT_K
    )
    before, after = values.trace(initial_guess, FitOptions(max_iterations=1))
    return model_table(spark, after.model).withColumns(
        {
            "log_likelihood_before": lit(before.log_likelihood),
            "log_likelihood_after": lit(after.log_likelihood),
        }
    )


def trailing_week_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one EM iteration from the standard model on each day's trailing seven-day window.

    Each input file is merged into stored daily statistics once, and the models are computed from
    those statistics alone. Rerunning with the same ``output`` processes only new files.
    """
    job = TrailingModels(
        spark, output or new_temp_path(spark, "statistics"), STANDARD_MODEL, days=7
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))
