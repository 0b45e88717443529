"""Jobs that score and classify rows with a known model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, lit, posexplode

from subpop.operators.labels import classify_supervised
from subpop.operators.scoring import with_group_density, score, total_log_likelihood
from subpop.plans.defaults import STANDARD_MODEL, DEFAULT_K
from subpop.sources.tables import read_table, write_table
from subpop.sources.workspace import new_temp_path


def score_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every reading with all its scores and return the scalar score columns."""
    scored = score(read_table(spark, data_dir, "observations"), "x", STANDARD_MODEL)
    stored = write_table(scored, f"{output or new_temp_path(spark, 'scores')}/scored")
    return stored.select(
        "obs_id", "x", "density", "log_likelihood", "component", "confidence"
    )


def component_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted density of each reading under each component."""
    return _explode_by_component(spark, data_dir, "densities", "density")


def responsibilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posterior probability that each reading belongs to each component."""
    return _explode_by_component(spark, data_dir, "responsibilities", "responsibility")


def log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total log-likelihood of all readings."""
    return total_log_likelihood(
        read_table(spark, data_dir, "observations"), "x", STANDARD_MODEL
    )


def weighted_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's weighted density, treating its event type as its component."""
    events = with_group_density(
        read_table(spark, data_dir, "events"), "value", ["event_type"]
    )
    return events.select("event_id", "event_type", "value", "density")


def train_labelled_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feed with one component per subpopulation, learned from hand-sorted readings."""
    readings = read_table(spark, data_dir, "observations").select("obs_id", "x")
    labelled = read_table(spark, data_dir, "labelled_values")
    return classify_supervised(readings, labelled, "x", "subpopulation")


def _explode_by_component(
    spark: SparkSession, data_dir: str, array_column: str, output_column: str
) -> DataFrame:
    """Return one row per reading and component, with null scores for non-finite readings."""
    scored = score(read_table(spark, data_dir, "observations"), "x", STANDARD_MODEL)
    padded = coalesce(array_column, array_repeat(lit(None).cast("double"), DEFAULT_K))
    return scored.select(
        "obs_id", "x", posexplode(padded).alias("component", output_column)
    )
