"""Bootstrap uncertainty estimates. Each replicate is fitted as a group, so all share one scan.

Replicates are generated during the scan and never materialized. Random draws come from a hash of
the row and the replicate, so a retried task produces the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    min_by,
    randn,
    sequence,
    stddev_samp,
    when,
)

from subpop.fitting import status
from subpop.fitting.column import ValueColumn
from subpop.fitting.groups import Replicates, fitted_components
from subpop.fitting.search import split_and_merge, starts_with_extra_component
from subpop.functions.numbers import hashed_uniform
from subpop.model import FitError, FitOptions, Mixture
from subpop.operators.profile import select_finite_values
from subpop.settings import ensure_parallelism, get_task_count
from subpop.sources.models import model_table
from subpop.sources.tables import create_small_table

# Poisson(1) probability mass function, truncated where the tail falls below double precision.
_POISSON_ONE_PMF = [math.exp(-1) / math.factorial(count) for count in range(19)]


def standard_errors(
    df: DataFrame,
    column: str,
    id_column: str,
    start: Mixture,
    replicates: int,
    options: FitOptions,
    seed: int = 0,
) -> DataFrame:
    """Fit a model from ``start`` and estimate the bootstrap standard error of each parameter.

    Each resample includes every row a Poisson(1) number of times, which samples with replacement
    without coordination between tasks. Rows with the same ``id_column`` are sampled together.
    """
    values = ValueColumn(df, column)
    model = values.fit(start, options).model
    rows_df = ensure_parallelism(
        select_finite_values(df, column, [col(id_column).alias("row")])
    )
    rows_df = rows_df.withColumn(
        "replicate", explode(sequence(lit(1), lit(replicates)))
    )
    # The explode blocks predicate pushdown, which would otherwise recompute the hash.
    rows_df = rows_df.withColumn(
        "lot", explode(array(hashed_uniform(seed, "replicate", "row")))
    )
    resamples_df = rows_df.withColumn(
        "count", _sample_categorical(col("lot"), _POISSON_ONE_PMF)
    ).filter("count > 0")

    groups = Replicates(resamples_df, replicates, values)
    requests_df = groups.given_starts(model).withColumn("min_distinct", lit(2))
    std_errors_df = (
        fitted_components(groups.fit(requests_df, options), [])
        .groupBy("component")
        .agg(
            *[
                stddev_samp(name).alias(f"{name}_se")
                for name in ("mean", "std", "weight")
            ]
        )
    )
    return model_table(df.sparkSession, model).join(
        broadcast(std_errors_df), "component", "left"
    )


def likelihood_ratio_test(
    df: DataFrame,
    column: str,
    k: int,
    replicates: int,
    options: FitOptions,
    level: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Test ``k`` against ``k + 1`` components with the parametric bootstrap (McLachlan, 1987).

    ``statistic`` is twice the log-likelihood gain from the extra component. Its null distribution
    is unknown, so datasets of the same size are simulated from the ``k``-component fit and fitted
    from the same initial models. ``p_value`` is the fraction of datasets, including the observed
    one, with at least that gain; ``justified`` is true if it is at most ``level``.

    One initial model of the alternative fit equals the null fit, so its likelihood cannot be lower.
    ``converged`` is true if all fits of the observed data converged, and ``replicates_converged``
    counts the replicates whose fits all did. Raises ``FitError`` if a replicate cannot be fitted.
    """
    if level * (replicates + 1) < 1:
        raise ValueError(
            f"{replicates} replicates cannot give a p-value as low as {level}"
        )
    values = ValueColumn(df, column)
    # A poor local optimum would make any extra component look significant.
    null_fit = split_and_merge(
        values, values.fit(values.spread_start(k), options), options
    )[-1]
    starts = list(starts_with_extra_component(null_fit.model))
    alt_fits = [values.fit(start, options) for start in starts]
    alt_log_likelihood = max(fit.log_likelihood for fit in alt_fits)
    statistic = 2 * (alt_log_likelihood - null_fit.log_likelihood)

    samples_df = _sample_from_model(
        df.sparkSession, null_fit.model, values.n, replicates, seed
    )
    groups = Replicates(samples_df, replicates, values)
    fits_df = groups.fit(groups.given_starts(null_fit.model, *starts), options)
    n_fitted, n_converged, max_statistic, n_extreme = _summarize_null_distribution(
        fits_df, statistic
    )
    if n_fitted < replicates:
        raise FitError(
            f"{replicates - n_fitted} of {replicates} drawn data sets could not be fitted"
        )

    p_value = (n_extreme + 1) / (replicates + 1)
    observed = k, values.n, null_fit.log_likelihood, alt_log_likelihood, statistic
    test_result = replicates, max_statistic, p_value, p_value <= level
    return create_small_table(
        df.sparkSession,
        [
            (
                *observed,
                *test_result,
                all(fit.converged for fit in (null_fit, *alt_fits)),
                n_converged,
            )
        ],
        "k int, n bigint, log_likelihood double, log_likelihood_one_more double, statistic double, "
        "replicates int, greatest_statistic_by_chance double, p_value double, justified boolean, "
        "converged boolean, replicates_converged int",
    )


def _summarize_null_distribution(fits_df: DataFrame, observed_statistic: float) -> Row:
    """Return the fitted and converged counts, the max statistic, and the count >= the observed."""
    gain = 2 * (F.max("log_likelihood") - min_by("log_likelihood", array_size("means")))
    replicates_df = fits_df.groupBy("replicate").agg(
        bool_and(col("status") == status.FITTED).alias("fitted"),
        bool_and("converged").alias("converged"),
        gain.alias("gain"),
    )
    counts = count_if("fitted"), count_if("converged")
    return replicates_df.agg(
        *counts, F.max("gain"), count_if(col("gain") >= observed_statistic)
    ).first()


def _sample_from_model(
    spark: SparkSession, model: Mixture, n: int, replicates: int, seed: int
) -> DataFrame:
    """Sample ``n`` values ``x`` from ``model`` for each ``replicate``."""
    # spark.range has deterministic rows and ordering, so seeded generators are reproducible.
    draws_df = spark.range(
        n * replicates, numPartitions=get_task_count(spark, n * replicates)
    ).select(
        expr(f"int(id div {n}) + 1").alias("replicate"),
        _sample_categorical(
            hashed_uniform(seed, "id"), model.normalized().weights
        ).alias("component"),
        randn(seed).alias("z"),
    )
    mean, std = (
        get(lit(list(params)), "component") for params in (model.means, model.stds)
    )
    return draws_df.select(
        "replicate", (mean + std * col("z")).alias("x"), lit(1).alias("count")
    )


def _sample_categorical(uniform: Column, probabilities: Sequence[float]) -> Column:
    """Map a ``uniform`` draw to a category index by inverse transform sampling."""
    first_bound, *remaining_bounds = accumulate(probabilities)
    category = when(uniform < first_bound, 0)
    for index, bound in enumerate(remaining_bounds, 1):
        category = category.when(uniform < bound, index)
    return category.otherwise(len(remaining_bounds))
