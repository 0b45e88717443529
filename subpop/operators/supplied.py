"""Individual EM steps on precomputed vectors, independent of the model that produced them.

Invalid vectors are excluded entirely, never truncated or padded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    when,
)

from subpop.functions import vectors
from subpop.functions.numbers import is_finite
from subpop.operators.moments import compute_weighted_moments
from subpop.operators.profile import as_double


def normalize_densities(df: DataFrame, densities_column: str) -> DataFrame:
    """Append the ``total`` of each vector of weighted densities, and its ``responsibilities``.

    Only rows whose vector holds finite, non-negative numbers with a positive sum are kept.
    """
    vector = col(densities_column)
    return (
        df.filter(vectors.all_non_negative(vector) & (array_max(vector) > 0))
        .withColumn("total", vectors.total(vector))
        .withColumn("responsibilities", vectors.normalize(vector, col("total")))
    )


def log_likelihood_of_densities(
    df: DataFrame, densities_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's log-likelihood from its ``n`` valid vectors of weighted densities.

    ``n_rejected`` counts the invalid rows. ``n_zero`` counts the vectors that sum to 0; any such
    vector makes ``log_likelihood``, the sum of the log totals, negative infinity.
    """
    vector = col(densities_column)
    total = col("_total")
    return (
        df.withColumn(
            "_total", when(vectors.all_non_negative(vector), vectors.total(vector))
        )
        .withColumn("_log_total", vectors.log_total(vector, total))
        .groupBy(*keys)
        .agg(
            count("_log_total").alias("n"),
            count_if(total.isNull()).alias("n_rejected"),
            count_if(total == 0).alias("n_zero"),
            coalesce(F.sum("_log_total"), lit(0.0)).alias("log_likelihood"),
        )
    )


def with_moment_terms(
    df: DataFrame, column: str, memberships_column: str, means: Sequence[float]
) -> DataFrame:
    """Append each valid row's contribution to every component's mean and variance.

    Adds the arrays ``weighted_values`` and ``weighted_sq_devs`` (deviations from ``means``).
    """
    x = as_double(df, column)
    memberships = col(memberships_column)
    means_array = lit([float(mean) for mean in means])
    return _filter_valid_memberships(
        df, column, memberships_column, len(means)
    ).withColumns(
        {
            "weighted_values": vectors.weighted_values(x, memberships),
            "weighted_sq_devs": vectors.weighted_squared_deviations(
                x, memberships, means_array
            ),
        }
    )


def estimate_components(
    df: DataFrame, column: str, memberships_column: str, k: int
) -> DataFrame:
    """Run the M-step on soft assignments without normalizing them. Always returns ``k`` rows.

    ``soft_count`` is the sum of a component's memberships and ``weight`` is that sum divided by
    ``n``, the number of valid rows. ``std`` is computed around the new ``mean``; both are null for
    components with no membership.
    """
    exploded = _filter_valid_memberships(df, column, memberships_column, k).select(
        as_double(df, column).alias("x"),
        posexplode(memberships_column).alias("component", "share"),
    )
    moments = compute_weighted_moments(exploded, ["component"], col("x"), col("share"))
    component_ids = df.sparkSession.range(k, numPartitions=1).selectExpr(
        "int(id) AS component"
    )
    return component_ids.join(broadcast(moments), "component", "left").select(
        "component",
        coalesce("moments.weight", lit(0.0)).alias("soft_count"),
        "moments.mean",
        sqrt("moments.variance").alias("std"),
        (col("moments.weight") / col("n")).alias("weight"),
        coalesce("n", lit(0)).alias("n"),
    )


def sum_elementwise(df: DataFrame, column: str, width: int) -> DataFrame:
    """Compute the element-wise sum of the arrays that hold exactly ``width`` finite numbers.

    Always returns ``width`` rows: ``pos``, ``total`` and the array counts ``n`` and ``n_rejected``.
    """
    vector = col(column).cast("array<double>")
    is_valid = (array_size(vector) == width) & vectors.all_finite(vector)
    # A rejected array explodes to one row with a null position, so the same scan counts rejects.
    by_position = (
        df.select(posexplode_outer(when(is_valid, vector)).alias("pos", "element"))
        .groupBy("pos")
        .agg(F.sum("element").alias("total"), count("*").alias("rows"))
    )
    has_position = col("pos").isNotNull()
    summary = by_position.coalesce(1).agg(
        sort_array(
            collect_list(when(has_position, struct("pos", "total")))
        ).total.alias("totals"),
        coalesce(F.max(when(has_position, col("rows"))), lit(0)).alias("n"),
        coalesce(F.max(when(~has_position, col("rows"))), lit(0)).alias("n_rejected"),
    )
    totals = when(col("n") > 0, col("totals")).otherwise(array_repeat(lit(0.0), width))
    return summary.select(posexplode(totals).alias("pos", "total"), "n", "n_rejected")


def _filter_valid_memberships(
    df: DataFrame, column: str, memberships_column: str, k: int
) -> DataFrame:
    memberships = col(memberships_column)
    has_valid_memberships = (array_size(memberships) == k) & vectors.all_non_negative(
        memberships
    )
    return df.filter(is_finite(as_double(df, column)) & has_valid_memberships)
