"""Score rows against a known mixture model.

All scores are computed in log space, relative to the row's most likely component (log-sum-exp), so
they stay finite and accurate even when every density underflows a double.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, when

from subpop.functions import vectors
from subpop.functions.normal import normal_cdf, weighted_density
from subpop.functions.numbers import finite_or_null, sql_double
from subpop.model import Mixture
from subpop.operators.lookup import SizedTable, lookup_join, estimate_row_bytes
from subpop.operators.profile import as_double, select_finite_values, summary_aggregates
from subpop.sources.workspace import checkpoint_with_metrics

SCORE_COLUMNS = [
    "densities",
    "responsibilities",
    "density",
    "log_likelihood",
    "component",
    "confidence",
]

# Up to this many components are unrolled into columns, which Spark compiles into one tight loop.
# More would make that loop too long for the JVM to optimize, so the rest use array functions.
MAX_UNROLLED_COMPONENTS = 12
UNROLLED_OWN_COMPONENTS = 5
MAX_UNROLLED_TAILS = 5

# Fallback for rows where every log density overflows. It ranks components with nonzero weight by
# distance in standard deviations, scaled so that only the nearest get any responsibility.
_FALLBACK_SCORE_SQL = (
    "{log_peak} - 1e30 * coalesce(ln(abs(_x / 2 - {mean} / 2)) - ln({std}), 0)"
)


def score(df: DataFrame, column: str, model: Mixture) -> DataFrame:
    """Append the :data:`SCORE_COLUMNS`, which are all null unless ``column`` is finite.

    ``densities`` holds each component's weighted density, ``density`` their sum and
    ``log_likelihood`` its natural log. ``responsibilities`` holds the normalized densities,
    ``component`` their argmax (ties go to the lowest index) and ``confidence`` their maximum.
    Spark prunes the computation of any column that is not selected.

    Beyond about 1e154 standard deviations from every mean, the log-likelihood overflows to
    negative infinity. The value is then assigned to the component that is nearest in standard
    deviations.
    """
    components = [
        _ComponentSql(*map(sql_double, c))
        for c in zip(model.means, model.stds, model.log_peaks)
    ]
    unrolled = components[:MAX_UNROLLED_COMPONENTS]
    remaining = components[MAX_UNROLLED_COMPONENTS:]
    structs = [
        "named_struct('mean', {}, 'std', {}, 'log_peak', {})".format(*c)
        for c in remaining
    ]
    return _score(
        df, column, unrolled, f"array({', '.join(structs)})" if remaining else None
    )


def score_with_row_model(df: DataFrame, column: str, model_column: str) -> DataFrame:
    """Like :func:`score`, but use the per-row model in ``model_column``, which may be null.

    Build that column with :func:`subpop.functions.models.curves`.
    """
    unrolled = [
        _ComponentSql(
            *(
                f"get({model_column}, {position}).{field}"
                for field in _ComponentSql._fields
            )
        )
        for position in range(UNROLLED_OWN_COMPONENTS)
    ]
    k = f"array_size({model_column})"
    remaining_sql = f"if({k} > {len(unrolled)}, slice({model_column}, {len(unrolled) + 1}, {k}), NULL)"
    scored = _score(df, column, unrolled, remaining_sql)
    padded_columns = ["densities", "responsibilities"]
    return scored.withColumns(
        {name: F.slice(name, 1, F.expr(k)) for name in padded_columns}
    )


def total_log_likelihood(
    df: DataFrame, column: str, model: Mixture, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of finite values and their total ``log_likelihood`` per group."""
    return (
        score(select_finite_values(df, column, keys), "x", model)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            coalesce(F.sum("log_likelihood"), lit(0.0)).alias("log_likelihood"),
        )
    )


def with_tail_probability(
    df: DataFrame,
    output_column: str,
    x: Column,
    model: Mixture,
    upper: Column | bool = False,
) -> DataFrame:
    """Append the tail probability ``P(X <= x)``, or ``P(X >= x)`` where ``upper`` is true."""
    sign = when(lit(upper), -1.0).otherwise(1.0)
    components = {
        f"_z{j}": component for j, component in enumerate(model.normalized().components)
    }
    # Non-nullable z-scores halve the code that Spark generates for the long CDF series expansion.
    z_scores = {
        z: coalesce((x - mean) / std * sign, lit(0.0))
        for z, (mean, std, _) in components.items()
    }
    tails = [normal_cdf(z) * weight for z, (_, _, weight) in components.items()]
    tail = sum(tails) if model.k <= MAX_UNROLLED_TAILS else vectors.total(array(*tails))
    return (
        df.withColumns(z_scores)
        .withColumn(output_column, when(x.isNotNull(), tail))
        .drop(*z_scores)
    )


def with_group_density(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Append each value's weighted ``density`` under a normal distribution fitted to its group.

    Each group uses the mean and standard deviation of its finite values, weighted by its fraction
    of all finite values. The density is null for groups with fewer than two distinct values.
    """
    group_stats = (
        select_finite_values(df, column, keys)
        .groupBy(*keys)
        .agg(*summary_aggregates(col("x")))
    )
    group_stats, metrics = checkpoint_with_metrics(
        group_stats, n=F.sum("n"), size=F.sum(estimate_row_bytes(group_stats))
    )
    group_params = group_stats.filter(col("std") > 0).select(
        *keys,
        col("mean").alias("_mean"),
        col("std").alias("_std"),
        (col("n") / metrics["n"]).alias("_weight"),
    )
    param_columns = ["_mean", "_std", "_weight"]
    density = weighted_density(
        finite_or_null(as_double(df, column)), *map(col, param_columns)
    )
    joined = lookup_join(
        df, SizedTable(group_params, metrics["size"] or 0), keys, nulls_match=True
    )
    return joined.withColumn("density", density).drop(*param_columns)


class _ComponentSql(NamedTuple):
    """SQL expressions for a component's parameters; null where the row's model lacks it."""

    mean: str
    std: str
    log_peak: str


def _score(
    df: DataFrame, column: str, unrolled: list[_ComponentSql], remaining_sql: str | None
) -> DataFrame:
    """Score with the ``unrolled`` components and any in the array expression ``remaining_sql``.

    Each stage is a separate projection, so common subexpressions are computed only once.
    """
    if conflicts := sorted({name.lower() for name in df.columns} & set(SCORE_COLUMNS)):
        raise ValueError(
            f"rename the columns {conflicts} first; scores would replace them"
        )

    scored = df.withColumn("_x", finite_or_null(as_double(df, column)))
    *intermediate_stages, final_stage = _build_scoring_stages(unrolled, remaining_sql)
    for stage in [*intermediate_stages, final_stage]:
        scored = scored.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in stage.items())
        )
    return scored.drop("_x", *chain.from_iterable(intermediate_stages))


def _build_scoring_stages(
    unrolled: list[_ComponentSql], remaining_sql: str | None
) -> list[dict[str, str]]:
    """Build the projections from ``_x`` to the scores, each mapping column names to SQL.

    ``_log{j}`` is the log density of component j; the array ``_logs`` covers the components that
    are not unrolled. ``_merit{j}`` equals ``_log{j}``, or the fallback score if even the maximum,
    ``_best``, has overflowed. ``_odds{j}`` is the component's density relative to the highest-scoring
    one (``_greatest``), and ``_total`` is the sum of these relative densities.
    """

    def join_unrolled(template: str, separator: str = ", ") -> str:
        return separator.join(template.format(j=j) for j in range(len(unrolled)))

    def greatest(prefix: str) -> str:
        return f"greatest({join_unrolled(prefix + '{j}')}, {f'array_max({prefix}s)' if remaining_sql else 'NULL'})"

    def with_overflow_fallback(expr: str, fallback: str) -> str:
        return f"if(_best = double('-inf'), {fallback}, {expr})"

    z_scores = {f"_z{j}": f"(_x - {c.mean}) / {c.std}" for j, c in enumerate(unrolled)}
    log_densities = {
        f"_log{j}": f"{c.log_peak} - _z{j} * 0.5D * _z{j}"
        for j, c in enumerate(unrolled)
    }
    logits = {
        f"_merit{j}": with_overflow_fallback(
            f"_log{j}", _FALLBACK_SCORE_SQL.format(**c._asdict())
        )
        for j, c in enumerate(unrolled)
    }
    relative_densities = {
        f"_odds{j}": f"exp(_merit{j} - _greatest)" for j in range(len(unrolled))
    }
    total = join_unrolled("coalesce(_odds{j}, 0)", " + ")
    argmax_cases = join_unrolled("WHEN _merit{j} THEN {j}", " ")
    densities = f"array({join_unrolled('exp(_log{j})')})"
    responsibilities = f"array({join_unrolled('_odds{j} / _total')})"
    if remaining_sql:
        z = "((_x - c.mean) / c.std)"
        fallback = _FALLBACK_SCORE_SQL.format(
            mean="c.mean", std="c.std", log_peak="c.log_peak"
        )
        z_scores["_logs"] = (
            f"transform({remaining_sql}, c -> c.log_peak - {z} * 0.5D * {z})"
        )
        logits["_merits"] = with_overflow_fallback(
            "_logs", f"transform({remaining_sql}, c -> {fallback})"
        )
        total += " + coalesce(aggregate(_merits, 0D, (sum, m) -> sum + exp(m - _greatest)), 0)"
        argmax_cases += (
            f" ELSE int(array_position(_merits, _greatest)) + {len(unrolled) - 1}"
        )
        densities += " || coalesce(transform(_logs, log -> exp(log)), array())"
        responsibilities += " || coalesce(transform(_merits, m -> exp(m - _greatest) / _total), array())"

    return [
        z_scores,
        log_densities,
        {"_best": greatest("_log")},
        logits,
        # Predicate pushdown inlines each projection into a filter on a score, which would grow
        # the expression quadratically here. The explode generator acts as a pushdown barrier.
        {"_greatest": f"explode(array({greatest('_merit')}))"},
        relative_densities,
        {"_total": f"if(_best IS NULL, NULL, {total})"},
        {
            "densities": f"if(_best IS NULL, NULL, {densities})",
            "responsibilities": f"if(_best IS NULL, NULL, {responsibilities})",
            "density": "exp(_best) * _total",
            "log_likelihood": "_best + ln(_total)",
            "component": f"CASE _greatest {argmax_cases} END",
            "confidence": "1 / _total",
        },
    ]
