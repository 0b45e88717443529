"""Decision intervals: the ranges of values assigned to each component of a model.

In log space every component is a downward parabola, and a value is assigned to the highest one.
A left-to-right sweep finds their upper envelope: each segment ends at the first point where
another component rises above the current one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from subpop.functions import vectors
from subpop.functions.models import curves
from subpop.functions.normal import normal_cdf
from subpop.settings import ensure_parallelism


def compute_decision_intervals(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split the real line into maximal intervals assigned to one component, for each valid model.

    ``interval_no`` counts from the left, where ``x_from`` is minus infinity; the last ``x_to`` is
    infinity. Ties between identical components go to the lowest index.
    """
    candidates = col("_contenders")
    segments = col("_reigns")
    indexed_curves = transform(
        curves(), lambda curve, i: curve.withField("component", i)
    )

    def get_segment_end(index: Column) -> Column:
        return coalesce(get(segments, index + 1).start, lit(math.inf))

    def changes_component(segment: Column, index: Column) -> Column:
        return ~segment.winner.component.eqNullSafe(
            get(segments, index - 1).winner.component
        )

    def to_interval(segment: Column, index: Column) -> Column:
        return struct(
            index.alias("interval_no"),
            segment.start.alias("x_from"),
            get_segment_end(index).alias("x_to"),
            segment.winner.component.alias("component"),
        )

    return (
        ensure_parallelism(models)
        .withColumn(
            "_contenders", F.filter(indexed_curves, lambda c: c.log_peak > -math.inf)
        )
        .withColumn("_reigns", _sweep_upper_envelope(candidates))
        .withColumn(
            "_reigns", F.filter(segments, lambda seg, i: seg.start < get_segment_end(i))
        )
        .withColumn("_reigns", F.filter(segments, changes_component))
        .select(*keys, inline(transform(segments, to_interval)))
    )


def compute_component_overlap(
    models: DataFrame, keys: Sequence[str], min_share: float = 1e-9
) -> DataFrame:
    """Compute how each valid model's decision boundaries split each component's probability mass.

    ``share`` is the probability that a value from ``component`` is assigned to
    ``assigned_component``, and ``lost_share`` that it is assigned to any component but its own.
    Either is reported as 0 if below ``min_share``.
    """
    z_from, z_to = ((col(end) - col("mean")) / col("std") for end in ("x_from", "x_to"))
    params = arrays_zip("means", "stds")
    masses = collect_list(struct("winner", (col("to") - col("from")).alias("share")))

    def sum_shares(predicate: Callable[[Column], Column]) -> Column:
        total = vectors.total(
            F.filter("claims", lambda mass: predicate(mass.winner)).share
        )
        return when(total >= min_share, total).otherwise(0.0)

    return (
        compute_decision_intervals(models, [*keys, "means", "stds"])
        .withColumnRenamed("component", "winner")
        .select(
            "*",
            array_size("means").alias("k"),
            posexplode(params).alias("component", "own"),
        )
        .withColumns({"mean": col("own.means"), "std": col("own.stds")})
        # Reflect each interval into the lower tail, where small probabilities keep their precision.
        .withColumns({"low": least(z_from, -z_to), "high": least(z_to, -z_from)})
        .withColumns({"from": normal_cdf("low"), "to": normal_cdf("high")})
        .groupBy(*keys, "k", "component")
        .agg(masses.alias("claims"))
        .withColumn(
            "lost_share", sum_shares(lambda assigned: assigned != col("component"))
        )
        .withColumn("assigned_component", explode(sequence(lit(0), col("k") - 1)))
        .withColumn(
            "share", sum_shares(lambda assigned: assigned == col("assigned_component"))
        )
        .select(*keys, "component", "assigned_component", "share", "lost_share")
    )


def _segment_struct(start: Column, rank: Column, curve: Column) -> Column:
    """Build a segment beginning at ``start``. Candidates sort by field order, lowest preferred."""
    return struct(start.alias("start"), rank.alias("rank"), curve.alias("winner"))


def _sweep_upper_envelope(candidates: Column) -> Column:
    """Return the segments from left to right. Some are empty where several parabolas coincide."""
    # Toward minus infinity the widest component dominates; ties go to lowest mean, then top weight.
    sort_keys = transform(
        candidates, lambda c: struct(-c.std, c.mean, -c.log_peak, c.alias("of"))
    )
    first_segment = _segment_struct(lit(-math.inf), lit(0.0), array_min(sort_keys).of)

    def append_segment(acc: Column, step: Column) -> Column:
        next_segment = F.slice(
            sort_array(_next_segment_candidates(candidates, acc)), 1, 1
        )
        return when(array_size(acc) == step, concat(acc, next_segment)).otherwise(acc)

    # Two parabolas cross at most twice, so k of them produce fewer than 2k non-empty segments.
    max_steps = array_size(candidates) * 4

    def check_complete(segments: Column) -> Column:
        error = raise_error("the sweep for decision intervals did not reach the end")
        return when(array_size(segments) > max_steps, error).otherwise(segments)

    return aggregate(
        sequence(lit(1), max_steps),
        array(first_segment),
        append_segment,
        check_complete,
    )


def _next_segment_candidates(candidates: Column, segments: Column) -> Column:
    """Return a segment for every component that will rise above the last segment's component."""
    last_segment = element_at(segments, -1)
    current = last_segment.winner

    def build_quadratic(other: Column) -> Column:
        # Twice the log-density difference (other - current) is a t^2 + 2 b t + c, where t is the
        # z-score under the current component.
        std_ratio = current.std / other.std
        mean_diff = (other.mean - current.mean) / other.std
        peak_diff = (other.log_peak - current.log_peak) * 2
        a = (other.std - current.std) / other.std * (std_ratio + 1)
        return struct(
            other.alias("rival"),
            a.alias("a"),
            (std_ratio * mean_diff).alias("b"),
            (peak_diff - mean_diff * mean_diff).alias("c"),
            (mean_diff * mean_diff - a * peak_diff).alias("discriminant"),
        )

    def has_crossing_ahead(q: Column) -> Column:
        # A component that is no wider is higher on only one interval, which may be swept already.
        is_new = ~array_contains(segments.winner.component, q.rival.component)
        is_increasing = (
            q.a * (last_segment.start - current.mean) / current.std + q.b > 0
        )
        is_narrow_ahead = is_new & when(q.a == 0, q.b > 0).otherwise(is_increasing)
        return (q.discriminant > 0) & ((q.a > 0) | is_narrow_ahead)

    def to_segment(q: Column) -> Column:
        # The root where the difference turns positive, in a form free of catastrophic cancellation.
        slope = sqrt(q.discriminant)
        t = when(q.b > 0, -q.c / (q.b + slope)).otherwise((slope - q.b) / q.a)
        return _segment_struct(
            greatest(current.mean + current.std * t, last_segment.start),
            -slope,
            q.rival,
        )

    return transform(
        F.filter(transform(candidates, build_quadratic), has_crossing_ahead), to_segment
    )
