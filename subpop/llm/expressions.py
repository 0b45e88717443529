"""Helpers for writing per-row algorithms as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def positions(array: Column) -> Column:
    """Return the zero-based indices of an array, which may be empty."""
    return transform(array, lambda _, index: index)


def distinct_structs(array: Column) -> Column:
    """Sort and deduplicate an array; ``array_distinct`` is quadratic for structs."""

    def deduplicate(sorted_array: Column) -> Column:
        return F.filter(
            sorted_array, lambda x, i: ~x.eqNullSafe(get(sorted_array, i - 1))
        )

    return let(sort_array(array), deduplicate)


def prefix_sums(array: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    def scan(values: Column) -> Column:
        last_level = floor(log2(greatest(F.size(values), lit(1))))
        return aggregate(sequence(lit(0), last_level), values, scan_step)

    return let(array, scan)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` spans and return them sorted."""

    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        return zip_with(
            F.filter(
                starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
            ),
            F.filter(
                ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
            ),
            span,
        )

    return let(F.array(sort_array(spans["start"]), sort_array(spans["end"])), merge)


def map_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(1-based position, length)`` to the gaps around and between sorted spans."""
    gap_starts = concat(F.array(lit(0)), spans["end"])
    gap_ends = concat(spans["start"], F.array(size))
    return zip_with(
        gap_starts, gap_ends, lambda start, end: func(start + 1, end - start)
    )
