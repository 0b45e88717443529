"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Each distinct paragraph's digest is inserted into three cells. Subtracting two sketches cancels the
shared paragraphs regardless of text length, and peeling pure cells (those with a single digest)
recovers the rest (Goodrich and Mitzenmacher, 2011). Everything runs per row as built-in expressions.

A sketch is a sorted array of its non-empty cells ``(cell, count, digests, checks)``. The last two
fields are the XOR of the cell's digests and the XOR of their checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    lit,
    pmod,
    raise_error,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from subpop.llm.expressions import distinct_structs, let, positions

CELLS_PER_DIGEST = 3

# Enough to decode about 60 differing paragraphs.
DEFAULT_CELLS = 96

_GROWTH_FACTOR = 4
_MAX_CELLS = 2**31 - 1
_SIGNED_DIGESTS_TYPE = "array<struct<count: int, digests: bigint>>"


def paragraph_digests(text: str | Column) -> Column:
    """Return the distinct ``xxhash64`` digests of a text's non-empty lines; empty for null."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: line != "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def build_sketch(digests: Column, cells: int | Column = DEFAULT_CELLS) -> Column:
    """Build a sketch with at most ``cells`` cells from an array of distinct digests."""
    return _sum_by_cell(
        flatten(
            transform(digests, lambda digest: _digest_entries(digest, lit(1), cells))
        )
    )


def fingerprint(text: str | Column, cells: int = DEFAULT_CELLS) -> Column:
    """Serialize a text's sketch to a string. Equal paragraph sets have equal fingerprints."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":", cell["cell"], cell["count"], cell["digests"], cell["checks"]
        )

    return array_join(
        transform(build_sketch(paragraph_digests(text), cells), serialize_cell), ","
    )


def parse_fingerprint(serialized: str | Column) -> Column:
    """Deserialize a stored fingerprint into a sketch."""

    def parse_cell(parts: Column) -> Column:
        return _cell_struct(
            parts[0].cast("int"), parts[1].cast("int"), parts[2], parts[3]
        )

    cells = F.filter(split(serialized, ","), lambda cell: cell != "")
    return transform(
        cells, lambda cell: let(split(cell, ":").cast("array<bigint>"), parse_cell)
    )


def diff_sketches(
    old: Column, new: Column, cells: int | Column = DEFAULT_CELLS
) -> Column:
    """Subtract two sketches of the same size and decode the result, without needing the texts.

    Returns a struct ``(removed, added, complete, cells)``, where ``removed`` and ``added`` are the
    digests found only in ``old`` and only in ``new``. If ``complete`` is false, the sketches were
    too small and the lists are partial.
    """
    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    return let(_sum_by_cell(concat(old, negated)), lambda diff: _peel(diff, cells))


def compare_versions(
    docs: DataFrame,
    old: str,
    new: str,
    output: str = "changes",
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Add a struct column with the paragraph-level diff of two text columns.

    The struct is the result of :func:`diff_sketches`, retried with four times as many cells until
    decoding succeeds, plus ``likeness``, the Jaccard similarity of the paragraph sets. Null and
    empty texts have no paragraphs, and two such texts have likeness 1. Rows are independent, so
    duplicate rows get identical results and empty input produces empty output. Cost is roughly
    O(n log n) in the number of paragraphs per text.
    """
    if not CELLS_PER_DIGEST <= cells <= _MAX_CELLS:
        raise ValueError(f"cells must lie between {CELLS_PER_DIGEST} and {_MAX_CELLS}")
    sizes = [cells]
    while sizes[-1] * _GROWTH_FACTOR <= _MAX_CELLS:
        sizes.append(sizes[-1] * _GROWTH_FACTOR)

    def compare(digests: Column) -> Column:
        def try_decode(previous: Column, size: Column) -> Column:
            sketches = transform(digests, lambda side: build_sketch(side, size))
            diff = let(sketches, lambda pair: diff_sketches(pair[0], pair[1], size))
            return when(previous["complete"], previous).otherwise(diff)

        def finalize(diff: Column) -> Column:
            num_shared = F.size(digests[0]) - F.size(diff["removed"])
            jaccard = try_divide(num_shared, F.size(digests[0]) + F.size(diff["added"]))
            result = diff.withField("likeness", coalesce(jaccard, lit(1.0)))
            return when(diff["complete"], result).otherwise(
                raise_error("no sketch decodes")
            )

        initial = _diff_result_struct(
            array().cast(_SIGNED_DIGESTS_TYPE), lit(False), lit(0)
        )
        return aggregate(lit(sizes), initial, try_decode, finalize)

    digest_sets = array(paragraph_digests(old), paragraph_digests(new))
    return docs.withColumn(output, let(digest_sets, compare))


def _cell_struct(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    fields = {"cell": index, "count": count, "digests": digests, "checks": checksums}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _digest_entries(digest: Column, count: Column, cells: int | Column) -> Column:
    """Return the cell entries for a digest, one in each of the sketch's three subtables."""
    subtable_size = floor(lit(cells) / CELLS_PER_DIGEST)

    def build_entry(subtable: Column) -> Column:
        index = subtable * subtable_size + pmod(
            xxhash64(digest, subtable), subtable_size
        )
        return _cell_struct(index.cast("int"), count, digest, xxhash64(digest))

    return transform(lit(list(range(CELLS_PER_DIGEST))), build_entry)


def _sum_by_cell(entries: Column) -> Column:
    """Sum entries by cell and drop the cells that cancel out."""

    def add_entry(acc: Column, entry: Column) -> Column:
        return _cell_struct(
            entry["cell"],
            acc["count"] + entry["count"],
            acc["digests"].bitwiseXOR(entry["digests"]),
            acc["checks"].bitwiseXOR(entry["checks"]),
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def sum_run(starts: Column, start: Column, run_idx: Column) -> Column:
            end = coalesce(get(starts, run_idx + 1), F.size(sorted_entries))
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                add_entry,
            )

        def is_run_start(i: Column) -> Column:
            return ~sorted_entries[i]["cell"].eqNullSafe(
                get(sorted_entries, i - 1)["cell"]
            )

        return let(
            F.filter(positions(sorted_entries), is_run_start),
            lambda starts: transform(
                starts, lambda start, run_idx: sum_run(starts, start, run_idx)
            ),
        )

    return F.filter(
        let(sort_array(entries), sum_runs),
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _peel(sketch: Column, cells: int | Column) -> Column:
    """Decode a sketch by repeatedly removing the digests found in pure cells."""

    def build_state(remaining: Column, decoded: Column, stalled: Column) -> Column:
        return struct(
            remaining.alias("left"), decoded.alias("found"), stalled.alias("stuck")
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            xxhash64(cell["digests"]) == cell["checks"]
        )

    def remove_digests(state: Column, peeled: Column) -> Column:
        negated = transform(
            peeled, lambda x: _digest_entries(x["digests"], -x["count"], cells)
        )
        remaining = _sum_by_cell(concat(state["left"], flatten(negated)))
        return build_state(
            remaining, concat(state["found"], peeled), F.size(peeled) == 0
        )

    def peel_round(state: Column, _: Column) -> Column:
        pure_cells = F.filter(state["left"], is_pure)
        peeled = distinct_structs(
            transform(pure_cells, lambda cell: cell.dropFields("cell", "checks"))
        )
        return when(state["stuck"], state).otherwise(
            let(peeled, lambda x: remove_digests(state, x))
        )

    # Every round that makes progress permanently empties a cell, so one round per cell is enough.
    return aggregate(
        sketch,
        build_state(sketch, array().cast(_SIGNED_DIGESTS_TYPE), lit(False)),
        peel_round,
        lambda state: _diff_result_struct(
            state["found"], F.size(state["left"]) == 0, lit(cells)
        ),
    )


def _diff_result_struct(decoded: Column, complete: Column, cells: Column) -> Column:
    def select_digests(sign: int) -> Column:
        return sort_array(
            F.filter(decoded, lambda entry: entry["count"] == sign)["digests"]
        )

    fields = {
        "removed": select_digests(1),
        "added": select_digests(-1),
        "complete": complete,
        "cells": cells,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))
