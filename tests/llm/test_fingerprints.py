import pytest
import xxhash
from pyspark.sql.functions import col

from subpop.llm.fingerprints import (
    compare_versions,
    diff_sketches,
    fingerprint,
    parse_fingerprint,
)
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, apply_random_edits, generate_text


def lines(start, stop):
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def digests(text):
    hashes = (
        xxhash.xxh64_digest(line.encode(), 42)
        for line in (text or "").split("\n")
        if line
    )
    return {int.from_bytes(digest, signed=True) for digest in hashes}


@pytest.mark.parametrize("cells", [3, 96])
def test_peeling_recovers_exact_paragraph_diff(table, cells):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (lines(0, 900), lines(600, 1500)),
    ]
    pairs += [
        (generate_text(n, 100 * n), apply_random_edits(generate_text(n, 100 * n), n, n))
        for n in range(1, 30)
    ]
    diff_df = compare_versions(
        table(pairs, "old string, new string"), "old", "new", cells=cells
    )
    for old, new, changes in diff_df.collect():
        before, after = digests(old), digests(new)
        assert (changes.removed, changes.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        union = before | after
        assert changes.likeness == (len(before & after) / len(union) if union else 1)


def test_sketch_size_scales_with_diff_size_not_text_length(table):
    pairs = [(lines(0, 30_000), lines(5, 30_005)), (lines(0, 100), lines(100, 200))]
    # The second pair needs two retries: at 384 cells, two of its digests collide in all their cells.
    diff_df = compare_versions(table(pairs, "old string, new string"), "old", "new")
    assert [row.cells for row in diff_df.select("changes.cells").collect()] == [
        96,
        1536,
    ]


def test_diffs_stored_fingerprints_without_source_text(table):
    pairs = [(lines(0, 500), lines(1, 502)), (lines(0, 500), lines(500, 900))]
    pairs += [(None, ""), ("a", "a")]
    fingerprints_df = table(pairs, "old string, new string").select(
        fingerprint("old"), fingerprint("new")
    )
    fingerprints_df = fingerprints_df.toDF("old", "new")
    changes = diff_sketches(parse_fingerprint("old"), parse_fingerprint("new")).alias(
        "changes"
    )
    small_diff, large_diff, *unchanged = fingerprints_df.select("*", changes).collect()
    removed = sorted(digests(lines(0, 1)))
    added = sorted(digests(lines(500, 502)))
    assert small_diff.changes == (removed, added, True, 96)
    assert not large_diff.changes.complete and len(large_diff.old.split(",")) <= 96
    assert all(
        row.old == row.new and row.changes == ([], [], True, 96) for row in unchanged
    )


def test_uses_only_builtin_expressions_and_preserves_other_columns(
    spark, crowded, docs_of
):
    texts_df = spark.range(3).select(col("id").cast("string").alias("text"))
    plan = (
        compare_versions(texts_df, "text", "text")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert crowded.untouched(
        compare_versions(crowded(["a", "a"], "changes"), "text", "row")
    )
    assert compare_versions(docs_of([]), "text", "text").collect() == []
