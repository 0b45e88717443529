import random

import numpy as np
import pytest

from subpop import settings
from subpop.llm import jobs
from subpop.llm.arrays import GOLDEN_RATIO_64, mix, lengths_to_offsets
from subpop.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from subpop.llm.near_duplicates.components import EDGE_SCHEMA, components
from subpop.llm.near_duplicates.signatures import superminhash
from subpop.llm.near_duplicates.verification import BLOCK_SHINGLES, choose_pivots
from tests.llm import brute_force
from tests.llm.made_up_texts import corpus, apply_random_edits, generate_text


def test_early_stopping_matches_full_permutation_signature():
    size, lengths = 16, np.array([1, 0, 3, 200])
    elements = np.random.default_rng(0).integers(0, 2**64, lengths.sum(), np.uint64)
    offsets = lengths_to_offsets(lengths)
    expected = np.full((len(lengths), size), 2**64 - 1, np.uint64)
    for row, element in zip(np.repeat(range(len(lengths)), lengths), elements):
        slots = list(range(size))
        draws = mix(
            element + GOLDEN_RATIO_64 * np.arange(1, size + 1, dtype=np.uint64)
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + (draw % 2**32) * (size - rank) // 2**32
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[row, slots[rank]] = min(
                expected[row, slots[rank]], rank * 2**59 + draw // 32
            )
    assert np.array_equal(superminhash(elements, offsets, size), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, size = 2000, 64
    union = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 40), np.uint64)
    offsets = np.arange(num_pairs + 1) * 30
    left, right = (
        superminhash(s.ravel(), offsets, size) for s in (union[:, :30], union[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / size


def assert_matches_brute_force(docs_of, texts, width=5):
    actual = group_near_duplicates(docs_of(texts), Similarity(words=width)).collect()
    assert sorted(actual) == brute_force.near_duplicate_groups(
        dict(enumerate(texts)), width
    )


@pytest.mark.parametrize("width", [4, 5])
def test_groups_match_all_pairs_comparison(docs_of, width):
    long_text = generate_text(9, 60_000)
    assert_matches_brute_force(
        docs_of,
        [*corpus(width), long_text, apply_random_edits(long_text, 1, 500)],
        width,
    )


def test_broadcast_disabled_with_small_blocks(docs_of, configure):
    configure(settings.BROADCAST_BYTES.key, 0)
    configure(BLOCK_SHINGLES.key, 1500)
    assert_matches_brute_force(docs_of, corpus(2))


def test_skewed_bucket_is_spread_across_pivot_replicas(spark):
    members_df = spark.range(40_000).selectExpr(
        "7L AS bucket", "40000L AS size", "id AS doc"
    )
    replica_counts = (
        choose_pivots(members_df).groupBy("other", "copy").count().collect()
    )
    assert {row.other for row in replica_counts} == {39_999} and len(
        replica_counts
    ) == 50
    assert sum(row["count"] for row in replica_counts) == 39_999
    assert max(row["count"] for row in replica_counts) < 1000


def test_cluster_spanning_pivot_replicas_stays_connected(docs_of):
    original = generate_text(3, 150)
    variants = [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(200)]
    assert_matches_brute_force(docs_of, [*variants, original])


def test_similarity_threshold_is_inclusive(docs_of):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    actual = sorted(group_near_duplicates(docs_of(texts)).collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3]


def test_connected_components_span_multiple_tasks(table, configure):
    configure(settings.ROWS_PER_TASK.key, 100)
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    expected = brute_force.connected_components(nodes, edges)
    actual = components(table(edges, EDGE_SCHEMA)).table.collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_null_and_duplicate_keys(table):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (None, text_a),
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (4, text_a),
        (4, text_b),
        (5, text_b),
        (6, None),
    ]
    docs = table(rows, "doc_id bigint, text string")
    actual = group_near_duplicates(docs).drop("n_shingles").orderBy("doc_id").collect()
    assert actual == [
        *[(None, None, True)] * 2,
        *[(3, 3, True)] * 2,
        *[(4, 3, False)] * 2,
        (5, 3, False),
        (6, 6, True),
    ]
    deduplicated = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert deduplicated == [(None, text_a), (3, text_a), (6, None)]


def test_deduplication_preserves_other_columns(crowded):
    text = generate_text(1, 200)
    docs = crowded(
        [text, apply_random_edits(text, 0, 1), generate_text(2, 200)],
        "kept",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and crowded.untouched(
        deduplicated_df
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]


def test_empty_input(docs_of):
    assert drop_near_duplicates(docs_of([])).collect() == []


def test_job_on_sample_data(spark, sample_dir, sample_texts):
    actual = jobs.find_near_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == brute_force.near_duplicate_groups(sample_texts, 4)
