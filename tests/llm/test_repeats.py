import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subpop.llm import jobs
from subpop.llm.repeats import Search, bwt, find_repeats, remove_repeats, routing
from subpop.llm.repeats.removal import TEXT_BYTES_PER_TASK
from tests.llm import brute_force
from tests.llm.made_up_texts import corpus, generate_text

FEW_LETTERS = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=120).map(
    bytes
)


@settings(deadline=None)
@given(FEW_LETTERS | st.binary(min_size=1), st.integers(1, 12))
def test_lcp_array_matches_common_prefixes_up_to_max_length(data, max_length):
    symbols = np.append(
        np.frombuffer(data, np.uint8).astype(np.uint16) + 1, np.uint16(0)
    )
    suffix_array = bwt.suffix_array(symbols, max_length)
    prefixes = [data[start : start + max_length] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert bwt.lcp_array(symbols[suffix_array - 1], max_length).tolist() == expected


def test_block_too_large_for_packed_sort_keys():
    data = np.random.default_rng(0).integers(0, 256, 2_200_000, np.uint8)
    classes = bwt.prefix_classes(np.concatenate([data, data[:100]]), 50)
    assert (classes[len(data) :] == classes[:100]).tolist() == [True] * 51 + [
        False
    ] * 49


def assert_matches_brute_force(table, rows, search=Search()):
    docs = table(
        [(n, *row) for n, row in enumerate(rows)], "n int, doc_id bigint, text string"
    )
    actual = sorted(find_repeats(docs, search).select("n", "repeats").collect())
    assert [row.repeats for row in actual] == brute_force.find_repeated_spans(
        rows, search.length
    )


@pytest.mark.parametrize(
    "search",
    [
        Search(),
        Search(batch_occurrences=2),
        Search(group_bytes=400),
        Search(anchor_length=3, group_bytes=2000, batch_occurrences=5),
        Search(length=17),
    ],
)
def test_each_search_config_matches_brute_force(table, search):
    assert_matches_brute_force(table, list(enumerate(corpus())), search)


def test_broadcast_disabled_with_many_tasks(table, as_if_huge, configure):
    configure(TEXT_BYTES_PER_TASK.key, 8000)
    assert_matches_brute_force(
        table, list(enumerate(corpus(1))), Search(batch_occurrences=4)
    )


def test_binary_alphabet_with_mostly_frequent_anchors(table):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(150)]
    assert_matches_brute_force(table, list(enumerate(texts)), Search(14, 5, 1500, 40))


def test_length_threshold_document_boundaries_and_edge_case_keys(table):
    passage = generate_text(1, 60, "ab cd ef gh")
    rows = [
        (5, passage),
        (6, f"<{passage[:49]}>"),
        (7, f"({passage[:50]})"),
        (8, passage[100:130]),
        (9, passage[130:160]),
        (5, passage),
        (5, passage + "!"),
        (None, passage),
        (2**63 - 1, passage),
        (-(2**63), passage[200:]),
        (10, generate_text(2, 30) * 3),
    ]
    assert_matches_brute_force(table, rows)


def test_very_long_and_periodic_texts(table):
    long_text = generate_text(3, 40_000)
    texts = [
        long_text,
        long_text[5:] + "=" * 200_000,
        "=" * 150_000,
        "ab" * 50_000 + "=" * 50,
    ]
    assert_matches_brute_force(table, list(enumerate(texts)))


def test_passage_in_every_document_does_not_skew_groups(table):
    passage = generate_text(4, 100)
    search = Search(group_bytes=20_000, batch_occurrences=10**6)
    rows = [
        (n * 7919, f"{generate_text(n, 9)} {passage}".encode()) for n in range(3000)
    ]
    routed = routing.route_segments(
        table(rows, "row bigint, content binary"), search, 4
    ).collect()
    segments = np.frombuffer(
        b"".join(row.stretches for row in routed), routing.SEGMENT_DTYPE
    )
    _, group_ids = np.unique(segments["key"], return_inverse=True)
    assert (
        np.bincount(group_ids, segments["windows"] + 49).max() < 4 * search.group_bytes
    )


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(crowded):
    passage = generate_text(5, 30)
    docs = crowded([f"ĩ{passage}é", f"xé{passage}èy", None, passage], "repeats")
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns and crowded.untouched(
        deduplicated_df
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        f"ĩ{passage}é",
        "xy",
        None,
        "",
    ]
    assert crowded.untouched(find_repeats(docs))


def test_empty_input(docs_of):
    assert remove_repeats(docs_of([])).collect() == []


def test_job_on_sample_data(spark, sample_dir, sample_texts):
    expected = []
    for (doc_id, text), spans in zip(
        sample_texts.items(),
        brute_force.find_repeated_spans(list(sample_texts.items()), 50),
    ):
        remaining = bytearray(content := text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(content), len(content) - len(remaining), len(spans), digest)
        )
    assert sorted(jobs.remove_repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
