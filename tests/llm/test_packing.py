import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subpop.llm import jobs, tokenizing
from subpop.llm.packing import balance_steps, fill_windows, pack_into_sequences
from subpop.llm.token_ids import TOKEN_ID_DTYPE, unpack_ids, resolve_tokenizer_path
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, corpus, generate_text


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_rows(rows, group_col, order_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_col]):
        groups[row[group_col]].append(row)
    return groups


def sum_contiguous_lengths(segments, offset_field):
    *starts, total = accumulate((segment.length for segment in segments), initial=0)
    assert [getattr(segment, offset_field) for segment in segments] == starts
    return total


@pytest.mark.parametrize(
    ("name", "word_by_word", "memo_bytes"),
    [
        (jobs.PACKING_TOKENIZER, True, 10**6),
        (jobs.PACKING_TOKENIZER, True, 20_000),
        (jobs.BYTE_TOKENIZER, False, 0),
    ],
)
def test_token_ids_match_reference(
    docs_of, monkeypatch, name, word_by_word, memo_bytes
):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 3000)
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", memo_bytes)
    texts = [*corpus(), "x" * 4000, " " * 4000, None]
    docs = docs_of(texts).coalesce(1)
    tokenized_df = tokenizing.tokenize(
        docs, resolve_tokenizer_path(name), "text", word_by_word
    )
    actual = sorted(tokenized_df.select("doc_id", unpack_ids("ids")).collect())
    assert [ids for _, ids in actual] == reference_token_ids(name, texts)


@given(st.lists(st.integers(1, 150), max_size=60))
def test_windows_cover_each_token_once_and_only_last_needs_padding(lengths):
    windows = fill_windows(lengths, (8, 16, 64))
    padding = [
        window.tier - sum(segment.length for segment in window.pieces)
        for window in windows
    ]
    assert not any(padding[:-1]) and all(pad >= 0 for pad in padding)
    segments = sorted(
        (segment for window in windows for segment in window.pieces),
        key=lambda s: s.start,
    )
    for doc_index, length in enumerate(lengths):
        assert (
            sum_contiguous_lengths(
                [segment for segment in segments if segment.doc == doc_index], "start"
            )
            == length
        )


def test_long_windows_fill_from_shorter_tiers_without_unnecessary_splits():
    windows = fill_windows([50, 14, 10, 6, 5, 3], (8, 16, 64))
    actual = [
        (window.tier, [segment.length for segment in window.pieces])
        for window in windows
    ]
    assert actual == [(64, [50, 14]), (16, [10, 6]), (8, [5, 3])]


def test_steps_have_single_tier_and_balanced_attention_cost():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 4000).astype(int) + 1
    steps = list(balance_steps(fill_windows(lengths.tolist(), (1024, 2048, 4096)), 8))
    assert all(len({window.tier for window in step}) == 1 for step in steps)
    assert sum(len(step) < 8 for step in steps) <= 3
    costs = [[window.attention_cost() for window in step] for step in steps]
    assert sum(max(step) * len(step) for step in costs) < 1.03 * sum(map(sum, costs))


def test_edge_case_rows_are_packed_losslessly_across_pools(crowded):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    docs = crowded(texts, "ids", "offset")
    tokenized_df = tokenizing.tokenize(
        docs, resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    )
    segments = pack_into_sequences(
        tokenized_df, 7, tiers=(16, 64), pool_tokens=100
    ).collect()
    by_doc = group_rows(segments, "doc_id", "start")
    for doc_id, ids in enumerate(reference_token_ids(jobs.BYTE_TOKENIZER, texts)):
        assert np.frombuffer(
            b"".join(segment.ids for segment in by_doc[doc_id]), TOKEN_ID_DTYPE
        ).tolist() == [*ids, 7]
    for sequence in group_rows(segments, "sequence_id", "offset").values():
        assert sum_contiguous_lengths(sequence, "offset") <= sequence[0].tier


def test_null_keys_duplicate_keys_and_empty_input(table):
    schema = "doc_id string, ids binary"
    segments = pack_into_sequences(
        table([(None, None), ("a", bytes(8)), ("a", bytes(8))], schema), 2
    ).collect()
    assert sorted((segment.offset, segment.length) for segment in segments) == [
        (0, 3),
        (3, 3),
        (6, 1),
    ]
    assert pack_into_sequences(table([], schema), 2).collect() == []


def test_job_on_sample_data(spark, sample_dir, sample_texts):
    segments = jobs.pack_documents(spark, sample_dir).collect()
    by_doc = group_rows(segments, "doc_id", "start")
    for doc_id, ids in zip(
        sample_texts, reference_token_ids(jobs.PACKING_TOKENIZER, sample_texts.values())
    ):
        ids_with_eos = np.array([*ids, 2], TOKEN_ID_DTYPE)
        assert (
            sum_contiguous_lengths(by_doc[doc_id], "start")
            == by_doc[doc_id][0].doc_tokens
            == len(ids_with_eos)
        )
        for segment in by_doc[doc_id]:
            assert segment.ids_crc32 == zlib.crc32(
                ids_with_eos[segment.start :][: segment.length]
            )
    sequences = group_rows(segments, "sequence_id", "offset").values()
    sizes = [sum_contiguous_lengths(sequence, "offset") for sequence in sequences]
    assert max(sizes) == 4096
    assert sum(size if size.bit_count() == 1 else 4096 for size in sizes) < 1.02 * sum(
        sizes
    )
    assert len({(segment.step, segment.rank) for segment in segments}) == len(sizes)
