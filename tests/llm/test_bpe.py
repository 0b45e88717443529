import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subpop.llm import bpe, jobs
from subpop.llm.arrays import lengths_to_offsets
from subpop.llm.bpe.pair_index import MergeTable, PairIndex
from subpop.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, generate_text

MERGE_RULES = [
    (0, 0, 2),
    (0, 1, 3),
    (2, 2, 4),
    (3, 3, 5),
    (2, 0, 6),
    (1, 2, 7),
    (4, 3, 8),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


def encode_with_reference(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
    ).tobytes()


def apply_merges_sequentially(word):
    for left, right, merged in MERGE_RULES:
        for i in range(len(word) - 1):
            if word[i : i + 2] == [left, right]:
                return apply_merges_sequentially([*word[:i], merged, *word[i + 2 :]])
    return word


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=20), max_size=8))
def test_pair_index_matches_sequential_merges(words):
    symbols = np.array(sum(words, []), np.int32)
    offsets = lengths_to_offsets([*map(len, words)])
    tokens, counts = PairIndex(symbols, offsets, MergeTable.of(MERGE_RULES)).merge_all()
    expected = [apply_merges_sequentially(word) for word in words]
    assert (tokens.tolist(), counts.tolist()) == (
        sum(expected, []),
        [*map(len, expected)],
    )


@pytest.mark.parametrize("index_bytes", [2000, 8 << 20])
def test_edge_case_texts_match_reference_and_round_trip(
    crowded, vocabulary, library, index_bytes
):
    rng = random.Random(0)
    fragments = [
        *"''' \n\t\xa0\x1f\x85stdmaé1²!😀",
        "re",
        "ll",
        "ve",
        "  ",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        "".join(map(chr, rng.sample([*range(0xD800), *range(0xE000, 0x20000)], 3000)))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endof",
        "text|>",
        "=" * 100_001,
        " " * 5000,
        generate_text(0, 150_000),
    ]
    docs = crowded(texts, "ids", "decoded").coalesce(2)
    encoded_df = bpe.encode(docs, vocabulary, index_bytes=index_bytes)
    rows = bpe.decode(encoded_df, vocabulary).collect()
    assert len(rows) == len(texts) and rows[0]["a.b"] == "a.b"
    for row in rows:
        assert (row.ids, row.decoded) == (
            encode_with_reference(library, row.text),
            row.text or "",
        )


def test_decoding_arbitrary_ids_matches_reference(table, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(94, 256), 300, 50256, 99_999], k=n % 9) for n in range(400)
    ]
    rows = [
        (i, np.array(ids, TOKEN_ID_DTYPE).tobytes()) for i, ids in enumerate(id_lists)
    ]
    encoded_df = table([*rows, (400, None)], "n int, ids binary")
    decoded = sorted(bpe.decode(encoded_df, vocabulary).collect())
    expected = library.decode_batch([*id_lists, []], skip_special_tokens=False)
    assert [row.decoded for row in decoded] == expected


def test_empty_input_null_text_and_unsupported_tokenizer(docs_of, vocabulary):
    assert bpe.decode(bpe.encode(docs_of([]), vocabulary), vocabulary).collect() == []
    assert bpe.decode(bpe.encode(docs_of([None]), vocabulary), vocabulary).first()[
        2:
    ] == (b"", "")
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))


def test_job_on_sample_data(spark, sample_dir, sample_texts, library):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = encode_with_reference(library, text)
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((doc_id, len(ids) // 4, *digests))
    assert sorted(jobs.encode_and_decode(spark, sample_dir).collect()) == sorted(
        expected
    )
