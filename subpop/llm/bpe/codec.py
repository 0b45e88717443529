"""Encode and decode text columns within each partition, without a shuffle."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from subpop.llm.arrays import lengths_to_offsets, concat_ranges, sums
from subpop.llm.bpe.pair_index import TOMBSTONE, PairIndex
from subpop.llm.bpe.vocabulary import Vocabulary
from subpop.llm.bpe.words import word_starts
from subpop.llm.texts import TextArray, map_texts, sanitize_text
from subpop.llm.token_ids import TOKEN_ID_DTYPE, gather_and_concat


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of the full text (see ``token_ids``).

    One pair index is built over the distinct words in each ``index_bytes`` chunk of a partition's
    text. The chunk size trades memory for speed and does not affect the ids. Special tokens are not
    inserted, but any that appear in the text are mapped to their ids. Null or empty text produces
    no ids, duplicate rows get identical results, and empty input produces empty output.
    """
    encoder = partial(_encode, vocabulary=vocabulary)
    return docs.withColumn(
        "ids", map_texts(sanitize_text(text), encoder, "binary", index_bytes)
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of the packed ids, including special tokens.

    Null or empty ids decode to an empty string. Unknown ids are skipped. Invalid UTF-8, which can
    occur at the boundaries of a slice of a longer text, is replaced with U+FFFD.
    """
    decoder = partial(_decode, token_bytes=vocabulary.token_bytes)
    decoded_bytes = map_texts(col(ids), decoder, "binary")
    return encoded_df.withColumn(
        "decoded", make_valid_utf8(decoded_bytes.cast("string"))
    )


def _encode(texts: TextArray, vocabulary: Vocabulary) -> pa.Array:
    start_masks = [word_starts(chunk, vocabulary.added_ids) for chunk in texts.chunks()]
    word_offsets = np.flatnonzero(np.concatenate([*start_masks, [True]]))
    words = TextArray(texts.data, word_offsets).to_arrow().dictionary_encode()
    ids = _encode_words(words.dictionary, vocabulary)
    return gather_and_concat(
        ids, words.indices, np.searchsorted(word_offsets, texts.offsets)
    )


def _encode_words(word_array: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    words = TextArray.of(word_array)
    tokens = vocabulary.byte_ids[words.data]
    is_added = pc.is_in(word_array, pa.array(vocabulary.added_ids.keys(), pa.binary()))
    added_idx = np.flatnonzero(is_added)
    tokens[concat_ranges(words.offsets[added_idx], words.lengths[added_idx])] = (
        TOMBSTONE
    )
    tokens[words.offsets[added_idx]] = [
        vocabulary.added_ids[word_array[i].as_py()] for i in added_idx
    ]

    ids, counts = PairIndex(tokens, words.offsets, vocabulary.merges).merge_all()
    return TextArray.of_numbers(
        ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(counts)
    ).to_arrow()


def _decode(packed: TextArray, token_bytes: pa.Array) -> pa.Array:
    if (packed.offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError(f"packed ids must be {TOKEN_ID_DTYPE.itemsize} bytes each")
    ids = packed.data.view(TOKEN_ID_DTYPE)
    in_vocab = ids < len(token_bytes)
    counts = sums(in_vocab, packed.offsets // TOKEN_ID_DTYPE.itemsize)
    return gather_and_concat(token_bytes, ids[in_vocab], lengths_to_offsets(counts))
