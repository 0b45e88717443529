"""Tokenize text with the ``tokenizers`` library, optionally caching the ids of each distinct word."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from subpop.llm.arrays import lengths_to_offsets
from subpop.llm.texts import TextArray, map_texts, release_memory, sanitize_text
from subpop.llm.token_ids import TOKEN_ID_DTYPE, gather_and_concat

_CHUNK_BYTES = 3 << 20
_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 256


def tokenize(
    docs: DataFrame, tokenizer_path: str, text: str = "text", word_by_word: bool = False
) -> DataFrame:
    """Add ``ids``, the packed token ids of the whole text, without special tokens or truncation.

    ``word_by_word`` is several times faster. It produces the same ids for a tokenizer that splits
    on whitespace and discards it, and must not be set for any other. The tokenizer file is read on
    the driver. A null or empty text has no ids, duplicate rows get identical results, and empty
    input yields empty output.
    """
    spec = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"spec": spec})

    def encode(texts: TextArray) -> pa.Array:
        # Workers keep broadcast values across tasks, so the encoder and its word cache are reused.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["spec"])
        return (
            state["encoder"].by_word(texts)
            if word_by_word
            else state["encoder"].whole(texts)
        )

    return docs.withColumn(
        "ids", map_texts(sanitize_text(text), encode, "binary", _CHUNK_BYTES)
    )


def _dictionary_encode_words(texts: TextArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as a dictionary-encoded array, and each text's offset into it."""
    is_space = texts.spaces()
    spans = texts.split(is_space)
    words = TextArray(
        texts.data[~is_space], lengths_to_offsets(spans.ends - spans.starts)
    )
    return words.to_arrow().dictionary_encode(), spans.offsets


class _CachingEncoder:
    """A tokenizer with a word-to-ids cache that stops growing at a fixed size."""

    def __init__(self, spec: str) -> None:
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())

    def whole(self, texts: TextArray) -> pa.Array:
        strings = texts.to_arrow().cast(pa.string()).to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def by_word(self, texts: TextArray) -> pa.Array:
        encoded_words, offsets = _dictionary_encode_words(texts)
        release_memory()
        ids = self._recall(encoded_words.dictionary)
        release_memory()
        return gather_and_concat(ids, encoded_words.indices, offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, tokenizing only the cache misses."""
        # Hashing the smaller input and probing it with the larger cache is cheaper than the reverse.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        is_new = np.ones(len(words), bool)
        is_new[word_indices[is_hit]] = False
        new_words = words.filter(is_new)

        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._ask(new_words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids = pa.concat_arrays([self._ids.filter(is_hit), *new_ids])
        if self._words.nbytes + self._ids.nbytes < _MEMO_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(
            np.argsort(np.append(word_indices[is_hit], np.flatnonzero(is_new)))
        )

    def _ask(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return TextArray.of_numbers(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(token_counts)
        ).to_arrow()
