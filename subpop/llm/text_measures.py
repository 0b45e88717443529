"""Per-text metrics, computed in a single pass and used to define quality rules."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from subpop.llm.arrays import changes, mix, parent_indices, sums
from subpop.llm.texts import (
    Spans,
    TextArray,
    map_code_points,
    map_texts,
    sanitize_text,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

TEXT_METRICS = {
    "n_words": "stretches without ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_capitals": "upper-case letters",
    "n_letters": "letters and their marks",
    "n_garbled": "control, private-use and replacement characters",
    "n_lines": "lines with a word, split at line feeds",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} words that occur more than once",
    "n_stutters": "words that equal the one before",
}

_SPACE, _SYMBOL, _CAPITAL, _OTHER_LETTER, _GARBLED, _OTHER = _KINDS = range(6)


def text_metrics(text: str | Column) -> Column:
    """Return a struct of all ``TEXT_METRICS``. Every metric is 0 for a null or empty text.

    Words, lines and windows are compared by their 64-bit hashes.
    """
    return map_texts(
        sanitize_text(text),
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in TEXT_METRICS),
    )


def _compute_metrics(texts: TextArray) -> pa.Array:
    words = texts.words()
    counts = (
        _character_counts(texts)
        | _line_counts(texts, words)
        | _word_counts(texts, words)
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in TEXT_METRICS], list(TEXT_METRICS)
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return _SPACE
    if character in SYMBOLS:
        return _SYMBOL
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _OTHER_LETTER
    return _GARBLED if category in ("Cc", "Co") or character == "�" else _OTHER


def _character_counts(texts: TextArray) -> dict[str, np.ndarray]:
    code_points, offsets = texts.code_points()
    bins = parent_indices(offsets) * len(_KINDS) + map_code_points(
        code_points, _classify_character, np.uint8
    )
    counts = (
        np.bincount(bins, minlength=len(texts) * len(_KINDS)).reshape(len(texts), -1).T
    )
    return {
        "word_chars": np.diff(offsets) - counts[_SPACE],
        "n_symbols": counts[_SYMBOL],
        "n_capitals": counts[_CAPITAL],
        "n_letters": counts[_CAPITAL] + counts[_OTHER_LETTER],
        "n_garbled": counts[_GARBLED],
    }


def _line_counts(texts: TextArray, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.split(texts.data == ord("\n"))
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    hashes = texts.hashes(lines)[has_words]
    text_indices = parent_indices(lines.offsets)[has_words]
    is_duplicate = ~changes(text_indices, hashes[np.lexsort((hashes, text_indices))])
    return {
        "n_lines": sums(has_words, lines.offsets),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
    }


def _word_counts(texts: TextArray, words: Spans) -> dict[str, np.ndarray]:
    hashes = texts.hashes(words)
    ngram_hashes, text_indices, ngram_starts = window_hashes(
        hashes, words.offsets, REPEAT_WINDOW
    )
    ngram_hashes += mix(text_indices.view(np.uint64))
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~changes(ngram_hashes[order]))
    repeat_starts = ngram_starts[
        order[np.append(duplicate_indices, duplicate_indices - 1)]
    ]
    in_repeat = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True
    return {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": sums(in_repeat, words.offsets),
        "n_stutters": sums(
            ~changes(hashes, parent_indices(words.offsets)), words.offsets
        ),
    }
