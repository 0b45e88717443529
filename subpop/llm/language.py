"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram vector binds (multiplies) its letter
vectors, each rotated by its distance from the end of the trigram. A text vector bundles (sums) its
trigram vectors, and a language prototype bundles its text vectors. Each text is assigned the
language whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from subpop.llm.arrays import GOLDEN_RATIO_64, changes, mix, parent_indices, runs
from subpop.llm.texts import TextArray, map_code_points, map_texts, sanitize_text

UNDETERMINED = "und"

# Together these limit a chunk to 768 texts, since a vector is allocated for each text.
_CHUNK_BYTES, _ROW_BYTES = 768 * 1024, 1024
_TRIGRAM_BATCH_SIZE = 512
_PARTIAL_SUMS = 64
_BUNDLE_SCHEMA = "lang string, vector binary"
_PREDICTION_SCHEMA = "lang string, score double"


class HypervectorSpace(NamedTuple):
    """Letter vectors generated from a seed, so any script is supported without storing them."""

    dimensions: int = 2048
    seed: int = 0

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return one row of packed bits per code point; a set bit represents -1."""
        seeds = mix(
            (code_points.astype(np.uint64) + np.uint64(self.seed << 21))
            * GOLDEN_RATIO_64
        )
        increments = (
            np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return mix(seeds[:, None] + increments).view(np.uint8)


class LanguageProfiles(NamedTuple):
    """One unit-norm prototype vector per language, in the same order as ``languages``."""

    languages: list[str]
    prototypes: np.ndarray
    space: HypervectorSpace


def learn_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = 4096,
) -> LanguageProfiles:
    """Train one prototype per language by summing the vectors of its texts.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    Sums are integers, so the result is independent of partitioning. The prototypes are sent to
    every executor, so more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    if space.dimensions < 64 or space.dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    labelled_df = docs.filter(col(lang).isNotNull()).select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    bundles_df = (
        labelled_df.mapInArrow(
            lambda batches: _sum_bundles(_bundle_by_language(batches, space)),
            _BUNDLE_SCHEMA,
        )
        .repartition("lang", pmod(xxhash64("vector"), lit(_PARTIAL_SUMS)))
        .mapInArrow(_merge, _BUNDLE_SCHEMA)
        .repartition("lang")
        .mapInArrow(_merge, _BUNDLE_SCHEMA)
    )
    rows = bundles_df.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"{lang} has more than {max_languages} different values")
    vectors = np.array(
        [np.frombuffer(row.vector, np.int64) for row in rows], np.float64
    )
    vectors = vectors.reshape(len(rows), space.dimensions)
    prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles([row.lang for row in rows], prototypes, space)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

    Predictions use the full text and no other column. Texts that are null, empty or have no letters
    get ``und`` with score 0, as do all texts if ``profiles`` has no languages. Ties are broken by
    language name. Duplicate rows get identical results, and empty input produces empty output.
    """
    predict = partial(_nearest, profiles=profiles)
    prediction = map_texts(
        sanitize_text(text), predict, _PREDICTION_SCHEMA, _CHUNK_BYTES, _ROW_BYTES
    )
    fields = {"lang_pred": col("lang_pred")["lang"], "score": col("lang_pred")["score"]}
    return docs.withColumn("lang_pred", prediction).withColumns(fields)


def bundle_texts(
    texts: TextArray, group_ids: np.ndarray, space: HypervectorSpace
) -> np.ndarray:
    """Sum the text vectors by group id, returning one vector per group.

    Texts are lowercased, and separators between words are collapsed to a single space. A trigram
    that occurs n times in a text has weight ``1 + floor(log2(n))``, so repeated phrases do not
    dominate the vector.
    """
    alphabet, trigram_ids, text_ids, counts = _count_trigrams(texts)
    letter_vectors = space.letter_bits(alphabet)
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
    weights = np.frexp(counts)[1]
    rows = group_ids[text_ids]
    offsets = runs(trigram_ids)
    columns = parent_indices(offsets)

    vectors = np.zeros((group_ids.max() + 1, space.dimensions))
    for start in range(0, len(offsets) - 1, _TRIGRAM_BATCH_SIZE):
        batch_offsets = offsets[start : start + _TRIGRAM_BATCH_SIZE + 1]
        width = len(batch_offsets) - 1
        batch = slice(batch_offsets[0], batch_offsets[-1])
        a, b, c = np.unravel_index(
            trigram_ids[batch_offsets[:-1]], (len(alphabet),) * 3
        )
        trigram_bits = rotated[0][a] ^ rotated[1][b] ^ rotated[2][c]
        signs = 1 - 2 * np.unpackbits(trigram_bits, axis=1).view(np.int8)
        flat_indices = rows[batch] * width + columns[batch] - start
        weight_matrix = np.bincount(
            flat_indices, weights[batch], len(vectors) * width
        ).reshape(-1, width)
        vectors += weight_matrix.astype(np.float32) @ signs.astype(np.float32)
    return vectors


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _count_trigrams(
    texts: TextArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and ``(trigram id, text id, count)`` arrays, sorted by trigram.

    Texts with no letters are excluded.
    """
    code_points, offsets = texts.code_points()
    folded = np.insert(
        map_code_points(code_points, _fold_case, np.int32),
        np.repeat(offsets, 2)[1:-1],
        0,
    )
    text_ids = parent_indices(offsets + 2 * np.arange(len(offsets)))
    mask = (folded != 0) | changes(folded, text_ids)
    folded, text_ids = folded[mask], text_ids[mask]

    is_present = np.bincount(folded) > 0
    alphabet = np.flatnonzero(is_present)
    symbols = (np.cumsum(is_present) - 1)[folded]
    trigram_ids = (symbols[:-2] * len(alphabet) + symbols[1:-1]) * len(
        alphabet
    ) + symbols[2:]
    keys = (trigram_ids * len(texts) + text_ids[2:])[text_ids[:-2] == text_ids[2:]]
    keys, counts = np.unique(keys, return_counts=True)
    trigram_ids, text_ids = np.divmod(keys, len(texts))

    is_letter = np.array([chr(code_point).isalpha() for code_point in alphabet])
    has_letter = np.zeros(len(texts), bool)
    has_letter[text_ids[is_letter[trigram_ids // len(alphabet) % len(alphabet)]]] = True
    mask = has_letter[text_ids]
    return alphabet, trigram_ids[mask], text_ids[mask], counts[mask]


def _bundle_by_language(
    batches: Iterator[pa.RecordBatch], space: HypervectorSpace
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        labels = batch["lang"]
        for texts in TextArray.of(batch["text"]).chunks(_CHUNK_BYTES, _ROW_BYTES):
            chunk_labels = labels[: len(texts)].dictionary_encode()
            labels = labels[len(texts) :]
            vectors = bundle_texts(
                texts, chunk_labels.indices.to_numpy(), space
            ).astype(np.int64)
            yield from zip(chunk_labels.dictionary.to_pylist(), vectors)


def _sum_bundles(bundles: Iterable[tuple[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for language, vector in bundles:
        totals[language] += vector
    for language, total in totals.items():
        if total.any():
            yield pa.record_batch({"lang": [language], "vector": [total.tobytes()]})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return _sum_bundles(
        (row["lang"], np.frombuffer(row["vector"], np.int64)) for row in rows
    )


def _nearest(texts: TextArray, profiles: LanguageProfiles) -> pa.Array:
    label_ids = np.full(len(texts), len(profiles.languages))
    scores = np.zeros(len(texts))
    if profiles.languages:
        vectors = bundle_texts(texts, np.arange(len(texts)), profiles.space)
        norms = np.linalg.norm(vectors, axis=1)
        is_nonzero = norms > 0
        similarities = (
            vectors[is_nonzero] @ profiles.prototypes.T / norms[is_nonzero, None]
        )
        label_ids[is_nonzero], scores[is_nonzero] = similarities.argmax(
            axis=1
        ), similarities.max(axis=1)
    labels = pa.array([*profiles.languages, UNDETERMINED]).take(label_ids)
    # Round off floating-point noise, which varies with the number of texts in the matrix product.
    return pa.StructArray.from_arrays(
        [labels, scores.clip(0, 1).round(9)], ["lang", "score"]
    )
