r"""Pre-tokenize texts into words. Byte-level BPE merges never cross word boundaries.

Each added token is a separate word. The text between them is split according to this pattern,
vectorized by comparing each character with its neighbours:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from subpop.llm.arrays import changes, concat_ranges
from subpop.llm.texts import TextArray, map_code_points

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


def word_starts(texts: TextArray, added_tokens: Collection[bytes]) -> np.ndarray:
    """Return a mask of the bytes that start a word."""
    added_spans = _find_added_tokens(texts, added_tokens)
    segments = TextArray(texts.data, np.union1d(texts.offsets, added_spans))
    is_start = texts.data & 0xC0 != 0x80
    is_start[is_start.copy()] = _starts(*segments.code_points())
    is_start[
        concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    return is_start


def _find_added_tokens(texts: TextArray, tokens: Collection[bytes]) -> np.ndarray:
    data, spans = texts.data.tobytes(), []
    if present := sorted(
        (token for token in tokens if token in data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in pairwise(texts.offsets):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    char_classes = map_code_points(code_points, _classify_character, np.uint8)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[offsets] = True
    is_start = np.append(changes(char_classes), True) | is_boundary

    # The last character of a whitespace run is its own word, but a space prefixes the next word.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, char in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(char)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[:-1]
