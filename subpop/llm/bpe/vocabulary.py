"""Lookup tables for a byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from subpop.llm.bpe.pair_index import MergeTable


class Vocabulary(NamedTuple):
    byte_ids: np.ndarray
    merges: MergeTable
    token_bytes: pa.Array
    added_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a local tokenizer file, raising ``ValueError`` if it uses unsupported features."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = spec["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        added_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in added_ids.items()}
        return cls(
            np.array([vocab[char] for char in alphabet], np.int32),
            MergeTable.of(rules),
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            added_ids,
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: visible Latin-1 to itself, the rest to U+0100 onward."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 0x20
            else chr(next(fallback_code_points))
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
