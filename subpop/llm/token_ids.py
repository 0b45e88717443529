"""Helpers for token ids, packed into one binary value per row as little-endian uint32."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col

from subpop.llm.texts import TextArray, map_texts

TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def unpack_ids(ids_col: str) -> Column:
    """Unpack binary token ids into an ``array<int>``, treating null as empty."""

    def unpack(packed: TextArray) -> pa.Array:
        return pa.ListArray.from_arrays(
            packed.offsets // TOKEN_ID_DTYPE.itemsize, packed.data.view("<i4")
        )

    return map_texts(col(ids_col), unpack, "array<int>")


def gather_and_concat(
    values: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Gather binary ``values`` at ``indices`` and concatenate each group delimited by ``offsets``."""
    gathered = TextArray.of(values.take(indices))
    return TextArray(gathered.data, gathered.offsets[offsets]).to_arrow()
