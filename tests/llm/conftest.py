from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def docs_of(table):
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential ids starting at 0."""
    return lambda texts: table(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture
def crowded(table):
    """Create documents with extra columns whose names collide with the operators' internal ones."""
    names = [
        "row",
        "given",
        "doc",
        "key",
        "id",
        "other",
        "content",
        "cell",
        "lot",
        "_salt",
        "a.b",
    ]

    def make_docs(texts, *extra_names):
        extra_cols = [*names, *extra_names]
        schema = ", ".join(
            ["doc_id bigint", "text string", *(f"`{n}` string" for n in extra_cols)]
        )
        return table(
            [(doc_id, text, *extra_cols) for doc_id, text in enumerate(texts)], schema
        )

    make_docs.untouched = lambda df: all(
        row[name] == name for row in df.collect() for name in names
    )
    return make_docs
