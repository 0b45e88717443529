import re
import zlib
from collections import Counter

import numpy as np
import pytest

from subpop.llm import jobs
from subpop.llm.language import HypervectorSpace, identify_language, learn_profiles
from subpop.llm.tables import read_documents
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, generate_text

# Synthetic languages; the first two differ only in letter order.
SYLLABLES = {"ab": "ta ne ri so", "ba": "at en ir os", "cy": "да не ко ру"}


@pytest.fixture
def learn(table):
    schema = "lang string, text string"
    return lambda rows, **options: learn_profiles(table(rows, schema), **options)


def reference_vector(text, space):
    padded = "\0" + "\0".join(re.findall(r"[^\W\d_]+", text.lower())) + "\0"
    total = np.zeros(space.dimensions)
    for trigram, count in Counter(zip(padded, padded[1:], padded[2:])).items():
        letter_vectors = 1.0 - 2 * np.unpackbits(
            space.letter_bits(np.array([*map(ord, trigram)])), axis=1
        )
        total += (
            count.bit_length()
            * np.roll(letter_vectors[0], 16)
            * np.roll(letter_vectors[1], 8)
            * letter_vectors[2]
        )
    return total


def test_prototypes_and_scores_match_reference_binding_and_bundling(learn, docs_of):
    texts = [generate_text(seed, 300) for seed in range(3)]
    query = "Ta ké, 42 NERI!"
    profiles = learn(
        [("xx", text) for text in texts], space=HypervectorSpace(256, seed=5)
    )
    prototype = sum(reference_vector(text, profiles.space) for text in texts)
    prototype /= np.linalg.norm(prototype)
    assert profiles.prototypes[0] == pytest.approx(prototype)
    vector = reference_vector(query, profiles.space)
    score = identify_language(docs_of([query]), profiles).first().score
    assert score == pytest.approx(vector @ prototype / np.linalg.norm(vector))


def test_classifies_unseen_documents_using_full_text(learn, docs_of):
    profiles = learn(
        [
            (lang, generate_text(0, 400, syllables))
            for lang, syllables in SYLLABLES.items()
        ]
    )
    lang_by_text = {
        generate_text(n, 15, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for n in range(1, 20)
    }
    lang_by_text[
        generate_text(1, 2000, SYLLABLES["ab"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["cy"])
    ] = "cy"
    predictions = identify_language(docs_of(lang_by_text), profiles).collect()
    assert {row.text: row.lang_pred for row in predictions} == lang_by_text


def test_edge_case_rows_and_tie_breaking(learn, crowded):
    profiles = learn(
        [("b", "same"), ("a", "same"), (None, "other"), ("c", None), ("d", "123")]
    )
    assert profiles.languages == ["a", "b"]
    predictions_df = identify_language(
        crowded([*EDGE_CASE_TEXTS, "́"], "lang_pred", "score"), profiles
    )
    assert crowded.untouched(predictions_df)
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ("a" if has_letter else "und")
        assert 0 <= row.score <= has_letter


def test_empty_input_and_too_many_labels(learn, docs_of):
    empty_profiles = learn([])
    assert identify_language(docs_of(["text"]), empty_profiles).first()[2:] == (
        "und",
        0,
    )
    assert identify_language(docs_of([]), empty_profiles).collect() == []
    with pytest.raises(ValueError, match="more than 2"):
        learn([(lang, "text") for lang in "abc"], max_languages=2)


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    rows = jobs.predict_languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
