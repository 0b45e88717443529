"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import hashlib
import random
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import col

from subpop.llm import jobs
from subpop.llm.secret_scan import (
    ALLOW_LIST,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.llm import brute_force
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, generate_text

TOKEN = "q7Zk2LmX9vRb4TnW8yHc1JdF"
ACCESS_KEY = "AKIA" + "Q7ZK2LMX9VRB4TNW"
HEX_SECRET = "3f9a1c7e5b2d8046f1e9a3c7"


def collect_secrets(docs_of, texts, **options):
    return [
        row.secrets for row in sorted(find_secrets(docs_of(texts), **options).collect())
    ]


def test_pattern_findings_match_brute_force(docs_of):
    fragments = [
        "Token",
        "apiKey",
        "PASSWD",
        "ſecret",
        ": ",
        "=",
        "'",
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += [HEX_SECRET, HEX_SECRET[1:], ACCESS_KEY, ACCESS_KEY[:-1]]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        generate_text(0, 100_000) + " é secret=abcdef" * 20_000,
    ]
    for text, findings in zip(texts, collect_secrets(docs_of, texts)):
        pattern_spans = [span for span in findings if span.kind != "entropy"]
        assert pattern_spans == brute_force.find_secrets_by_pattern(text)


def test_max_window_entropy_matches_brute_force(docs_of):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdef", [9, 5, 2, 1, 1, 1], k=k)) for k in range(1, 90)
    ]
    entropy_df = docs_of(texts).select(
        "text", max_window_entropy(col("text"), "abcdef", 8)
    )
    for text, entropy in entropy_df.collect():
        assert entropy == pytest.approx(brute_force.peak_entropy(text, 8), abs=1e-9)


def test_flags_random_strings_but_not_structured_or_allow_listed_ones(docs_of):
    secret_texts = [
        TOKEN,
        HEX_SECRET.upper(),
        TOKEN.lower(),
        "A" * 300 + TOKEN + "A" * 300,
    ]
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "org/apache/spark/sql/v2/DataFrameWriter",
        "THE_QUICK_BROWN_FOX_JUMPS_OVER",
        "3f9a1c7e-5b2d-8046-f1e9-a3c7d4b60852",
        "31415926535897932384626433",
        "a1" * 9 + "zz",
        TOKEN + "EXAMPLE",
        TOKEN[:19],
        "Word" * 100_000,
    ]
    findings = collect_secrets(
        docs_of, [f"é {text}." for text in secret_texts + benign_texts]
    )
    entropy_spans = [
        [span[1:] for span in spans if span.kind == "entropy"] for spans in findings
    ]
    assert entropy_spans == [[(2, 2 + len(text))] for text in secret_texts] + [
        []
    ] * len(benign_texts)


def test_high_recall_on_random_tokens(docs_of):
    rng = random.Random(2)
    tokens = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(500)]
    assert sum(map(bool, collect_secrets(docs_of, tokens))) >= 490


def test_allow_list_suppresses_only_entropy_findings(docs_of):
    [findings] = collect_secrets(
        docs_of, [f"{TOKEN} {ACCESS_KEY}"], allow_list=[*ALLOW_LIST, "(?i)q7zk"]
    )
    assert findings == [("access", 25, 45)]


def test_masking_replaces_merged_spans_and_preserves_other_content(crowded):
    clean_texts = [
        text
        for text in EDGE_CASE_TEXTS
        if not brute_force.find_secrets_by_pattern(text)
    ]
    texts = [
        f"😀 token='{HEX_SECRET}' é {TOKEN}",
        f"{ACCESS_KEY}{HEX_SECRET} and",
        *clean_texts,
    ]
    masked_df = mask_secrets(crowded(texts, "secrets"), mask="#")
    assert [row.text for row in sorted(masked_df.collect())] == [
        "😀 #' é #",
        "# and",
        *clean_texts,
    ]
    assert crowded.untouched(rescanned_df := find_secrets(masked_df))
    assert not any(row.secrets for row in rescanned_df.collect())
    assert mask_secrets(crowded([])).collect() == []


def test_job_on_sample_data_uses_no_python_udfs(spark, sample_dir, sample_texts):
    scanned_df = jobs.scan_for_secrets(spark, sample_dir)
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()
    rows = scanned_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        spans = brute_force.find_secrets_by_pattern(sample_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)
