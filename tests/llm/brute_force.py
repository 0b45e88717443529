"""Naive reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(texts: dict, width: int) -> list[tuple]:
    shingles = {doc: shingle_set(text, width) for doc, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 80 * len(shingles[a] | shingles[b])
    ]
    group_ids = connected_components(shingles, edges)
    return sorted(
        (doc, len(shingles[doc]), group_ids[doc], doc == group_ids[doc])
        for doc in shingles
    )


def find_repeated_spans(rows: list[tuple], length: int) -> list[list[tuple[int, int]]]:
    contents = [
        (doc, b"" if doc is None else (text or "").encode()) for doc, text in rows
    ]
    min_doc_by_window = {}
    for doc, content in contents:
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            min_doc_by_window[window] = min(doc, min_doc_by_window.get(window, doc))
    spans = []
    for doc, content in contents:
        mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if min_doc_by_window[content[start : start + length]] < doc:
                mask[start : start + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", mask)])
    return spans


def base_metrics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(string: str, window: int) -> float:
    histograms = (
        Counter(string[i : i + window]).values()
        for i in range(len(string) - window + 1)
    )
    entropies = (
        sum(n / window * math.log2(window / n) for n in counts) for counts in histograms
    )
    return max(entropies, default=0.0)
