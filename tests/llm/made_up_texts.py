"""Synthetic test texts containing duplicates and edge-case characters."""

from __future__ import annotations

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n\v\f",
    "a",
    "One two",
    "ONE\ttwo",
    "É é İ ß ΟΔΟΣ é ́x",
    "1234 5678 !!! ... ²Ⅳ",
    "no break em\u0085next\u001cfile line　wide",
    "\x00\x00\x00 nul \x00",
    "日本語のテキスト、句読点。😀😀 𝔘𝔫𝔦",
    "it's we're  I'll 'tis ''s don't!'ve 'S\n'd",
    "before<|endoftext|>after <|endoftext|> <|startoftext|><|endoftext",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a" * 301,
    "a" * 301,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri so mu ké lo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    separators = rng.choices([" ", ", ", ".\n"], [20, 2, 1], k=n_words)
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1, "xa yo zu wi")
    return " ".join(words)


def corpus(seed: int = 0) -> list[str | None]:
    """Generate unique texts, near-duplicate clusters, an edit chain and texts sharing a passage."""
    texts = [generate_text(seed + i, 30 + 7 * i) for i in range(30)]
    texts += [apply_random_edits(texts[i % 5 + 8], i, i % 7) for i in range(60)]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 100 + step, 2))
    passage = generate_text(seed + 200, 70)
    texts += [
        f"{generate_text(300 + n, n % 14)} {passage} {generate_text(400 + n, n % 9)}"
        for n in range(60)
    ]
    texts += EDGE_CASE_TEXTS
    random.Random(seed).shuffle(texts)
    return texts
