"""Find and mask credentials, by known shapes and by entropy, with built-in expressions only.

Besides the ``SHAPES``, every long stretch of token characters is a candidate. It is a secret if,
for a character class that holds all of it, some window reaches that class's Shannon entropy, unless
the allow-list matches it. The allow-list never suppresses a known shape.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    instr,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from subpop.llm.expressions import map_gaps, let, merge_spans, positions, prefix_sums
from subpop.llm.texts import sanitize_text


class SecretPattern(NamedTuple):
    """A match of ``pattern`` is a secret if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    def accepts(self, match: Column) -> Column:
        return F.length(regexp_extract(match, self.pattern, self.group)) >= self.least


class CharacterClass(NamedTuple):
    """Strings over ``alphabet`` look random from ``bits`` a character in a ``window``."""

    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
ENTROPY = "entropy"

CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"

# From narrow to wide; a candidate is judged by the first class that holds it.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 20, 3.0),
    CharacterClass(ascii_uppercase + digits, 20, 3.5),
    CharacterClass(ascii_lowercase + digits, 20, 3.5),
    CharacterClass(ascii_letters + digits + "+/_-", 20, 3.8),
)

_WORD = "[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])"
_SEPARATOR_AND_VERSION = "[+/_-](?:[A-Za-z]?[0-9]*+(?![A-Za-z]))?"

# Words, names and paths; numbers; UUIDs; placeholders and spelled-out alphabets.
ALLOW_LIST = (
    f"^(?:{_WORD}|{_SEPARATOR_AND_VERSION})++[0-9]*$",
    "^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "(?i)example|placeholder|changeme|abcdefgh|01234567",
)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: ``(kind, start, end)`` in code points, end exclusive, by start and kind.

    A span is a whole match, so that of an assignment includes the name. Spans of different kinds
    may overlap. ``allow_list`` holds Java regular expressions that are searched in a candidate.
    Each row is scanned by itself and to its end: a null or empty text has no secrets, repeated rows
    get equal results, and no rows give no rows.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(sanitize_text(text), classes, allow_list)
    )


def mask_secrets(
    docs: DataFrame,
    text: str = "text",
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Put ``mask`` in place of each run of spans that :func:`find_secrets` finds.

    All rows stay, and a text without secrets is unchanged, be it null or empty.
    """

    def masked(spans: Column) -> Column:
        def outside(characters: Column) -> Column:
            def piece(position: Column, length: Column) -> Column:
                return array_join(F.slice(characters, position, length), "")

            return let(
                merge_spans(spans), lambda runs: map_gaps(runs, size(characters), piece)
            )

        kept = let(split(sanitize_text(text), ""), outside)
        return when(size(spans) > 0, array_join(kept, mask)).otherwise(col(text))

    return docs.withColumn(
        text, let(_find_secret_spans(sanitize_text(text), classes, allow_list), masked)
    )


def max_window_entropy(string: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits a character, of a window of a string over ``alphabet``.

    The entropy of a window is ``log2(w) - sum(c * log2(c)) / w`` over its character counts. A step
    changes two counts, and the sum by two table entries. A string shorter than the window has 0.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    gains = lit([after - before for before, after in zip(terms, terms[1:])])

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def slide(codes: Column, before: Column, at: Column) -> Column:
        entering = codes[at]
        leaving = coalesce(get(codes, at - window), lit(-1))
        counts = before["counts"]
        total = (
            before["total"]
            - when(leaving >= 0, gains[counts[leaving] - 1]).otherwise(0.0)
            + gains[counts[entering] - (leaving == entering).cast("int")]
        )

        def recount(count: Column, code: Column) -> Column:
            return (
                count + (code == entering).cast("int") - (code == leaving).cast("int")
            )

        counts = transform(counts, recount)
        return state(
            counts, total, F.least(before["lowest"], when(at >= window - 1, total))
        )

    empty = state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(terms[window]))
    last = let(
        transform(split(string, ""), lambda letter: instr(lit(alphabet), letter) - 1),
        lambda codes: aggregate(
            positions(codes), empty, lambda now, at: slide(codes, now, at)
        ),
    )
    return (terms[window] - last["lowest"]) / window


def _is_high_entropy(
    candidate: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    allowed = reduce(
        lambda found, rule: found | candidate.rlike(rule), allow_list, lit(False)
    )
    verdict = when(allowed, False)
    for alphabet, window, bits in classes:
        belongs = translate(candidate, alphabet, "") == ""
        verdict = verdict.when(
            belongs, max_window_entropy(candidate, alphabet, window) >= bits
        )
    return verdict.otherwise(False)


def _find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    searches = [(shape.pattern, shape.accepts) for shape in SECRET_PATTERNS]
    searches.append(
        (CANDIDATE_PATTERN, lambda match: _is_high_entropy(match, classes, allow_list))
    )
    kinds = lit([*(shape.kind for shape in SECRET_PATTERNS), ENTROPY])

    def search(whole: Column) -> Column:
        return concat(*(_spans(whole, rank, *how) for rank, how in enumerate(searches)))

    def named(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return struct(kinds[span["rank"]].alias("kind"), start, end)

    return transform(sort_array(let(text, search)), named)


def _spans(
    text: Column, rank: int, pattern: str, accepts: Callable[[Column], Column]
) -> Column:
    """Where the accepted matches lie, from the lengths of all matches and of the gaps between."""

    def span(match: Column, end: Column) -> Column:
        start = (end - match["length"]).alias("start")
        found = struct(start, lit(rank).alias("rank"), end.alias("end"))
        return when(match["accepted"], found)

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = F.filter(zip_with(matches, prefix_sums(steps), span), isnotnull)
        return when(array_contains(matches["accepted"], True), spans).otherwise(array())

    def judged(match: Column) -> Column:
        return struct(F.length(match).alias("length"), accepts(match).alias("accepted"))

    return let(transform(regexp_extract_all(text, lit(pattern), 0), judged), locate)
