"""Rule-based quality filtering that scans the text once and records the results in a ledger.

The ledger stores each document's text metrics and a bitmask of the rules it fails. A policy decides
from that bitmask whether to keep the document, so policies can be revised, compared and ablated
without rereading the text.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from enum import IntFlag
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from subpop.llm.text_measures import TEXT_METRICS, text_metrics
from subpop.sources.tables import write_table


class QualityRule(IntFlag):
    """Bit flags for ``failures``. Stored ledgers depend on them, so a changed rule needs a new bit."""

    TOO_SHORT = 1 << 0
    REPEATED_PASSAGES = 1 << 1
    REPEATED_LINES = 1 << 2
    STUTTERING = 1 << 3
    MANY_SYMBOLS = 1 << 4
    SHOUTING = 1 << 5
    FEW_LETTERS = 1 << 6
    GARBLED = 1 << 7
    ODD_WORD_LENGTH = 1 << 8
    SHORT_LINES = 1 << 9


FAILURE_CONDITIONS = {
    QualityRule.TOO_SHORT: "n_words < 20",
    QualityRule.REPEATED_PASSAGES: "100 * n_repeat_words > 30 * n_words",
    QualityRule.REPEATED_LINES: "100 * n_dup_lines > 30 * n_lines",
    QualityRule.STUTTERING: "100 * n_stutters > 25 * n_words",
    QualityRule.MANY_SYMBOLS: "100 * n_symbols > 10 * n_words",
    QualityRule.SHOUTING: "100 * n_capitals > 60 * n_letters",
    QualityRule.FEW_LETTERS: "100 * n_letters < 50 * word_chars",
    QualityRule.GARBLED: "100 * n_garbled > 2 * word_chars",
    QualityRule.ODD_WORD_LENGTH: "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    QualityRule.SHORT_LINES: "n_words < 3 * n_lines",
}

BASE_RULES = QualityRule.TOO_SHORT | QualityRule.REPEATED_PASSAGES

# These rules give false positives on song refrains, languages written without spaces, and poetry.
_WARNING_RULES = (
    QualityRule.REPEATED_LINES | QualityRule.ODD_WORD_LENGTH | QualityRule.SHORT_LINES
)


class QualityPolicy(NamedTuple):
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` warning rules."""

    version: int
    fatal: QualityRule
    warnings: QualityRule = QualityRule(0)
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        warning_count = bit_count(failures.bitwiseAND(int(self.warnings)))
        return ~fails_any(failures, self.fatal) & (warning_count <= self.tolerated)


BASE_POLICY = QualityPolicy(1, BASE_RULES)
CURRENT_POLICY = QualityPolicy(2, ~_WARNING_RULES, _WARNING_RULES, tolerated=1)


def fails_any(failures: Column, rules: QualityRule) -> Column:
    """Check whether any of ``rules`` is set in the ``failures`` bitmask."""
    return failures.bitwiseAND(int(rules)) != 0


def evaluate_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``TEXT_METRICS`` columns and ``failures``, a bitmask of the failed rules.

    Each row is evaluated independently on its full text, so duplicate rows get identical results
    and empty input produces empty output. Null or empty text has 0 for every metric and fails only
    ``TOO_SHORT``.
    """
    failure_bits = [
        when(expr(condition), int(rule)).otherwise(0)
        for rule, condition in FAILURE_CONDITIONS.items()
    ]
    return (
        docs.withColumn("failures", text_metrics(text))
        .withColumns({name: col("failures")[name] for name in TEXT_METRICS})
        .withColumn("failures", reduce(operator.add, failure_bits).cast("bigint"))
    )


def write_ledger(
    docs: DataFrame, path: str, keys: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Write each row's ``keys``, ``failures`` and text metrics to ``path`` and return the table."""
    return write_table(
        evaluate_rules(docs, text).select(*keys, "failures", *TEXT_METRICS), path
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` and ``policy_version`` columns."""
    policy_columns = {
        "kept": policy.keeps(col("failures")),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(policy_columns)


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``policy``, with their original columns."""
    evaluated_df = evaluate_rules(
        docs.select(struct("*").alias("row"), col(text).alias("text"))
    )
    return apply_policy(evaluated_df, policy).filter("kept").select("row.*")


def ablate_rules(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report the impact of each rule under ``policy``, one row per rule.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained`` count
    the rejected documents, and their words, that would be kept without it. ``fails_with`` is a
    bitmask of the other rules failed by any document that fails this one, and ``implies`` of those
    failed by all such documents. All values are zero for an empty ledger.
    """
    failure_counts = ledger.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failures = col("failures")

    def build_rule_stats(rule: QualityRule) -> Column:
        fails_rule = fails_any(failures, rule)
        other_failures = failures.bitwiseAND(~int(rule))
        is_regained = policy.keeps(other_failures) & ~policy.keeps(failures)
        aggregations = {
            "n_failed": F.sum(when(fails_rule, col("docs"))),
            "n_regained": F.sum(when(is_regained, col("docs"))),
            "words_regained": F.sum(when(is_regained, col("words"))),
            "fails_with": bit_or(when(fails_rule, other_failures)),
            "implies": bit_and(when(fails_rule, other_failures)),
        }
        stat_columns = [
            zeroifnull(agg_expr).alias(name) for name, agg_expr in aggregations.items()
        ]
        return struct(lit(rule.name.lower()).alias("rule"), *stat_columns)

    return failure_counts.agg(
        array(*map(build_rule_stats, QualityRule)).alias("effects")
    ).select(inline("effects"))
