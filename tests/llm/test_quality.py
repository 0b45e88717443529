import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from subpop.llm import jobs, jobs_sql, quality
from subpop.llm.quality import BASE_POLICY, CURRENT_POLICY, QualityPolicy, QualityRule
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up_texts import corpus, generate_text

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(1, 200)
CLEAN_WORDS = CLEAN_TEXT.split()
SAMPLE_LINES = [generate_text(seed, 30).replace("\n", " ") for seed in range(9)]

# Each text is constructed to fail exactly one quality rule.
FAILING_TEXT_BY_RULE = {
    QualityRule.TOO_SHORT: " ".join(CLEAN_WORDS[:19]),
    QualityRule.REPEATED_PASSAGES: " ".join(CLEAN_WORDS + CLEAN_WORDS[:40]),
    QualityRule.REPEATED_LINES: "\nsing this again\n".join(SAMPLE_LINES),
    QualityRule.STUTTERING: " ".join(f"{word} {word}" for word in CLEAN_WORDS),
    QualityRule.MANY_SYMBOLS: " #".join(CLEAN_WORDS),
    QualityRule.SHOUTING: CLEAN_TEXT.upper(),
    QualityRule.FEW_LETTERS: " ".join(str(number) for number in range(1000, 1100)),
    QualityRule.GARBLED: CLEAN_TEXT.replace("é", "�"),
    QualityRule.ODD_WORD_LENGTH: " ".join(word * 4 for word in CLEAN_WORDS),
    QualityRule.SHORT_LINES: "\n".join(dict.fromkeys(CLEAN_WORDS)),
}


def test_metrics_match_brute_force(docs_of):
    eight_words = "a b c d e f g h"
    texts = [
        *corpus(),
        *FAILING_TEXT_BY_RULE.values(),
        eight_words,
        eight_words,
        f"{eight_words} x\n{eight_words}",
        "a " * 8,
        "a " * 9,
    ]
    texts.append(generate_text(2, 100_000) + CLEAN_TEXT + "\n" + CLEAN_TEXT)
    ledger_df = quality.evaluate_rules(docs_of(texts))
    actual = sorted(ledger_df.select("doc_id", *BASE_METRICS).collect())
    assert [row[1:] for row in actual] == [
        brute_force.base_metrics(text) for text in texts
    ]


def test_each_rule_sets_its_own_failure_bit(docs_of):
    texts = [
        CLEAN_TEXT,
        " ".join(CLEAN_WORDS[:20]),
        None,
        "",
        *(FAILING_TEXT_BY_RULE[rule] for rule in QualityRule),
    ]
    actual = sorted(quality.evaluate_rules(docs_of(texts)).collect())
    assert [row.failures for row in actual] == [
        0,
        0,
        QualityRule.TOO_SHORT,
        QualityRule.TOO_SHORT,
        *QualityRule,
    ]


def test_policies_apply_to_stored_ledger(docs_of, tmp_path):
    two_warnings_text = "\n".join(dict.fromkeys(word * 4 for word in CLEAN_WORDS))
    texts = [
        CLEAN_TEXT,
        FAILING_TEXT_BY_RULE[QualityRule.SHORT_LINES],
        two_warnings_text,
        FAILING_TEXT_BY_RULE[QualityRule.SHOUTING],
        None,
    ]
    ledger_df = quality.write_ledger(docs_of(texts), str(tmp_path / "ledger"))
    assert "text" not in ledger_df.columns
    for policy, expected_count in [(BASE_POLICY, 4), (CURRENT_POLICY, 2)]:
        accepted_df = quality.apply_policy(ledger_df, policy).filter("kept")
        actual = accepted_df.select("doc_id", "policy_version").collect()
        assert sorted(actual) == [
            (doc_id, policy.version) for doc_id in range(expected_count)
        ]


def test_ablations_match_reapplying_policy_without_each_rule(spark):
    failure_mask = pmod(
        F.hash("id").bitwiseAND(xxhash64("id")), lit(2 ** len(QualityRule))
    )
    ledger_df = spark.range(400).select(
        failure_mask.alias("failures"), col("id").alias("n_words")
    )
    ablation_by_rule = {
        row.rule: row for row in quality.ablate_rules(ledger_df).collect()
    }
    accepted = set(ledger_df.filter(CURRENT_POLICY.keeps(ledger_df.failures)).collect())
    for rule in QualityRule:
        ablated_policy = QualityPolicy(
            0, CURRENT_POLICY.fatal & ~rule, CURRENT_POLICY.warnings & ~rule, 1
        )
        recovered = (
            set(ledger_df.filter(ablated_policy.keeps(ledger_df.failures)).collect())
            - accepted
        )
        num_failed = sum(bool(row.failures & rule) for row in ledger_df.collect())
        expected = (
            num_failed,
            len(recovered),
            sum(row.n_words for row in recovered),
            ~rule,
            0,
        )
        assert ablation_by_rule[rule.name.lower()][1:] == expected


def test_preserves_other_columns_and_handles_empty_input(crowded, docs_of):
    docs = crowded([CLEAN_TEXT, CLEAN_TEXT, None], "failures", "kept", "n_words")
    filtered_df = quality.filter_by_policy(docs)
    assert sorted(filtered_df.collect()) == sorted(docs.collect())[:2]
    assert crowded.untouched(quality.evaluate_rules(docs))
    empty_df = quality.evaluate_rules(docs_of([]))
    assert empty_df.collect() == []
    assert {row[1:] for row in quality.ablate_rules(empty_df).collect()} == {(0,) * 5}


@pytest.fixture(scope="module")
def judged_sample(spark, sample_dir):
    return jobs.evaluate_quality(spark, sample_dir)


def test_job_matches_reference_sql(judged_sample, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(jobs_sql.BASE_QUALITY_MEASURES).fetchall()
    assert_same_rows(
        judged_sample.select("doc_id", *BASE_METRICS, "base_failed"), expected
    )


def test_policy_agrees_with_labels(spark, judged_sample, sample_dir):
    labelled_df = judged_sample.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = labelled_df.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(label_matches) > 0.99 * len(label_matches)
