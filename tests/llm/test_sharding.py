import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from subpop.llm import jobs, sharding
from subpop.llm.sharding import (
    sample_multivariate_hypergeometric,
    sample_contingency_row,
    shuffle_into_shards,
)
from tests.llm.made_up_texts import EDGE_CASE_TEXTS


def assert_shard_assignments(rows, num_shards):
    expected = [(n % num_shards, n // num_shards) for n in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([2, 3, 4])
    trials = 6000
    frequencies = Counter(
        tuple(sample_multivariate_hypergeometric(rng, population, 4))
        for _ in range(trials)
    )
    for sample, count in frequencies.items():
        expected = (
            trials * math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_separately_sampled_contingency_rows_match_marginals_at_trillion_scale():
    row_totals = np.array([3 * 10**12, 0, 1, 5 * 10**11, 499])
    column_totals = np.full(20, row_totals.sum() // 20)
    matrix = np.array(
        [
            sample_contingency_row(row, row_totals, column_totals, 7)
            for row in range(len(row_totals))
        ]
    )
    assert np.array_equal(matrix.sum(axis=1), row_totals)
    assert np.array_equal(matrix.sum(axis=0), column_totals) and matrix.min() >= 0


def test_shard_assignments_are_uniformly_distributed():
    ids = pa.array([0, 1, 2, 1 << 33, (1 << 33) + 1])
    trials = 2000
    plan = np.array([3, 2]), np.array([[3], [2]])
    assignments = (
        next(sharding._assign_cells([ids], *plan, seed)).field("shard")
        for seed in range(trials)
    )
    frequencies = Counter(tuple(shards.to_pylist()) for shards in assignments)
    assert len(frequencies) == 10 and all(
        abs(count - 200) < 55 for count in frequencies.values()
    )


def test_shuffle_is_uncorrelated_with_input_and_deterministic_per_seed(spark):
    df = spark.range(5003, numPartitions=11).filter("id % 1000 < 700 OR id > 4000")
    first_run, same_seed_run, other_seed_run = (
        sorted(shuffle_into_shards(df, 3, seed).collect()) for seed in (1, 1, 2)
    )
    assert first_run == same_seed_run != other_seed_run
    assert_shard_assignments(first_run, 3)
    assert np.abs(np.corrcoef(np.array(first_run).T)[0, 1:]).max() < 4 / math.sqrt(
        len(first_run)
    )


def test_edge_case_and_duplicate_rows_get_unique_slots(crowded):
    docs = crowded([*EDGE_CASE_TEXTS, "long " * 500_000], "shard", "SLOT")
    sharded_df = shuffle_into_shards(docs.union(docs), 50)
    assert crowded.untouched(sharded_df) and len(sharded_df.columns) == len(
        docs.columns
    )
    assert_shard_assignments(rows := sharded_df.collect(), 50)
    assert Counter(row.text for row in rows) == Counter(
        2 * [row.text for row in docs.collect()]
    )


def test_empty_input_and_zero_shards(docs_of):
    assert shuffle_into_shards(docs_of([]), 4).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        shuffle_into_shards(docs_of([]), 0)


def test_job_on_sample_data(spark, sample_dir, sample_texts):
    rows = jobs.shard_documents(spark, sample_dir).collect()
    assert_shard_assignments(rows, 24)
    contents = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows")
        for doc_id, data in contents.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
