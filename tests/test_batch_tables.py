import numpy as np
import pytest
from pyspark.sql import functions as F

from subpop import Mixture
from subpop.operators.incremental import CurrentScores, DailyStatistics
from subpop.sources import batch_table
from subpop.sources.batch_table import BatchTable, upsert_by_keys
from subpop.sources.records import CorruptRecordError, RecordLog
from subpop.sources.tables import SCHEMAS
from tests import brute_force, made_up_tables
from tests.brute_force import STANDARD_PARAMS, is_finite
from tests.compare import assert_same_rows
from tests.made_up_tables import at

COLUMNS = "key int, value bigint"
READINGS = made_up_tables.observations()


def sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.fixture
def batches(table):
    """Split the synthetic observations into three batches, not ordered by time."""
    return [table(READINGS[offset::3], SCHEMAS["observations"]) for offset in range(3)]


def test_upsert_replaces_all_rows_for_key(spark, table, tmp_path):
    target = BatchTable(spark, str(tmp_path), COLUMNS, upsert_by_keys("key"))
    assert target.read().collect() == []
    target.apply(table([(1, 10), (1, 11), (1, 12), (None, 20), (3, 30)], COLUMNS))
    snapshot_df = target.read()
    target.apply(table([(1, 13), (1, 14), (None, 21)], COLUMNS))
    assert_same_rows(target.read(), [(1, 13), (1, 14), (None, 21), (3, 30)])
    assert snapshot_df.count() == 5


def test_batch_is_applied_exactly_once_across_restarts(
    spark, table, tmp_path, stop_at_commit
):
    def apply_and_read_total(batch_id):
        reopened = BatchTable(spark, str(tmp_path), COLUMNS, sum_by_key)
        reopened.apply(table([(1, 1)], COLUMNS), batch_id)
        return reopened.read().first().value

    assert [apply_and_read_total(batch_id) for batch_id in ("a", 0, "a", 1, 0)] == [
        1,
        2,
        2,
        3,
        3,
    ]
    with stop_at_commit(1):
        apply_and_read_total("b")
    assert [apply_and_read_total(batch_id) for batch_id in ("a", "b", "b")] == [3, 4, 4]


def test_commit_record_size_does_not_grow_with_named_batches(spark, table, tmp_path):
    target = BatchTable(spark, str(tmp_path), COLUMNS)
    batch_ids = [f"batch-{i}" for i in range(5)]
    for batch_id in batch_ids:
        target.replace(table([(1, 1)], COLUMNS), batch_id)
    assert len({path.stat().st_size for path in tmp_path.glob("_commits/*.json")}) == 1
    assert all(map(target.has, batch_ids)) and not target.has("batch-5")


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(sum_by_key, [(0, 30), (1, 25)]), (upsert_by_keys("key"), [(0, 10), (1, 9)])],
)
def test_auto_and_manual_compaction_preserve_rows(
    spark, table, tmp_path, monkeypatch, merge, expected
):
    monkeypatch.setattr(batch_table, "FOLDERS_PER_GENERATION", 3)
    target = BatchTable(spark, str(tmp_path), COLUMNS, merge)

    def count_data_dirs():
        return len({path.rsplit("/", 1)[0] for path in target.read().inputFiles()})

    for batch_id in range(11):
        target.apply(table([(batch_id % 2, batch_id)], COLUMNS), batch_id)
    assert_same_rows(target.read(), expected)
    assert count_data_dirs() == 3
    target.compact()
    assert_same_rows(target.read(), expected)
    assert count_data_dirs() == 1 and target.has(10)


def test_corrupt_commit_raises_instead_of_dropping_batch(spark, table, tmp_path):
    target = BatchTable(spark, str(tmp_path), COLUMNS)
    target.apply(table([(1, 1)], COLUMNS))
    [commit_path] = (tmp_path / "_commits").glob("*.json")
    commit_path.write_bytes(commit_path.read_bytes()[:20])
    with pytest.raises(CorruptRecordError):
        target.read()


def test_second_concurrent_writer_fails(spark, tmp_path):
    first, second = (RecordLog(spark, str(tmp_path)) for _ in range(2))
    first.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second.append({"by": "second"})
    assert second.latest() == {"by": "first"}


def test_upsert_keeps_latest_record_regardless_of_batch_order(spark, batches, tmp_path):
    latest_by_id = {}
    for obs_id, _, _, received_at, x in READINGS:
        record = received_at, [x] if is_finite(x) else []
        latest_by_id[obs_id] = max(record, latest_by_id.get(obs_id, record))
    expected = []
    for obs_id, (received_at, x) in latest_by_id.items():
        log_densities = brute_force.weighted_log_densities(x, STANDARD_PARAMS)
        scores = (
            (*x, log_densities.argmax(), np.logaddexp.reduce(log_densities[0]))
            if x
            else (None,) * 3
        )
        expected.append((obs_id, received_at, *scores))

    current_scores = CurrentScores(spark, str(tmp_path), Mixture(*STANDARD_PARAMS))
    for batch_index in (2, 0, 1, 2):
        current_scores.upsert(batches[batch_index])
    assert_same_rows(current_scores.read(), expected)


def test_incremental_daily_statistics_match_full_recompute(spark, batches, tmp_path):
    dated_values = [
        (row[2].date(), row[4]) for row in READINGS if row[2] and is_finite(row[4])
    ]
    expected = []
    for day in {day for day, _ in dated_values}:
        values = np.array(
            [x for observed_day, x in dated_values if observed_day == day]
        )
        log_densities = brute_force.weighted_log_densities(values, STANDARD_PARAMS).T
        for j, responsibilities in enumerate(
            np.exp(log_densities - brute_force.log_likelihoods(values, STANDARD_PARAMS))
        ):
            mean = std = None
            if responsibilities.sum() >= 2:
                mean = np.average(values, weights=responsibilities)
                std = np.sqrt(
                    np.average((values - mean) ** 2, weights=responsibilities)
                )
            expected.append((day, j, len(values), responsibilities.sum(), mean, std))

    daily_stats = DailyStatistics(spark, str(tmp_path), Mixture(*STANDARD_PARAMS))
    for batch_index in (0, 1, 0, 2):
        daily_stats.merge(batches[batch_index], f"delivery {batch_index}")
    assert_same_rows(daily_stats.read(), expected)


def test_daily_statistics_are_numerically_stable_far_from_model_mean(
    spark, table, tmp_path
):
    daily_stats = DailyStatistics(spark, str(tmp_path), Mixture([0], [1], [1]))
    for batch_id, values in enumerate([(4, 5), (6, 7)]):
        rows = [(at(), 1e10 + value) for value in values]
        daily_stats.merge(table(rows, "observed_at timestamp_ntz, x double"), batch_id)
    assert_same_rows(
        daily_stats.read().select("mean", "std"), [(1e10 + 5.5, 1.25**0.5)], 1e-14
    )
