"""Test streaming jobs with multiple micro-batches, out-of-order data and restarts."""

import itertools
from pathlib import Path

import numpy as np
import pytest

from subpop import Mixture
from subpop.fitting.condensed import BlockSummary
from subpop.plans import steps, steps_sql, streams, streams_sql
from subpop.sources.batch_table import BatchTable
from subpop.sources.models import model_from_table
from subpop.sources.tables import read_table, stream_table
from subpop.sources.text import stream_lines
from subpop.streaming.ingest import ValueIngest
from subpop.streaming.learning import OnlineFit
from subpop.streaming.scoring import ScoredReadings
from tests import brute_force, made_up_tables
from tests.brute_force import STANDARD_PARAMS, is_finite
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up_tables import at, generate_values

OBSERVATIONS = made_up_tables.observations()

# Maps each job to its reference SQL and the number of commits it makes per micro-batch.
STREAMING_JOBS = {
    streams.stream_score_observations: (streams_sql.SCORED_WITH_LATEST_MODEL, 1),
    streams.stream_hourly_components: (streams_sql.HOURLY_COMPONENTS, 1),
    streams.stream_drift_alerts: (streams_sql.DRIFT_ALERTS, 1),
    streams.stream_series_model_update: (streams_sql.ADAPTED_MODELS, 1),
    streams.stream_anomaly_bursts: (streams_sql.ANOMALY_BURSTS, 2),
    steps.trailing_week_models: (steps_sql.TRAILING_WEEK_MODELS, 1),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes observation files and runs a job on all available input."""
    source_dir = tmp_path / "observations.parquet"
    file_ids = itertools.count()
    source_dir.mkdir()
    catalog = made_up_tables.awkward()["series_models"]
    made_up_tables.write_parquet_file(
        tmp_path / "series_models.parquet", "series_models", catalog
    )

    def run(job, *batches, **options):
        for rows in batches:
            made_up_tables.write_parquet_file(
                source_dir / f"{next(file_ids)}.parquet", "observations", rows
            )
        return job(spark, str(tmp_path), str(tmp_path / "output"), **options)

    return run


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_result_is_unaffected_by_batching_and_restart(
    feed, awkward_dir, stop_at_commit, job
):
    reference_sql, commits_per_batch = STREAMING_JOBS[job]
    feed(job, OBSERVATIONS[0::3])
    with stop_at_commit(commits_per_batch):
        feed(job, OBSERVATIONS[1::3])
    feed(job, OBSERVATIONS[2::3])
    assert_matches_sql(feed(job, []), reference_sql, awkward_dir)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_replaying_committed_batch_is_idempotent(
    feed, awkward_dir, stop_at_commit, job
):
    reference_sql, commits_per_batch = STREAMING_JOBS[job]
    with stop_at_commit(commits_per_batch, after_writing=True):
        feed(job, OBSERVATIONS[0::2])
    assert_matches_sql(feed(job, OBSERVATIONS[1::2]), reference_sql, awkward_dir)


def test_daily_statistics_process_each_file_once_across_equivalent_paths(
    spark, feed, tmp_path, awkward_dir
):
    feed(steps.trailing_week_models, OBSERVATIONS[0::2])
    feed(steps.trailing_week_models, OBSERVATIONS[1::2])
    rerun_df = steps.trailing_week_models(
        spark, f"{tmp_path}/./", str(tmp_path / "output")
    )
    assert_matches_sql(rerun_df, steps_sql.TRAILING_WEEK_MODELS, awkward_dir)


def test_scoring_deduplicates_old_ids_without_reading_previous_batches(
    spark, feed, tmp_path, monkeypatch
):
    def collect_batch_metrics(spark, data_dir, output_dir):
        job = ScoredReadings(
            spark, output_dir, read_table(spark, data_dir, "series_models")
        )
        query = job.start(
            stream_table(spark, data_dir, "observations", 1), availableNow=True
        )
        query.awaitTermination()
        return [
            (p.numInputRows, p.stateOperators[0].numRowsUpdated)
            for p in query.recentProgress
        ]

    def make_batch(batch_id):
        return [
            (i, 1, at(), at(), 200.0)
            for i in (0, *range(100 * batch_id, 100 * batch_id + 50))
        ]

    monkeypatch.delattr(BatchTable, "read")
    feed(collect_batch_metrics, make_batch(1))
    assert feed(collect_batch_metrics, *map(make_batch, range(2, 6))) == [(51, 50)] * 4


@pytest.mark.parametrize(
    "job", [streams.stream_score_observations, streams.stream_anomaly_bursts]
)
def test_batches_do_not_leak_checkpoints_or_cached_rdds(
    spark, feed, awkward_dir, as_if_huge, job
):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    feed(job, OBSERVATIONS[0::2])
    checkpoints_before = list_checkpoints()
    assert_matches_sql(
        feed(job, OBSERVATIONS[1::2]), STREAMING_JOBS[job][0], awkward_dir
    )
    has_catalog_checkpoint = job is streams.stream_score_observations
    assert len(list_checkpoints() - checkpoints_before) == has_catalog_checkpoint
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_late_readings_merge_and_extend_bursts(feed):
    def ingest_and_get_bursts(*minutes):
        rows = [(minute, 1, at(minutes=minute), at(), 900.0) for minute in minutes]
        bursts = feed(streams.stream_anomaly_bursts, rows).collect()
        return sorted((row.first_at, row.last_at, row.n_readings) for row in bursts)

    def make_burst(first_minute, last_minute, n_readings):
        return at(minutes=first_minute), at(minutes=last_minute), n_readings

    assert ingest_and_get_bursts(0, 10, 10, 80, 85, 90) == [make_burst(80, 90, 3)]
    assert ingest_and_get_bursts(20, 85, 500) == [
        make_burst(0, 20, 3),
        make_burst(80, 90, 3),
    ]
    assert ingest_and_get_bursts(50) == [make_burst(0, 90, 7)]
    assert ingest_and_get_bursts(-30, 121) == [make_burst(-30, 90, 8)]


def assert_model_fits_values(rows, values):
    model = [[row[name] for row in sorted(rows)] for name in ("mean", "std", "weight")]
    assert {row.n for row in rows} == {len(values)}
    assert min(model[1]) > 0 and sum(model[2]) == pytest.approx(1)
    baseline = brute_force.fit(values, STANDARD_PARAMS, 1).log_likelihood
    assert brute_force.log_likelihoods(values, model).sum() >= baseline - 1e-3 * len(
        values
    )


def test_online_fit_recovers_from_unrepresentative_batches_and_restarts(
    feed, stop_at_commit
):
    sorted_rows = sorted(
        (row for row in OBSERVATIONS if is_finite(row[4])), key=lambda row: row[4]
    )
    invalid_rows = [row for row in OBSERVATIONS if not is_finite(row[4])]
    job = streams.stream_online_fit
    assert_same_rows(
        feed(job, invalid_rows),
        [(j, *c, 0) for j, c in enumerate(zip(*STANDARD_PARAMS))],
    )
    assert feed(job, sorted_rows[:1]).first().n == 1
    with stop_at_commit(2):
        feed(job, sorted_rows[1:500])
    with stop_at_commit(1, after_writing=True):
        feed(job)
    rows = feed(
        job, sorted_rows[500:1000], sorted_rows[1000:], files_per_batch=1
    ).collect()
    assert_model_fits_values(rows, [row[4] for row in sorted_rows])


@pytest.mark.parametrize(
    "values",
    [np.r_[generate_values(2000), [171.25] * 1000], 200 + generate_values(2000) / 1e4],
)
def test_online_fit_handles_data_below_summary_resolution(feed, values):
    rows = [(i, 1, at(), at(), x) for i, x in enumerate(values.tolist())]
    model_df = feed(streams.stream_online_fit, rows[::2], rows[1::2], files_per_batch=1)
    assert_model_fits_values(model_df.collect(), values)


def test_online_fit_warm_starts_each_batch_without_component_collapse(
    spark, column_of, tmp_path, monkeypatch
):
    initial_models = []
    original_fit = BlockSummary.fit
    monkeypatch.setattr(
        BlockSummary,
        "fit",
        lambda *args: initial_models.append(args[1]) or original_fit(*args),
    )
    values = 200 + generate_values(3000) / 1e4
    job = OnlineFit(spark, str(tmp_path), Mixture(*STANDARD_PARAMS))
    for batch_id, batch in enumerate(np.split(values, 20)):
        previous_model = model_from_table(job.result())
        initial_models.clear()
        job.store(column_of(batch), batch_id)
        assert initial_models[0] == previous_model

    model = model_from_table(job.result())
    assert sum(weight > 0.05 for weight in model.weights) >= 3
    true_params = (
        200 + np.array(STANDARD_PARAMS[0]) / 1e4,
        np.array(STANDARD_PARAMS[1]) / 1e4,
        STANDARD_PARAMS[2],
    )
    fitted_params = model.means, model.stds, model.weights
    log_ratios = brute_force.log_likelihoods(
        values, fitted_params
    ) - brute_force.log_likelihoods(values, true_params)
    assert log_ratios.mean() > -0.005


def test_each_text_file_is_ingested_exactly_once(
    spark, text_files, tmp_path, stop_at_commit
):
    job = ValueIngest(spark, str(tmp_path / "output"))

    def ingest(files):
        return job.catch_up(stream_lines(spark, text_files(files)))

    # The invalid lines are synthetic test data.
    assert_same_rows(ingest({}), [(0, 0, None, None, None, None)])
    assert_same_rows(ingest({"a": b"NaN\n\n"}), [(0, 2, None, None, None, None)])
    with stop_at_commit(3):
        ingest({"b": b"1000000004\r1000000005\r\nn/a\n"})
    profile = ingest({"c": b"1000000006\n 1000000007d\n"})
    assert_same_rows(profile, [(4, 3, 1e9 + 5.5, 1.25**0.5, 1e9 + 4, 1e9 + 7)], 1e-14)
    assert_same_rows(job.values.read(), [(1e9 + value,) for value in (4, 5, 6, 7)])
    assert_same_rows(job.quarantine.read().select("line"), [("NaN",), ("",), ("n/a",)])
