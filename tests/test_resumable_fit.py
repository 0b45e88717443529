import pytest

from subpop import FitOptions, fit_table
from subpop.fitting.resumable import CheckpointMismatchError, fit_with_checkpoints
from subpop.sources.models import FIT_COLUMNS
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up_tables import generate_values

VALUES = generate_values(500)
UNINTERRUPTED_FIT = brute_force.fit(VALUES, brute_force.spread_start(VALUES, 3))


@pytest.fixture
def run(column_of, tmp_path):
    def run_fit(values=VALUES, k=3, **kwargs):
        return fit_with_checkpoints(column_of(values), "x", k, str(tmp_path), **kwargs)

    return run_fit


def assert_matches_uninterrupted_fit(spark, fit):
    assert_same_rows(
        fit_table(spark, fit).select(*FIT_COLUMNS), UNINTERRUPTED_FIT.rows()
    )


def read_checkpoints(checkpoint_dir):
    return {path: path.read_bytes() for path in sorted(checkpoint_dir.glob("*.json"))}


def test_interrupted_fit_resumes_without_repeating_iterations(
    spark, run, tmp_path, stop_at_commit
):
    with stop_at_commit(4):
        run()
    assert len(read_checkpoints(tmp_path)) == 3
    assert_matches_uninterrupted_fit(spark, run(VALUES[::-1]))
    assert len(read_checkpoints(tmp_path)) == UNINTERRUPTED_FIT.iterations + 1


@pytest.mark.parametrize("with_checksum", [True, False])
def test_truncated_checkpoint_is_ignored(spark, run, tmp_path, with_checksum):
    assert run(pause_after=3).iterations == 3
    latest_path, content = read_checkpoints(tmp_path).popitem()
    truncated_path = (
        latest_path if with_checksum else latest_path.with_name(f"{4:010d}.json")
    )
    truncated_path.write_bytes(content[: len(content) // 2])
    assert run(pause_after=0).iterations == (2 if with_checksum else 3)
    assert_matches_uninterrupted_fit(spark, run())


def test_rerunning_completed_fit_is_idempotent(run, tmp_path):
    completed_fit = run()
    checkpoints = read_checkpoints(tmp_path)
    assert run() == completed_fit
    assert read_checkpoints(tmp_path) == checkpoints


def test_checkpoint_for_different_values_or_settings_is_rejected(run):
    run(pause_after=1)
    overrides = [
        {"values": [*VALUES[1:], 0.5]},
        {"k": 2},
        {"options": FitOptions(threshold=1.0)},
    ]
    for override in overrides:
        with pytest.raises(CheckpointMismatchError):
            run(**override)
