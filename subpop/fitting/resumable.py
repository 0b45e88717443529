"""Resumable fitting that checkpoints every iteration, so an interruption loses at most one."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from subpop.fitting.column import ValueColumn
from subpop.model import Fit, FitOptions, Mixture
from subpop.operators.profile import select_finite_values
from subpop.sources.records import RecordLog


class CheckpointMismatchError(ValueError):
    """Raised when an existing checkpoint was written for different input values or settings."""


def fit_with_checkpoints(
    df: DataFrame,
    column: str,
    k: int,
    folder: str,
    options: FitOptions = FitOptions(),
    pause_after: int | None = None,
) -> Fit:
    """Fit from the spread initialization, or resume from the last valid checkpoint in ``folder``.

    Returns when the fit finishes or reaches iteration ``pause_after``. If the checkpointed fit has
    already finished, it is returned and nothing is written.
    """
    checkpoint_log = RecordLog(df.sparkSession, folder)
    identity = {
        "values": _fingerprint(select_finite_values(df, column)),
        "k": k,
        **asdict(options),
    }
    fit = _restore_checkpoint(checkpoint_log, identity)
    if fit and (options.ends(fit) or _is_paused(fit, pause_after)):
        return fit

    values = ValueColumn(df, column)
    iterations = (
        values.resume(fit, options)
        if fit
        else values.trace(values.spread_start(k), options)
    )
    for fit in iterations:
        checkpoint_log.append({"identity": identity, "fit": asdict(fit)})
        if _is_paused(fit, pause_after):
            break
    return fit


def _is_paused(fit: Fit, pause_after: int | None) -> bool:
    return pause_after is not None and fit.iterations >= pause_after


def _fingerprint(values: DataFrame) -> str:
    """Hash the values, including duplicates, independently of row order and partitioning."""
    row_count, hash_sum = values.agg(
        count("*"), F.sum(xxhash64("x").cast("decimal(28, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def _restore_checkpoint(checkpoint_log: RecordLog, identity: dict) -> Fit | None:
    checkpoint = checkpoint_log.latest(skip_damaged=True)
    if checkpoint is None:
        return None
    if checkpoint["identity"] != identity:
        raise CheckpointMismatchError(
            f"the save was made for {checkpoint['identity']}, not for {identity}"
        )
    models = {name: Mixture(**checkpoint["fit"][name]) for name in ("start", "model")}
    return Fit(**(checkpoint["fit"] | models))
