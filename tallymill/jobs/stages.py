"""Run job stages in order, with checkpoints for resuming interrupted runs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tallymill.clock import as_utc
from tallymill.session import map_concurrently
from tallymill.sources.location import Location
from tallymill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Stage = Mapping[str, Callable[[], object]]

_FINISHED_MARKER = "_finished"


def run_steps(spark: SparkSession, stages: Sequence[Stage]) -> None:
    """Run stages sequentially and the steps within each stage concurrently."""
    for stage in stages:
        map_concurrently(spark, lambda step: step(), stage.values())


def run_resumable_stages(
    warehouse: Warehouse,
    job_name: str,
    run_at: datetime | None,
    input_fingerprint: str,
    stages: Sequence[Stage],
) -> None:
    """Run stages like ``run_steps``, checkpointing each step so the run can be resumed.

    Each completed step writes a marker file to the warehouse. If the job's last run is incomplete
    and has the same run time and ``input_fingerprint``, steps with a marker are skipped. Steps
    must be idempotent, because a run can fail after a step completes but before its marker exists.
    """
    run_dir = _resolve_run_dir(
        warehouse.location / "_runs" / job_name,
        f"{_format_run_time(run_at)}-{input_fingerprint}",
    )
    completed_steps = set(run_dir.children())

    def run_if_pending(name: str, step: Callable[[], object]) -> None:
        if name not in completed_steps:
            step()
            (run_dir / name).create_text("")
            logger.info("%s: finished %s", job_name, name)

    resumable_stages = [
        {name: partial(run_if_pending, name, stage[name]) for name in stage}
        for stage in stages
    ]
    run_steps(warehouse.spark, resumable_stages)
    (run_dir / _FINISHED_MARKER).create_text("")


def has_finished(warehouse: Warehouse, job_name: str, run_at: datetime) -> bool:
    """Return whether the job has a completed run for ``run_at``."""
    runs_dir = warehouse.location / "_runs" / job_name
    matching_runs = (
        name for name in runs_dir.children() if _format_run_time(run_at) in name
    )
    return any((runs_dir / name / _FINISHED_MARKER).exists() for name in matching_runs)


def _format_run_time(run_at: datetime | None) -> str:
    return f"{as_utc(run_at):%Y%m%dT%H%M%S%f}" if run_at else "latest"


def _resolve_run_dir(runs_dir: Location, label: str) -> Location:
    last_run = max(runs_dir.children(), default="0")
    run_number, _, last_label = last_run.partition("-")
    if last_label == label and not (runs_dir / last_run / _FINISHED_MARKER).exists():
        return runs_dir / last_run
    return runs_dir / f"{int(run_number) + 1:08d}-{label}"
