"""A checkpointed full ring build that can be stopped and resumed by another process."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame

from ringtrace.maintenance.ring_table import RingTable
from ringtrace.operators.components import connected_components
from ringtrace.plans.progress import Progress
from ringtrace.plans.scratch import SavedTable


def build_rings(
    links: DataFrame,
    checkpoint_path: str,
    table: RingTable,
    should_stop: Callable[[int], bool] | None = None,
) -> None:
    """Compute the rings of ``links`` and overwrite ``table`` once the result is complete.

    Each step is checkpointed to ``checkpoint_path``, and a later call on the same links resumes after the
    last completed step. ``should_stop(steps_done)`` is called after every new step, for example to enforce
    a time limit. A crashed build resumes the same way as a stopped one.
    """
    checkpoints = Progress(links.sparkSession, checkpoint_path, should_stop)
    step_counter = count(1)
    checkpoints.claim(links.select("src", "dst"))
    last_completed_step = checkpoints.last_step or 0

    def checkpoint_level(df: DataFrame, **totals: Column) -> SavedTable:
        if (step := next(step_counter)) > last_completed_step:
            checkpoints.record(step, {"level": checkpoints.save(df, **totals)})
            checkpoints.stop_if_asked(step)
        return checkpoints.recall(step)["level"]

    table.replace(connected_components(links, keep=checkpoint_level).toDF("id", "ring"))
