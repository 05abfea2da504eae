"""The driver loop shared by all iterative programs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.plans.progress import CheckpointMismatchError, Progress
from ringtrace.plans.scratch import SavedTable, save
from ringtrace.plans.settings import rows_per_task

ROUNDS_PER_SAVE = 6

# Offload idle vertices once they reach both this fraction of the active set and a minimum count.
_RESTING_SHARE = 0.75
_FEWEST_TO_REST = 1000
# Offloading rewrites the inactive table, which is only worthwhile when adding at least this fraction of its row count.
_SMALLEST_INTAKE = 1 / 64


@dataclass(frozen=True)
class IterationResult:
    """The final rows, the number of rounds run, and whether the run converged (its last round changed nothing)."""

    rows: DataFrame
    rounds: int
    settled: bool


def run_rounds(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    max_rounds: int | None,
    rounds_per_save: int = ROUNDS_PER_SAVE,
    rest: Callable[[SavedTable], None] | None = None,
    progress: Progress | None = None,
) -> IterationResult:
    """Apply ``step(state, round_no)`` until the state converges or ``max_rounds`` is reached.

    The step maintains an ``idle`` column, the number of rounds since the row last changed; the result has
    ``last_change`` instead. Several rounds run as one Spark query between saves, so the step should read its
    input once and must leave a converged state unchanged. If ``rest`` is given, idle rows are periodically
    offloaded to it, and the step must restore the ones it needs. If ``progress`` is given, every save is
    checkpointed under its round number, and the run resumes from the latest checkpoint.
    """
    if max_rounds is not None and max_rounds < 0:
        raise ValueError(f"max_rounds must not be negative, not {max_rounds}")
    spark = state.sparkSession
    limit = float("inf") if max_rounds is None else max_rounds
    save_table, checkpoint_round = (
        (progress.save, progress.last_step) if progress else (save, None)
    )
    last_round, tables = (
        (0, {})
        if checkpoint_round is None
        else (checkpoint_round, progress.recall(checkpoint_round))
    )
    if last_round > limit:
        raise CheckpointMismatchError(
            f"the saved run has already passed round {max_rounds}"
        )
    if "resting" in tables:
        rest(tables["resting"])

    state = state.withColumn("idle", F.lit(0))
    while not tables or tables["awake"].totals["latest"] == last_round < limit:
        earlier = list(tables.values())
        if tables:
            active = tables["awake"]
            inactive = tables.get("resting")
            state = active.rows.withColumn(
                "idle", last_round - F.col("last_change")
            ).drop("last_change")
            if (
                rest
                and limit - last_round > rounds_per_save
                and _should_offload_idle_rows(active, inactive)
            ):
                tables["resting"] = (
                    save_table(_upsert_by_id(inactive.rows, active.rows))
                    if inactive
                    else active
                )
                rest(tables["resting"])
                state = state.filter("idle = 0")
        for round_no in range(
            last_round + 1, (last_round := min(last_round + rounds_per_save, limit)) + 1
        ):
            state = step(state, round_no)
        tables["awake"] = save_table(
            state.withColumn("last_change", last_round - F.col("idle")).drop("idle"),
            latest=F.expr("coalesce(max(last_change), 0)"),
            idle=F.expr(f"count_if(last_change < {last_round})"),
        )
        _commit_checkpoint(progress, last_round, tables, earlier)

    rows = tables["awake"].read_in(spark)
    last_change = tables["awake"].totals["latest"]
    if "resting" in tables:
        rows = _upsert_by_id(tables["resting"].read_in(spark), rows)
    return IterationResult(
        rows, min(last_change + 1, last_round), settled=last_change < last_round
    )


def _should_offload_idle_rows(active: SavedTable, inactive: SavedTable | None) -> bool:
    min_idle_rows = min(_FEWEST_TO_REST, rows_per_task(active.rows.sparkSession))
    rewrite_threshold = _SMALLEST_INTAKE * inactive.count if inactive else 0
    return active.totals["idle"] >= max(
        min_idle_rows, rewrite_threshold, _RESTING_SHARE * active.count
    )


def _upsert_by_id(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return updates.unionByName(existing.join(updates.select("id"), "id", "anti"))


def _commit_checkpoint(
    progress: Progress | None,
    round_no: int,
    tables: dict[str, SavedTable],
    earlier: list[SavedTable],
) -> None:
    """Record the checkpoint before discarding superseded tables, so that an interrupted run can always resume."""
    if progress:
        progress.record(round_no, tables)
    for table in earlier:
        if all(table is not current for current in tables.values()):
            table.discard()
    if progress:
        progress.stop_if_asked(round_no)
