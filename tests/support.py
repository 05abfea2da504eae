"""Helpers for building input and comparing results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ringtrace.sources.warehouse import SCHEMAS

NUMERIC_EDGE_SCHEMA = "src bigint, dst bigint"
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_ROW_METRICS = {
    "ShuffleExchangeExec": "shuffleRecordsWritten",
    "FileSourceScanExec": "numOutputRows",
    "InMemoryTableScanExec": "numOutputRows",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns)
    ]


def bag(result: DataFrame) -> Counter:
    return Counter(collect_tuples(result))


def keyed(result: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = collect_tuples(result)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def event(
    event_id: int,
    src: str | None,
    dst: str | None,
    change_kind: str | None,
    minute: float,
    delay: float = 0,
) -> tuple:
    """Build a link event that occurs ``minute`` minutes after ``START_TIME`` and arrives ``delay`` minutes later."""
    return event_id, src, dst, change_kind, at(minute), at(minute + delay)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def read_part_file_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text(encoding="utf-8").splitlines()
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_workers(spark: SparkSession) -> Iterator[None]:
    """Repeatedly simulate the loss of the worker that holds all shuffle output, at most once per job."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures() -> set[int]:
        affected_jobs, tracker = set(), sc.statusTracker()
        while not stop_event.wait(0.02):
            if (
                active_jobs := set(tracker.getActiveJobsIds())
            ) and affected_jobs.isdisjoint(active_jobs):
                scheduler.workerRemoved("worker", host, "made up for the test")
                affected_jobs |= active_jobs
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result()


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same rows in any order, with a tolerance for floating-point columns."""

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            collect_tuples(table),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected.cast(actual.schema))
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def collect_plan_metrics(result: DataFrame) -> list[tuple[str, int]]:
    """Run a query and return each physical operator's name with the number of rows it scanned or shuffled."""

    def walk_plan(node) -> list[tuple[str, int]]:
        operator = node.getClass().getSimpleName()
        if operator == "AdaptiveSparkPlanExec" or operator.endswith("QueryStageExec"):
            return walk_plan(
                node.executedPlan()
                if operator == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        row_count = (
            node.metrics().apply(_ROW_METRICS[operator]).value()
            if operator in _ROW_METRICS
            else 0
        )
        children = map(node.children().apply, range(node.children().size()))
        return [
            (operator, row_count),
            *(metric for child in children for metric in walk_plan(child)),
        ]

    result.toArrow()
    return walk_plan(result._jdf.queryExecution().executedPlan())


def measure_shuffled_rows(result: DataFrame) -> int:
    """Run a query and return the total number of rows shuffled."""
    return sum_shuffled_rows(collect_plan_metrics(result))


def sum_shuffled_rows(metrics: list[tuple[str, int]]) -> int:
    return sum(
        row_count
        for operator, row_count in metrics
        if operator == "ShuffleExchangeExec"
    )


def sum_scanned_rows(metrics: list[tuple[str, int]]) -> int:
    """Return the total number of rows scanned from files or caches."""
    return sum(
        row_count for operator, row_count in metrics if operator.endswith("ScanExec")
    )
