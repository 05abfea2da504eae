from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ringtrace.plans.settings import ROWS_PER_TASK_CONF, TABLE_BUCKETS_CONF
from ringtrace.session import build_session
from ringtrace.sinks.table import KeyedTable
from ringtrace.sources.warehouse import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    make_arrow_table,
    collect_plan_metrics,
    sum_scanned_rows,
    settings,
)
from tests.tangled_rows import generate_random_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Tests run thousands of tiny queries, so startup time matters more than peak throughput.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    # Without its native library, Hadoop spawns a process for every file and directory it creates.
    jvm_options += (
        " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
    )
    session = build_session(
        "ringtrace-tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def warehouses(data_root, tmp_path_factory) -> dict[str, str]:
    """Create two warehouse directories: the smallest dataset plus edge-case rows, and a randomly generated one."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    random_dir = tmp_path_factory.mktemp("tangled")
    for name, rows in generate_random_tables(seed=2).items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), random_dir / f"{name}.parquet"
        )
        edge_cases = make_arrow_table(EDGE_CASE_ROWS[name], SCHEMAS[name])
        base = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet", columns=edge_cases.column_names
        )
        pq.write_table(
            pa.concat_tables([base.cast(edge_cases.schema), edge_cases]),
            edge_case_dir / f"{name}.parquet",
        )
    return {"odd": str(edge_case_dir), "tangled": str(random_dir)}


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples, using the link schema by default."""

    def create_df(rows, schema: str = "src string, dst string") -> DataFrame:
        return spark.createDataFrame(make_arrow_table(rows, schema), schema)

    return create_df


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Lower the per-task row limit to 12 so that small inputs exercise the large-input code paths."""
    with settings(spark, {ROWS_PER_TASK_CONF: "12"}):
        yield


@pytest.fixture(params=["fitting", "oversized"])
def either_size(request) -> None:
    """Run a test once with the default per-task row limit and once with ``tiny_tasks``."""
    if request.param == "oversized":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def share_read(spark, monkeypatch) -> Iterator[Callable[[Path, Callable], float]]:
    """Use 256 buckets per keyed table and yield a function measuring the fraction of stored rows an action scans."""
    scan_counts, original_rows = [], KeyedTable._rows

    def read_and_count_rows(*args) -> DataFrame:
        scan_counts.append(
            sum_scanned_rows(collect_plan_metrics(df := original_rows(*args)))
        )
        return df

    def measure_scan_fraction(folder: Path, action: Callable) -> float:
        total_rows = sum(
            pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")
        )
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "_rows", read_and_count_rows)
            action()
        assert any(scan_counts)
        return sum(scan_counts) / total_rows

    with settings(spark, {TABLE_BUCKETS_CONF: "256"}):
        yield measure_scan_fraction
