from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import settings

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row identity rank digest content serial first size count key hash draw place line number vote prior".split(),
    *"host fingerprint component kept copies rate tie done origin vector leaf _spread".split(),
    "a.b",
    "two words",
)


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a document DataFrame from (id, text) pairs."""
    return lambda rows: frame(list(rows), DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def cluttered(spark) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds each conflicting column, set to its own name, and an unhashable, unsortable map."""
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return lambda df: df.withColumns(
        extra_cols | {"tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


@pytest.fixture
def no_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Disable size-based broadcast joins so that small inputs exercise the large-input join strategies."""
    monkeypatch.setattr("ringtrace.llm.rows.BROADCAST_BYTES", -1)
    monkeypatch.setattr("ringtrace.llm.mixing.BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def given(corpus_dir) -> Callable[[str], list[dict]]:
    """Return a function that reads a test corpus table without Spark."""
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
