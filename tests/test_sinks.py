import json
import subprocess
import sys
import urllib.error
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ringtrace.sinks.cypher import CypherGraphStore, GraphStoreError
from ringtrace.sinks.table import KeyedTable
from tests.support import keyed

# Placeholder URL. The tests stub the transport, so no network requests are made.
URL = "http://store.invalid/tx/commit"


def make_stubbed_store(*responses):
    requests = []

    def stub_transport(request, timeout):
        requests.append(request)
        response = responses[len(requests) - 1]
        if isinstance(response, Exception):
            raise response
        return response

    # These are dummy credentials.
    return (
        CypherGraphStore(
            URL,
            "ada",
            "made-up",
            attempts=3,
            backoff_seconds=0,
            transport=stub_transport,
        ),
        requests,
    )


def test_retries_transient_errors():
    store, requests = make_stubbed_store(
        TimeoutError(), {"errors": [{"code": "TransientError.Deadlock"}]}, {}
    )
    store.run("RETURN 1")
    assert len(requests) == 3 and requests[0].get_header("Authorization").startswith(
        "Basic "
    )
    assert "made-up" not in repr(store)


@pytest.mark.parametrize(
    "answer, attempts",
    [
        ({"errors": [{"code": "ClientError.SyntaxError"}]}, 1),
        (urllib.error.HTTPError(URL, 401, "Unauthorized", None, None), 1),
        (urllib.error.HTTPError(URL, 429, "Too Many Requests", None, None), 3),
        (urllib.error.HTTPError(URL, 503, "Unavailable", None, None), 3),
    ],
)
def test_raises_on_non_retryable_error_or_exhausted_retries(answer, attempts):
    store, requests = make_stubbed_store(answer, answer, answer)
    with pytest.raises(GraphStoreError):
        store.run("RETURN 1")
    assert len(requests) == attempts


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], locality="key"
    )


def test_merges_apply_in_order_before_and_after_compaction(table, frame):
    assert table.read().count() == 0
    table.replace(frame([("a", 1), ("b", 1), ("c", 1)], "key string, value int"))
    snapshots = []
    for changes in (
        [("a", 2, False), ("b", 0, True)],
        [("b", 3, False), ("a", 0, True)],
        [("d", 4, False)],
    ):
        table.merge(frame(changes, "key string, value int, deleted boolean"))
        table.tidy(after_writes=3)
        snapshots.append(table.read())
    assert list(map(keyed, snapshots)) == [
        {"a": 2, "c": 1},
        {"b": 3, "c": 1},
        {"b": 3, "c": 1, "d": 4},
    ]
    assert (
        table.stored_rows,
        keyed(table.lookup(frame(zip("abbz"), "key string"))),
    ) == (3, {"b": 3})


def test_small_merges_do_not_rewrite_large_table(table, frame, spark):
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    for change in [("1", 0, True), ("2", 5, False), ("2", 6, False)]:
        table.merge(frame([change], "key string, value int, deleted boolean"))
    assert (keyed(table.read().filter("key IN ('1', '2')")), table.read().count()) == (
        {"2": 6},
        49_999,
    )
    assert table.stored_rows == 50_003


def test_reopened_table_deletes_only_its_own_old_versions_and_keeps_original_bucketing(
    table, frame, spark, tmp_path
):
    table.replace(frame([("a", 0)], "key string, value int"))
    [previous_run_dir] = (tmp_path / "data").iterdir()
    reopened_table = KeyedTable(
        spark, table.path, "key string, value int", ["key"], locality="key", buckets=999
    )
    for value in range(4):
        reopened_table.replace(frame([("a", value)], "key string, value int"))
    assert (
        len(list((tmp_path / "data").iterdir())) == 3
        and str(previous_run_dir) in reopened_table.obsolete_folders()
    )
    assert len({path.name for path in tmp_path.glob("data/*/key_bucket=*")}) == 1


def test_read_ignores_writes_without_commit_marker(table, frame, monkeypatch):
    table.merge(frame([("a", 1)], "key string, value int"))
    with monkeypatch.context() as crash_patch:
        crash_patch.setattr("ringtrace.plans.files.Markers.publish", lambda *_: None)
        table.merge(frame([("a", 2), ("torn", 2)], "key string, value int"))
    table.merge(frame([("b", 3)], "key string, value int"))
    assert keyed(table.read()) == {"a": 1, "b": 3}


def test_failed_merge_leaves_table_unchanged(table, frame, spark):
    table.merge(frame([("a", 1)], "key string, value int"), batch=0)
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(2).selectExpr(
                "'a' AS key", "if(id = 0, 2, raise_error('stopped')) AS value"
            ),
            batch=1,
        )
    assert (keyed(table.read()), table.has_batch(0), table.has_batch(1)) == (
        {"a": 1},
        True,
        False,
    )
