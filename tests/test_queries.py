"""Tests that each catalog query matches its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringtrace.queries import catalog, get_query_sql
from ringtrace.sources.warehouse import SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, run_sql

QUERIES = catalog()

pytestmark = pytest.mark.filterwarnings(
    "ignore::ringtrace.operators.labels.UnsettledWarning"
)


@pytest.fixture(scope="module")
def results(request, spark, warehouses, tmp_path_factory):
    """Yield a future per selected test case. Queries run concurrently because planning dominates their runtime."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), empty_dir / f"{name}.parquet")
    warehouse_paths = {**warehouses, "empty": str(empty_dir)}

    def run_query(name: str, warehouse: str):
        return QUERIES[name](spark, warehouse_paths[warehouse]).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_params = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    cases = [
        (params["name"], params.get("warehouse", "empty")) for params in selected_params
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
@pytest.mark.parametrize("warehouse", ["odd", "tangled"])
def test_query_matches_reference_sql(name, warehouse, results, warehouses):
    assert_same_rows(
        results[name, warehouse].result(),
        run_sql(get_query_sql(QUERIES[name]), warehouses[warehouse]),
    )


def test_all_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert all(
        query.__doc__ and f"| `{name}` |" in query_docs
        for name, query in QUERIES.items()
    )
