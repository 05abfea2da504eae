"""Test the connected-components combiner against brute-force results on arbitrary small graphs."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ringtrace.operators import kernels
from tests import brute
from tests.support import make_arrow_table, keyed

settings.register_profile("kernels", deadline=None, database=None, derandomize=True)
settings.load_profile("kernels")

vertex = st.integers(-3, 14)
graphs = st.lists(st.tuples(vertex, vertex), min_size=1, max_size=28)


@given(graphs)
def test_local_components_match_brute_force(edges):
    actual = kernels.pieces(
        kernels.EdgeBlock(make_arrow_table(edges, "src bigint, dst bigint"))
    )
    assert keyed(pa.table(actual).drop("is_src")) == brute.components(edges)


@given(graphs, st.randoms(use_true_random=False))
def test_local_components_report_shortest_distance_to_root(edges, rng):
    weighted_edges = [(*edge, rng.randint(1, 4)) for edge in edges]
    actual = kernels.pieces(
        kernels.EdgeBlock(
            make_arrow_table(weighted_edges, "src bigint, dst bigint, cost bigint")
        ),
        measure=True,
    )
    roots = set(brute.components(edges).values())
    assert keyed(pa.table(actual).select(["id", "cost", "piece"])) == brute.nearest(
        weighted_edges, roots
    )


def test_string_ids_use_utf8_byte_order():
    edges = make_arrow_table(
        [("\U0001f600", "～"), ("user9", "user10")], "src string, dst string"
    )
    assert set(kernels.pieces(kernels.EdgeBlock(edges))["piece"].to_pylist()) == {
        "～",
        "user10",
    }


def test_task_deduplicates_edges_while_buffering(monkeypatch):
    monkeypatch.setattr(kernels, "THIN_OUT_ROWS", 100)
    edges = make_arrow_table(
        [("a", "b")] * 5000 + [("b", "c")], "src string, dst string"
    )
    block_sizes = []

    def spy_kernel(block: kernels.EdgeBlock):
        block_sizes.append(len(block.src))
        return kernels.pieces(block)

    task = kernels.make_arrow_task(
        spy_kernel, pa.schema({"id": pa.string(), "piece": pa.string()})
    )
    assert keyed(
        pa.Table.from_batches(task(iter(edges.to_batches(50))))
    ) == dict.fromkeys("abc", "a")
    assert block_sizes[0] <= 100


def test_memory_stays_bounded_with_long_component_label():
    long_label = "!" * 2000
    leaves = [f"{i}:card" for i in range(30_000)]
    edges = make_arrow_table(
        [("hub:user", dst) for dst in (long_label, *leaves)], "src string, dst string"
    )
    task = kernels.make_arrow_task(
        kernels.pieces,
        pa.schema({"id": pa.string(), "piece": pa.string()}),
        kernels.BLOCK_BYTES,
    )
    baseline_bytes = pa.total_allocated_bytes()
    ids = []
    for batch in task(iter(edges.to_batches(10_000))):
        assert pa.total_allocated_bytes() - baseline_bytes < 8 << 20
        assert batch["piece"].unique().to_pylist() == [long_label]
        ids += batch["id"].to_pylist()
    assert ids == sorted([long_label, "hub:user", *leaves])
