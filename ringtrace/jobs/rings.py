"""Ring detection jobs for input link files.

Each id's ring is the smallest id that reaches it within ``max_rounds`` rounds of label propagation. Each job
emits ``UnsettledWarning`` if that limit leaves a ring split, writes rejected lines to a quarantine table, and
returns the rows it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.ids import get_scope, add_scope, strip_scope
from ringtrace.operators.graph import BipartiteGraph
from ringtrace.operators.labels import Labelling, min_labels_within_hops
from ringtrace.operators.views import (
    edge_table,
    select_user_edges,
    node_table,
    user_attribute_pairs,
)
from ringtrace.plans.concurrency import meanwhile
from ringtrace.plans.skew import skew_join
from ringtrace.sinks.graph_store import EDGE_KEY, GraphStore, load_graph
from ringtrace.sinks.quarantine import quarantine
from ringtrace.sinks.text import write_delimited, write_tuples
from ringtrace.sources.link_files import LinkLines

MAX_ROUNDS = 100


def export_nodes_and_edges(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_rounds: int = MAX_ROUNDS,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite ``nodes`` with ``name,type,ring`` lines and ``edges`` with ``name,name`` lines."""
    write = partial(write_delimited, mode="overwrite", single_file=single_file)
    with _read_links_with_quarantine(
        spark, input_path, f"{output_path}/quarantine"
    ) as links:
        nodes = node_table(
            min_labels_within_hops(links, max_rounds)
            .checked()
            .labels.toDF("id", "ring")
        )
        with meanwhile(spark, lambda: write(edge_table(links), f"{output_path}/edges")):
            write(nodes, f"{output_path}/nodes")
    return nodes


def load_graph_store(
    spark: SparkSession,
    input_path: str,
    store: GraphStore,
    quarantine_path: str,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Upsert all users, their neighbours in either direction, and the connecting links into a graph store."""
    empty_pairs = spark.range(0).select(*(F.lit("").alias(name) for name in EDGE_KEY))
    with _read_links_with_quarantine(spark, input_path, quarantine_path) as links:
        # Warm up the writer's Python workers with an empty load while the rings are being computed.
        with meanwhile(spark, lambda: load_graph(empty_pairs, store)):
            pairs = user_attribute_pairs(
                _add_reverse_edges(_ring_triplets(links, max_rounds))
            )
        load_graph(pairs, store)
    return pairs


def list_user_triplets(
    spark: SparkSession, input_path: str, output_path: str, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Write each user's links, user first, with both endpoints' rings. Labels propagate ``max_rounds - 1`` hops."""
    with _read_links_with_quarantine(
        spark, input_path, f"{output_path}/quarantine"
    ) as links:
        return _listed(
            select_user_edges(
                _add_reverse_edges(_ring_triplets(links, max_rounds - 1))
            ),
            output_path,
        )


def list_link_triplets(
    spark: SparkSession, input_path: str, output_path: str, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Write every link in its original direction, with both endpoints' rings."""
    with _read_links_with_quarantine(
        spark, input_path, f"{output_path}/quarantine"
    ) as links:
        return _listed(_ring_triplets(links, max_rounds), output_path)


def list_component_triplets(
    spark: SparkSession, input_path: str, output_path: str, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Run ``list_link_triplets`` and return the ring columns as ``src_component`` and ``dst_component``."""
    triplets = list_link_triplets(spark, input_path, output_path, max_rounds)
    return triplets.toDF("src", "dst", "src_component", "dst_component")


def list_user_pairs(
    spark: SparkSession, input_path: str, output_path: str, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Write the ordered pairs of users that share an attribute, with their rings in the user projection."""
    with _read_links_with_quarantine(
        spark, input_path, f"{output_path}/quarantine"
    ) as links:
        graph = BipartiteGraph.from_links(links)
        pairs = (
            _label_users(graph, max_rounds)
            .checked()
            .triplets(graph.project_users().edges)
        )
        return _listed(
            pairs.toDF("src_user", "dst_user", "src_ring", "dst_ring"), output_path
        )


def _ring_triplets(links: DataFrame, max_hops: int) -> DataFrame:
    return (
        min_labels_within_hops(links, max_hops)
        .checked()
        .triplets(links)
        .toDF("src", "dst", "src_ring", "dst_ring")
    )


@contextmanager
def _read_links_with_quarantine(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> Iterator[DataFrame]:
    """Yield the parsed links while writing rejected lines to quarantine in the background."""
    lines = LinkLines.read(spark, input_path)
    with meanwhile(spark, lambda: quarantine(lines.rejected, quarantine_path)):
        yield lines.links


def _label_users(graph: BipartiteGraph, max_rounds: int) -> Labelling:
    """Propagate user ids through attributes, two hops per round, without generating user pairs."""
    # Give users the scope that sorts first, so an attribute id never becomes a ring label.
    edges = graph.shared.select(
        add_scope(F.lit("1"), "dst"), add_scope(F.lit("0"), "src")
    ).toDF("src", "dst")
    labelling = min_labels_within_hops(edges, 2 * max_rounds)
    users = labelling.labels.filter(get_scope("id") == "0")
    converged = labelling.settled
    if not converged:
        by_attribute = skew_join(edges, users.toDF("dst", "label"), "dst").groupBy(
            "src"
        )
        converged = (
            by_attribute.agg(F.expr("min(label) < max(label) AS is_split"))
            .filter("is_split")
            .isEmpty()
        )
    return Labelling(
        users.select(
            strip_scope("id").alias("id"), strip_scope("label").alias("label")
        ),
        converged,
    )


def _add_reverse_edges(triplets: DataFrame) -> DataFrame:
    stack_expr = "stack(2, src, dst, src_ring, dst_ring, dst, src, dst_ring, src_ring) AS (src, dst, src_ring, dst_ring)"
    return triplets.selectExpr(stack_expr)


def _listed(triplets: DataFrame, output_path: str) -> DataFrame:
    write_tuples(triplets, f"{output_path}/triplets")
    return triplets
