"""Measure each user's proximity to confirmed fraud. Links are treated as undirected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.fraud import fraud_ids
from ringtrace.functions.ids import id_type, is_user
from ringtrace.operators.components import (
    connected_components,
    get_member_component_edges,
)
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import get_endpoints, to_simple_edges
from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.numbering import Numbering
from ringtrace.operators.paths import find_nearest_sources_with_leaves, split_off_leaves
from ringtrace.operators.programs import GraphProgram, run_program
from ringtrace.operators.reducers import top_k_per_key
from ringtrace.operators.rounds import run_rounds
from ringtrace.operators.skeleton import LeafFoldedGraph
from ringtrace.operators.views import select_user_vertices
from ringtrace.plans.progress import Progress
from ringtrace.plans.scratch import SavedTable, materialize, save
from ringtrace.plans.skew import skew_join


def _shortest_paths_to_fraud(edges: DataFrame, reports: DataFrame) -> DataFrame:
    return find_nearest_sources_with_leaves(
        edges, select_user_vertices(fraud_ids(reports))
    )


def fraud_hop_distance(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(id, hops, nearest_fraud)`` for every user and attribute connected to a fraud user."""
    return _shortest_paths_to_fraud(links, reports).selectExpr(
        "id", "int(distance) AS hops", "source AS nearest_fraud"
    )


def fraud_weighted_distance(
    links: DataFrame, reports: DataFrame, attribute_types: DataFrame
) -> DataFrame:
    """Return ``(user_id, distance, nearest_fraud)``, weighting each link by the ``hop_cost`` of its attribute type.

    Links with an unknown type or a non-positive cost are excluded.
    """
    costs = attribute_types.filter("hop_cost > 0").selectExpr(
        "attr_type", "hop_cost AS cost"
    )
    edges = skew_join(
        links.withColumn("attr_type", id_type("dst")), costs, "attr_type"
    ).select("src", "dst", "cost")
    distances = select_user_vertices(_shortest_paths_to_fraud(edges, reports))
    return distances.selectExpr("id AS user_id", "distance", "source AS nearest_fraud")


def nearest_fraud_users(
    links: DataFrame,
    reports: DataFrame,
    count: int = 3,
    max_hops: int = 100,
    parallelism: int | None = None,
    progress: Progress | None = None,
) -> DataFrame:
    """Return the ``count`` nearest fraud users of each linked vertex as ``(id, place, fraud_user, hops)``.

    Ties are broken by smallest id. One nearby fraud user may be a coincidence, while several suggest a ring.

    Each vertex keeps a top-k list and sends it to its neighbours, with hop counts incremented, whenever it changes.
    Iterations use integer-encoded ids and cover only rings that contain a fraud user. Leaves cannot affect their only
    neighbour's list, so they are excluded from the iterations and inherit that list at the end.
    """
    fraud_users = materialize(select_user_vertices(fraud_ids(reports)))
    ring_links = _get_fraud_ring_links(
        links.select("src", "dst"), fraud_users, progress and progress.part("rings")
    )
    inner_edges = ring_links["inner"].rows
    leaf_edges = ring_links["leaves"].rows
    numbering = Numbering(get_endpoints(inner_edges))
    vertices = numbering.vertices.join(
        numbering.encode(fraud_users, "id").withColumn("is_fraud", F.lit(True)),
        "id",
        "left",
    )
    top_k = top_k_per_key(count, key="fraud_user")
    program = GraphProgram(
        start=F.expr("if(is_fraud, array(struct(0 AS hops, id AS fraud_user)), NULL)"),
        message=lambda state, _: F.transform(
            state, lambda entry: entry.withField("hops", entry["hops"] + 1)
        ),
        combine=top_k,
        update=top_k.update,
        only_changes_send=True,
    )
    graph = Graph(
        materialize(vertices),
        materialize(to_simple_edges(numbering.encode(inner_edges, "src", "dst"))),
    )
    exploded = run_program(
        graph, program, "all", max_hops, parallelism, progress
    ).rows.select("id", F.posexplode("value"))
    entries = exploded.selectExpr(
        "id", "pos + 1 AS place", "col.fraud_user", "col.hops"
    )
    entries = materialize(numbering.decode(entries, "id", "fraud_user"))
    below_hop_limit = (
        entries if max_hops is None else entries.filter(F.col("hops") < max_hops)
    )
    leaf_entries = skew_join(
        leaf_edges, below_hop_limit.withColumnRenamed("id", "src"), "src"
    )
    return entries.union(
        leaf_entries.selectExpr("dst", "place", "fraud_user", "hops + 1")
    )


def _get_fraud_ring_links(
    links: DataFrame, fraud_users: DataFrame, progress: Progress | None
) -> dict[str, SavedTable]:
    """Return the links of rings that contain any of ``fraud_users``, split into ``inner`` and ``leaves`` tables.

    A resumed run loads both tables from the checkpoint.
    """
    if progress:
        progress.claim(links, fraud_users)
        if progress.last_step:
            return progress.recall(1)
    save_table, (inner_edges, leaf_edges) = (
        progress.save if progress else save
    ), split_off_leaves(links, fraud_users)
    components = materialize(connected_components(inner_edges))
    ring_edges = save_table(
        get_member_component_edges(
            inner_edges, components, components.join(fraud_users, "id", "semi")
        ).drop("component")
    )
    ring_vertices = get_endpoints(ring_edges.rows).distinct().toDF("src")
    tables = {
        "inner": ring_edges,
        "leaves": save_table(skew_join(leaf_edges, ring_vertices, "src", "semi")),
    }
    if progress:
        progress.record(1, tables)
    return tables


def fraud_risk(
    links: DataFrame, reports: DataFrame, rounds: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return ``(user_id, risk)`` after ``rounds`` iterations of a random walk with restart at the fraud users.

    A leaf only returns the risk it received from its neighbour, one round later. That contribution (``echo``) is
    computed at the neighbour, so iterations run on the leaf-folded graph. Only vertices with positive risk send messages.
    """
    folded_graph = LeafFoldedGraph(links)
    fraud_users = (
        fraud_ids(reports).filter(is_user("id")).withColumn("base", F.lit(1.0))
    )
    vertices = materialize(
        folded_graph.vertices.join(fraud_users, "id", "left").fillna({"base": 0.0})
    )
    is_active = F.expr("base > 0 OR degree > leaves")
    initial_state = vertices.filter(is_active).selectExpr(
        "id",
        "base",
        "degree",
        f"{damping}D * leaves / greatest(degree, 1) AS echo",
        "base AS risk",
        "0D AS earlier",
    )
    with MessageNetwork(Graph(initial_state, folded_graph.edges), "all") as network:

        def propagate_risk(state: DataFrame, round_no: int) -> DataFrame:
            contribution = F.try_divide("risk", "degree")
            aggregated = network.exchange(
                state,
                round_no,
                "risk > 0",
                contribution,
                F.sum,
                carry=initial_state.columns[1:],
            )
            risk_expr = f"(1 - {damping}) * base + {damping}D * (coalesce(combined, 0) + echo * earlier) AS risk"
            return aggregated.selectExpr(
                "id", "base", "degree", "echo", risk_expr, "risk AS earlier", "idle"
            )

        scores = run_rounds(initial_state, propagate_risk, rounds).rows.select(
            "id", "risk"
        )
    return select_user_vertices(
        scores.union(vertices.filter(~is_active).select("id", "base"))
    ).toDF("user_id", "risk")
