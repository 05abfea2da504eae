"""Ring structure analysis: evidence paths, articulation points, centrality, diameter, reach and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.rings import linking_components, ring_user_counts
from ringtrace.analytics.variants import link_users_by_keys, assign_user_rings
from ringtrace.functions.ids import is_user
from ringtrace.operators.betweenness import compute_member_betweenness
from ringtrace.operators.communities import propagate_labels_by_modularity
from ringtrace.operators.components import get_member_component_edges, with_component
from ringtrace.operators.cuts import find_cut_vertices
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import get_endpoints, add_reverse_edges
from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.paths import find_nearest_sources, reconstruct_paths
from ringtrace.operators.skeleton import LeafFoldedGraph
from ringtrace.operators.views import select_user_edges, select_user_vertices
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, with_group_totals

_VOTE_SCALE = 1_000_000


def _filter_by_ring_size(components: DataFrame, min_users: int) -> DataFrame:
    """Filter ``(id, component)`` rows to rings with at least ``min_users`` users."""
    return skew_join(
        components,
        ring_user_counts(components).filter(f"ring_users >= {min_users}"),
        "component",
        "semi",
    )


def find_evidence_paths(links: DataFrame) -> DataFrame:
    """Find a shortest path from each ring's smallest user id to every other user in the ring.

    Returns ``(user_id, anchor, hops, path)``.
    """
    edges = LeafFoldedGraph(links).edges
    components = linking_components(edges)
    anchors = select_user_vertices(components).groupBy("component")
    anchors = anchors.agg(F.min("id").alias("id"), F.count("*").alias("users")).filter(
        "users > 1"
    )
    paths = reconstruct_paths(find_nearest_sources(edges, materialize(anchors)))
    return select_user_vertices(paths.filter("distance > 0")).selectExpr(
        "id AS user_id", "source AS anchor", "int(distance) AS hops", "path"
    )


def find_articulation_attributes(links: DataFrame) -> DataFrame:
    """Return ``(attr_id, ring, pieces, largest_piece)`` for attributes whose removal disconnects a ring's users."""
    folded_graph = LeafFoldedGraph(links)
    components = _filter_by_ring_size(folded_graph.components, 2)
    cut_vertices = find_cut_vertices(
        with_component(folded_graph.edges, components), select_user_vertices(components)
    ).filter(~is_user("id"))
    with_ring = cut_vertices.join(folded_graph.components, "id")
    return with_ring.selectExpr(
        "id AS attr_id", "component AS ring", "pieces", "largest_piece"
    )


def betweenness_scores(
    links: DataFrame, max_sources: int = 512, seed: int = 0
) -> DataFrame:
    """Return each user's betweenness centrality as ``(user_id, ring, score)``.

    The score is the fraction of shortest paths between the ring's other users that pass through the user. Only rings
    with at least three users are scored. Scores are exact up to ``max_sources`` users and estimated for larger rings.
    """
    folded_graph = LeafFoldedGraph(links)
    components = materialize(_filter_by_ring_size(folded_graph.components, 3))
    scores = compute_member_betweenness(
        with_component(folded_graph.edges, components),
        select_user_vertices(components),
        max_sources,
        seed,
    )
    return scores.toDF("user_id", "ring", "score")


def diameter_bounds(links: DataFrame) -> DataFrame:
    """Return diameter bounds for each multi-user ring as ``(ring, ring_users, at_least, at_most)``.

    ``at_least`` is the eccentricity of the root vertex (the ring id), which is also the number of rounds that label
    propagation needs. ``at_most`` is the sum of the two largest distances from the root, by the triangle inequality.
    """
    components = linking_components(links)
    rings = materialize(ring_user_counts(components).filter("ring_users > 1"))
    distances = find_nearest_sources(
        materialize(get_member_component_edges(links, components, rings)),
        rings.selectExpr("component AS id"),
    )
    depth_counts = distances.groupBy(F.expr("source AS component"), "distance").count()
    max_depths = depth_counts.groupBy("component").agg(
        F.expr("int(max(distance)) AS depth"), F.expr("max_by(count, distance) AS ids")
    )
    return rings.join(max_depths, "component").selectExpr(
        "component AS ring",
        "ring_users",
        "depth AS at_least",
        "2 * depth - int(ids = 1) AS at_most",
    )


def estimate_user_reach(
    links: DataFrame, hops: int = 4, precision_bits: int = 12
) -> DataFrame:
    """Return ``(user_id, reach)``, the estimated number of users within ``hops`` links, including the user.

    Each vertex keeps a HyperLogLog sketch of its reachable users and merges in its neighbours' sketches on every hop.
    Sketches are bounded in size and merged map-side, so a hub's cost is linear in its degree. Each edge carries a
    sketch of up to ``2 ** precision_bits`` bytes, and tasks are sized accordingly.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    folded_graph = LeafFoldedGraph(links)
    with MessageNetwork(
        Graph.from_links(folded_graph.edges), "all", message_bytes=1 << precision_bits
    ) as network:
        first_hop = network.follow(folded_graph.users).groupBy(F.expr("dst AS id"))
        sketches = first_hop.agg(F.hll_sketch_agg("src", precision_bits).alias("users"))
        for _ in range(hops - 1):
            messages = network.follow(sketches).groupBy(F.expr("dst AS id"))
            sketches = messages.agg(F.hll_union_agg("users").alias("users"))
        reach = save(
            select_user_vertices(sketches).selectExpr(
                "id", "hll_sketch_estimate(users) AS reach"
            )
        )
    users = folded_graph.users.join(reach.rows, "id", "left")
    return users.selectExpr("id AS user_id", "coalesce(reach, 1) AS reach")


def detect_ring_communities(
    links: DataFrame, min_users: int = 20, max_trusted_degree: int = 10
) -> DataFrame:
    """Split rings with at least ``min_users`` users into connected, densely linked communities.

    Runs label propagation while modularity improves. Votes from vertices with more than ``max_trusted_degree``
    neighbours are scaled down by degree, so a hub such as a shared account or public place cannot outvote a household.
    Users in singleton communities are then merged with their closest partner, unless linked only to shared accounts.

    Returns ``(user_id, ring, community, community_users)``, where ``community`` is the community's smallest user id.
    """
    folded_graph = LeafFoldedGraph(links)
    components = materialize(_filter_by_ring_size(folded_graph.components, min_users))
    edges = with_component(folded_graph.edges, components).select("src", "dst")
    votes_expr = (
        f"ceil({_VOTE_SCALE} * least(1, {max_trusted_degree} / degree)) AS votes"
    )
    weighted_edges = with_group_totals(
        add_reverse_edges(edges), "src", degree=F.count("*")
    ).selectExpr("src", "dst", votes_expr)
    self_loops = weighted_edges.groupBy("dst").max("votes").select("dst", "*")
    labels = select_user_vertices(
        propagate_labels_by_modularity(
            Graph(get_endpoints(edges).distinct(), weighted_edges.union(self_loops))
        )
    )

    # Users with the same label form a community only if they are also connected.
    labeled_edges = skew_join(
        select_user_edges(edges), labels.toDF("src", "label"), "src"
    ).union(labels.select("id", "*"))
    users = select_user_vertices(components)
    initial_communities = assign_user_rings(
        users.select("id"), link_users_by_keys(labeled_edges, ["dst", "label"])
    )
    initial_communities = materialize(initial_communities.toDF("src", "dst", "size"))
    singleton_links = _link_by_rarest_attribute(
        select_user_edges(edges),
        initial_communities.filter("size = 1").select("src"),
        max_trusted_degree,
    )
    communities = assign_user_rings(
        users.select("id"), initial_communities.drop("size").union(singleton_links)
    )
    return users.toDF("user_id", "ring").join(
        communities.toDF("user_id", "community", "community_users"), "user_id"
    )


def _link_by_rarest_attribute(
    user_edges: DataFrame, users: DataFrame, max_trusted_degree: int
) -> DataFrame:
    """Return ``(src, dst)`` edges linking each of ``users`` to another trusted user via the rarest shared attribute."""
    trusted_edges = with_group_totals(user_edges, "src", degree=F.count("*")).filter(
        f"degree <= {max_trusted_degree}"
    )
    trusted_holders = trusted_edges.groupBy("dst").agg(
        F.count("*").alias("holders"), F.expr("array(min(src), max(src)) AS hosts")
    )
    candidates = skew_join(
        skew_join(user_edges, users, "src", "semi"), trusted_holders, "dst"
    ).selectExpr("*", "explode(hosts) AS host")
    return (
        candidates.filter("host <> src")
        .groupBy("src")
        .agg(F.expr("min(struct(holders, host)).host AS dst"))
    )
