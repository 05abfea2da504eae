"""Top-k search for each user's cheapest routes to non-neighbours, without generating all pairs per attribute.

A *route* goes from a source user through an attribute to an intermediate user, then through another attribute to a
target user who shares nothing with the source. Its cost is the negative log probability that a non-backtracking random
walk follows it from the first attribute, plus a per-target cost. Costs are additive, so candidates are propagated
backwards hop by hop, and each vertex forwards only its cheapest few. The rest are replaced by a lower *bound*: the
first pruned candidate. Results without a bound are exact; the remaining users are retried with a wider beam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import set_fingerprint
from ringtrace.operators.links import get_endpoints
from ringtrace.operators.numbering import Numbering
from ringtrace.plans.scratch import materialize, read_union, save
from ringtrace.plans.skew import skew_join, top_per_group, with_group_totals

# Fixed-point scale for log costs. Integer costs keep their exact ordering under addition.
COST_SCALE = 1 << 20
_GROWTH_FACTOR = 8
_CANDIDATE_COLUMNS = ["lane", "other", "go_between", "cost", "is_bound"]


def cheapest_routes(shared_links: DataFrame, targets: DataFrame, top: int) -> DataFrame:
    """Return ``(src, lane, other, go_between, cost)`` for each user's ``top`` cheapest non-neighbours per lane.

    ``shared_links`` contains the distinct links to shared attributes, with their ``holders`` count. ``targets`` lists
    target users as ``(src, lane, cost)``. Each lane is an independent search, and ties are broken by id.

    Users with identical shared attributes have the same routes and non-neighbours. The one with the smallest id, their
    *proxy*, represents the group as both source and intermediate user, and only the group's ``top`` cheapest members
    can be targets. Ids are encoded as integers for the search.
    """
    shared_links = materialize(shared_links)
    numbering = Numbering(get_endpoints(shared_links))
    links = materialize(numbering.encode(shared_links, "dst", "src"))
    profiles = links.groupBy("src").agg(set_fingerprint("dst").alias("profile"))
    users = materialize(
        with_group_totals(profiles, "profile", proxy=F.min("src")).select(
            "src", "proxy", "profile.size"
        )
    )
    top_targets = top_per_group(
        numbering.encode(targets, "src").join(users, "src"),
        ["proxy", "lane"],
        ["cost", "src"],
        top,
    )
    routes = _find_proxy_routes(
        materialize(skew_join(links, users, "src")), top_targets, top
    )
    routes = numbering.decode(routes, "other", "go_between").withColumnRenamed(
        "src", "proxy"
    )
    return skew_join(numbering.decode(users, "src"), routes, "proxy").select(
        "src", *_CANDIDATE_COLUMNS[:-1]
    )


def _find_proxy_routes(links: DataFrame, targets: DataFrame, top: int) -> DataFrame:
    # A route's intermediate user holds both of its attributes, so keep only attributes of users with more than one.
    traversable = links.filter("src = proxy AND size > 1").select("dst").distinct()
    links = materialize(skew_join(links, traversable, "dst", "semi"))
    candidates = skew_join(
        links, targets.select("src", "lane", "cost"), "src"
    ).selectExpr(
        "dst",
        "lane",
        "src AS other",
        "src AS go_between",
        _add_degree_penalty("holders"),
        "false AS is_bound",
    )
    candidates = materialize(candidates)
    source_links = links.filter("src = proxy")
    beam_width = 2 * top
    results = []
    while True:
        routes = _search_routes(links, candidates, source_links, beam_width, top)
        results.append(
            save(
                with_group_totals(routes, "src", is_open=F.max("is_bound")),
                open=F.count_if("is_open"),
            )
        )
        if not results[-1].totals["open"]:
            return (
                read_union(results)
                .filter("NOT is_open")
                .select("src", *_CANDIDATE_COLUMNS[:-1])
            )
        source_links = materialize(
            skew_join(
                links, results[-1].rows.filter("is_open").select("src"), "src", "semi"
            )
        )
        beam_width *= _GROWTH_FACTOR


def _add_degree_penalty(degree_col: str) -> str:
    return f"cost + bigint({COST_SCALE} * ln({degree_col} - 1)) AS cost"


def _deduplicate_candidates(candidates: DataFrame, vertex_col: str) -> DataFrame:
    """Keep the cheapest route per candidate and vertex. A null-cost row excludes that candidate at that vertex."""
    cheapest = candidates.groupBy(vertex_col, "lane", "other", "is_bound").agg(
        F.expr("min(struct(cost, go_between)) AS route")
    )
    return cheapest.select("*", "route.*").filter("cost IS NOT NULL")


def _best(candidates: DataFrame, vertex_col: str, limit: int) -> DataFrame:
    """Keep the ``limit`` cheapest of the distinct candidates per vertex and lane, plus a bound if any were pruned."""
    ranked = top_per_group(
        candidates, [vertex_col, "lane"], ["cost", "other", "is_bound"], limit + 1
    )
    return ranked.withColumn("is_bound", F.expr(f"is_bound OR place > {limit}")).select(
        vertex_col, *_CANDIDATE_COLUMNS, "place"
    )


def _search_routes(
    links: DataFrame,
    candidates: DataFrame,
    source_links: DataFrame,
    beam_width: int,
    top: int,
) -> DataFrame:
    inbound_links = skew_join(
        links.filter("src = proxy AND size > 1"),
        source_links.select("dst").distinct(),
        "dst",
        "semi",
    )
    outbound_links = skew_join(
        links, inbound_links.select("src").distinct(), "src", "semi"
    )
    received = skew_join(outbound_links, _best(candidates, "dst", beam_width), "dst")
    top_by_intermediate = _best(
        _deduplicate_candidates(received.filter("is_bound OR other <> src"), "src"),
        "src",
        beam_width,
    )
    propagated = skew_join(inbound_links, top_by_intermediate, "src").selectExpr(
        "dst",
        "lane",
        "other",
        "src AS go_between",
        _add_degree_penalty("size"),
        "is_bound",
    )
    exclusions = candidates.selectExpr("dst", "lane", "other", "NULL", "NULL", "false")
    top_by_attribute = _best(
        _deduplicate_candidates(propagated.union(exclusions), "dst"), "dst", beam_width
    )
    routes = skew_join(source_links, top_by_attribute, "dst").withColumn(
        "cost", F.expr(_add_degree_penalty("holders"))
    )
    routes = materialize(routes.select("src", "size", *_CANDIDATE_COLUMNS))
    # An attribute's candidates already exclude its own holders, so single-attribute users need no neighbour check.
    neighbours = _pairs_sharing_attribute(
        routes.filter("NOT is_bound AND size > 1")
        .select("src", "size", "other")
        .distinct(),
        links,
    )
    non_neighbours = skew_join(
        routes,
        neighbours.selectExpr("*", "false AS is_bound"),
        ["src", "other", "is_bound"],
        "anti",
    )
    return materialize(
        _best(_deduplicate_candidates(non_neighbours, "src"), "src", top).filter(
            f"place <= {top}"
        )
    )


def _pairs_sharing_attribute(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``(src, other)`` pairs that share an attribute, probing with the lower-degree user's attributes."""
    with_degrees = skew_join(
        pairs,
        links.selectExpr("src AS other", "size AS other_size").distinct(),
        "other",
    )
    src_is_smaller = "size < other_size"
    probes = with_degrees.selectExpr(
        "*",
        f"if({src_is_smaller}, src, other) AS few",
        f"if({src_is_smaller}, other, src) AS many",
    )
    probe_links = skew_join(probes, links.selectExpr("src AS few", "dst"), "few")
    return skew_join(
        probe_links, links.selectExpr("src AS many", "dst"), ["many", "dst"], "semi"
    ).select("src", "other")
