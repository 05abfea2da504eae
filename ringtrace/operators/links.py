"""Row-level operators on link tables, which have the columns ``src`` and ``dst``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import has_both_ends, add_scope
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.sieve import split_by_possible_match
from ringtrace.plans.skew import skew_join, with_group_totals

DIRECTIONS = ("out", "in", "all")


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Return the rows that have both endpoints, keeping duplicates."""
    return links.filter(has_both_ends())


def exclude_links_by_ids(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the links with neither endpoint in the ``id`` column of ``ids``."""
    return _filter_by_endpoints(links, ids, "anti")


def restrict_links_to_ids(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the links with both endpoints in the ``id`` column of ``ids``."""
    return _filter_by_endpoints(links, ids, "semi")


def _filter_by_endpoints(links: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    filtered = links
    for endpoint in ("src", "dst"):
        filtered = skew_join(
            filtered, ids.selectExpr(f"id AS {endpoint}"), endpoint, how
        )
    return filtered.select(*links.columns)


def get_endpoints(links: DataFrame, src: bool = True, dst: bool = True) -> DataFrame:
    """Return the selected endpoints of every link as an ``id`` column, keeping duplicates."""
    if src and dst:
        return links.selectExpr("explode(array(src, dst)) AS id")
    endpoints = links.selectExpr("dst AS id" if dst else "src AS id")
    return endpoints if src or dst else endpoints.limit(0)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in one scan. Edges are not deduplicated, so self-loops appear twice."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))",
        *other_columns,
    )


def orient_edges(edges: DataFrame, direction: str) -> DataFrame:
    """Orient edges so that messages flow from ``src`` to ``dst``: unchanged (out), reversed (in) or both (all)."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    if direction == "in":
        return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})
    return add_reverse_edges(edges) if direction == "all" else edges


def to_simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with the smaller id as ``src``, excluding self-loops."""
    pairs = edges.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return pairs.distinct()


def prefix_edges_with_scope(edges: DataFrame, scope: str) -> DataFrame:
    """Prefix both endpoints with the ``scope`` column so that edges in different scopes never connect."""
    return edges.withColumns(
        {endpoint: add_scope(scope, endpoint) for endpoint in ("src", "dst")}
    )


def count_holders(links: DataFrame) -> DataFrame:
    """Count the distinct ``src`` values per ``dst`` and return ``(dst, holders)``."""
    return links.groupBy("dst").agg(F.count_distinct("src").alias("holders"))


def _find_recurring_hashes(ids: DataFrame, min_rows: int) -> DataFrame:
    return (
        ids.groupBy(F.expr("xxhash64(id) AS digest"))
        .count()
        .filter(f"count >= {min_rows}")
    )


def flag_recurring(links: DataFrame, ids: DataFrame, min_rows: int = 2) -> DataFrame:
    """Add ``may_recur``, which is true wherever ``dst`` occurs in at least ``min_rows`` rows of ``ids``.

    Hashes are counted instead of the much longer ids. Collisions cause false positives, so use the flag only in
    pre-filters that do not affect the result.
    """
    counts = _find_recurring_hashes(ids, min_rows)
    joined = skew_join(
        links.withColumn("digest", F.xxhash64("dst")), counts, "digest", "left"
    )
    return joined.selectExpr(*links.columns, "count IS NOT NULL AS may_recur")


def split_recurring(links: DataFrame, min_rows: int = 2) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``dst`` may occur at least ``min_rows`` times and the rest. Only hashes are shuffled."""
    digests = save(
        _find_recurring_hashes(get_endpoints(links, src=False), min_rows).select(
            "digest"
        )
    )
    recurring, rare = split_by_possible_match(
        links.withColumn("digest", F.xxhash64("dst")), digests.rows, digests.count
    )
    return recurring.drop("digest"), rare.drop("digest")


def get_recurring_links(links: DataFrame, min_rows: int = 2) -> DataFrame:
    """Materialize ``(src, dst, copies)`` for the distinct links whose ``dst`` may occur in at least ``min_rows`` rows.

    This leaves only a fraction of the table for shared-attribute processing.
    """
    recurring = flag_recurring(
        links.select("src", "dst"), get_endpoints(links, src=False), min_rows
    ).filter("may_recur")
    return materialize(
        recurring.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    )


def get_shared_links(links: DataFrame, min_holders: int = 2) -> DataFrame:
    """Return distinct links whose ``dst`` has at least ``min_holders`` distinct ``src``, counted in ``holders``."""
    recurring, _ = split_recurring(links.select("src", "dst"), min_holders)
    with_counts = with_group_totals(
        materialize(recurring.distinct()), "dst", holders=F.count("*")
    )
    return with_counts.filter(f"holders >= {min_holders}").select(
        "src", "dst", "holders"
    )
