"""Exact Jaccard similarity self-join over word shingle sets, using vertical partitioning.

Shingles are ordered globally, rarest first, and that order is partitioned into *fragments*. Each set is split into one
*segment* per fragment, so no set is replicated in full. The overlap of two sets is computed per fragment and summed
per pair (based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics",
ICDE 2017). Prefix filtering limits candidates to pairs that share a shingle early enough to reach the threshold.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringtrace.llm.shingle_sets import build_shingle_sets
from ringtrace.operators.components import connected_components
from ringtrace.plans.scratch import SavedTable, materialize, read_union, save
from ringtrace.plans.skew import skew_join, tiled_join, top_per_group

# Shingles are ordered by set frequency, bucketed on a log-4 scale, and then by hash. Each frequency bucket is
# partitioned into fragments by this many leading hash bits.
_FRAGMENT_BITS = 2
# Multiplier applied to the number of pivot sets per shingle after each pass.
_GROWTH_FACTOR = 32
# Sets that share a frequent shingle are distributed across tasks in blocks of about this size.
_TILE_SIDE = 100


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are identified by 64-bit hashes. A text with
    fewer than ``shingle_words`` words forms one shingle. Null or blank texts have an empty set and match nothing.
    Texts are never truncated. Identical rows are treated like any other duplicates, and only ``doc_id`` and ``text``
    are read. The threshold is interpreted as an exact decimal, so pairs exactly at the threshold are linked.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        # Similar sets satisfy: overlap * _whole >= (size + other_size) * _part.
        self._part = ratio.numerator
        self._whole = ratio.numerator + ratio.denominator
        sets = build_shingle_sets(docs, shingle_words, ratio)
        self._members = sets.members
        self._segments = materialize(_segments(sets.contents))

    def members(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, representative)`` for every row.

        The representative is the smallest id with the same shingle set, or the row's own id if its set is empty.
        """
        representative_expr = "if(set_id IS NULL, doc_id, first_id) AS representative"
        return self._members.selectExpr(
            "doc_id", "size AS n_shingles", representative_expr
        )

    def links(self) -> DataFrame:
        """Return ``(left_id, right_id, overlap, similarity)`` once for each pair of linked representatives.

        Output is quadratic in the size of a near-duplicate cluster; ``groups`` finds clusters without listing pairs.
        """
        entries = materialize(self._prefix_entries())
        pairs = self._similar(self._candidates(entries, entries))
        representatives = self._members.select("set_id", "first_id").distinct()
        for side in ("src", "dst"):
            pairs = skew_join(pairs, representatives.toDF(side, f"{side}_id"), side)
        ordered = pairs.withColumn("ids", F.array_sort(F.array("src_id", "dst_id")))
        similarity_expr = "overlap / (sizes - overlap) AS similarity"
        return ordered.selectExpr(
            "ids[0] AS left_id", "ids[1] AS right_id", "overlap", similarity_expr
        )

    def groups(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for every row.

        ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
        """
        members = skew_join(self._members, self._components(), "set_id", "left")
        labels = (
            members.filter("component IS NOT NULL")
            .groupBy("component")
            .agg(F.min("first_id").alias("name"))
        )
        component_id_expr = (
            "if(set_id IS NULL, doc_id, coalesce(name, first_id)) AS component_id"
        )
        # Use set_id as the join key for unlinked rows to avoid skew: null keys would all hash to one partition.
        keyed_members = members.withColumn(
            "component", F.coalesce("component", "set_id")
        )
        return skew_join(keyed_members, labels, "component", "left").selectExpr(
            "doc_id", "size AS n_shingles", component_id_expr
        )

    def _components(self) -> DataFrame:
        """Return ``(set_id, component)`` for linked sets, skipping comparisons between sets already connected.

        The first pass picks each shingle's best candidate set as a pivot and compares it with the other sets containing
        that shingle, linking near-duplicates in a star. Later passes pick increasingly many pivots from outside the
        shingle's largest component, until none remain. Every pair that could merge two components is thus verified.
        """
        entries = _unresolved_entries(materialize(self._prefix_entries()))
        n_pivots = 1
        edge_tables = []
        components = entries.rows.select("set_id", "component").limit(0)
        while entries.count:
            pivot_candidates = entries.rows.filter("NOT at_home")
            pivots = materialize(
                top_per_group(
                    pivot_candidates,
                    "shingle",
                    [F.expr("size - reach"), "set_id"],
                    n_pivots,
                )
            )
            edge_tables.append(
                save(self._similar(self._candidates(pivots, entries.rows)))
            )
            if edge_tables[-1].count:
                components = materialize(
                    connected_components(read_union(edge_tables)).toDF(
                        "set_id", "component"
                    )
                )
            if entries.totals["most_outsiders"] <= n_pivots:
                break
            remaining = entries.rows.join(pivots, ["shingle", "set_id"], "anti").drop(
                "component"
            )
            remaining = remaining.join(components, "set_id", "left")
            remaining = remaining.withColumn(
                "component", F.coalesce("component", "set_id")
            )
            entries = _unresolved_entries(materialize(remaining))
            n_pivots = n_pivots * _GROWTH_FACTOR
        return components

    def _prefix_entries(self) -> DataFrame:
        """Return each set's prefix: the shingles that could be the first it shares with a similar set.

        Only shingles from that position onwards can overlap, so ``reach`` is an upper bound on the other set's size.
        """
        suffix_window = (
            Window.partitionBy("set_id")
            .orderBy(F.desc("fragment"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        min_overlap = f"(size * {self._part} - 1) DIV {self._whole - self._part} + 1"
        return (
            self._segments.withColumn(
                "remaining", F.sum(F.size("shingles")).over(suffix_window)
            )
            .selectExpr(
                "*",
                f"posexplode(slice(shingles, 1, int(greatest(remaining - ({min_overlap}) + 1, 0))))",
            )
            .selectExpr(
                "col AS shingle",
                "set_id",
                "size",
                f"(remaining - pos) * {self._whole} DIV {self._part} - size AS reach",
                "set_id AS component",
            )
        )

    @staticmethod
    def _candidates(pivots: DataFrame, entries: DataFrame) -> DataFrame:
        """Return distinct ``(src, dst, sizes)`` for unconnected sets that share a prefix shingle.

        Each set's size must be at most the other's ``reach``.
        """
        columns = ["set_id", "size", "reach", "component"]
        other_entries = entries.selectExpr(
            "shingle", *(f"{name} AS other_{name}" for name in columns)
        )
        pairs = tiled_join(
            pivots.select("shingle", *columns), other_entries, "shingle", _TILE_SIDE
        )
        pairs = pairs.filter(
            "component <> other_component AND size <= other_reach AND other_size <= reach"
        )
        id_exprs = (
            "least(set_id, other_set_id) AS src",
            "greatest(set_id, other_set_id) AS dst",
        )
        return pairs.selectExpr(*id_exprs, "size + other_size AS sizes").distinct()

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and return the pairs that meet the similarity threshold."""

        def select_segments(side: str) -> DataFrame:
            return self._segments.selectExpr(
                f"set_id AS {side}", "fragment", f"shingles AS {side}_shingles"
            )

        joined = skew_join(
            skew_join(pairs, select_segments("src"), "src"),
            select_segments("dst"),
            ["dst", "fragment"],
        )
        fragment_overlaps = joined.selectExpr(
            "src",
            "dst",
            "sizes",
            "size(array_intersect(src_shingles, dst_shingles)) AS overlap",
        )
        total_overlaps = fragment_overlaps.groupBy("src", "dst", "sizes").agg(
            F.sum("overlap").alias("overlap")
        )
        return total_overlaps.filter(f"overlap * {self._whole} >= sizes * {self._part}")


def _segments(contents: DataFrame) -> DataFrame:
    """Split each set into ``(set_id, size, fragment, shingles)`` segments.

    Shingles that occur in only one set sort first and cannot overlap, so they are dropped.
    """
    exploded = contents.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    shared = skew_join(
        exploded, exploded.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    fragment_expr = f"shiftleft(length(bin(count)) DIV 2, {_FRAGMENT_BITS}) + shiftright(shingle, {64 - _FRAGMENT_BITS})"
    by_fragment = shared.groupBy(
        "set_id", "size", F.expr(f"int({fragment_expr}) AS fragment")
    )
    return by_fragment.agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))


def _unresolved_entries(entries: DataFrame) -> SavedTable:
    """Save the entries that may still link two components. ``at_home`` flags those in their shingle's largest one."""
    entries = entries.select("shingle", "set_id", "size", "reach", "component")
    component_stats = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.expr("max(struct(holders, size - reach, component)).component AS home"),
        F.expr("sum(holders) - max(holders) AS outsiders"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    rows = skew_join(entries, shingle_stats.filter("outsiders > 0"), "shingle")
    rows = rows.filter("reach >= least_size AND size <= most_reach")
    unresolved = rows.selectExpr(
        *entries.columns, "component = home AS at_home", "outsiders"
    )
    return save(unresolved, most_outsiders=F.max("outsiders"))
