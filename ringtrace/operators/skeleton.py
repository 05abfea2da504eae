"""Compact identity graph with leaf attributes folded into their neighbours."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import is_user
from ringtrace.operators.components import connected_components
from ringtrace.operators.links import flag_recurring, get_endpoints
from ringtrace.plans.scratch import materialize


class LeafFoldedGraph:
    """A graph in which each *leaf* (an attribute that occurs only once) is folded into its only neighbour.

    Leaves make up most of an identity graph and never lie on a path between two users. Keeping only their count
    and minimum id preserves degrees, link counts and ring labels in a much smaller graph.
    """

    def __init__(self, links: DataFrame):
        in_order = F.when(
            is_user("src") == is_user("dst"), F.expr("src <= dst")
        ).otherwise(is_user("src"))
        normalized = links.withColumn("in_order", in_order).selectExpr(
            "if(in_order, src, dst) AS src",
            "if(in_order, dst, src) AS dst",
            "if(in_order, 1, 2) AS way",
        )
        flagged = flag_recurring(
            normalized, get_endpoints(links).filter(~is_user("id"))
        )
        flagged = flagged.withColumn(
            "is_leaf", ~is_user("dst") & F.expr("NOT may_recur")
        )
        folded = flagged.groupBy(
            "src", "is_leaf", F.expr("if(is_leaf, NULL, dst) AS neighbour")
        ).agg(
            F.min("dst").alias("dst"),
            F.expr("if(is_leaf, count(1), bit_count(bit_or(way))) AS links"),
        )
        self._rows = materialize(folded.drop("neighbour"))

    @property
    def edges(self) -> DataFrame:
        """One ``(src, dst)`` row per pair of non-leaf neighbours, with users ordered before attributes."""
        return self._rows.filter("NOT is_leaf AND src <> dst").select("src", "dst")

    @property
    def vertices(self) -> DataFrame:
        """All users and non-leaf attributes.

        ``degree`` counts distinct neighbours, including folded leaves (``leaves``) and, for an attribute, linked
        users (``holders``). ``links`` counts distinct links, each attributed to only one of its endpoints.
        """
        src_counts = self._rows.selectExpr(
            "src AS id",
            "if(is_leaf, links, int(src <> dst)) AS degree",
            "if(is_leaf, links, 0) AS leaves",
            "0 AS holders",
            "links",
        )
        dst_counts = self.edges.select(
            "dst", F.lit(1), F.lit(0), is_user("src").cast("int"), F.lit(0)
        )
        return (
            src_counts.union(dst_counts)
            .groupBy("id")
            .sum(*src_counts.columns[1:])
            .toDF(*src_counts.columns)
        )

    @property
    def users(self) -> DataFrame:
        return get_endpoints(self._rows).filter(is_user("id")).distinct()

    @cached_property
    def components(self) -> DataFrame:
        """Materialized ``(id, component)`` for each vertex and its smallest leaf, labelled as in the full graph."""
        return materialize(connected_components(self._rows))
