"""DataFrame-backed graph types and vertex label initialization."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import opaque_label, set_fingerprint
from ringtrace.operators.links import (
    restrict_links_to_ids,
    get_endpoints,
    add_reverse_edges,
    get_recurring_links,
)
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import repeat_rows, skew_join, tiled_join


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` with a unique ``id`` and ``edges`` with ``src`` and ``dst``. Both allow extra columns."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame, directed: bool = True) -> Graph:
        """Build a graph with one vertex per distinct id and one edge per link. Add reverse edges unless ``directed``."""
        return cls(
            get_endpoints(links).distinct(),
            links if directed else add_reverse_edges(links),
        )

    @classmethod
    def from_lists(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        """Build a deduplicated graph from vertex and edge lists, dropping edges with an endpoint not in ``vertices``."""
        ids = vertices.select("id").filter("id IS NOT NULL")
        return cls(
            ids.distinct(),
            restrict_links_to_ids(edges.select("src", "dst"), ids).distinct(),
        )

    def attach(self, properties: DataFrame) -> Graph:
        """Join ``properties`` to the vertices on ``id``, replacing existing columns of the same name."""
        base_vertices = self.vertices.drop(
            *(name for name in properties.columns if name != "id")
        )
        return Graph(base_vertices.join(properties, "id"), self.edges)

    def triplets(self) -> DataFrame:
        """Return each edge with the vertex columns of both endpoints, as ``src_<name>`` and ``dst_<name>``."""
        vertex_columns = [name for name in self.vertices.columns if name != "id"]
        joined = self.edges
        for endpoint in ("src", "dst"):
            properties = self.vertices.selectExpr(
                f"id AS {endpoint}",
                *(f"{name} AS {endpoint}_{name}" for name in vertex_columns),
            )
            joined = skew_join(joined, properties, endpoint)
        return joined.select(
            *self.edges.columns,
            *(
                f"{endpoint}_{name}"
                for name in vertex_columns
                for endpoint in ("src", "dst")
            ),
        )


@dataclass(frozen=True)
class BipartiteGraph:
    """Users (``src``) and attributes (``dst``) in separate id spaces: the same id on both sides is two vertices."""

    users: DataFrame
    attributes: DataFrame
    edges: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame) -> BipartiteGraph:
        return cls(
            get_endpoints(links, dst=False).distinct(),
            get_endpoints(links, src=False).distinct(),
            links,
        )

    @cached_property
    def shared(self) -> DataFrame:
        """Materialized ``(src, dst, copies)`` for links to attributes that occur more than once."""
        return get_recurring_links(self.edges)

    def project_users(self) -> Graph:
        """Project onto users, with an edge for every ordered pair of links from different users to the same attribute.

        The output is quadratic in the number of users per attribute, so use it only when the pairs themselves
        are needed. Duplicate links are aggregated to counts before the join and expanded afterwards.
        """
        join_sides = (
            self.shared.toDF(endpoint, "via", f"{endpoint}_copies")
            for endpoint in ("src", "dst")
        )
        pairs = tiled_join(*join_sides, "via").filter("src <> dst")
        edges = pairs.selectExpr("src", "dst", "src_copies * dst_copies AS copies")
        return Graph(self.users, repeat_rows(edges, "copies"))


def seed_id_labels(vertices: DataFrame) -> DataFrame:
    """Label each vertex with its own id."""
    return vertices.withColumn("label", F.col("id"))


def seed_hashed_labels(vertices: DataFrame, secret: str | None = None) -> DataFrame:
    """Assign each vertex a unique pseudorandom ``label``.

    Labels are keyed hashes, so they are stable across runs. With billions of ids some hashes collide,
    which would merge unrelated rings, so all but the smallest of the colliding ids are rehashed.
    Without a ``secret`` the key is derived from the ids, so labels are stable only while the ids are unchanged.
    """
    if secret is None:
        secret = repr(tuple(vertices.agg(set_fingerprint("id")).first()[0]))
    labelled = vertices.withColumn("label", opaque_label("id", secret))
    for attempt in count(1):
        labelled = materialize(labelled)
        collisions = labelled.groupBy("label").count().filter("count > 1")
        if not collisions.count():
            return labelled
        min_ids = (
            labelled.join(collisions, "label", "semi")
            .groupBy("label")
            .agg(F.min("id").alias("keeper"))
        )
        rehashed = F.when(
            F.expr("id <> keeper"), opaque_label("id", secret, attempt)
        ).otherwise(F.col("label"))
        labelled = (
            labelled.join(min_ids, "label", "left")
            .withColumn("label", rehashed)
            .select(*labelled.columns)
        )
