"""Queries that demonstrate each basic operator in isolation on the warehouse data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.operators import (
    components,
    delta,
    graph,
    labels,
    links,
    programs,
    views,
    words,
)
from ringtrace.operators.graph import BipartiteGraph, Graph
from ringtrace.plans.scratch import materialize
from ringtrace.plans.settings import get_label_secret
from ringtrace.plans.skew import repartition_small_scan
from ringtrace.queries import sql
from ringtrace.sources.warehouse import Warehouse

ROUNDS = 10

_RING_CTES = (sql.LINK_ROWS_CTE, sql.rings())
_BIDIRECTIONAL_LINKS = "(FROM links UNION ALL SELECT dst, src FROM links)"
_WITH_RINGS_TEMPLATE = (
    "SELECT src, dst, ring AS src_ring, ring AS dst_ring FROM {} JOIN rings ON id = src"
)


def _build_ring_graph(warehouse: Warehouse, directed: bool) -> Graph:
    rings = materialize(components.connected_components(warehouse.links)).toDF(
        "id", "ring"
    )
    return Graph(rings, Graph.from_links(warehouse.links, directed).edges)


def extract_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both endpoints of every link."""
    return links.get_endpoints(Warehouse(spark, data_dir).links)


EXTRACT_VERTICES_SQL = sql.statement(
    sql.LINK_ROWS_CTE, f"SELECT src AS id FROM {_BIDIRECTIONAL_LINKS}"
)


def extract_side_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute endpoint of every link."""
    return links.get_endpoints(Warehouse(spark, data_dir).links, src=False)


EXTRACT_SIDE_VERTICES_SQL = sql.statement(
    sql.LINK_ROWS_CTE, "SELECT dst AS id FROM links"
)


def distinct_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertex ids in the links."""
    return Graph.from_links(Warehouse(spark, data_dir).links).vertices


DISTINCT_VERTICES_SQL = sql.statement(sql.LINKS_CTE, sql.IDS_CTE, "SELECT id FROM ids")


def extract_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed edges of the identity graph, one per link."""
    return Graph.from_links(Warehouse(spark, data_dir).links).edges


EXTRACT_EDGES_SQL = sql.statement(sql.LINK_ROWS_CTE, "SELECT src, dst FROM links")


def undirect_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link and its reverse edge."""
    return links.add_reverse_edges(Warehouse(spark, data_dir).links)


UNDIRECT_EDGES_SQL = sql.statement(
    sql.LINK_ROWS_CTE, f"SELECT src, dst FROM {_BIDIRECTIONAL_LINKS}"
)


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph from the numeric vertex and edge lists and return its valid edges."""
    return Warehouse(spark, data_dir).numeric_graph.edges


BUILD_GRAPH_SQL = sql.statement(sql.GRAPH_CTES, "SELECT src, dst FROM edges")


def build_bipartite_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the identity graph, each tagged as a user or an attribute."""
    bipartite = BipartiteGraph.from_links(Warehouse(spark, data_dir).links)
    return bipartite.users.selectExpr("'user' AS side", "id").union(
        bipartite.attributes.selectExpr("'attribute'", "id")
    )


BUILD_BIPARTITE_GRAPH_SQL = sql.statement(
    sql.LINKS_CTE,
    "SELECT 'user' AS side, src AS id FROM links UNION SELECT 'attribute', dst FROM links",
)


def seed_id_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex of the numeric graph with its own id."""
    return graph.seed_id_labels(Warehouse(spark, data_dir).numeric_graph.vertices)


SEED_ID_LABELS_SQL = sql.statement(
    sql.GRAPH_CTES, "SELECT id, id AS label FROM vertices"
)


def seed_random_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex of the identity graph a unique, pseudorandom ten-character label."""
    return graph.seed_hashed_labels(
        distinct_vertices(spark, data_dir), get_label_secret(spark)
    )


def filter_user_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user vertices of the identity graph."""
    return views.select_user_vertices(distinct_vertices(spark, data_dir))


FILTER_USER_VERTICES_SQL = sql.statement(
    sql.LINKS_CTE, sql.IDS_CTE, "SELECT id FROM ids WHERE id LIKE '%user'"
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex of the identity graph with the minimum id in its connected component."""
    return components.connected_components(Warehouse(spark, data_dir).links)


CONNECTED_COMPONENTS_SQL = sql.statement(
    *_RING_CTES, "SELECT id, ring AS component FROM rings"
)


def attach_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the label of each vertex of the identity graph with its component id."""
    link_graph = Graph.from_links(Warehouse(spark, data_dir).links)
    labeled_graph = Graph(graph.seed_id_labels(link_graph.vertices), link_graph.edges)
    return labeled_graph.attach(
        components.connected_components(link_graph.edges).toDF("id", "label")
    ).vertices


ATTACH_COMPONENTS_SQL = sql.statement(
    *_RING_CTES, "SELECT id, ring AS label FROM rings"
)


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link with the ring ids of both endpoints."""
    return _build_ring_graph(Warehouse(spark, data_dir), directed=True).triplets()


TRIPLETS_SQL = sql.statement(*_RING_CTES, _WITH_RINGS_TEMPLATE.format("links"))


def filter_user_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triplets of the undirected identity graph whose source is a user."""
    return views.select_user_edges(
        _build_ring_graph(Warehouse(spark, data_dir), directed=False).triplets()
    )


FILTER_USER_TRIPLETS_SQL = sql.statement(
    *_RING_CTES,
    _WITH_RINGS_TEMPLATE.format(_BIDIRECTIONAL_LINKS) + " WHERE src LIKE '%user'",
)


def user_attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type and ring id of each user and of each vertex linked to that user."""
    return views.user_attribute_pairs(
        _build_ring_graph(Warehouse(spark, data_dir), directed=False).triplets()
    )


USER_ATTRIBUTE_PAIRS_SQL = sql.user_attribute_pairs(FILTER_USER_TRIPLETS_SQL)


def node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type and ring id of every vertex of the identity graph."""
    return views.node_table(connected_components(spark, data_dir).toDF("id", "ring"))


NODE_TABLE_SQL = sql.statement(*_RING_CTES, sql.SELECT_NODES)


def edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of both endpoints of every link."""
    return views.edge_table(Warehouse(spark, data_dir).links)


EDGE_TABLE_SQL = sql.statement(sql.LINK_ROWS_CTE, sql.edge_names("links"))


def project_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the bipartite graph onto users, with one edge per ordered pair of links to a shared attribute."""
    return (
        BipartiteGraph.from_links(Warehouse(spark, data_dir).links)
        .project_users()
        .edges
    )


PROJECT_USERS_SQL = sql.statement(
    sql.LINK_ROWS_CTE,
    "SELECT a.src, b.src AS dst FROM links a JOIN links b ON a.dst = b.dst AND a.src <> b.src",
)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents into one row per word occurrence."""
    return words.tokenize(
        repartition_small_scan(
            Warehouse(spark, data_dir).table("documents").select("text")
        )
    )


TOKENIZE_SQL = sql.statement(
    sql.WORDS, "SELECT word, 1::BIGINT AS occurrences FROM words"
)


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the line lengths, in characters, of each link file."""
    lines = Warehouse(spark, data_dir).table("link_lines")
    return words.sum_by_key(
        lines.withColumn("characters", F.length("raw_line")), "file_name", "characters"
    )


SUM_BY_KEY_SQL = "SELECT file_name, sum(length(raw_line))::BIGINT AS characters FROM link_lines GROUP BY file_name"


def send_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each vertex's initial label along its outgoing edges in the numeric graph."""
    return labels.send_labels(
        seed_id_labels(spark, data_dir), build_graph(spark, data_dir)
    )


SEND_LABELS_SQL = sql.statement(
    sql.GRAPH_CTES, "SELECT dst AS id, src AS message FROM edges"
)


def min_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum label that each vertex receives in the first round."""
    return labels.aggregate_min_messages(send_labels(spark, data_dir))


MIN_LABEL_SQL = sql.statement(
    sql.GRAPH_CTES, "SELECT dst AS id, min(src) AS message FROM edges GROUP BY dst"
)


def improved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that decrease in the first round."""
    return labels.improved_labels(
        min_label(spark, data_dir), seed_id_labels(spark, data_dir)
    )


IMPROVED_LABELS_SQL = sql.statement(
    sql.GRAPH_CTES,
    "SELECT dst AS id, min(src) AS label FROM edges WHERE src < dst GROUP BY dst",
)


def _min_label_sql(edge_relation: str, hops: int, output_col: str) -> str:
    propagation_cte = sql.propagation_cte("smallest", edge_relation, "vertices", hops)
    return sql.statement(
        sql.GRAPH_CTES,
        propagation_cte,
        f"SELECT id, ring AS {output_col} FROM smallest",
    )


def _load_graph_with_values(spark: SparkSession, warehouse_dir: str) -> Graph:
    numeric_graph = Warehouse(spark, warehouse_dir).numeric_graph
    return Graph(
        numeric_graph.vertices.withColumn("value", F.col("id")), numeric_graph.edges
    )


def delta_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the minimum id for ten rounds using delta iteration, sending only the labels that improved."""
    initial_labels = seed_id_labels(spark, data_dir)
    edges = delta.IndexedEdges(links.add_reverse_edges(build_graph(spark, data_dir)))

    def compute_candidates(workset: DataFrame, _: int) -> DataFrame:
        return labels.aggregate_min_messages(
            edges.follow(workset).selectExpr("dst AS id", "label AS message")
        )

    def select_updates(
        candidates: DataFrame, current_labels: DataFrame, _: int
    ) -> tuple[DataFrame, DataFrame]:
        updates = labels.improved_labels(candidates, current_labels)
        return updates, updates

    return delta.delta_iterate(
        initial_labels,
        initial_labels,
        ["id"],
        compute_candidates,
        select_updates,
        ROUNDS,
    ).rows


DELTA_ITERATE_SQL = _min_label_sql("neighbours", ROUNDS, "label")


def vertex_centric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the minimum id along outgoing edges for ten supersteps. The first only sends messages."""

    def compute(
        value: Column, message: Column, superstep: int
    ) -> tuple[Column, Column]:
        return (
            (value, value)
            if superstep == 1
            else (F.least(value, message), F.when(message < value, message))
        )

    return programs.vertex_centric(
        _load_graph_with_values(spark, data_dir), compute, F.min, ROUNDS
    ).rows


VERTEX_CENTRIC_SQL = _min_label_sql("edges", ROUNDS - 1, "value")


def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the minimum id along reversed edges for ten rounds using scatter-gather."""
    result = programs.scatter_gather(
        _load_graph_with_values(spark, data_dir),
        lambda value: value,
        F.min,
        F.least,
        "in",
        ROUNDS,
    )
    return result.rows.select("id", "value")


SCATTER_GATHER_SQL = _min_label_sql(
    "(SELECT dst AS src, src AS dst FROM edges)", ROUNDS, "value"
)


def gather_sum_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the minimum id in both directions for ten rounds using gather-sum-apply."""
    result = programs.gather_sum_apply(
        _load_graph_with_values(spark, data_dir),
        gather=lambda value: value,
        total=F.min,
        apply=lambda min_value, value: F.when(min_value < value, min_value),
        direction="all",
        max_rounds=ROUNDS,
    )
    return result.rows.select("id", "value")


GATHER_SUM_APPLY_SQL = _min_label_sql("neighbours", ROUNDS, "value")
