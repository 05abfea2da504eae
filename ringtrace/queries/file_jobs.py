"""Queries that run the end-to-end jobs on the warehouse's archived input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.jobs import rings
from ringtrace.jobs.numeric import label_components
from ringtrace.jobs.validation import validate_graph_lines, validate_link_lines
from ringtrace.jobs.words import write_word_counts
from ringtrace.plans.scratch import scratch_path
from ringtrace.queries import sql
from ringtrace.sinks.graph_store import ParquetGraphStore
from ringtrace.sources.warehouse import Warehouse


def rings_node_edge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable ring id to every user and attribute in the link files, and export node and edge CSV files."""
    return rings.export_nodes_and_edges(
        spark, Warehouse(spark, data_dir).link_files(), scratch_path(spark, "export")
    )


RINGS_NODE_EDGE_EXPORT_SQL = sql.statement(
    sql.INGESTED_LINKS_CTE, sql.rings("delivered", hops=100), sql.SELECT_NODES
)


def _triplets_sql(edge_relation: str, hops: int, column_suffix: str = "ring") -> str:
    return sql.statement(
        sql.INGESTED_LINKS_CTE,
        sql.rings("delivered", hops=hops),
        f"""SELECT src, dst, a.ring AS src_{column_suffix}, b.ring AS dst_{column_suffix}
        FROM {edge_relation} JOIN rings a ON a.id = src JOIN rings b ON b.id = dst""",
    )


_USER_EDGES_SUBQUERY = """(SELECT * FROM (SELECT src, dst FROM delivered UNION ALL SELECT dst, src FROM delivered)
    WHERE src LIKE '%user')"""


def rings_graph_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings in the link files, and upsert users, attributes and their edges into a graph store."""
    store = ParquetGraphStore(spark, scratch_path(spark, "store"))
    link_files = Warehouse(spark, data_dir).link_files()
    return rings.load_graph_store(
        spark, link_files, store, scratch_path(spark, "quarantine")
    )


RINGS_GRAPH_STORE_LOAD_SQL = sql.user_attribute_pairs(
    _triplets_sql(_USER_EDGES_SUBQUERY, 100)
)


def rings_user_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's links in the link files, with the ring ids of both endpoints."""
    return rings.list_user_triplets(
        spark, Warehouse(spark, data_dir).link_files(), scratch_path(spark, "triplets")
    )


RINGS_USER_TRIPLETS_SQL = _triplets_sql(_USER_EDGES_SUBQUERY, 99)


def rings_link_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link in the link files, with the ring ids of both endpoints."""
    return rings.list_link_triplets(
        spark, Warehouse(spark, data_dir).link_files(), scratch_path(spark, "triplets")
    )


RINGS_LINK_TRIPLETS_SQL = _triplets_sql("delivered", 100)


def rings_component_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link in the link files, with the connected component ids of both endpoints."""
    link_files = Warehouse(spark, data_dir).link_files()
    return rings.list_component_triplets(
        spark, link_files, scratch_path(spark, "triplets")
    )


RINGS_COMPONENT_TRIPLETS_SQL = _triplets_sql("delivered", 100, "component")


def rings_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users in the link files who share an attribute, with their ring ids."""
    return rings.list_user_pairs(
        spark, Warehouse(spark, data_dir).link_files(), scratch_path(spark, "pairs")
    )


RINGS_USER_PAIRS_SQL = sql.statement(
    sql.INGESTED_LINKS_CTE,
    "pairs AS (SELECT a.src, b.src AS dst FROM delivered a JOIN delivered b ON a.dst = b.dst AND a.src <> b.src)",
    sql.rings("pairs", hops=100),
    """SELECT src AS src_user, dst AS dst_user, a.ring AS src_ring, b.ring AS dst_ring
    FROM pairs JOIN rings a ON a.id = src JOIN rings b ON b.id = dst""",
)


def components_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten rounds of component label propagation on the vertex and edge files, and write the result as text."""
    return label_components(
        spark,
        *Warehouse(spark, data_dir).graph_files(),
        scratch_path(spark, "components"),
    )


COMPONENTS_NUMERIC_SQL = sql.statement(
    sql.NUMERIC_LINES_CTES,
    sql.both_ways("arcs", "edge_lines"),
    sql.propagation_cte(
        "smallest", "arcs", "(SELECT DISTINCT id FROM vertex_lines)", hops=10
    ),
    "SELECT id, ring AS component FROM smallest",
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word occurs in the documents."""
    documents_path = Warehouse(spark, data_dir).path("documents")
    return write_word_counts(
        spark, documents_path, scratch_path(spark, "words"), input_format="parquet"
    )


WORD_COUNT_SQL = sql.statement(
    sql.WORDS, "SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)


def link_file_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the link files, recording a rejection reason for invalid lines."""
    warehouse = Warehouse(spark, data_dir)
    return validate_link_lines(
        warehouse.table("link_lines"),
        warehouse.table("attribute_types"),
        scratch_path(spark, "checked"),
    )


LINK_FILE_VALIDATE_SQL = f"""
SELECT line_id, file_name,
  nullif(split_part(raw_line, ',', 1), '') AS src, nullif(split_part(raw_line, ',', 2), '') AS dst,
  greatest(len(string_split(raw_line, ',')) - 2, 0)::INT AS extra_fields,
  CASE WHEN raw_line = '' THEN 'blank'
    WHEN raw_line NOT LIKE '%,%' THEN 'short'
    WHEN src IS NULL OR dst IS NULL THEN 'empty_end'
    WHEN {sql.type_expr("src")} IS NULL OR {sql.type_expr("dst")} IS NULL THEN 'untyped'
    WHEN src NOT LIKE '%user' OR dst LIKE '%user' THEN 'wrong_roles'
    WHEN {sql.type_expr("dst")} NOT IN (SELECT attr_type FROM attribute_types) THEN 'unknown_type'
    ELSE 'ok' END AS status
FROM link_lines"""


def numeric_file_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vertex and edge files for malformed lines, duplicates and dangling edges."""
    return validate_graph_lines(
        Warehouse(spark, data_dir).table("graph_lines"), scratch_path(spark, "checked")
    )


NUMERIC_FILE_VALIDATE_SQL = sql.statement(
    sql.NUMERIC_LINES_CTES,
    "sound(line_id, first_id, second_id) AS (FROM edge_lines UNION ALL SELECT *, NULL FROM vertex_lines)",
    """SELECT line_id, file_kind, first_id, second_id,
      CASE WHEN first_id IS NULL THEN 'malformed'
        WHEN line_id > min(line_id) OVER (PARTITION BY first_id, second_id) THEN 'repeated'
        WHEN file_kind = 'edges' AND (
          first_id NOT IN (SELECT id FROM vertex_lines) OR second_id NOT IN (SELECT id FROM vertex_lines)
        ) THEN 'dangling'
        ELSE 'ok' END AS status
    FROM graph_lines LEFT JOIN sound USING (line_id)""",
)
