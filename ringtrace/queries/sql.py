"""Common table expressions (CTEs) shared by the queries' DuckDB statements."""

from __future__ import annotations


def statement(*parts: str) -> str:
    """Build a statement from CTEs and a final SELECT."""
    return "WITH RECURSIVE\n" + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def name_expr(column: str) -> str:
    return f"split_part({column}, ':', 1)"


def type_expr(column: str) -> str:
    return f"nullif(split_part({column}, ':', 2), '')"


def both_ways(cte_name: str, edges: str) -> str:
    return f"{cte_name} AS MATERIALIZED (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges})"


def propagation_cte(
    cte_name: str, arcs: str, ids: str, hops: int | None = None, largest: bool = False
) -> str:
    """Build ``<cte_name>(id, ring, hops)`` by propagating the minimum id (maximum if ``largest``) along ``arcs``."""
    agg_func, comparison_op = ("max", ">") if largest else ("min", "<")
    return f"""{cte_name}(id, ring, hops) USING KEY (id) AS (
  SELECT id, id, 0 FROM {ids}
  UNION ALL
  SELECT arc.dst, {agg_func}(sender.ring), max(sender.hops) + 1
  FROM {cte_name} sender JOIN {arcs} arc ON arc.src = sender.id JOIN recurring.{cte_name} known ON known.id = arc.dst
  WHERE {"true" if hops is None else f"sender.hops < {hops}"}
  GROUP BY arc.dst, known.ring HAVING {agg_func}(sender.ring) {comparison_op} known.ring)"""


def rings(
    links: str = "links", cte_name: str = "rings", hops: int | None = None
) -> str:
    """Build ``<cte_name>(id, ring, hops)`` for the link endpoints and ``<cte_name>_arcs``, the bidirectional links."""
    arcs = f"{cte_name}_arcs"
    return (
        both_ways(arcs, links)
        + ",\n"
        + propagation_cte(
            cte_name, arcs, f"(SELECT DISTINCT src AS id FROM {arcs})", hops
        )
    )


def parse_integer(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '-?[0-9]+') THEN try_cast({text_expr} AS BIGINT) END"


def edge_names(links: str) -> str:
    return f"SELECT {name_expr('src')} AS src_name, {name_expr('dst')} AS dst_name FROM {links}"


def user_attribute_pairs(triplets_sql: str) -> str:
    return f"""SELECT {name_expr("src")} AS user_name, {type_expr("src")} AS user_type, src_ring AS user_ring,
  {name_expr("dst")} AS attr_name, {type_expr("dst")} AS attr_type, dst_ring AS attr_ring
FROM ({triplets_sql})"""


SELECT_NODES = (
    f"SELECT {name_expr('id')} AS name, {type_expr('id')} AS id_type, ring FROM rings"
)
# Unicode lowercases the dotted capital I to an i and a combining dot, which ends the word; DuckDB drops the dot.
WORDS = """words AS (
  SELECT unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z0-9_]+')) AS word FROM documents)"""

HAS_BOTH_ENDPOINTS = "src <> '' AND dst <> ''"
IGNORED_IDS_SUBQUERY = "(SELECT id FROM ignored_ids WHERE id IS NOT NULL)"
NOT_IGNORED = f"src NOT IN {IGNORED_IDS_SUBQUERY} AND dst NOT IN {IGNORED_IDS_SUBQUERY}"

LINK_ROWS_CTE = f"links AS MATERIALIZED (SELECT src, dst FROM identity_links WHERE {HAS_BOTH_ENDPOINTS})"
LINKS_CTE = f"links AS MATERIALIZED (SELECT DISTINCT src, dst FROM identity_links WHERE {HAS_BOTH_ENDPOINTS})"
TRUSTED_LINKS_CTE = f"""links AS MATERIALIZED (
  SELECT DISTINCT src, dst FROM identity_links WHERE {HAS_BOTH_ENDPOINTS} AND {NOT_IGNORED})"""
IDS_CTE = "ids AS (SELECT src AS id FROM links UNION SELECT dst FROM links)"
INGESTED_LINKS_CTE = f"""delivered AS MATERIALIZED (
  SELECT file_name, split_part(raw_line, ',', 1) AS src, split_part(raw_line, ',', 2) AS dst
  FROM link_lines WHERE {HAS_BOTH_ENDPOINTS})"""
XML_LINKS_CTE = r"""links AS (
  FROM delivered WHERE NOT regexp_matches(src || dst, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]'))"""
FRAUD_USERS_CTE = """fraud AS (
  SELECT DISTINCT user_id AS id FROM fraud_reports WHERE verdict = 'fraud' AND user_id LIKE '%user')"""
KNOWN_RINGS_CTES = (
    TRUSTED_LINKS_CTE,
    FRAUD_USERS_CTE,
    rings(),
    """known AS (
      SELECT id, ring, id IN (FROM fraud) AS is_fraud,
        EXISTS (FROM fraud_reports WHERE user_id = id AND verdict = 'cleared') AS cleared,
        count(*) FILTER (id LIKE '%user') OVER (PARTITION BY ring) AS ring_users,
        count(*) FILTER (id IN (FROM fraud)) OVER (PARTITION BY ring) AS fraud_users
      FROM rings)""",
)

EVENTS_CTES = f"""changes AS MATERIALIZED (
  SELECT DISTINCT * FROM link_events WHERE change_kind IN ('add', 'remove') AND event_at IS NOT NULL AND {HAS_BOTH_ENDPOINTS}),
adds AS (SELECT * FROM changes WHERE change_kind = 'add'),
timely AS (SELECT * FROM changes WHERE epoch_us(received_at) - epoch_us(event_at) BETWEEN 0 AND 86400000000),
deciding AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_at DESC, event_id DESC) = 1)"""

GRAPH_CTES = """vertices AS MATERIALIZED (SELECT DISTINCT id FROM graph_vertices WHERE id IS NOT NULL),
edges AS MATERIALIZED (
  SELECT DISTINCT src, dst FROM graph_edges WHERE src IN (FROM vertices) AND dst IN (FROM vertices)),
neighbours AS MATERIALIZED (
  SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst)"""
NUMERIC_LINES_CTES = f"""fields AS (
  SELECT line_id, file_kind,
    {parse_integer("if(file_kind = 'vertices', raw_line, split_part(raw_line, ' ', 1))")} AS a,
    {parse_integer("split_part(raw_line, ' ', 2)")} AS b
  FROM graph_lines),
vertex_lines AS (SELECT line_id, a AS id FROM fields WHERE file_kind = 'vertices' AND a IS NOT NULL),
edge_lines AS (
  SELECT line_id, a AS src, b AS dst FROM fields WHERE file_kind = 'edges' AND a IS NOT NULL AND b IS NOT NULL)"""
