"""Queries that find similar users and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.analytics import overlap, similarity, spelling
from ringtrace.queries import sql
from ringtrace.sources.warehouse import Warehouse

_SIMILARITY_CTES = """sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM links),
pairs AS (
  SELECT a.src AS user_a, b.src AS user_b, count(*) AS common, common / (a.size + b.size - common) AS similarity
  FROM sized a JOIN sized b ON a.dst = b.dst AND a.src <> b.src GROUP BY a.src, b.src, a.size, b.size)"""


def user_projection_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-to-user graph, with the count and types of each pair's shared attributes."""
    return overlap.weighted_user_projection(Warehouse(spark, data_dir).links)


USER_PROJECTION_WEIGHTED_SQL = sql.statement(
    sql.LINKS_CTE,
    f"""SELECT a.src AS user_a, b.src AS user_b, count(*) AS common_attributes,
      list_sort(list_distinct(list({sql.type_expr("a.dst")}))) AS common_types
    FROM links a JOIN links b ON a.dst = b.dst AND a.src < b.src GROUP BY a.src, b.src""",
)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with identical attribute sets."""
    return overlap.duplicate_accounts(Warehouse(spark, data_dir).links)


DUPLICATE_ACCOUNTS_SQL = sql.statement(
    sql.LINKS_CTE,
    "held AS (SELECT src, list(dst ORDER BY dst) AS members FROM links GROUP BY src)",
    """SELECT src AS user_id, min(src) OVER alike AS first_user, count(*) OVER alike AS accounts,
      len(members) AS attributes
    FROM held WINDOW alike AS (PARTITION BY members) QUALIFY accounts > 1""",
)


def similar_users_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's top five matches by Jaccard similarity of their attribute sets."""
    return similarity.most_similar_users(Warehouse(spark, data_dir).links)


SIMILAR_USERS_TOP_SQL = sql.statement(
    sql.LINKS_CTE,
    _SIMILARITY_CTES,
    """SELECT user_a AS user_id, row_number() OVER (PARTITION BY user_a ORDER BY similarity DESC, user_b)::INT AS place,
      user_b AS other_user, common AS common_attributes, similarity
    FROM pairs QUALIFY place <= 5""",
)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose attribute sets have a Jaccard similarity of at least 0.5."""
    return similarity.similar_user_pairs(Warehouse(spark, data_dir).links)


APPROX_SIMILAR_USERS_SQL = sql.statement(
    sql.LINKS_CTE,
    _SIMILARITY_CTES,
    "SELECT user_a, user_b, similarity FROM pairs WHERE user_a < user_b AND similarity >= 0.5",
)


def near_duplicate_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of email addresses at edit distance 1, such as numbered series and typos."""
    pairs = spelling.near_duplicate_attributes(Warehouse(spark, data_dir).links, "mail")
    return pairs.withColumnsRenamed({"attr_a": "mail_a", "attr_b": "mail_b"})


NEAR_DUPLICATE_MAILS_SQL = sql.statement(
    sql.LINKS_CTE,
    "mails AS (SELECT dst, dst[:-6] AS address, count(*) AS holders FROM links WHERE dst LIKE '_%:mail' GROUP BY dst)",
    """cut AS (
      SELECT *, address[:at_position - 1] || address[at_position + 1:] AS rest
      FROM (SELECT *, unnest(generate_series(1, length(address))) AS at_position FROM mails))""",
    """near AS (
      SELECT a.dst AS src, b.dst FROM cut a JOIN cut b USING (at_position, rest)
      UNION SELECT a.dst, b.dst FROM cut a JOIN mails b ON a.rest = b.address)""",
    sql.both_ways("arcs", "near"),
    """SELECT a.dst AS mail_a, b.dst AS mail_b, a.holders AS holders_a, b.holders AS holders_b
    FROM arcs JOIN mails a ON a.dst = arcs.src JOIN mails b ON b.dst = arcs.dst WHERE arcs.src < arcs.dst""",
)


def reused_attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute pairs shared by three or more users."""
    return overlap.reused_attribute_pairs(Warehouse(spark, data_dir).links)


REUSED_ATTRIBUTE_PAIRS_SQL = sql.statement(
    sql.LINKS_CTE,
    "held AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM links QUALIFY n >= 3)",
    """SELECT a.dst AS attr_a, b.dst AS attr_b, count(*) AS holders, a.n AS holders_a, b.n AS holders_b
    FROM held a JOIN held b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL HAVING count(*) >= 3""",
)
