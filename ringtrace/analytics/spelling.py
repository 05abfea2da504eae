"""Near-duplicate attribute detection by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.graph import Graph
from ringtrace.operators.links import count_holders
from ringtrace.plans.scratch import save
from ringtrace.plans.settings import estimate_task_count


def near_duplicate_attributes(links: DataFrame, attr_type: str = "mail") -> DataFrame:
    """Return ``(attr_a, attr_b, holders_a, holders_b)`` for ``attr_type`` ids whose names are at edit distance 1.

    Uses symmetric deletion: two names are one edit apart if deleting the same position from both, or a character
    from one, makes them equal. The hashes of each name and its single-character deletions serve as blocking keys.
    A block only contains names within one edit of the same string, so its size is bounded by the alphabet,
    regardless of how many names share a domain.
    """
    suffix = f":{attr_type}"
    attributes = count_holders(
        links.filter(F.col("dst").endswith(suffix) & (F.col("dst") != suffix))
    )
    name_expr = f"left(dst, length(dst) - {len(suffix)}) AS name"
    indexed_attrs = attributes.selectExpr(
        "monotonically_increasing_id() AS id", "dst AS attr", "holders", name_expr
    )
    names = save(indexed_attrs, characters=F.expr("coalesce(sum(length(name)), 0)"))
    num_partitions = estimate_task_count(links.sparkSession, names.totals["characters"])
    deletions = (
        names.rows.repartition(num_partitions, "id")
        .selectExpr("id", "name", "explode(sequence(1, length(name))) AS deleted")
        .selectExpr(
            "xxhash64(overlay(name, '', deleted, 1)) AS variant", "deleted", "id AS src"
        )
        .repartition(num_partitions, "variant", "deleted")
    )
    # Include the position in the join key: all deletions within a run of one character produce the same variant.
    substitutions = deletions.join(
        deletions.withColumnRenamed("src", "dst").hint("shuffle_hash"),
        ["variant", "deleted"],
    )
    deletion_matches = deletions.join(
        names.rows.selectExpr("xxhash64(name) AS variant", "id AS dst"), "variant"
    )
    candidates = (
        substitutions.filter("src < dst")
        .unionByName(deletion_matches)
        .select("src", "dst")
        .distinct()
    )
    pairs = (
        Graph(names.rows, candidates)
        .triplets()
        .filter("levenshtein(src_name, dst_name, 1) = 1")
    )
    return pairs.selectExpr(
        "least(src_attr, dst_attr) AS attr_a",
        "greatest(src_attr, dst_attr) AS attr_b",
        "if(src_attr < dst_attr, src_holders, dst_holders) AS holders_a",
        "if(src_attr < dst_attr, dst_holders, src_holders) AS holders_b",
    )
