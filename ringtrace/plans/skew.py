"""Skew-resistant joins, repartitioning and ranking for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtrace.plans.scratch import SavedTable, save
from ringtrace.plans.settings import (
    DEFAULT_ROWS_PER_TASK,
    rows_per_task,
    get_shuffle_partitions,
    estimate_task_count,
)

Keys = str | Sequence[str]


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _is_aqe_enabled(rows: DataFrame) -> bool:
    return rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def rebalance(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, letting adaptive query execution (AQE) split oversized partitions when enabled."""
    return (
        rows.hint("rebalance", *keys)
        if _is_aqe_enabled(rows)
        else rows.repartition(*keys)
    )


def repartition_within_budget(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, splitting any key whose distinct rows exceed the per-task row budget.

    AQE splits partitions by byte size at roughly the default budget, at no extra cost. If AQE is disabled or the budget
    is lower, rows are first counted per key, which takes a second scan, and hot keys are salted across adjacent tasks.
    """
    spark = rows.sparkSession
    max_rows = rows_per_task(rows.sparkSession)
    if _is_aqe_enabled(rows) and max_rows >= DEFAULT_ROWS_PER_TASK:
        return rebalance(rows, key)
    hot_keys = _find_hot_keys(rows, key, max_rows)
    if not hot_keys.count:
        return rebalance(rows, key)
    num_tasks = max(
        get_shuffle_partitions(spark),
        estimate_task_count(spark, hot_keys.totals["parts"] * max_rows),
    )
    salt_expr = f"pmod(xxhash64({', '.join(rows.columns)}), coalesce(parts, 1))"
    partition_id = F.expr(f"int(pmod(hash({key}) + {salt_expr}, {num_tasks}))")
    return (
        skew_join(rows, hot_keys.lookup, key, "left")
        .repartitionById(num_tasks, partition_id)
        .drop("parts")
    )


def _find_hot_keys(rows: DataFrame, key: str, max_rows: int) -> SavedTable:
    hot_key_counts = rows.groupBy(key).count().filter(f"count > {max_rows}")
    return save(
        hot_key_counts.selectExpr(key, f"int(ceil(count / {max_rows})) AS parts"),
        parts=F.sum("parts"),
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Spark divides such files into input splits, but each Parquet row group is still read by a single task.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    has_low_parallelism = (
        len(scan.inputFiles()) < num_cores
        and scan.rdd.getNumPartitions() < 2 * num_cores
    )
    return scan.repartition(num_cores) if has_low_parallelism else scan


def skew_join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one inner, left, semi or anti join in which AQE can always split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. An adjacent ``groupBy`` on the join key breaks one of these conditions
    and silently sends the hot key to a single task. Adding a hash of the key to the join condition gives the join a
    partitioning that no other operator shares. Small sides are still broadcast after Spark's size check.

    Storing the hash would add eight incompressible bytes to every shuffled row, so it is computed inline. The
    rows carry only one bit of its input, which prevents two joins on the same key from sharing a partitioning.
    """
    join_keys = _normalize_keys(keys)
    aliases = {
        name: f"_key{index}" for index, name in enumerate(["_spread", *join_keys])
    }
    hash_bit = f"xxhash64({', '.join(join_keys)}) > 0 AS _spread"
    hash_condition = (
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    )
    condition = F.expr(
        " AND ".join(
            [hash_condition, *(f"{name} = {aliases[name]}" for name in join_keys)]
        )
    )
    joined = left.selectExpr(hash_bit, "*").join(
        right.selectExpr(hash_bit, "*").withColumnsRenamed(aliases), condition, how
    )
    right_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in right.columns if name not in join_keys]
    )
    return joined.selectExpr(*left.columns, *right_columns)


def with_group_totals(rows: DataFrame, keys: Keys, **totals: Column) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window, this does not force a group into a single task."""
    aggregated = rows.groupBy(*_normalize_keys(keys)).agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return skew_join(rows, aggregated, keys)


def top_per_group(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in the ``place`` column.

    Spark applies the limit within each input partition before the shuffle, so a skewed group
    shuffles at most ``limit`` rows per partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_normalize_keys(keys)).orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).filter(f"place <= {limit}")


def salt_hot_keys(
    table: SavedTable, key: str, max_rows: int
) -> tuple[DataFrame, SavedTable | None]:
    """Salt the keys that have more than ``max_rows`` rows.

    Returns the rows with a salt column ``part``, such that each (key, part) has at most about ``max_rows`` rows,
    and the table of hot keys with their salt bucket count in ``parts``, or None if there are no hot keys. The salt
    is derived from the file name and row index, so it separates duplicate rows and is stable across task retries.
    """
    if table.count > max_rows:
        hot_keys = _find_hot_keys(table.rows, key, max_rows)
        if hot_keys.count:
            salted = table.rows.selectExpr(
                "*", "hash(_metadata.file_name, _metadata.row_index) AS part"
            )
            salted = skew_join(salted, hot_keys.lookup, key, "left")
            return (
                salted.withColumn(
                    "part", F.expr("pmod(part, coalesce(parts, 1))")
                ).drop("parts"),
                hot_keys,
            )
    return table.rows.withColumn("part", F.lit(0)), None


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, max_tile_size: float = math.inf
) -> DataFrame:
    """Perform a many-to-many inner join, for cases where every matching pair is needed in the output.

    A key with many rows on both sides has a small shuffle input but a large join output, which AQE cannot detect.
    Such a key's pairs are split into square tiles that fit the per-task row budget, with at most ``max_tile_size``
    rows per side, and distributed across all tasks. Both inputs are read twice, so pass materialized,
    deduplicated tables.
    """
    spark = left.sparkSession
    tile_size = min(math.isqrt(rows_per_task(spark)), max_tile_size)
    grid_sizes = (
        left.selectExpr(key, "true AS on_left")
        .union(right.selectExpr(key, "false AS on_left"))
        .groupBy(key)
        .agg(
            F.expr(f"int(ceil(count_if(on_left) / {tile_size})) AS _rows"),
            F.expr(f"int(ceil(count_if(NOT on_left) / {tile_size})) AS _columns"),
        )
        .filter("least(_rows, _columns) > 0 AND greatest(_rows, _columns) > 1")
    )

    def assign_tiles(
        rows: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        tiled = skew_join(rows, grid_sizes, key, "left").selectExpr(
            *rows.columns,
            f"pmod(hash({', '.join(rows.columns)}), coalesce({hash_axis}s, 1)) AS {hash_axis}",
            f"explode(sequence(0, coalesce({replication_axis}s, 1) - 1)) AS {replication_axis}",
        )
        return tiled.repartition(get_shuffle_partitions(spark), key, "_row", "_column")

    right_tiles = assign_tiles(right, "_column", "_row").hint("merge")
    return (
        assign_tiles(left, "_row", "_column")
        .join(right_tiles, [key, "_row", "_column"])
        .drop("_row", "_column")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, splitting large counts across tasks."""
    chunk_size = math.isqrt(rows_per_task(rows.sparkSession))
    columns = [name for name in rows.columns if name != count_col]
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size}L)) AS _done"
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *columns, "_done"
    )
    copies = chunks.selectExpr(
        *columns,
        f"explode(sequence(1L, least({count_col} - _done, {chunk_size}L))) AS _copy",
    )
    return copies.drop("_copy")
