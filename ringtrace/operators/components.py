"""Connected components by iterative graph contraction.

Each level shuffles the edges once, and every task merges its own edges into local components
(*pieces*), labelled by their smallest id. An id that appears in several pieces *bridges* them, and the
bridges form the much smaller graph of the next level. The number of levels is therefore logarithmic in
the graph's size rather than growing with its diameter, and a hub is simply an id in many pieces.

Spark sorts each task's edges and the task merges them block by block, so memory does not grow with partition size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringtrace.operators import kernels
from ringtrace.plans.scratch import BROADCAST_BYTES, SavedTable, materialize, save
from ringtrace.plans.settings import rows_per_task
from ringtrace.plans.skew import (
    repartition_within_budget,
    rebalance,
    skew_join,
    with_group_totals,
)

_ROW_OVERHEAD_BYTES = 48
# The last level's bridges are merged as a single block, so the same block size limit applies.
_LAST_LEVEL_BYTES = kernels.BLOCK_BYTES


def connected_components(
    edges: DataFrame, only: Column | None = None, keep: Callable[..., SavedTable] = save
) -> DataFrame:
    """Return ``(id, component)`` for each edge endpoint, where ``component`` is the smallest connected id.

    Direction, duplicates and self-loops do not affect the result. The first level partitions edges by ``src``, so it
    contracts best when that is the high-degree side. ``only`` is a predicate on ``id`` and ``is_src`` that filters the
    ids stored and returned; all ids still count for connectivity and labelling. ``keep`` saves each level.
    """
    return _expand_levels(
        _contract_fully(edges.select("src", "dst"), only, keep)
    ).selectExpr("id", "piece AS component")


def connected_components_with_hops(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, hops_at_most, is_src)``, with an upper bound on the distance to the component's root."""
    components = _expand_levels(
        _contract_fully(edges.selectExpr("src", "dst", "1L AS cost"), None, save)
    )
    return components.selectExpr(
        "id", "piece AS component", "cost AS hops_at_most", "is_src"
    )


def _contract_fully(
    edges: DataFrame, only: Column | None, keep: Callable[..., SavedTable]
) -> list[SavedTable]:
    partitioned_edges = repartition_within_budget(edges, "src").sortWithinPartitions(
        *edges.columns
    )
    levels = [_contract(partitioned_edges, "is_src DESC, piece", only, keep)]
    while not _fits_one_task(levels[-1]):
        levels.append(
            _contract(
                _repartition_by_random_endpoint(
                    _get_bridge_edges(levels[-1]), seed=len(levels)
                ),
                "piece",
                None,
                keep,
            )
        )
    return levels


def _fits_one_task(level: SavedTable) -> bool:
    num_bridges = level.totals["bridges"]
    required_bytes = (
        level.totals.get("id_bytes", 0) + kernels.WORKING_BYTES_PER_ROW * num_bridges
    )
    return (
        num_bridges <= rows_per_task(level.rows.sparkSession)
        and required_bytes <= _LAST_LEVEL_BYTES
    )


def _contract(
    edges: DataFrame,
    order_by: str,
    only: Column | None,
    keep: Callable[..., SavedTable],
) -> SavedTable:
    """Save one level: map each id to its first piece by ``order_by``, and add a bridge from each of its other pieces."""
    # Each id has at most one row per block here, regardless of its degree.
    id_window = f"OVER (PARTITION BY id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    is_bridge = f"row_number() {id_window} > 1"
    columns = [
        f"if({is_bridge}, piece, id) AS member",
        f"first(piece) {id_window} AS parent",
        f"{is_bridge} AS is_bridge",
    ]
    if "cost" in edges.columns:
        columns.append(f"cost + if({is_bridge}, first(cost) {id_window}, 0) AS cost")
    is_needed = F.when(F.expr("is_bridge"), F.expr("member <> parent")).otherwise(
        True if only is None else only
    )
    byte_lengths = "octet_length(string(member))", "octet_length(string(parent))"
    return keep(
        _compute_local_components(edges, kernels.BLOCK_BYTES)
        .selectExpr("id", "is_src", *columns)
        .where(is_needed)
        .drop("id"),
        bridges=F.expr("count_if(is_bridge)"),
        widest=F.expr(f"max(if(is_bridge, greatest({', '.join(byte_lengths)}), 0))"),
        id_bytes=F.expr(
            f"coalesce(sum(if(is_bridge, {' + '.join(byte_lengths)}, 0)), 0)"
        ),
    )


def _expand_levels(levels: list[SavedTable]) -> DataFrame:
    """Merge the last level's bridges in a single task, then propagate component labels back down the levels."""
    last_totals = levels[-1].totals
    parent_labels = None
    if last_totals["bridges"]:
        parent_labels = _compute_local_components(
            _get_bridge_edges(levels[-1]).repartition(1)
        )
        if (
            2
            * last_totals["bridges"]
            * (2 * last_totals["widest"] + _ROW_OVERHEAD_BYTES)
            <= BROADCAST_BYTES
        ):
            parent_labels = F.broadcast(parent_labels)
    parent_columns = ["id AS parent", "piece AS root"]
    column_updates = {"parent": F.expr("coalesce(root, parent)")}
    if "cost" in levels[0].rows.columns:
        parent_columns.append("cost AS further")
        column_updates["cost"] = F.expr("cost + coalesce(further, 0)")
    for level in reversed(levels):
        members = level.rows.where("NOT is_bridge")
        if parent_labels is not None:
            members = skew_join(
                members, parent_labels.selectExpr(*parent_columns), "parent", "left"
            ).withColumns(column_updates)
        parent_labels = members.withColumnsRenamed({"member": "id", "parent": "piece"})
    return parent_labels


def _compute_local_components(
    edges: DataFrame, block_bytes: float = math.inf
) -> DataFrame:
    id_type = edges.schema["src"].dataType.simpleString()
    has_cost = "cost" in edges.columns
    schema = StructType.fromDDL(
        f"id {id_type}, piece {id_type}, is_src boolean" + ", cost bigint" * has_cost
    )
    use_large_types = (
        edges.sparkSession.conf.get(
            "spark.sql.execution.arrow.useLargeVarTypes"
        ).lower()
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    arrow_task = kernels.make_arrow_task(
        partial(kernels.pieces, measure=has_cost), arrow_schema, block_bytes
    )
    return edges.mapInArrow(arrow_task, schema)


def _get_bridge_edges(level: SavedTable) -> DataFrame:
    bridges = level.rows.where("is_bridge").drop("is_bridge", "is_src")
    return bridges.withColumnsRenamed({"member": "src", "parent": "dst"})


def _repartition_by_random_endpoint(edges: DataFrame, seed: int) -> DataFrame:
    """Partition edges by the endpoint with the smaller seeded hash, so that chains contract regardless of id order."""
    owner_expr = f"least(xxhash64({seed}, src), xxhash64({seed}, dst)) AS owner"
    partitioned_edges = rebalance(edges.distinct().selectExpr("*", owner_expr), "owner")
    return partitioned_edges.sortWithinPartitions("owner", *edges.columns).drop("owner")


def with_component(edges: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Add each edge's ``component``. If ``components`` is given, drop edges whose ``src`` is not in it."""
    components = (
        connected_components(edges, only=F.col("is_src"))
        if components is None
        else components
    )
    return skew_join(edges, components.selectExpr("id AS src", "component"), "src")


def get_member_component_edges(
    edges: DataFrame, components: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the edges, with their ``component``, of the components that contain any of ``members``."""
    return with_component(
        edges,
        skew_join(
            components, members.select("component").distinct(), "component", "semi"
        ),
    )


def components_with_sizes(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` for all vertices. Those missing from ``components`` are singletons."""
    with_sizes = with_group_totals(
        materialize(components), "component", size=F.count("*")
    )
    return vertices.join(with_sizes, "id", "left").selectExpr(
        "id",
        "coalesce(component, id) AS component",
        "coalesce(size, 1) AS component_size",
    )
