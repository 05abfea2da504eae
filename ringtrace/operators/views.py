"""Output views of a labelled identity graph for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import (
    USER_SUFFIX,
    id_name,
    id_type,
    is_user,
    required_id_type,
)


def select_user_vertices(vertices: DataFrame, suffix: str = USER_SUFFIX) -> DataFrame:
    return vertices.filter(is_user("id", suffix))


def select_user_edges(edges: DataFrame, suffix: str = USER_SUFFIX) -> DataFrame:
    """Return the edges or triplets whose source is a user. On a mirrored graph this drops the reverse edges."""
    return edges.filter(is_user("src", suffix))


def node_table(rings: DataFrame, strict: bool = False) -> DataFrame:
    """``(id, ring)`` as ``(name, id_type, ring)``. With ``strict``, an id without a type fails the job."""
    type_col = required_id_type("id") if strict else id_type("id")
    return rings.select(id_name("id").alias("name"), type_col.alias("id_type"), "ring")


def edge_table(edges: DataFrame, keep_types: bool = False) -> DataFrame:
    """Return each edge's endpoint names. ``1:card`` and ``1:bank`` both become ``1`` unless ``keep_types`` is set."""
    to_name = F.col if keep_types else id_name
    return edges.select(
        to_name("src").alias("src_name"), to_name("dst").alias("dst_name")
    )


def user_attribute_pairs(triplets: DataFrame) -> DataFrame:
    """Return the name, type and ring of both endpoints for each ring triplet whose source is a user."""
    columns = {}
    for endpoint, role in (("src", "user"), ("dst", "attr")):
        columns |= {
            f"{role}_name": id_name(endpoint),
            f"{role}_type": id_type(endpoint),
            f"{role}_ring": F.col(f"{endpoint}_ring"),
        }
    return select_user_edges(triplets).select(
        *(column.alias(name) for name, column in columns.items())
    )
