"""Readers for numeric graph text files: one integer per vertex line, two space-separated integers per edge line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.text import first_two_fields
from ringtrace.sources.link_files import read_lines


def _is_vertex_line() -> Column:
    return F.expr("file_kind = 'vertices'") & F.col("raw_line").rlike(r"\A-?[0-9]+\z")


def _is_edge_line() -> Column:
    return F.expr("file_kind = 'edges'") & F.col("raw_line").rlike(
        r"\A-?[0-9]+ -?[0-9]+( |\z)"
    )


def _parse_vertex_id() -> Column:
    return F.col("raw_line").try_cast("bigint")


def _parse_edge_endpoints() -> list[Column]:
    return [field.try_cast("bigint") for field in first_two_fields("raw_line", " ")]


@dataclass(frozen=True)
class GraphLines:
    """Parses a DataFrame with the columns ``raw_line`` and ``file_kind`` (``vertices`` or ``edges``).

    A valid integer is an optional minus sign followed by ASCII digits, and must fit in 64 bits. Whitespace is not
    trimmed, and extra fields on an edge line are ignored.
    """

    lines: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, vertices_path: str, edges_path: str
    ) -> GraphLines:
        vertex_lines = read_lines(spark, vertices_path).withColumn(
            "file_kind", F.lit("vertices")
        )
        return cls(
            vertex_lines.union(
                read_lines(spark, edges_path).withColumn("file_kind", F.lit("edges"))
            )
        )

    @property
    def numbers(self) -> DataFrame:
        """Every line with its parsed ``first_id`` and ``second_id``; both are null if the line is malformed."""
        src, dst = _parse_edge_endpoints()
        is_edge = _is_edge_line() & src.isNotNull() & dst.isNotNull()
        first_id = F.when(_is_vertex_line(), _parse_vertex_id()).when(is_edge, src)
        return self.lines.withColumns(
            {"first_id": first_id, "second_id": F.when(is_edge, dst)}
        )

    @property
    def vertices(self) -> DataFrame:
        return (
            self.lines.filter(_is_vertex_line())
            .select(_parse_vertex_id().alias("id"))
            .dropna()
        )

    @property
    def edges(self) -> DataFrame:
        return (
            self.lines.filter(_is_edge_line())
            .select(*_parse_edge_endpoints())
            .toDF("src", "dst")
            .dropna()
        )

    @property
    def rejected(self) -> DataFrame:
        return self.numbers.filter("first_id IS NULL").select(*self.lines.columns)
