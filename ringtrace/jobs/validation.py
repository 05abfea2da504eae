"""Line-level validation of input files before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import id_type, is_user
from ringtrace.plans.concurrency import run_concurrently
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import skew_join, repartition_small_scan, with_group_totals
from ringtrace.sinks.quarantine import quarantine
from ringtrace.sources.link_files import LinkLines
from ringtrace.sources.numeric_files import GraphLines


def validate_link_lines(
    lines: DataFrame, attribute_types: DataFrame, output_path: str
) -> DataFrame:
    """Validate link file lines, writing valid ones to ``links`` and invalid ones to ``quarantine``.

    Return each line's ``src``, ``dst``, number of ``extra_fields`` and the first matching ``status``:
    blank, short, empty_end, untyped, wrong_roles, unknown_type or ok.
    """
    known_types = attribute_types.selectExpr("attr_type", "true AS is_known")
    status = (
        F.when(F.expr("raw_line = ''"), "blank")
        .when(F.expr("NOT contains(raw_line, ',')"), "short")
        .when(F.expr("src IS NULL OR dst IS NULL"), "empty_end")
        .when(id_type("src").isNull() | F.expr("attr_type IS NULL"), "untyped")
        .when(~is_user("src") | is_user("dst"), "wrong_roles")
        .when(F.expr("is_known IS NULL"), "unknown_type")
        .otherwise("ok")
    )
    extra_fields = F.expr(
        "greatest(octet_length(raw_line) - octet_length(replace(raw_line, ',')) - 1, 0)"
    )
    parsed = LinkLines(repartition_small_scan(lines)).fields.withColumn(
        "attr_type", id_type("dst")
    )
    validated = skew_join(parsed, known_types, "attr_type", "left").withColumns(
        {"extra_fields": extra_fields, "status": status}
    )
    validated = materialize(validated.drop("attr_type", "is_known"))
    run_concurrently(
        lines.sparkSession,
        lambda: validated.filter("status = 'ok'")
        .select("src", "dst")
        .write.parquet(f"{output_path}/links"),
        lambda: _quarantine_invalid_lines(validated, lines, output_path),
    )
    return validated.drop("raw_line")


def validate_graph_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Validate vertex and edge file lines and write the ``vertices``, ``edges`` and ``quarantine`` tables.

    Return each line's ``first_id``, ``second_id`` and the first matching ``status``: malformed, repeated
    (a duplicate of a line with a smaller ``line_id``), dangling (an edge that references a missing vertex) or ok.
    """
    parsed = materialize(GraphLines(lines).numbers)
    first_line_agg = {"first_line": F.min("line_id")}
    vertex_lines = parsed.filter("first_id IS NOT NULL AND second_id IS NULL")
    vertices = with_group_totals(vertex_lines, "first_id", **first_line_agg)
    edges = with_group_totals(
        parsed.filter("second_id IS NOT NULL"),
        ["first_id", "second_id"],
        **first_line_agg,
    )
    vertex_ids = vertex_lines.select("first_id").distinct()
    for key in ("first_id", "second_id"):
        edges = skew_join(
            edges,
            vertex_ids.selectExpr(f"first_id AS {key}", f"true AS {key}_listed"),
            key,
            "left",
        )

    def with_status(df: DataFrame, status_expr: str) -> DataFrame:
        return df.selectExpr(*parsed.columns, f"{status_expr} AS status")

    duplicate_check = "if(line_id > first_line, 'repeated', {})"
    validated = materialize(
        with_status(parsed.filter("first_id IS NULL"), "'malformed'")
        .union(with_status(vertices, duplicate_check.format("'ok'")))
        .union(
            with_status(
                edges,
                duplicate_check.format(
                    "if(first_id_listed AND second_id_listed, 'ok', 'dangling')"
                ),
            )
        )
    )
    valid_lines = validated.filter("status = 'ok'")
    valid_vertices = valid_lines.filter("file_kind = 'vertices'").selectExpr(
        "first_id AS id"
    )
    valid_edges = valid_lines.filter("file_kind = 'edges'").selectExpr(
        "first_id AS src", "second_id AS dst"
    )
    run_concurrently(
        lines.sparkSession,
        lambda: valid_vertices.write.parquet(f"{output_path}/vertices"),
        lambda: valid_edges.write.parquet(f"{output_path}/edges"),
        lambda: _quarantine_invalid_lines(validated, lines, output_path),
    )
    return validated.drop("raw_line")


def _quarantine_invalid_lines(
    validated: DataFrame, lines: DataFrame, output_path: str
) -> None:
    quarantine(
        validated.filter("status <> 'ok'").select(*lines.columns, "status"),
        f"{output_path}/quarantine",
    )
