"""Connected components job for graphs with numeric ids, read from text files."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators.graph import Graph
from ringtrace.operators.labels import run_label_rounds, warn_not_converged
from ringtrace.plans.concurrency import meanwhile
from ringtrace.plans.files import Folder
from ringtrace.sinks.quarantine import quarantine
from ringtrace.sinks.text import tuple_lines, write_delimited
from ringtrace.sources.numeric_files import GraphLines

ITERATIONS = 10


class RejectedLinesWarning(UserWarning):
    """Invalid input lines were dropped because no quarantine path was configured."""


def label_components(
    spark: SparkSession,
    vertices_path: str,
    edges_path: str,
    output_path: str | None = None,
    iterations: int = ITERATIONS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Label each listed vertex with the smallest id within ``iterations`` hops; warn if labels have not converged.

    If ``output_path`` is set, it must be empty or not exist yet. ``id component`` lines are written to its
    ``components`` subdirectory and ``(id, component)`` rows are returned. Otherwise, the result is a column of
    ``(id,component)`` text lines. Rejected lines go to ``quarantine_path``, which defaults to a subdirectory of
    the output. If neither path is set, a warning reports the number of rejected lines.
    """
    if output_path is not None:
        if Folder(spark, output_path).names():
            raise FileExistsError(f"refusing to overwrite {output_path}")
        quarantine_path = quarantine_path or f"{output_path}/quarantine"
    lines = GraphLines.read(spark, vertices_path, edges_path)

    def handle_rejected_lines() -> int | None:
        return (
            lines.rejected.count()
            if quarantine_path is None
            else quarantine(lines.rejected, quarantine_path)
        )

    with meanwhile(spark, handle_rejected_lines) as (dropped_count,):
        labels = run_label_rounds(
            Graph(lines.vertices.distinct(), lines.edges), iterations
        )
    if dropped_count.result():
        warnings.warn(
            f"{dropped_count.result()} lines were rejected and not kept",
            RejectedLinesWarning,
            stacklevel=2,
        )
    if not labels.filter("would_change").isEmpty():
        warn_not_converged()

    components = labels.selectExpr("id", "label AS component")
    if output_path is None:
        return tuple_lines(components)
    write_delimited(components, f"{output_path}/components", separator=" ")
    return components
