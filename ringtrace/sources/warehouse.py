"""The standard tables, stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators.graph import Graph
from ringtrace.operators.links import filter_valid_links, exclude_links_by_ids
from ringtrace.plans.concurrency import run_concurrently
from ringtrace.sources.feed import FEED_SCHEMA
from ringtrace.sources.replay import as_text_files

SCHEMAS = {
    "identity_links": "src string, dst string",
    "link_lines": "line_id bigint, file_name string, raw_line string",
    "link_events": FEED_SCHEMA,
    "fraud_reports": "report_id bigint, user_id string, verdict string, reported_at timestamp",
    "ignored_ids": "id string, reason string",
    "attribute_types": "attr_type string, meaning string, hop_cost int",
    "graph_vertices": "id bigint",
    "graph_edges": "src bigint, dst bigint",
    "graph_lines": "line_id bigint, file_kind string, raw_line string",
    "documents": "doc_id bigint, text string",
}


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def links(self) -> DataFrame:
        """Identity links with both endpoints present. Duplicates are retained."""
        return filter_valid_links(self.table("identity_links"))

    @property
    def trusted_links(self) -> DataFrame:
        """Valid links with neither endpoint in ``ignored_ids``."""
        return exclude_links_by_ids(self.links, self.table("ignored_ids"))

    @property
    def numeric_graph(self) -> Graph:
        return Graph.from_lists(self.table("graph_vertices"), self.table("graph_edges"))

    def link_files(self) -> str:
        """Export the archived link lines as text files and return their directory."""
        return as_text_files(self.table("link_lines"))

    def graph_files(self) -> list[str]:
        """Export the archived graph lines as text files and return the vertex and edge directories."""
        line_dfs = (
            self.table("graph_lines").filter(f"file_kind = '{kind}'")
            for kind in ("vertices", "edges")
        )
        return run_concurrently(
            self.spark, *(partial(as_text_files, lines) for lines in line_dfs)
        )
