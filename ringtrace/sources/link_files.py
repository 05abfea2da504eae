"""Headerless ``user,attribute`` text files.

Lines are split at commas with no unquoting or trimming, because ids compare exactly. They are read as
text rather than CSV so that a faulty line can be set aside just as it came.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.text import first_two_fields, null_if_empty
from ringtrace.sources.feed import NO_FILE_AGE_LIMIT_OPTIONS
from ringtrace.sources.replay import source_file_name

_LINK_LINE_PATTERN = "^[^,]+,[^,]"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` recursively, returning ``(file_name, raw_line)`` for each line."""
    return _select_lines_with_file_name(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Streaming version of ``read_lines``; ``options`` are passed to the file source."""
    return _select_lines_with_file_name(
        spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS | options).text(
            path, recursiveFileLookup=True
        )
    )


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        source_file_name().alias("file_name"), F.col("value").alias("raw_line")
    )


@dataclass(frozen=True)
class LinkLines:
    """Parses the ``raw_line`` column of a batch or streaming DataFrame into links and rejected lines."""

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LinkLines:
        return cls(read_lines(spark, path))

    @property
    def fields(self) -> DataFrame:
        """Every line with its first two fields as ``src`` and ``dst``, null if missing or empty."""
        src, dst = map(null_if_empty, first_two_fields("raw_line", ","))
        return self.lines.withColumns({"src": src, "dst": dst})

    @property
    def accepted(self) -> DataFrame:
        """The parsed lines that have both ``src`` and ``dst``. Extra fields are ignored."""
        src, dst = first_two_fields("raw_line", ",")
        return self.lines.filter(
            F.col("raw_line").rlike(_LINK_LINE_PATTERN)
        ).withColumns({"src": src, "dst": dst})

    @property
    def links(self) -> DataFrame:
        return self.accepted.select("src", "dst")

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter(~F.col("raw_line").rlike(_LINK_LINE_PATTERN))
