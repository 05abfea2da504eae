"""Replay archived deliveries, unchanged, as input files for batch and streaming jobs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.plans.scratch import scratch_path

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def as_text_files(lines: DataFrame, folder: str | None = None) -> str:
    """Append the ``raw_line`` column as text files to ``folder`` (default: a new scratch path) and return the path.

    Spark generates the file names, so the ``file_name`` column, if present, is encoded in partition directory names.
    """
    folder = folder or scratch_path(lines.sparkSession, "delivery")
    # Readers strip a file's leading BOM, so a line that starts with one goes in its own file with an extra BOM.
    has_bom = F.col("raw_line").startswith(_BYTE_ORDER_MARK)
    partition_cols = {
        "alone": F.when(has_bom, F.monotonically_increasing_id() + 1).otherwise(0)
    }
    if "file_name" in lines.columns:
        partition_cols = {"delivered_as": F.url_encode("file_name")} | partition_cols
    escaped_line = F.concat(F.when(has_bom, _BYTE_ORDER_MARK).otherwise(""), "raw_line")
    lines.withColumns(partition_cols).select(
        *partition_cols, escaped_line
    ).write.partitionBy(*partition_cols).mode("append").text(folder)
    return folder


def source_file_name() -> Column:
    """Return each row's source file name, using the original name for replayed deliveries."""
    encoded_name = F.nullif(
        F.regexp_extract("_metadata.file_path", "/delivered_as=([^/]+)/", 1), F.lit("")
    )
    # The name is encoded three times: as a column value, as a partition directory, and as part of a URI.
    return F.coalesce(
        F.try_url_decode(F.try_url_decode(F.try_url_decode(encoded_name))),
        F.col("_metadata.file_name"),
    )


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split the rows into at most ``num_batches`` consecutive ranges of the numeric column ``order_col``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    values = df.select(order_col.alias("value")).distinct()
    boundaries = sorted(
        set(values.agg(F.percentile_approx("value", quantiles)).first()[0] or [])
    )
    return [
        df.filter(F.lit(True) if low is None else order_col > low).filter(
            F.lit(True) if high is None else order_col <= high
        )
        for low, high in pairwise([None, *boundaries, None])
    ]
