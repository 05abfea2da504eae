"""Transfer text between Spark and Python in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, as Python objects are much larger than the raw text."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _uses_large_types(spark: SparkSession) -> bool:
    return (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` once per batch, with an Arrow array for each argument."""
    _set_default_batch_size(spark)
    return F.arrow_udf(lambda *columns: func(*columns), return_type)


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per row, with plain Python values."""
    arrow_type = to_arrow_type(
        DataType.fromDDL(return_type), prefers_large_types=_uses_large_types(spark)
    )

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return make_batch_udf(spark, apply, return_type)


def make_iterator_udf(
    spark: SparkSession,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create a UDF that streams a task's batches through ``func``. Input and output batch sizes may differ."""
    _set_default_batch_size(spark)
    arrow_type = to_arrow_type(
        DataType.fromDDL(return_type), prefers_large_types=_uses_large_types(spark)
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (result.cast(arrow_type) for result in func(batches))

    return F.arrow_udf(apply, return_type)


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream each partition's non-empty batches through ``func``, which yields batches as dicts of columns."""
    _set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(
        DataType.fromDDL(schema), prefers_large_types=_uses_large_types(df.sparkSession)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(rows: Iterable[dict]) -> Iterator[dict]:
    """Buffer rows into columnar batches, flushing at ``BATCH_ROWS`` rows or ``BATCH_BYTES`` of binary values."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if buffer_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield {name: [row[name] for row in buffer] for name in buffer[0]}
            buffer, buffer_bytes = [], 0
    if buffer:
        yield {name: [row[name] for row in buffer] for name in buffer[0]}
