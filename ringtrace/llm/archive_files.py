"""Stream archive files within tasks. Spark lists and distributes the files; none is loaded fully into memory."""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from ringtrace.llm.archive_records import ArchiveError
from ringtrace.plans.task_files import BUFFER_BYTES, create_file, open_file

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List non-empty files at a path, directory or glob in a ``file`` column, with partitions balanced by file size."""
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .selectExpr("path AS file")
    )


@contextmanager
def reading(address: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing ``.gz`` files. Prefix any ``ArchiveError`` with the file path."""
    with io.BufferedReader(open_file(address), BUFFER_BYTES) as stream:
        try:
            yield stream
        except ArchiveError as error:
            raise ArchiveError(f"{address}: {error}") from None


@contextmanager
def writing(address: str, level: int) -> Iterator[Callable[[bytes], object]]:
    """Create a file and yield a function that appends each record as its own gzip member, so readers can seek to it."""
    with create_file(address) as stream:
        yield lambda record: stream.write(zlib.compress(record, level, _GZIP_WBITS))
