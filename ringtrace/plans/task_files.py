"""Executor-side file I/O for formats that need custom file names and record framing.

Tasks stream files through Arrow's file systems (mounted disks, HDFS, S3, GCS and Azure).
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from ringtrace.plans.files import Folder

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for task output and return its URI. Raises ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri


def resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))


def open_file(address: str) -> pa.NativeFile:
    """Open a binary input stream, decompressing it if the file name ends in ``.gz``."""
    filesystem, path = resolve_filesystem(address)
    return filesystem.open_input_stream(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a retried task safely overwrites the output.

    A failed task leaves behind a hidden temporary file, which readers ignore.
    """
    filesystem, path = resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, name_template: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's ``line`` values to one file. Its ``file`` value fills the ``{}`` in ``name_template``."""
    if first_batch := next(filter(len, batches), None):
        with create_file(
            f"{folder}/{name_template.format(first_batch['file'][0])}"
        ) as stream:
            for batch in chain([first_batch], batches):
                lines = pa.LargeListArray.from_arrays(
                    [0, len(batch)], batch["line"].cast(pa.large_binary())
                )
                stream.write(
                    pc.binary_join(lines, pa.scalar(b"", pa.large_binary()))[
                        0
                    ].as_buffer()
                )
        yield first_batch.select(["file"]).slice(0, 1)
