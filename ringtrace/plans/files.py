"""File utilities for any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_posix(self) -> bool:
        """Whether the folder is on a local or mounted disk."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def endings(self, prefix: str) -> set[str]:
        """Return the suffixes of entry names that start with ``prefix``, including hidden entries."""
        statuses = self._fs.globStatus(self._child(f"{prefix}*")) or []
        return {status.getPath().getName().removeprefix(prefix) for status in statuses}

    def rename(self, old_name: str, new_name: str) -> None:
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._child(old_name), self._child(new_name)):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class Markers:
    """JSON commit markers, one per completed unit of work, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder, self._known = Folder(spark, path), 0

    def count(self) -> int:
        """Return the highest marker number, using exponential search to avoid listing the folder."""
        latest, stride = self._known, 1
        while stride:
            if self._folder.has(f"{latest + stride:010d}.json"):
                latest, stride = latest + stride, 2 * stride
            else:
                stride //= 2
        self._known = latest
        return latest

    def last(self) -> dict | None:
        return (
            self._folder.read_json(f"{number:010d}.json")
            if (number := self.count())
            else None
        )

    def publish(self, number: int, content: dict) -> None:
        """Write a marker, failing if another writer has already committed this number."""
        self._folder.publish_json(f"{number:010d}.json", content)


class TemporaryFolder(Folder):
    """A new, uniquely named folder. It is the only kind of folder that the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
