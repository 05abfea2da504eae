"""Write-once Parquet tables and keyed Parquet tables that support upserts."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringtrace.plans.buckets import BucketLayout, prefilter_by_keys
from ringtrace.plans.files import Folder, Markers, TemporaryFolder
from ringtrace.plans.settings import get_table_buckets
from ringtrace.plans.skew import top_per_group


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class KeyedTable:
    """A partitioned merge-on-read Parquet table: changes are appended, and reads return the latest row per key.

    Keys must not be null, and concurrent writers are not supported. Publishing a marker commits a write, so interrupted
    writes are never read and a stream can identify its last committed batch. If ``locality`` names one of the keys,
    rows are bucketed by it and ``lookup`` lets Spark prune buckets. ``buckets`` is fixed at the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        locality: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._locality = locality or keys[0]
        self._markers = Markers(spark, f"{path}/markers")
        self._own_folders = []
        num_buckets = buckets or (get_table_buckets(spark) if locality else 1)
        self._unwritten = {
            "folder": None,
            "writes": [],
            "rows": 0,
            "batch": None,
            "buckets": num_buckets,
        }

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._markers.count()

    @property
    def stored_rows(self) -> int:
        """The number of rows written since the last ``replace``, including superseded rows."""
        return self._marker()["rows"]

    def has_batch(self, batch: int) -> bool:
        """Return whether the micro-batch with this id has already been committed."""
        last_batch_id = self._marker()["batch"]
        return last_batch_id is not None and batch <= last_batch_id

    def read(self) -> DataFrame:
        """Return the current snapshot. It is unaffected by later merges and stays readable after one ``replace``."""
        return self._rows(None)

    def lookup(self, lookup_keys: DataFrame, prefilter: bool = False) -> DataFrame:
        """Return the rows whose ``locality`` value appears in ``lookup_keys``, which is read twice.

        ``prefilter`` drops non-matching rows before the shuffle, at the cost of extra reads of ``lookup_keys``.
        """
        return self._rows(lookup_keys.select(self._locality), prefilter)

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert one row per key; a row whose optional ``deleted`` column is true is a tombstone for its key."""
        self._append(changes, batch, anew=False)

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``rows`` in a new folder, retaining the last two folders this instance created."""
        self._append(rows.select(*self._columns), batch, anew=True)
        while len(self._own_folders) > 2:
            self._own_folders.pop(0).remove()

    def tidy(self, after_writes: int = 64) -> None:
        """Compact small files and drop superseded rows once ``after_writes`` writes have accumulated."""
        if len(self._marker()["writes"]) >= after_writes:
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List replaced folders for a retention job to expire; the library never deletes data from earlier runs."""
        folder_names = Folder(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}"
            for name in set(folder_names) - {self._marker()["folder"]}
        ]

    def _marker(self) -> dict:
        return self._markers.last() or self._unwritten

    def _append(self, rows: DataFrame, batch: int | None, anew: bool) -> None:
        version = self.version + 1
        marker = dict(self._marker())
        new_folders = []
        if anew or not marker["folder"]:
            new_folders.append(TemporaryFolder(self.spark, f"{self.path}/data", "rows"))
            marker |= {"folder": new_folders[0].name, "writes": [], "rows": 0}
        # The random bits prevent rows left by an interrupted attempt from being read as part of this write.
        write_id = version << 32 | secrets.randbits(32)
        deleted_expr = "deleted" if "deleted" in rows.columns else "false AS deleted"
        rows = rows.selectExpr(*self._columns, deleted_expr, f"{write_id}L AS write_no")
        rows_written = BucketLayout(self._locality, marker["buckets"]).append(
            rows, f"{self.path}/data/{marker['folder']}"
        )
        if rows_written:
            marker |= {
                "writes": [*marker["writes"], write_id],
                "rows": marker["rows"] + rows_written,
            }
        self._markers.publish(
            version, marker if batch is None else marker | {"batch": batch}
        )
        self._own_folders += new_folders

    def _rows(
        self, lookup_keys: DataFrame | None, prefilter: bool = False
    ) -> DataFrame:
        marker = self._marker()
        if not marker["rows"]:
            return self.spark.createDataFrame([], self._schema).limit(0)
        layout = BucketLayout(self._locality, marker["buckets"])
        path = f"{self.path}/data/{marker['folder']}"
        rows = layout.scan(
            self.spark, f"{self._schema}, deleted boolean, write_no bigint", path
        )
        rows = rows.filter(f"write_no IN ({', '.join(map(str, marker['writes']))})")
        if lookup_keys is not None:
            rows = (
                prefilter_by_keys(rows, lookup_keys, self._locality, marker["rows"])
                if prefilter
                else rows
            )
            rows = layout.join(
                rows,
                lookup_keys.distinct(),
                "semi",
                hot_keys=self.keys != [self._locality],
            )
        if len(marker["writes"]) > 1:
            rows = top_per_group(rows, self.keys, [F.desc("write_no")], 1)
        return rows.filter("NOT deleted").select(*self._columns)
