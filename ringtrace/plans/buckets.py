"""Parquet tables bucketed by join key, so that Spark reads only the data a join needs.

Rows are partitioned by key hash to enable dynamic partition pruning. Within each file they are sorted by key
and written in small pages, so predicate pushdown can skip most of a bucket regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ringtrace.plans.scratch import write_with_metrics
from ringtrace.plans.settings import defaults
from ringtrace.plans.sieve import split_by_possible_match
from ringtrace.plans.skew import rebalance, skew_join

BUCKET_COLUMN = "key_bucket"
MAX_PUSHDOWN_KEYS = 256
# By default, an IN filter with more than ten keys is pushed down only as a min/max range.
KEY_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS)
}

_WRITE_SETTINGS = {
    # Even small writes benefit from multiple tasks when they produce many files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "parquet.page.row.count.limit": "1024",
}
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Return a superset of the rows whose ``key`` is in ``lookup_df``, reducing join input without changing the result.

    If ``lookup_df`` has at most ``MAX_PUSHDOWN_KEYS`` rows, its keys are pushed down to the scan as a filter. This applies
    only to integers and valid strings, which round-trip safely as literals. With more keys, all ``row_count`` rows
    are scanned, but non-matching rows are filtered out before any shuffle if they are likely to be the majority.
    """
    key_type = df.schema[key].dataType
    if not isinstance(key_type, IntegralType) and key_type != StringType():
        return df
    keys = [
        value
        for (value,) in lookup_df.select(F.col(key).cast(key_type)).take(
            MAX_PUSHDOWN_KEYS + 1
        )
    ]
    if len(keys) > MAX_PUSHDOWN_KEYS:
        key_count = lookup_df.count()
        return (
            split_by_possible_match(df, lookup_df.select(key), key_count)[0]
            if 3 * key_count < row_count
            else df
        )
    if any("\N{REPLACEMENT CHARACTER}" in str(value) for value in keys):
        return df
    return df.filter(F.col(key).isin(keys))


@dataclass(frozen=True)
class BucketLayout:
    """A ``key_bucket=<n>/`` partition layout that hashes the ``key`` column into ``count`` buckets."""

    key: str
    count: int

    def append(self, df: DataFrame, path: str) -> int:
        """Append ``df`` to ``path`` and return its row count. A hot key's bucket is written by multiple tasks."""
        bucketed = df.withColumn(BUCKET_COLUMN, self._of(F.col(self.key)))
        bucketed, sort_cols = (
            (rebalance(bucketed, BUCKET_COLUMN), [BUCKET_COLUMN, self.key])
            if self.count > 1
            else (bucketed, [BUCKET_COLUMN])
        )
        with defaults(df.sparkSession, _WRITE_SETTINGS):
            return write_with_metrics(bucketed, path, sort_cols)["count"]

    @staticmethod
    def scan(spark: SparkSession, schema: str, path: str) -> DataFrame:
        with defaults(
            spark,
            {_LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)},
        ):
            return spark.read.schema(f"{schema}, {BUCKET_COLUMN} int").parquet(path)

    def join(
        self, scan: DataFrame, lookup_df: DataFrame, how: str, hot_keys: bool = True
    ) -> DataFrame:
        """Join ``scan`` to ``lookup_df``, reading only the buckets for its keys. ``lookup_df`` is evaluated twice.

        If ``hot_keys`` is false, upstream and downstream aggregations on the key share the join's shuffle.
        """
        # Match the key types, since equal numbers of different widths hash differently.
        lookup_df = lookup_df.withColumn(
            self.key, F.col(self.key).cast(scan.schema[self.key].dataType)
        )
        # Dynamic partition pruning requires a filter on the broadcast side, which has at most ``count`` rows.
        bucket_ids = (
            lookup_df.select(self._of(F.col(self.key)).alias(BUCKET_COLUMN))
            .filter(f"{BUCKET_COLUMN} >= 0")
            .distinct()
        )
        pruned = scan.join(F.broadcast(bucket_ids), BUCKET_COLUMN, "semi").drop(
            BUCKET_COLUMN
        )
        return (
            skew_join(pruned, lookup_df, self.key, how)
            if hot_keys
            else pruned.join(lookup_df, self.key, how)
        )

    def _of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")
