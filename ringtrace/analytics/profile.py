"""Data profiling for the link table and the feed: volume, attribute sharing and skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import has_both_ends, id_type
from ringtrace.functions.times import utc_date
from ringtrace.operators.links import count_holders, get_endpoints, filter_valid_links
from ringtrace.plans.scratch import save
from ringtrace.plans.skew import top_per_group
from ringtrace.sources.feed import filter_add_events


def attribute_type_profile(raw_links: DataFrame) -> DataFrame:
    """Profile raw links by ``dst`` type (including null): volume, rows missing an endpoint and attribute sharing."""
    per_attribute = (
        raw_links.groupBy("src", "dst")
        .count()
        .withColumn("is_link", has_both_ends())
        .groupBy("dst")
        .agg(
            F.expr("sum(count) AS total"),
            F.expr("sum(if(is_link, 0, count)) AS broken"),
            F.expr("count_if(is_link) AS holders"),
        )
    )
    per_type = per_attribute.groupBy(id_type("dst").alias("attr_type")).agg(
        F.expr("sum(total) AS total_rows"),
        F.expr("sum(broken) AS broken_rows"),
        F.expr("sum(holders) AS links"),
        F.expr("count_if(holders > 0) AS attributes"),
        F.expr("count_if(holders > 1) AS shared_attributes"),
        F.expr("max(holders) AS most_holders"),
    )
    user_counts = (
        filter_valid_links(raw_links)
        .groupBy(id_type("dst").alias("held_type"))
        .agg(F.count_distinct("src").alias("users"))
    )
    profile = per_type.join(
        user_counts, F.expr("attr_type <=> held_type"), "left"
    ).fillna({"users": 0})
    return profile.select(*per_type.columns[:4], "users", *per_type.columns[4:])


def hub_attributes(
    links: DataFrame, ignored_ids: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` shared attributes of each type by holder count, flagging those on the ignore list."""
    shared_attributes = (
        count_holders(links)
        .filter("holders > 1")
        .withColumn("attr_type", id_type("dst"))
    )
    top_attributes = top_per_group(
        shared_attributes, "attr_type", [F.desc("holders"), "dst"], top_n
    )
    ignore_list = ignored_ids.selectExpr("id AS dst", "true AS is_listed").distinct()
    return top_attributes.join(ignore_list, "dst", "left").selectExpr(
        "dst AS attr_id",
        "attr_type",
        "place",
        "holders",
        "is_listed IS NOT NULL AS ignored",
    )


def holder_quantiles(
    links: DataFrame,
    attribute_types: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Return quantiles of holders per attribute as ``(attr_type, permille, holders)``, for tuning hub limits.

    Holder counts have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        count_holders(links)
        .groupBy(id_type("dst").alias("attr_type"), "holders")
        .count()
    )
    return (
        histogram.join(attribute_types, "attr_type", "semi")
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY attr_type ORDER BY holders) AS so_far",
            "sum(count) OVER (PARTITION BY attr_type) AS total",
        )
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter("so_far * 1000 >= permille * total")
        .groupBy("attr_type", "permille")
        .agg(F.min("holders").alias("holders"))
    )


def find_heavy_hitters(links: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Return ``(id, estimate)`` for every id whose frequency among link endpoints exceeds ``1 / one_in``.

    Each task counts ids in chunks and emits only those above half the frequency threshold within a chunk, which
    keeps the shuffle small. An id's frequency is therefore underestimated by at most half the threshold, and no
    id below half the threshold is reported.
    """
    inverse_epsilon = 2 * one_in
    chunk_size = 50 * inverse_epsilon

    def summarize_chunk(chunk: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        ids = pa.chunked_array(chunk)
        values, counts = pc.value_counts(ids).flatten()
        yield pa.record_batch({"id": values, "ends": counts}).filter(
            pc.greater(counts, len(ids) // inverse_epsilon)
        )
        yield pa.record_batch({"id": pa.nulls(1, ids.type), "ends": [len(ids)]})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.Array] = []
        for batch in batches:
            chunk.append(batch["id"])
            if sum(map(len, chunk)) >= chunk_size:
                yield from summarize_chunk(chunk)
                chunk = []
        if chunk:
            yield from summarize_chunk(chunk)

    # Rows with a null id hold the chunk sizes, which sum to the total endpoint count.
    partial_counts = get_endpoints(links).mapInArrow(
        summarize_partition, "id string, ends bigint"
    )
    counts = save(
        partial_counts.groupBy("id").agg(F.sum("ends").alias("estimate")),
        ends=F.expr("coalesce(max(estimate), 0)"),
    )
    return counts.rows.filter(
        f"id IS NOT NULL AND estimate > {counts.totals['ends'] // inverse_epsilon}"
    )


def distinct_by_day(feed: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct users and attributes in add events, per UTC day and cumulatively.

    A theta sketch keeps the ``2 ** precision_bits`` smallest hashes. It depends only on the set of values,
    so replayed events have no effect. Cumulative counts come from the union of the daily sketches.
    """
    daily_sketches = (
        filter_add_events(feed)
        .groupBy(utc_date("event_at").alias("event_on"))
        .agg(
            F.theta_sketch_agg("src", precision_bits).alias("users"),
            F.theta_sketch_agg("dst", precision_bits).alias("attributes"),
        )
    )
    cumulative_template = f"theta_sketch_estimate(theta_union_agg({{0}}, {precision_bits}) OVER (ORDER BY event_on)) AS {{0}}_so_far"
    return daily_sketches.selectExpr(
        "event_on",
        "theta_sketch_estimate(users) AS users",
        "theta_sketch_estimate(attributes) AS attributes",
        cumulative_template.format("users"),
        cumulative_template.format("attributes"),
    )
