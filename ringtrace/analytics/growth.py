"""Ring growth metrics over time."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import is_user, get_scope, strip_scope
from ringtrace.functions.times import utc_date
from ringtrace.operators.components import connected_components
from ringtrace.operators.links import prefix_edges_with_scope
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.settings import rows_per_task
from ringtrace.plans.skew import skew_join
from ringtrace.sources.feed import filter_add_events

_TOTALS = ("users", "rings", "ring_users", "largest")
_REPORT_SCHEMA = pa.schema(
    {"month_start": pa.date32()} | dict.fromkeys(_TOTALS, pa.int64())
)

# Maximum average number of copies per add event in one multi-month connected components run.
_MAX_REPLICATION_FACTOR = 3


def ring_growth_monthly(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``(month_start, users, rings, ring_users, largest)`` as of the end of each UTC month with an add event.

    Only multi-user rings are counted, and removals are ignored. Existing rings are contracted to one vertex each, so
    totals are updated incrementally from the later add events. Each batch of months shares one connected components run.
    """
    spark = links.sparkSession
    rings = materialize(connected_components(links))
    baseline = save(
        rings.groupBy(F.expr("component AS vertex")).agg(
            F.count_if(is_user("id")).alias("old_users")
        ),
        users=F.expr("coalesce(sum(old_users), 0)"),
        rings=F.expr("count_if(old_users > 1)"),
        ring_users=F.expr("coalesce(sum(if(old_users > 1, old_users, 0)), 0)"),
        largest=F.expr("coalesce(max(if(old_users > 1, old_users, 0)), 0)"),
    )
    add_events = filter_add_events(feed).select(
        "src", "dst", F.trunc(utc_date("event_at"), "month").alias("month")
    )
    ring_sizes, totals = baseline.rows, [baseline.totals]

    for months in _batch_months(
        sorted(add_events.groupBy("month").count().collect()), rows_per_task(spark)
    ):
        add_events = materialize(
            _contract_edges(add_events.filter(F.col("month") >= months[0]), rings)
        )
        if len(totals) > 1:
            ring_sizes = materialize(ring_sizes)
        replicated_edges = add_events.withColumn(
            "as_of", F.explode(F.lit(months))
        ).filter("month <= as_of")
        members = connected_components(
            prefix_edges_with_scope(replicated_edges, "as_of")
        ).select(
            get_scope("id").cast("date").alias("month_start"),
            strip_scope("id").alias("vertex"),
            strip_scope("component").alias("ring"),
        )
        ring_growth = _aggregate_ring_growth(members, ring_sizes)
        totals += [
            row.asDict()
            for row in sorted(_monthly_totals(ring_growth, before=totals[-1]).collect())
        ]

        is_last_month = F.col("month_start") == months[-1]
        rings = members.filter(is_last_month).select("vertex", "ring")
        ring_sizes = ring_sizes.join(rings, "vertex", "anti").union(
            ring_growth.filter(is_last_month).select("ring", "users")
        )
    return spark.createDataFrame(pa.Table.from_pylist(totals[1:], _REPORT_SCHEMA))


def _batch_months(
    adds_per_month: list[tuple[date, int]], min_row_budget: int
) -> Iterator[list[date]]:
    """Split the months into consecutive batches with bounded replication.

    Each month gets a copy of its batch's add events up to that month. Total copies per batch are capped at
    ``_MAX_REPLICATION_FACTOR`` times its event count or ``min_row_budget``, whichever is larger.
    """
    batch, num_events, num_copies = [], 0, 0
    for month, count in adds_per_month:
        if num_copies + num_events + count > max(
            min_row_budget, _MAX_REPLICATION_FACTOR * (num_events + count)
        ):
            yield batch
            batch, num_events, num_copies = [], 0, 0
        batch.append(month)
        num_events += count
        num_copies += num_events
    if batch:
        yield batch


def _contract_edges(edges: DataFrame, rings: DataFrame) -> DataFrame:
    """Replace each endpoint found in ``rings`` with its ring id and deduplicate the resulting edges."""
    for endpoint in ("src", "dst"):
        with_ring = skew_join(edges, rings.toDF(endpoint, "ring"), endpoint, "left")
        edges = with_ring.withColumn(endpoint, F.coalesce("ring", endpoint)).drop(
            "ring"
        )
    return edges.distinct()


def _aggregate_ring_growth(members: DataFrame, ring_sizes: DataFrame) -> DataFrame:
    """Aggregate user and merged-ring counts per month for each ring affected by add events.

    Vertices missing from ``ring_sizes`` are treated as new ids.
    """
    with_sizes = members.join(ring_sizes, "vertex", "left")
    with_sizes = with_sizes.withColumn(
        "users", F.coalesce("old_users", is_user("vertex").cast("bigint"))
    )
    return with_sizes.groupBy("month_start", "ring").agg(
        F.expr("sum(users) AS users"),
        F.expr("sum(if(old_users IS NULL, users, 0)) AS new_users"),
        F.expr("count_if(old_users > 1) AS old_rings"),
        F.expr("sum(if(old_users > 1, old_users, 0)) AS old_ring_users"),
    )


def _monthly_totals(ring_growth: DataFrame, before: dict) -> DataFrame:
    return ring_growth.groupBy("month_start").agg(
        F.expr(f"{before['users']} + sum(new_users) AS users"),
        F.expr(f"{before['rings']} + count_if(users > 1) - sum(old_rings) AS rings"),
        F.expr(
            f"{before['ring_users']} + sum(if(users > 1, users, 0) - old_ring_users) AS ring_users"
        ),
        F.expr(
            f"greatest({before['largest']}, max(if(users > 1, users, 0))) AS largest"
        ),
    )
