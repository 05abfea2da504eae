"""Backtest ring alerts on historical links and verdicts to find users they would have flagged before analysts did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import is_user
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import flag_recurring, get_endpoints, add_reverse_edges
from ringtrace.operators.programs import GraphProgram, run_program
from ringtrace.operators.views import select_user_vertices
from ringtrace.plans.scratch import materialize

# Sentinel timestamp, in microseconds, for links that predate the feed.
_MIN_TIMESTAMP = -(1 << 62)


def alert_backtest(
    links: DataFrame, add_events: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return ``(user_id, alerted_at, confirmed_at, outcome)`` for linked users who were alerted or confirmed.

    A user is confirmed at their earliest dated fraud report, and alerted once ``links`` and the ``add_events`` so far
    connect them to *another* confirmed user. The outcome is missed, unconfirmed, ahead (alerted earlier) or behind.

    Instead of iterating over time, each vertex is labeled with the earliest time it connects to a confirmed user, and
    with that user as its source. Users who are their own source are alerted when any vertex with that source connects
    to a different confirmed user.
    """
    timed_links = links.selectExpr("src", "dst", f"{_MIN_TIMESTAMP}L AS since")
    timed_links = materialize(
        timed_links.union(add_events.selectExpr("src", "dst", "unix_micros(event_at)"))
    )
    # Prune attributes that occur only once, since they cannot connect users.
    pruned_links = flag_recurring(timed_links, get_endpoints(timed_links)).filter(
        F.col("may_recur") | is_user("dst")
    )
    edges = materialize(
        pruned_links.groupBy("src", "dst").agg(F.min("since").alias("since"))
    )
    fraud_by_user = reports.filter(
        "verdict = 'fraud' AND reported_at IS NOT NULL"
    ).groupBy(F.expr("user_id AS id"))
    confirmed = select_user_vertices(
        fraud_by_user.agg(F.expr("unix_micros(min(reported_at)) AS confirmed"))
    )
    confirmed = materialize(
        confirmed.join(
            select_user_vertices(get_endpoints(timed_links)).distinct(), "id", "semi"
        )
    )

    connections = _earliest_fraud_connections(
        Graph(get_endpoints(edges).distinct().join(confirmed, "id", "full"), edges)
    )
    boundary_edges = (
        Graph(connections, add_reverse_edges(edges))
        .triplets()
        .filter("src_about <> dst_about")
    )
    exposed_users = select_user_vertices(connections).filter("about <> id")
    alerts = (
        exposed_users.select("id", "time")
        .union(
            boundary_edges.selectExpr(
                "src_about", "greatest(src_time, since, dst_time)"
            )
        )
        .union(
            exposed_users.join(confirmed, "id").selectExpr(
                "about", "greatest(time, confirmed)"
            )
        )
    )
    return (
        alerts.groupBy("id")
        .agg(F.min("time").alias("alerted"))
        .join(confirmed, "id", "full")
        .selectExpr(
            "id AS user_id",
            "timestamp_micros(alerted) AS alerted_at",
            "timestamp_micros(confirmed) AS confirmed_at",
            """CASE WHEN alerted IS NULL THEN 'missed' WHEN confirmed IS NULL THEN 'unconfirmed'
            WHEN alerted < confirmed THEN 'ahead' ELSE 'behind' END AS outcome""",
        )
    )


def _earliest_fraud_connections(graph: Graph) -> DataFrame:
    """Return ``(id, time, about)`` for each vertex that is ``confirmed`` or ever connects to a confirmed vertex.

    ``time`` is the earliest time this holds, and ``about`` is the id of that confirmed vertex.
    """

    def make_connection(time: Column, source: Column) -> Column:
        return F.struct(time.alias("time"), source.alias("about"))

    program = GraphProgram(
        start=F.when(
            F.col("confirmed").isNotNull(),
            make_connection(F.col("confirmed"), F.col("id")),
        ),
        message=lambda state, _: F.when(
            state.isNotNull(),
            make_connection(F.greatest(state["time"], "since"), state["about"]),
        ),
        combine=F.min,
        update=lambda state, message, _: F.when(
            state["time"] <= message["time"], state
        ).otherwise(message),
        only_changes_send=True,
    )
    return (
        run_program(graph, program, "all", max_rounds=None)
        .rows.filter("value IS NOT NULL")
        .select("id", "value.*")
    )
