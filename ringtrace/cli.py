"""The command line: one subcommand per whole job, and ``query`` for the ready-made queries."""

from __future__ import annotations

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringtrace.analytics.fraud import known_rings
from ringtrace.jobs import exports, rings
from ringtrace.jobs.change_log import settle_with_log
from ringtrace.jobs.numeric import ITERATIONS, label_components
from ringtrace.jobs.release import publish_release
from ringtrace.jobs.words import write_word_counts
from ringtrace.maintenance.link_table import LinkTable
from ringtrace.maintenance.resume import build_rings
from ringtrace.maintenance.ring_table import RingTable
from ringtrace.operators.links import filter_valid_links
from ringtrace.plans.progress import Progress, Stopped
from ringtrace.plans.scratch import scratch_path
from ringtrace.queries import catalog
from ringtrace.session import build_session
from ringtrace.sinks.cypher import CypherGraphStore
from ringtrace.sinks.graph_store import ParquetGraphStore
from ringtrace.sinks.text import write_delimited
from ringtrace.sources.feed import stream_feed
from ringtrace.sources.link_files import LinkLines, stream_lines
from ringtrace.sources.synthetic import generate_links
from ringtrace.sources.warehouse import Warehouse
from ringtrace.streaming import alerts, health, links, sessions

Arguments = argparse.Namespace

PASSWORD_VARIABLE = "RINGTRACE_STORE_PASSWORD"
STOPPED_EARLY = 3

_LISTINGS = {
    "user-triplets": rings.list_user_triplets,
    "link-triplets": rings.list_link_triplets,
    "component-triplets": rings.list_component_triplets,
    "user-pairs": rings.list_user_pairs,
}
_STREAMS = {
    "link-files": links.ingest_link_files,
    "link-state": links.link_state,
    "rings": links.live_rings,
    "current-rings": links.current_rings,
    "shared-attributes": alerts.shared_attribute_alerts,
    "velocity": alerts.attribute_velocity,
    "ring-hits": alerts.known_ring_hits,
    "handovers": alerts.attribute_handovers,
    "sessions": sessions.user_sessions,
    "health": health.feed_health,
}


def _read_links(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("src", "dst")


def _export_csv(spark: SparkSession, args: Arguments) -> None:
    """Find the rings in link files, and write node and edge CSV files."""
    rings.export_nodes_and_edges(
        spark, args.input, args.output, args.max_rounds, args.single_file
    )


def _list(spark: SparkSession, args: Arguments) -> None:
    """List the links or the user pairs of link files with their rings."""
    _LISTINGS[args.listing](spark, args.input, args.output, args.max_rounds)


def _load_store(spark: SparkSession, args: Arguments) -> None:
    """Find the rings in link files, and merge them into a store: a Cypher endpoint's URL, or a folder."""
    if args.store.startswith(("http://", "https://")):
        store = CypherGraphStore(
            args.store, args.user, os.environ.get(PASSWORD_VARIABLE)
        )
    else:
        store = ParquetGraphStore(spark, args.store)
    rings.load_graph_store(spark, args.input, store, args.quarantine, args.max_rounds)


def _components(spark: SparkSession, args: Arguments) -> None:
    """Label the components of vertex and edge files; without --output, print them."""
    result = label_components(
        spark, args.vertices, args.edges, args.output, args.iterations, args.quarantine
    )
    if args.output is None:
        for row in result.toLocalIterator():
            print(row.line)


def _count_words(spark: SparkSession, args: Arguments) -> None:
    """Count the words of text files."""
    write_word_counts(spark, args.input, args.output, args.format)


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write synthetic link files for load tests."""
    write_delimited(generate_links(spark.range(args.users)), args.output)


def _export_gexf(spark: SparkSession, args: Arguments) -> None:
    """Write the ring graph of a Parquet link table as GEXF files."""
    exports.export_gexf(_read_links(spark, args.links), args.output)


def _export_tables(spark: SparkSession, args: Arguments) -> None:
    """Write a Parquet link table as vertex and edge tables."""
    exports.build_graph_tables(
        _read_links(spark, args.links),
        args.output,
        args.add_reverses,
        args.separate_sides,
    )


def _export_numbered(spark: SparkSession, args: Arguments) -> None:
    """Write a Parquet link table as numeric vertex and edge files."""
    exports.export_numbered_graph(
        filter_valid_links(_read_links(spark, args.links)), args.output
    )


def _make_deadline_check(args: Arguments) -> Callable[[int], bool]:
    deadline = time.monotonic() + 60 * args.stop_after_minutes
    return lambda _: time.monotonic() > deadline


def _release(spark: SparkSession, args: Arguments) -> None:
    """Publish the rings of link files as CSV, GEXF and a graph store, all or nothing; a rerun continues."""
    publish_release(spark, args.input, args.output, _make_deadline_check(args))


def _build_rings(spark: SparkSession, args: Arguments) -> None:
    """Build the ring table of a Parquet link table; a rerun continues from the progress folder."""
    rows = filter_valid_links(_read_links(spark, args.links))
    build_rings(
        rows, args.progress, RingTable(spark, args.table), _make_deadline_check(args)
    )


def _log_changes(spark: SparkSession, args: Arguments) -> None:
    """Settle the ring labels of a Parquet link table, and log every change; a rerun continues from its progress."""
    progress = Progress(spark, args.progress, _make_deadline_check(args))
    settle_with_log(
        filter_valid_links(_read_links(spark, args.links)),
        args.output,
        args.max_rounds,
        progress,
    )


def _merge_delivery(spark: SparkSession, args: Arguments) -> None:
    """Merge link files into a link table and, with --rings, into a ring table."""
    delivery = LinkLines.read(spark, args.input)
    LinkTable(spark, args.table).merge_delivery(delivery)
    if args.rings:
        RingTable(spark, args.rings).add_links(delivery.links)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    data, fixed = Warehouse(spark, args.data), []
    if args.job == "handovers":
        fixed = [data.table("ignored_ids")]
    elif args.job == "ring-hits":
        known = known_rings(data.trusted_links, data.table("fraud_reports"))
        fixed = [alerts.write_watchlist(known, scratch_path(spark, "watched"))]
    source = stream_lines if args.job == "link-files" else stream_feed
    job = _STREAMS[args.job](source(spark, args.input), args.output, *fixed)
    if args.every is None:
        job.catch_up()
    else:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a warehouse folder; without --output, show its first rows."""
    result = catalog()[args.name](spark, args.data)
    if args.output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ringtrace", description="Find rings of accounts that share attributes."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for argument, allowed in choices.items():
            options.add_argument(
                argument, choices=allowed, metavar=argument, help="one of: %(choices)s"
            )
        for path in paths:
            options.add_argument(path)
        return options

    export = command(_export_csv, "input", "output")
    export.add_argument("--single-file", action="store_true")
    load = command(_load_store, "input", "store", "quarantine")
    load.add_argument("--user", help=f"the password is read from {PASSWORD_VARIABLE}")
    log = command(_log_changes, "links", "progress", "output")
    for options in (
        export,
        load,
        log,
        command(_list, "input", "output", listing=list(_LISTINGS)),
    ):
        options.add_argument("--max-rounds", type=int, default=rings.MAX_ROUNDS)

    numeric = command(_components, "vertices", "edges")
    numeric.add_argument("--output")
    numeric.add_argument("--quarantine")
    numeric.add_argument("--iterations", type=int, default=ITERATIONS)
    command(_count_words, "input", "output").add_argument("--format", default="text")
    command(_generate, "output").add_argument("--users", type=int, default=200_000)

    command(_export_gexf, "links", "output")
    command(_export_numbered, "links", "output")
    tables = command(_export_tables, "links", "output")
    tables.add_argument("--add-reverses", action="store_true")
    tables.add_argument("--separate-sides", action="store_true")
    for options in (
        log,
        command(_release, "input", "output"),
        command(_build_rings, "links", "progress", "table"),
    ):
        options.add_argument("--stop-after-minutes", type=float, default=float("inf"))
    command(_merge_delivery, "input", "table").add_argument("--rings")

    stream = command(_stream, "input", "output", job=list(_STREAMS))
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--data",
        default=".",
        help="the warehouse folder that ring-hits and handovers consult",
    )
    command(_query, "data", name=sorted(catalog())).add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ringtrace").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except Stopped as stop:
        logging.getLogger(__name__).warning(
            "%s; run the same command again to continue", stop
        )
        return STOPPED_EARLY
    return 0
