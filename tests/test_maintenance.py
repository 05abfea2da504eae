import random
from collections import Counter
from itertools import pairwise

import pytest

from ringtrace.analytics.growth import ring_growth_monthly
from ringtrace.maintenance import ring_table
from ringtrace.maintenance.history import links_as_of, build_validity_periods
from ringtrace.maintenance.resume import build_rings
from ringtrace.maintenance.ring_table import RingTable
from ringtrace.maintenance.splits import DynamicRingTable
from ringtrace.plans.progress import CheckpointMismatchError, Stopped
from ringtrace.plans.settings import ROWS_PER_TASK_CONF
from ringtrace.sources.feed import FEED_SCHEMA
from tests import brute
from tests.support import at, bag, event, keyed, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LINKS = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "4")]


def test_add_links_merges_rings_and_is_idempotent(spark, frame, tmp_path):
    table = RingTable(spark, str(tmp_path))
    added = [("c", "0"), ("d", "0"), ("f", "e"), ("g", "5")]
    table.rebuild(frame(LINKS))
    for _ in range(2):
        table.add_links(frame(added))
        assert keyed(table.read()) == brute.components(LINKS + added)


def test_retry_recovers_from_failure_between_renames_and_member_merge(
    spark, frame, tmp_path
):
    failing_table = RingTable(spark, str(tmp_path))
    added = [("c", "0"), ("d", "0")]
    failing_table.rebuild(frame(LINKS))
    failing_table.merge = None
    with pytest.raises(TypeError):
        failing_table.add_links(frame(added))
    table = RingTable(spark, str(tmp_path))
    assert table.renames.stored_rows == 2
    table.add_links(frame(added))
    assert keyed(table.read()) == brute.components(LINKS + added)


def test_small_insert_avoids_full_scan_and_member_rewrites(
    spark, frame, tmp_path, share_read
):
    links = [(f"u{i}", "hub" if i % 2 else f"own{i}") for i in range(8000)]
    added = [("a", "hub")] * 8 + [("u0", "u2"), ("u2", "hub")]
    table = RingTable(spark, str(tmp_path))
    table.rebuild(frame(links))
    assert share_read(tmp_path, lambda: table.add_links(frame(added))) < 0.1
    assert (table.stored_rows, table.renames.stored_rows) == (
        len(brute.components(links)) + 1,
        3,
    )
    assert keyed(table.read()) == brute.components(links + added)


def test_removals_from_giant_ring_avoid_full_scan(spark, frame, tmp_path, share_read):
    links = [("guest", f"k{i}") for i in range(8000)]
    links += [
        ("u", "k1"),
        ("u", "own"),
        ("v", "k2"),
        ("v", "k3"),
        ("p", "a"),
        ("p", "z"),
        ("q", "z"),
        ("k8", "k8"),
    ]
    # Disconnect a subtree, a leaf and a self-loop from the giant ring; k2 stays connected through a cycle.
    # A small ring also loses the vertex used as its label.
    removed = [*(("guest", f"k{i}") for i in (1, 7, 8, 2)), ("p", "a"), ("no", "link")]
    added = [("q", "y")]
    table = DynamicRingTable(spark, str(tmp_path))

    def apply_changes(changes: list[tuple], batch_id: int) -> None:
        table.apply(frame(changes, "src string, dst string, active boolean"), batch_id)

    apply_changes([(*link, True) for link in links], 0)
    assert (
        share_read(
            tmp_path,
            lambda: apply_changes(
                [(*link, link in added) for link in removed + added], 1
            ),
        )
        < 0.2
    )
    assert keyed(table.rings.read()) == brute.components(
        list({*links, *added} - {*removed})
    )


@pytest.mark.parametrize("budget", [1, 1000])
def test_renamed_rings_can_be_renamed_again_and_split(
    spark, frame, tmp_path, budget, monkeypatch
):
    table = RingTable(spark, str(tmp_path))
    links = list(LINKS)
    table.rebuild(frame(links))
    monkeypatch.setattr(ring_table, "rows_per_task", lambda _: budget)
    for link in [("e", "3"), ("d", "1"), ("a", "0")]:
        table.add_links(frame([link]))
        links.append(link)
        assert keyed(table.read()) == brute.components(links)
    table.apply_feed(
        frame(links), frame([event(1, "e", "3", "remove", 0)], FEED_SCHEMA)
    )
    assert keyed(table.read()) == brute.components(
        [link for link in links if link != ("e", "3")]
    )


def test_apply_feed_splits_rings_and_is_idempotent(spark, frame, tmp_path):
    table = RingTable(spark, str(tmp_path))
    table.rebuild(frame(LINKS))
    events = [
        event(1, "b", "2", "remove", 1),
        event(2, "e", "4", "remove", 1),
        event(3, "c", "3", "add", 1),
    ]
    feed_df = frame(events, FEED_SCHEMA)
    changes = keyed(table.apply_feed(frame(LINKS), feed_df))
    assert (
        changes["e"] == ("4", None, "delete")
        and changes["d"] == ("3", "2", "update")
        and "a" not in changes
    )
    assert table.apply_feed(frame(LINKS), feed_df).count() == 0
    assert keyed(table.read()) == brute.components(
        [("a", "1"), ("b", "1"), ("c", "2"), ("d", "3"), ("c", "3")]
    )


def test_build_resumes_from_checkpoint_after_every_step(spark, frame, tmp_path):
    links = list(pairwise(f"{i:03}" for i in range(200)))
    checkpoint_dir = tmp_path / "progress"
    table = RingTable(spark, str(tmp_path / "rings"))
    stop_count = 0
    # Simulate a partial write left by a crash during the second step.
    (checkpoint_dir / "step-2-torn").mkdir(parents=True)
    (checkpoint_dir / "step-2-torn" / "part-0.parquet").write_text("half written")
    with settings(spark, {ROWS_PER_TASK_CONF: "50", **NO_COALESCE_CONF}):
        while not table.version:
            try:
                build_rings(
                    frame(links), str(checkpoint_dir), table, should_stop=lambda _: True
                )
            except Stopped:
                stop_count += 1
    assert stop_count == len(list(checkpoint_dir.glob("step-*.json"))) > 1
    assert keyed(table.read()) == brute.components(links)
    with pytest.raises(CheckpointMismatchError):
        build_rings(frame([("x", "y"), *links[1:]]), str(checkpoint_dir), table)


def test_validity_periods_for_link_toggled_across_many_partitions(spark, frame):
    rng = random.Random(0)
    event_types = [rng.choice(["add", "remove"]) for _ in range(300)]
    periods = [[1, None, None]]
    for minute, event_type in enumerate(event_types):
        if event_type == "add" and periods[-1][2] is not None:
            periods.append([len(periods) + 1, at(minute), None])
        elif event_type == "remove" and periods[-1][2] is None:
            periods[-1][2] = at(minute)

    feed_df = frame(
        [
            event(minute, "a", "1", event_type, minute)
            for minute, event_type in enumerate(event_types)
        ],
        FEED_SCHEMA,
    )
    with settings(spark, NO_COALESCE_CONF):
        history_df = build_validity_periods(frame([("a", "1")]), feed_df)
        assert bag(history_df) == {("a", "1", *period): 1 for period in periods}
    assert [
        links_as_of(history_df, timestamp).count() for timestamp in periods[1][1:]
    ] == [1, 0]


def test_monthly_growth_spans_multiple_component_searches(spark, frame):
    rng = random.Random(1)
    links = [
        (f"{rng.randrange(90)}:user", f"{rng.randrange(90)}:card") for _ in range(130)
    ]
    events = [
        event(n, *link, "add", n // 6 * 31 * 24 * 60)
        for n, link in enumerate(links[40:])
    ]
    expected = []
    for link_count in range(46, 131, 6):
        users_per_ring = Counter(
            ring
            for vertex, ring in brute.components(links[:link_count]).items()
            if vertex.endswith("user")
        )
        ring_sizes = [size for size in users_per_ring.values() if size > 1]
        expected.append(
            (users_per_ring.total(), len(ring_sizes), sum(ring_sizes), max(ring_sizes))
        )
    with settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        report = sorted(
            collect_tuples(
                ring_growth_monthly(frame(links[:40]), frame(events, FEED_SCHEMA))
            )
        )
    assert [row[1:] for row in report] == expected
