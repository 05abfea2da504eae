from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ringtrace.plans.concurrency import run_concurrently, meanwhile
from ringtrace.plans.files import Folder
from ringtrace.plans.scratch import save, scratch_path, scratch_scope
from ringtrace.plans.settings import ROWS_PER_TASK_CONF, defaults
from ringtrace.plans.skew import (
    repartition_within_budget,
    salt_hot_keys,
    tiled_join,
    top_per_group,
    with_group_totals,
)
from tests.support import bag, keyed, settings, collect_tuples


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session(None), "table")


def test_saved_table_records_metrics_and_discards_only_its_own_files(spark):
    retained = save(spark.range(5), total=F.sum("id"))
    discarded = save(spark.range(3))
    discarded.discard()
    assert (retained.count, retained.totals["total"], retained.rows.count()) == (
        5,
        10,
        5,
    )
    assert retained.folder.path.startswith(spark.conf.get("spark.checkpoint.dir", "/"))
    assert not Path(discarded.folder.path).exists()


def test_scratch_scope_cleans_up_its_tables_across_threads(spark):
    unscoped_table = save(spark.range(1))
    with scratch_scope():
        scoped_tables = [
            save(spark.range(1)),
            *run_concurrently(spark, lambda: save(spark.range(1))),
        ]
    assert [
        Path(table.folder.path).exists() for table in (unscoped_table, *scoped_tables)
    ] == [True, False, False]


def test_background_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass


def test_publish_json_rejects_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_json("state.json", {"number": 1})
    with pytest.raises(FileExistsError):
        folder.publish_json("state.json", {"number": 2})
    assert (folder.read_json("state.json"), folder.names()) == (
        {"number": 1},
        ["state.json"],
    )


def test_defaults_preserve_user_config_and_are_unset_on_exit(spark):
    default_conf = {"made.up.given": "ours", "made.up.open": "ours"}
    with settings(spark, {"made.up.given": "theirs"}), defaults(spark, default_conf):
        assert (spark.conf.get("made.up.given"), spark.conf.get("made.up.open")) == (
            "theirs",
            "ours",
        )
    assert spark.conf.get("made.up.open", None) is None


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = with_group_totals(skewed_df, "key", size=F.count("*"))
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max(F.concat("text", "size")))
        )


def test_top_per_group_limits_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), "key", [F.desc("id")], 2
    )
    assert keyed(top_df) == {99: (1, 1), 97: (1, 2), 98: (0, 1), 96: (0, 2)}
    assert "Partial" in get_executed_plan(top_df)


def test_salting_distributes_duplicate_rows_of_hot_key(frame):
    salted_df, hot_keys = salt_hot_keys(
        save(frame([("hot", "x")] * 1000 + [("cold", "x")] * 100)), "src", 100
    )
    bucket_sizes = bag(salted_df)
    assert keyed(hot_keys.rows) == {"hot": 10}
    assert len(bucket_sizes) == 11 and max(bucket_sizes.values()) < 150


def test_tiled_join_distributes_hot_key_across_partitions(spark, frame):
    left_df = frame(
        [("hub", n) for n in range(100)] + [("left only", 0), ("small", 1)],
        "key string, a int",
    )
    right_df = frame(
        [("hub", n) for n in range(60)] + [("small", 2)], "key string, b int"
    )
    with settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        rows = collect_tuples(
            tiled_join(left_df, right_df, "key").selectExpr("*", "spark_partition_id()")
        )
    assert sorted(row[:3] for row in rows) == [
        ("hub", a, b) for a in range(100) for b in range(60)
    ] + [("small", 1, 2)]
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 2


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_repartition_splits_only_hot_keys_to_fit_task_budget(spark, adaptive):
    links_df = spark.range(40_000).selectExpr(
        "if(id < 39000, -1, id % 100) AS src", "id AS dst"
    )
    with settings(
        spark, {ROWS_PER_TASK_CONF: "10000", "spark.sql.adaptive.enabled": adaptive}
    ):
        row_counts = bag(
            repartition_within_budget(links_df, "src").select(
                "src", F.spark_partition_id()
            )
        )
    assert (
        row_counts.total() == 40_000
        and max(row_counts.values()) <= 10_000
        and len(row_counts) == 104
    )
