import time
from contextlib import ExitStack
from pathlib import Path

import pytest

from ringtrace.plans.scratch import save
from ringtrace.plans.settings import defaults
from tests.support import keyed, settings

TEST_CONF_KEY = "spark.ringtrace.madeUpForTheTest"


def test_save_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 5
    saved = save(
        spark.range(1000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    )
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert keyed(saved.rows) == dict.fromkeys(range(10), 100)


def test_conf_default_stays_set_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(defaults(spark, {TEST_CONF_KEY: "on"}))
        with defaults(spark, {TEST_CONF_KEY: "on"}):
            first_context.close()
            assert spark.conf.get(TEST_CONF_KEY) == "on"
    assert spark.conf.get(TEST_CONF_KEY, None) is None


def test_conf_default_is_unset_after_exception(spark):
    with pytest.raises(RuntimeError), defaults(spark, {TEST_CONF_KEY: "on"}):
        raise RuntimeError
    assert spark.conf.get(TEST_CONF_KEY, None) is None


def test_conf_default_does_not_override_user_setting(spark):
    with settings(spark, {TEST_CONF_KEY: "off"}):
        with defaults(spark, {TEST_CONF_KEY: "on"}):
            assert spark.conf.get(TEST_CONF_KEY) == "off"
        assert spark.conf.get(TEST_CONF_KEY) == "off"
