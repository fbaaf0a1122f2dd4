"""Tests for checkpoint directories, caching, concurrent actions and isolated sessions."""

from types import SimpleNamespace

import pytest

from liftgauge import runtime
from liftgauge.errors import InputError


def test_run_folders_are_unique_and_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    first, second = (runtime.new_run_folder(spark, "job") for _ in range(2))
    assert first.startswith(checkpoint_dir) and first != second


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), runtime.cached(df):
        df.count() / 0
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_result_order_and_job_description(spark):
    def make_action(index):
        return lambda: (
            index,
            spark.sparkContext.getLocalProperty("spark.job.description"),
        )

    spark.sparkContext.setJobDescription("nightly")
    try:
        results = runtime.run_concurrently(spark, [make_action(i) for i in range(12)])
    finally:
        spark.sparkContext.setJobDescription(None)
    assert results == [(i, "nightly") for i in range(12)]


def test_isolated_session_inherits_snapshot_of_parent_config(spark):
    runtime.get_checkpoint_dir(spark)
    with runtime.configured(
        spark, {"spark.sql.shuffle.partitions": "3", "fs.made.up": "key"}
    ):
        isolated = runtime.create_isolated_session(
            spark, {"spark.sql.ansi.enabled": False}
        )
    keys = ("spark.sql.shuffle.partitions", "fs.made.up", "spark.sql.ansi.enabled")
    assert [isolated.conf.get(key) for key in keys] == ["3", "key", "false"]
    assert [spark.conf.get(key, None) for key in keys] == ["8", None, None]
