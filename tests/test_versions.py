"""Tests for published versions: atomicity, snapshot isolation, partition pruning and bucketing."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, when

from liftgauge.errors import InputError
from liftgauge.runtime import STEP_ERRORS, configured
from liftgauge.sources import layouts, storage
from liftgauge.sources.layouts import TableLayout
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import (
    DataFolder,
    read_table,
    read_tables,
    create_small_df,
)
from liftgauge.sources.versions import VersionedStore
from tests.helpers import (
    assert_same_rows,
    failing,
    list_file_mtimes,
    get_physical_plan,
    row_traffic,
    rows,
)

DATED_SCHEMA = "day date, id bigint"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))


def sizes(spark, folder):
    return [df.count() for df in read_tables(spark, str(folder), "ab").values()]


def test_failed_multi_table_publish_keeps_previous_version(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.publish_tables({"a": spark.range(1), "b": spark.range(2)})
    before = list_file_mtimes(tmp_path)
    with pytest.raises(STEP_ERRORS):
        output.publish_tables({"a": spark.range(10), "b": failing(spark.range(20))})
    assert (sizes(spark, tmp_path), list_file_mtimes(tmp_path)) == ([1, 2], before)


def test_load_interrupted_before_commit_is_ignored_and_next_load_succeeds(
    spark, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    OutputFolder(spark, store.path).publish_tables(
        {"a": spark.range(1), "b": spark.range(2)}
    )
    with pytest.raises(KeyboardInterrupt), store.draft() as draft:
        draft.write("a", spark.range(10))
        assert sizes(spark, tmp_path) == [1, 2]
        storage.write_text(
            spark, f"{tmp_path}/versions/.000002.json.unfinished", '{"a": '
        )
        raise KeyboardInterrupt
    earlier_snapshot = DataFolder(spark, store.path)
    with store.draft() as draft:
        draft.write("b", spark.range(30))
    assert (store.numbers(), sizes(spark, tmp_path)) == ([1, 2], [1, 30])
    assert earlier_snapshot.table("b").count() == 2
    assert DataFolder(spark, store.path, 1).table("b").count() == 2
    with pytest.raises(InputError, match="no version 3"):
        store.open(3)


def test_concurrent_loads_reject_later_commit(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(InputError, match="another load"), store.draft() as slow_draft:
        slow_draft.write("a", spark.range(1))
        with store.draft() as fast_draft:
            fast_draft.write("a", spark.range(2))
    assert read_table(spark, store.path, "a").count() == 2


def test_write_table_rejects_name_of_published_table(spark, tmp_path):
    OutputFolder(spark, str(tmp_path)).publish_tables({"a": spark.range(1)})
    with pytest.raises(InputError, match="published table a"):
        OutputFolder(spark, str(tmp_path)).write_table("a", spark.range(2))


@pytest.mark.parametrize(
    "layout", [TableLayout("day"), TableLayout("day", "id", 3)], ids=["flat", "keyed"]
)
def test_replace_months_leaves_other_partitions_unchanged(spark, tmp_path, layout):
    store = VersionedStore(spark, f"{tmp_path}/it's 100% here")
    with store.draft() as draft:
        records = [(JANUARY, 1), (FEBRUARY, 2), (FEBRUARY, 3), (None, 4)]
        draft.write("t", create_small_df(spark, records, DATED_SCHEMA), layout)
    before = list_file_mtimes(tmp_path)
    with store.draft() as draft:
        batch_df = create_small_df(
            spark, [(FEBRUARY, 5), (MARCH, 6)], DATED_SCHEMA
        ).select("id", "day")
        assert draft.replace_months("t", batch_df) == [202502, 202503]
        with pytest.raises(InputError, match="columns or types"):
            draft.replace_months("t", batch_df.withColumn("id", lit("text")))

    written = list_file_mtimes(tmp_path) - before
    assert before < list_file_mtimes(tmp_path) and not any(
        "202501" in path for path, _ in written
    )
    latest = DataFolder(spark, store.path)
    assert_same_rows(
        rows(latest.table("t")), [(JANUARY, 1), (FEBRUARY, 5), (MARCH, 6), (None, 4)]
    )
    assert_same_rows(rows(store.open(1).table("t")), records)
    with row_traffic(spark) as metrics:
        february_df = latest.between("t", "day", FEBRUARY, FEBRUARY)
        assert rows(february_df) == [(FEBRUARY, 5)]
    assert metrics[
        "read"
    ] == 1 and "PartitionFilters: [isnotnull(year_month" in get_physical_plan(
        february_df
    )


def test_hot_key_is_written_and_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layouts, "HOT_BUCKET_BYTES", 1)
    uniform_df = (
        spark.range(0, 90_000, 1, 6).toDF("key").withColumn("noise", F.hash("key"))
    )
    skewed_df = uniform_df.withColumn(
        "key", when(col("key") % 3 > 0, col("key")).otherwise(7)
    )
    small_task_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    with configured(spark, small_task_conf), VersionedStore(
        spark, str(tmp_path)
    ).draft() as draft:
        for name, df in (("even", uniform_df), ("skewed", skewed_df)):
            draft.write(name, df, TableLayout(key="key", buckets=32))
    plans = [
        get_physical_plan(draft.table(name).groupBy("key").count())
        for name in ("even", "skewed")
    ]
    assert ["Exchange" in plan for plan in plans] == [False, True]
    hot_key_files = (
        draft.table("skewed").filter("key = 7").select(input_file_name()).collect()
    )
    assert len(hot_key_files) == 30_001 and len(set(hot_key_files)) > 1
