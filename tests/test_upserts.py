"""Tests for upserts into published tables: results, partition rewrites and shuffle volume."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from liftgauge import cli
from liftgauge.errors import InputError
from liftgauge.mailing import feed, jobs
from liftgauge.mailing.activity import DEFAULT_POLICY
from liftgauge.mailing.hygiene import refresh_status
from liftgauge.mailing.store import EmailTables
from liftgauge.mailing.updates import apply_updates
from liftgauge.operators import joins
from liftgauge.runtime import STEP_ERRORS, configured
from liftgauge.sources.layouts import TableLayout
from liftgauge.sources.tables import create_small_df
from liftgauge.sources.upserts import merge_into
from liftgauge.sources.versions import VersionedStore
from tests.helpers import (
    assert_same_rows,
    data_dir,
    failing,
    list_file_mtimes,
    get_physical_plan,
    row_traffic,
    rows,
)

SCHEMA = "day date, id bigint, owner bigint"
DAYS = [None, *(date(2025, month, 15) for month in range(1, 7))]
BUCKETED_LAYOUT = TableLayout("day", "owner", 3)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def published(df, folder, layout=BUCKETED_LAYOUT):
    store = VersionedStore(df.sparkSession, str(folder))
    with store.draft() as draft:
        draft.write("t", df, layout)
    return store


def merge(store, changes_df):
    with store.draft() as draft:
        return merge_into(draft, "t", changes_df, ["id"])


def month_of(row):
    return row[0] and row[0].year * 100 + row[0].month


@pytest.mark.parametrize(
    "layout", [TableLayout("day"), BUCKETED_LAYOUT], ids=["flat", "keyed"]
)
def test_merge_matches_reference_and_rewrites_only_changed_partitions(
    spark, tmp_path, layout
):
    rng, expected = random.Random(5), {}
    store = published(create_small_df(spark, [], SCHEMA), tmp_path, layout)
    for batch_size in (9, 2, 3):
        ids = rng.sample(range(10), batch_size)
        changes = [(rng.choice(DAYS), key, rng.choice([None, 1, 2])) for key in ids]
        before, partitions_before = (
            set(expected.values()),
            store.open().entry("t").months,
        )
        expected |= {row[1]: row for row in changes}
        after = set(expected.values())

        changelog_df = merge(store, create_small_df(spark, changes, SCHEMA))
        added, removed = [(*row, 1) for row in after - before], before - after
        assert_same_rows(rows(changelog_df), added + [(*row, -1) for row in removed])
        latest = store.open()
        assert_same_rows(rows(latest.table("t")), after)
        rewritten = dict(latest.entry("t").months.items() ^ partitions_before.items())
        assert rewritten.keys() == set(map(month_of, before ^ after))


def test_merge_drops_empty_partitions_and_is_idempotent(spark, tmp_path):
    store = published(
        create_small_df(spark, [(DAYS[1], 1, 1), (None, 2, 1)], SCHEMA), tmp_path
    )
    changes_df = create_small_df(spark, [(DAYS[2], 1, 2), (DAYS[2], 2, None)], SCHEMA)
    merge(store, changes_df)
    assert list(store.open().entry("t").months) == [202502]
    mtimes = list_file_mtimes(tmp_path / "tables")
    assert (
        merge(store, changes_df).isEmpty()
        and list_file_mtimes(tmp_path / "tables") == mtimes
    )
    with pytest.raises(InputError, match="columns or types"):
        merge(store, changes_df.drop("owner"))


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 10], ids=["few", "many"]
)
def test_shuffle_scales_with_changes_and_file_count_stays_bounded(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    def build_skewed_df(ids_df, day):
        owner = when(col("id") % 3 == 0, 0).otherwise(col("id"))
        return ids_df.select(lit(day).alias("day"), "id", owner.alias("owner"))

    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    store = published(build_skewed_df(spark.range(100_000), DAYS[1]), tmp_path)
    for start_id in (0, 1):
        with configured(spark, NO_BROADCAST_CONF), row_traffic(spark) as metrics:
            merge(
                store,
                build_skewed_df(spark.range(start_id, 100_000, 500), date(2025, 1, 20)),
            )
        assert metrics["shuffled"] < 15 * 200
    merged_df = store.open().table("t")
    assert sorted(rows(merged_df.groupBy(F.day("day")).count())) == [
        (15, 99_600),
        (20, 400),
    ]
    (folder,) = store.open().entry("t").folders
    file_names = [
        file.name for file in (tmp_path / "tables" / "t" / folder).glob("*.parquet")
    ]
    assert max(Counter(name.rpartition("_")[2] for name in file_names).values()) <= 2


def test_incremental_feed_matches_full_load_and_preserves_bucketing(spark, tmp_path):
    source = EmailTables(spark, data_dir("sf0.001"))
    store_dir = str(tmp_path)
    jobs.publish_version(spark, source.path, store_dir, buckets=3)
    assert cli.main(["update-email", source.path, store_dir]) == 0

    initial = EmailTables(spark, store_dir, 1)
    latest = EmailTables(spark, store_dir)
    merged_df = apply_updates(source.engagement, source.table("engagement_updates"))
    refreshed_df = refresh_status(source.subscribers, merged_df).drop("previous_status")
    assert_same_rows(
        rows(latest.engagement), rows(merged_df.select(source.engagement.columns))
    )
    assert_same_rows(rows(latest.subscribers), rows(refreshed_df))
    assert latest.version.entry("sends") == initial.version.entry("sends")
    with configured(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in get_physical_plan(latest.people())

    mtimes = list_file_mtimes(tmp_path / "tables")
    assert cli.main(["restore-version", store_dir, "--version", "1"]) == 0
    assert cli.main(["restore-version", store_dir, "--version", "9"]) == cli.EXIT_ERROR
    restored = EmailTables(spark, store_dir).version
    assert (restored.number, restored.entries) == (3, initial.version.entries)
    assert list_file_mtimes(tmp_path / "tables") == mtimes


def test_rejected_or_failed_feed_leaves_store_unchanged(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store_dir = str(tmp_path)
    jobs.publish_version(spark, awkward_dir, store_dir, buckets=2)
    mtimes = list_file_mtimes(tmp_path)
    updates_df = EmailTables(spark, awkward_dir).table("engagement_updates")
    with pytest.raises(InputError, match="engagement.opened not_null"):
        feed.publish_feed(updates_df.withColumn("opened", lit(None)), store_dir)
    monkeypatch.setattr(
        feed, "refresh_status", lambda subscribers_df, *_: failing(subscribers_df)
    )
    with pytest.raises(STEP_ERRORS, match="made to fail"):
        feed.publish_feed(updates_df, store_dir, DEFAULT_POLICY)
    assert list_file_mtimes(tmp_path) == mtimes
