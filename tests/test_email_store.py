"""Tests for the published email tables: load cost, validation, versioning and query plans."""

import re

import pytest
from pyspark.sql.functions import lit

from liftgauge.errors import InputError
from liftgauge.mailing import jobs, queries, sql
from liftgauge.mailing.activity import DEFAULT_POLICY
from liftgauge.mailing.store import (
    TABLES,
    EmailTables,
    compare_versions,
    publish_tables,
)
from liftgauge.runtime import configured
from liftgauge.sources.tables import read_tables
from tests.helpers import (
    assert_matches_sql,
    data_dir,
    list_file_mtimes,
    get_physical_plan,
    row_traffic,
    rows,
)

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("email-store"))
    jobs.publish_version(spark, data_dir(), store_dir, buckets=5)
    return store_dir


def executed_plan(spark, query_name, store_dir):
    with configured(spark, NO_BROADCAST_SETTINGS):
        result_df = getattr(queries, query_name)(spark, store_dir)
        assert_matches_sql(result_df, getattr(sql, query_name.upper()), data_dir())
        return get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name", ["engagement_by_source", "never_opened_by_source", "subscriber_profile"]
)
def test_subscriber_queries_use_bucketed_join_without_shuffle(spark, loaded, name):
    join_subplan = executed_plan(spark, name, loaded).partition("SortMergeJoin")[2]
    assert join_subplan.count("Bucketed: true") == 2 and "Exchange" not in join_subplan


@pytest.mark.parametrize(
    ("name", "month"),
    [("sunset_candidates_90d", 202603), ("sunset_by_source_180d", 202512)],
)
def test_sunset_queries_prune_old_month_partitions(spark, loaded, name, month):
    plan = executed_plan(spark, name, loaded)
    assert re.search(rf"PartitionFilters: \[[^\]]*year_month#\d+ >= {month}", plan)
    assert "Exchange" not in plan.partition("SortMergeJoin")[2]


def test_status_refresh_scans_less_than_half_of_engagement(spark, loaded):
    with row_traffic(spark) as metrics:
        changes_df = queries.activity_status(spark, loaded)
    assert_matches_sql(changes_df, sql.ACTIVITY_STATUS, data_dir())
    assert metrics["read"] < EmailTables(spark, loaded).engagement.count() / 2


def test_load_scans_each_table_at_most_twice(spark):
    tables = read_tables(spark, data_dir(), TABLES)
    with row_traffic(spark) as metrics:
        (overview,) = queries.email_database_load(spark, data_dir()).collect()
    max_opener_rows = tables["subscribers"].count()
    assert overview.emails_sent == tables["engagement"].count()
    assert (
        metrics["read"]
        <= 2 * sum(df.count() for df in tables.values()) + max_opener_rows
    )


def test_rejected_load_writes_nothing_and_versions_are_readable_across_sessions(
    spark, awkward_dir, tmp_path
):
    subscribers_df, sends_df, engagement_df = read_tables(
        spark, awkward_dir, TABLES
    ).values()
    store_dir = str(tmp_path)
    assert (
        publish_tables(subscribers_df, sends_df, engagement_df, store_dir).version == 1
    )
    initial_mtimes = list_file_mtimes(tmp_path)

    duplicate_df = engagement_df.filter("engagement_id = 5").withColumn(
        "opened", lit(None)
    )
    invalid_tables = subscribers_df, sends_df, engagement_df.union(duplicate_df)
    with pytest.raises(
        InputError, match=r"engagement_id primary_key \(1 .*opened not_null \(1 "
    ):
        publish_tables(*invalid_tables, store_dir, policy=DEFAULT_POLICY)
    assert list_file_mtimes(tmp_path) == initial_mtimes

    subset_tables = (
        subscribers_df.filter("subscriber_id < 9"),
        sends_df,
        engagement_df.limit(0),
    )
    assert publish_tables(*subset_tables, store_dir).version == 2
    assert initial_mtimes < list_file_mtimes(tmp_path)
    # Simulate a later session, whose catalog has none of these tables registered.
    for catalog_entry in spark.sql("SHOW TABLES LIKE 'liftgauge_*'").collect():
        spark.sql(f"DROP TABLE {catalog_entry.tableName}")
    by_version = compare_versions(spark.newSession(), store_dir).groupBy(
        "version", "is_current"
    )
    matched_count = (
        engagement_df.join(sends_df, "send_id")
        .join(subscribers_df, "subscriber_id")
        .count()
    )
    assert sorted(rows(by_version.sum("subscriber_count", "emails_sent"))) == [
        (1, False, 240, matched_count),
        (2, True, 9, 0),
    ]
