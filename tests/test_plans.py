"""Tests for scan counts, column pruning, predicate pushdown and shuffle volume on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from liftgauge.mailing import queries
from liftgauge.operators import joins
from liftgauge.operators.merge import upsert
from liftgauge.quality.audit import audit_tables
from liftgauge.quality.constraints import NotNull
from liftgauge.runtime import configured
from liftgauge.sources.commits import KeyedTable
from liftgauge.sources.tables import read_table, read_tables
from liftgauge.streaming.queries import stream_engagement_upsert
from tests.helpers import data_dir, get_physical_plan, row_traffic


def engagement_scans(spark, query):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result = query(spark, data_dir("sf0.001"))
        result.collect()
        lines = get_physical_plan(result).splitlines()
    return [
        line for line in lines if re.search(r"FileScan.*/engagement\.parquet", line)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.campaigns_below_avg_open_rate, ["send_id", "opened"]),
        (queries.campaign_content_diagnosis, ["send_id", "opened", "clicked"]),
        (queries.rank_campaigns_by_click_rate, ["send_id", "clicked"]),
        (queries.never_opened_by_source, ["subscriber_id", "opened"]),
        (queries.signup_cohort_engagement, ["send_id", "subscriber_id", "opened"]),
    ],
)
def test_engagement_is_scanned_once_with_column_pruning(spark, query, columns):
    (scan,) = engagement_scans(spark, query)
    assert re.findall(r"(\w+):\w+", scan.partition("ReadSchema: struct")[2]) == columns


def test_recency_filter_is_pushed_down_to_scan(spark):
    (scan,) = engagement_scans(spark, queries.sunset_candidates_90d)
    assert "GreaterThanOrEqual(open_datetime,2026-03-03" in scan


def test_not_null_check_reads_no_rows_when_columns_have_no_nulls(spark):
    tables = read_tables(spark, data_dir(), ["engagement"])
    with row_traffic(spark) as metrics:
        counts = (
            NotNull("engagement", ("send_id", "opened")).violations(tables).collect()
        )
    assert (counts, metrics["read"]) == ([("send_id", 0), ("opened", 0)], 0)


@pytest.mark.parametrize("query", [queries.engagement_upsert, stream_engagement_upsert])
def test_upsert_shuffles_updates_but_not_target_table(spark, query):
    update_count = read_table(spark, data_dir(), "engagement_updates").count()
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_auto_broadcast), row_traffic(spark) as metrics:
        query(spark, data_dir()).count()
    assert (
        0
        < metrics["shuffled"]
        < 3 * update_count
        < read_table(spark, data_dir(), "engagement").count() / 3
    )


def test_upsert_shuffle_is_proportional_to_updates_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    target = spark.range(1_000_000).withColumn("note", lit(0))
    updates = spark.range(500, 2_000_000, 1_000).withColumn("note", lit(1))
    keyed_table = KeyedTable(
        spark, str(tmp_path), target.schema, ["id"], initial=target
    )
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_auto_broadcast), row_traffic(spark) as metrics:
        keyed_table.upsert(0, updates)
        for merged in (upsert(target, updates, ["id"]), keyed_table.read()):
            assert merged.agg(count("*"), F.sum("note")).first() == (1_001_000, 2_000)
    assert metrics["shuffled"] < 2 * 6 * updates.count()


@pytest.mark.parametrize(("name", "scans"), [("engagement", 2), ("video_export", 3)])
def test_audit_scans_table_at_most_three_times(spark, name, scans):
    tables = read_tables(spark, data_dir(), [name])
    with row_traffic(spark) as metrics:
        (summary,) = audit_tables(tables).collect()
    assert round(metrics["read"] / summary.row_count) == scans
