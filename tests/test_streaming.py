"""Test that live tables produce the same results regardless of micro-batching and restarts."""

import os
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from liftgauge.errors import InputError
from liftgauge.quality.standards import ORDER_RANGES
from liftgauge.sources.commits import KeyedTable
from liftgauge.sources.tables import LINE_NO, read_table
from liftgauge.streaming import jobs, sql
from liftgauge.streaming.live_table import read_stream
from tests.helpers import assert_matches_sql

OLD_TIMESTAMP = 1_000_000_000

# Maps each SQL statement name to its streaming source table and a live table builder.
# The builder takes the stream, a static table reader and an output path.
LIVE_TABLES = {
    "STREAM_CAMPAIGN_FUNNEL": (
        "engagement",
        lambda stream, read_static, path: jobs.campaign_funnel(
            stream, read_static("sends"), path
        ),
    ),
    "STREAM_SUBSCRIBER_RECENCY": (
        "engagement",
        lambda stream, _, path: jobs.subscriber_recency(stream, path),
    ),
    "STREAM_ENGAGEMENT_UPSERT": (
        "engagement_updates",
        lambda stream, read_static, path: jobs.updated_engagement(
            read_static("engagement"), stream, path
        ),
    ),
    "STREAM_HOURLY_ACTIVITY": (
        "engagement_updates",
        lambda stream, _, path: jobs.hourly_activity(stream, path),
    ),
    "STREAM_DAILY_ROAS": (
        "campaign_rows",
        lambda stream, _, path: jobs.channel_roas(stream, path),
    ),
    "STREAM_QUALITY_MONITOR": (
        "order_export",
        lambda stream, _, path: jobs.quality_monitor(
            stream.drop(LINE_NO), ORDER_RANGES, path
        ),
    ),
}


@pytest.mark.parametrize("statement", LIVE_TABLES)
def test_processes_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, statement
):
    table_name, build_live_table = LIVE_TABLES[statement]
    input_dir = tmp_path / "in" / f"{table_name}.parquet"
    input_dir.mkdir(parents=True)
    original_upsert = KeyedTable.upsert

    def catch_up():
        stream = read_stream(spark, f"{tmp_path}/in", table_name, files_per_batch=1)
        read_static = partial(read_table, spark, awkward_dir)
        return build_live_table(stream, read_static, f"{tmp_path}/live").catch_up()

    def fail_before_commit(*_):
        raise RuntimeError("stopped")

    def fail_after_commit(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    parts = sorted(Path(awkward_dir, f"{table_name}.parquet").iterdir(), reverse=True)
    shutil.copy(parts[0], input_dir)
    catch_up()
    for part, failing_upsert in zip(
        parts[1:], (fail_after_commit, fail_before_commit), strict=True
    ):
        os.utime(shutil.copy(part, input_dir), (OLD_TIMESTAMP, OLD_TIMESTAMP))
        monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)
        with pytest.raises(StreamingQueryException, match="stopped"):
            catch_up()
        monkeypatch.undo()

    result_df = catch_up()
    if statement == "STREAM_ENGAGEMENT_UPSERT":
        result_df = jobs.updated_send_totals(result_df)
    assert_matches_sql(result_df, getattr(sql, statement), awkward_dir)


def test_running_stream_keeps_table_up_to_date(spark, awkward_dir, tmp_path):
    stream = read_stream(spark, awkward_dir, "engagement_updates", files_per_batch=1)
    live_table = jobs.hourly_activity(stream, str(tmp_path))
    query = live_table.follow("0 seconds")
    try:
        query.processAllAvailable()
        assert_matches_sql(live_table.read(), sql.STREAM_HOURLY_ACTIVITY, awkward_dir)
    finally:
        query.stop()


def test_rejects_table_with_missing_checkpoint(spark, awkward_dir, tmp_path):
    stream = read_stream(spark, awkward_dir, "campaign_rows")
    jobs.channel_roas(stream, f"{tmp_path}/first").catch_up()
    shutil.copytree(tmp_path / "first" / "snapshots", tmp_path / "second" / "snapshots")
    with pytest.raises(InputError, match="checkpoint"):
        jobs.channel_roas(stream, f"{tmp_path}/second").catch_up()
