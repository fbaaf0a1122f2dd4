"""Queries that build each live table from scratch from a data directory and return the result.

To update a table incrementally across runs, call ``standard.keep_current`` with the same output
directory each time.
"""

from pyspark.sql import DataFrame, SparkSession

from liftgauge.runtime import new_run_folder
from liftgauge.streaming import gate, jobs, standard
from liftgauge.streaming.live_table import read_stream


def stream_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and click funnel per send, computed from the engagement stream."""
    return standard.campaign_funnel(
        spark, data_dir, new_run_folder(spark, "funnel")
    ).catch_up()


def stream_engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a copy of engagement and return per-send totals."""
    live_table = standard.updated_engagement(
        spark, data_dir, new_run_folder(spark, "engagement")
    )
    return jobs.updated_send_totals(live_table.catch_up())


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opens and clicks per hour from a feed with duplicate and late messages."""
    return standard.hourly_activity(
        spark, data_dir, new_run_folder(spark, "hourly")
    ).catch_up()


def stream_subscriber_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's lifetime counts, last open and sunset stage."""
    return standard.subscriber_recency(
        spark, data_dir, new_run_folder(spark, "recency")
    ).catch_up()


def stream_daily_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily return on ad spend, flagging days below break-even."""
    return standard.daily_roas(
        spark, data_dir, new_run_folder(spark, "daily-roas")
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and out-of-range counts for incoming orders, with a severity per column."""
    return standard.order_quality(
        spark, data_dir, new_run_folder(spark, "quality")
    ).catch_up()


def stream_gate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and loaded record count for each incoming campaign file."""
    files_df = read_stream(spark, data_dir, "campaign_files")
    return gate.gate_contents(files_df, new_run_folder(spark, "live-gate"))
