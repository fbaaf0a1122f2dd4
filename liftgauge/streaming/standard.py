"""The standard live tables, configured with source tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from liftgauge.quality.standards import ORDER_RANGES
from liftgauge.sources.tables import LINE_NO, read_table
from liftgauge.streaming import jobs
from liftgauge.streaming.live_table import LiveTable, read_stream


def campaign_funnel(spark: SparkSession, data_dir: str, path: str) -> LiveTable:
    """Build the funnel table from the ``engagement`` stream, with ``sends`` as a static lookup."""
    sends_df = read_table(spark, data_dir, "sends")
    return jobs.campaign_funnel(
        read_stream(spark, data_dir, "engagement"), sends_df, path
    )


def updated_engagement(spark: SparkSession, data_dir: str, path: str) -> LiveTable:
    """Build a copy of ``engagement`` with upserts from the ``engagement_updates`` stream."""
    updates_df = read_stream(spark, data_dir, "engagement_updates")
    return jobs.updated_engagement(
        read_table(spark, data_dir, "engagement"), updates_df, path
    )


def hourly_activity(spark: SparkSession, data_dir: str, path: str) -> LiveTable:
    """Build the hourly opens and clicks table from the ``engagement_updates`` stream."""
    return jobs.hourly_activity(
        read_stream(spark, data_dir, "engagement_updates"), path
    )


def subscriber_recency(spark: SparkSession, data_dir: str, path: str) -> LiveTable:
    """Build the subscriber recency table from the ``engagement`` stream."""
    return jobs.subscriber_recency(read_stream(spark, data_dir, "engagement"), path)


def daily_roas(spark: SparkSession, data_dir: str, path: str) -> LiveTable:
    """Build the daily ROAS table from the ``campaign_rows`` stream."""
    return jobs.channel_roas(read_stream(spark, data_dir, "campaign_rows"), path)


def order_quality(spark: SparkSession, data_dir: str, path: str) -> LiveTable:
    """Build a quality monitor for the ``order_export`` stream using the standard range rules."""
    orders_df = read_stream(spark, data_dir, "order_export").drop(LINE_NO)
    return jobs.quality_monitor(orders_df, ORDER_RANGES, path)


LIVE_TABLES = {
    "campaign-funnel": campaign_funnel,
    "updated-engagement": updated_engagement,
    "hourly-activity": hourly_activity,
    "subscriber-recency": subscriber_recency,
    "daily-roas": daily_roas,
    "order-quality": order_quality,
}


def keep_current(
    spark: SparkSession,
    table: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update a live table, resuming from its last checkpoint under ``output_dir``."""
    live_table = LIVE_TABLES[table](spark, data_dir, f"{output_dir}/{table}")
    if every is None:
        return live_table.catch_up()
    live_table.follow(every).awaitTermination()
    return live_table.read()
