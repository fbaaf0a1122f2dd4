"""Live table definitions. Each takes a stream and an output path, and reuses the batch logic.

No job sets a watermark. Opens can arrive months late and ad lines are corrected long afterwards, so
a late row updates its group instead of being dropped. The final table is the same regardless of
arrival order, batch boundaries or restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    current_timestamp,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from liftgauge.campaigns.summaries import daily_roas
from liftgauge.functions.dates import hour_start
from liftgauge.mailing import updates as feed
from liftgauge.mailing.activity import (
    DEFAULT_POLICY,
    SunsetPolicy,
    funnel_counts,
    funnel_rates,
    totals_by_send,
    totals_by_subscriber,
)
from liftgauge.quality.checks import profile_columns
from liftgauge.quality.grading import DEFAULT_THRESHOLDS, Thresholds, grade_name
from liftgauge.quality.rules import Rules
from liftgauge.sources.commits import KeyedTable
from liftgauge.streaming.live_table import LiveTable


def campaign_funnel(
    engagement_df: DataFrame, sends_df: DataFrame, path: str
) -> LiveTable:
    """Build the open and click funnel for every known send. State is one row per send."""
    funnel_df = (
        sends_df.select("send_id", "campaign_name")
        .join(totals_by_send(engagement_df), "send_id")
        .withColumns(funnel_rates())
    )
    return LiveTable(funnel_df, _create_keyed_table(funnel_df, path, "send_id"))


def subscriber_recency(
    engagement_df: DataFrame, path: str, policy: SunsetPolicy = DEFAULT_POLICY
) -> LiveTable:
    """Track lifetime counts, last open and sunset stage, with one state row per subscriber."""
    totals_df = (
        totals_by_subscriber(engagement_df)
        .withColumnRenamed("emails_sent", "emails_received")
        .withColumn("stage", policy.stage())
    )
    return LiveTable(
        totals_df,
        _create_keyed_table(totals_df, path, "subscriber_id"),
        large_state=True,
    )


def channel_roas(ad_lines_df: DataFrame, path: str) -> LiveTable:
    """Track daily return on ad spend and its band, with one state row per channel and day."""
    roas_df = daily_roas(ad_lines_df)
    return LiveTable(roas_df, _create_keyed_table(roas_df, path, "date", "channel"))


def quality_monitor(
    df: DataFrame, rules: Rules, path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> LiveTable:
    """Track running counts of missing and out-of-range values per column, with their severity."""
    total, missing, out_of_range = map(
        col, ("row_count", "missing_count", "out_of_range_count")
    )
    grade = greatest(
        thresholds.grade_missing(missing, total),
        thresholds.grade_out_of_range(out_of_range, total),
    )
    profile_df = (
        profile_columns(df, rules, count_numbers=False)
        .filter(total > 0)
        .select(
            "column_name",
            total,
            missing,
            out_of_range,
            grade_name(grade).alias("severity"),
        )
    )
    return LiveTable(profile_df, _create_keyed_table(profile_df, path, "column_name"))


def updated_engagement(
    engagement_df: DataFrame, updates_df: DataFrame, path: str
) -> LiveTable:
    """Upsert the ``updates_df`` stream into a copy of ``engagement_df``. The query is stateless.

    Each row stores the ``changed_at`` and ``update_id`` that produced it, or null if it was never
    updated. These are used to detect and ignore stale or duplicate updates.
    """
    nulls = {
        name: lit(None).cast(updates_df.schema[name].dataType)
        for name in feed.VERSION_ORDER
    }
    base_df = engagement_df.withColumns(nulls)
    spark = base_df.sparkSession
    schema = base_df.schema
    table = KeyedTable(
        spark, path, schema, feed.KEY, newest_by=feed.VERSION_ORDER, initial=base_df
    )
    return LiveTable(updates_df, table)


def updated_send_totals(engagement_df: DataFrame) -> DataFrame:
    """Aggregate an ``updated_engagement`` table into funnel counts and update stats per send."""
    return engagement_df.groupBy("send_id").agg(
        *funnel_counts(),
        count("changed_at").alias("emails_updated"),
        F.max("changed_at").alias("last_changed_at"),
    )


def hourly_activity(updates_df: DataFrame, path: str) -> LiveTable:
    """Count deduplicated opens and clicks per hour of event time.

    State is one row per distinct event, since a duplicate may arrive at any time. Deduplication
    uses an aggregation rather than ``dropDuplicates``, which would shuffle every copy of a hot key
    to one task. An event is new if the first batch that contained it is also the latest.
    """
    opened = col("opened") == 1
    clicked = col("clicked") == 1
    event_times = create_map(
        lit("open"),
        when(opened, col("open_datetime")),
        lit("click"),
        when(clicked, col("click_datetime")),
    )
    new_events_df = (
        updates_df.select("engagement_id", explode(event_times).alias("kind", "time"))
        .filter(col("time").isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy("engagement_id", "kind", "time")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    schema = StructType.fromDDL("hour_start timestamp_ntz, opens bigint, clicks bigint")
    table = KeyedTable(updates_df.sparkSession, path, schema, ["hour_start"])
    return LiveTable(
        new_events_df,
        table,
        to_rows=lambda df: _merge_hourly_counts(table.read(), df),
        large_state=True,
    )


def _merge_hourly_counts(
    stored_counts_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Add new events to the stored hourly counts and return only the affected hours."""
    new_counts_df = events_df.groupBy(hour_start(col("time")).alias("hour_start")).agg(
        count_if(col("kind") == "open").alias("new_opens"),
        count_if(col("kind") == "click").alias("new_clicks"),
    )
    return new_counts_df.join(stored_counts_df, "hour_start", "left").select(
        "hour_start",
        (zeroifnull("opens") + col("new_opens")).alias("opens"),
        (zeroifnull("clicks") + col("new_clicks")).alias("clicks"),
    )


def _create_keyed_table(changes_df: DataFrame, path: str, *keys: str) -> KeyedTable:
    return KeyedTable(changes_df.sparkSession, path, changes_df.schema, keys)
