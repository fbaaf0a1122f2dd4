"""Approximate reach and open delays. Each query scans engagement once and shuffles only sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    rint,
    when,
)

from liftgauge.functions.dates import month_label, month_start
from liftgauge.functions.sketches import distinct_sketch
from liftgauge.mailing.activity import with_send_columns

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_MICROSECONDS_PER_HOUR = 3_600_000_000


def approx_monthly_reach(engagement: DataFrame, sends: DataFrame) -> DataFrame:
    """Estimate distinct recipients, openers and cumulative recipients for each send month."""
    subscriber_id = col("subscriber_id")
    monthly_sketches = (
        with_send_columns(engagement, sends, month_start("send_date").alias("month"))
        .groupBy("month")
        .agg(
            count("*").alias("emails_sent"),
            distinct_sketch(subscriber_id).alias("mailed"),
            distinct_sketch(when(col("opened") == 1, subscriber_id)).alias("opened"),
        )
    )
    cumulative_sketch = hll_union_agg("mailed").over(Window.orderBy("month"))
    return monthly_sketches.withColumn("to_date", cumulative_sketch).select(
        month_label("month").alias("month"),
        "emails_sent",
        hll_sketch_estimate("mailed").alias("people_mailed"),
        hll_sketch_estimate("opened").alias("people_opened"),
        hll_sketch_estimate("to_date").alias("people_mailed_to_date"),
    )


def approx_open_delay_percentiles(engagement: DataFrame, sends: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 open delay in hours for each campaign.

    Delay is measured from the start of the send date. Opens with earlier timestamps are excluded.
    """
    sent_at = col("send_date").cast("timestamp_ntz")
    # Subtraction uses wall-clock time; ``timestamp_diff`` would apply the session time zone.
    seconds = (col("open_datetime") - sent_at).cast("decimal(18,6)").cast("double")
    hours = rint(seconds * 1_000_000) / _MICROSECONDS_PER_HOUR
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        hours, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        with_send_columns(
            engagement.filter(col("opened") == 1), sends, "campaign_name", "send_date"
        )
        .filter(col("open_datetime") >= sent_at)
        .groupBy("campaign_name")
        .agg(
            count("*").alias("timed_opens"),
            *(estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
        )
    )
