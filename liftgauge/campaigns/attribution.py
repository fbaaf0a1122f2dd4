"""Multi-touch attribution of sales revenue to channels.

A channel can appear unprofitable when other channels get credit for sales it initiated. Each touch
is attributed to the user's next sale. To handle skew on ``user_id``, the lookup runs within each
hour first, and only the few unmatched rows are then resolved across the user's other hours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
    zeroifnull,
)

from liftgauge.functions.dates import hour_start
from liftgauge.functions.numbers import finite_or_null
from liftgauge.functions.rates import safe_divide

SALE_EVENT = "purchase"
WINDOW_DAYS = (1, 3, 7, 14, 30)


def attribute_revenue_by_channel(
    events: DataFrame, sale_event: str = SALE_EVENT
) -> DataFrame:
    """Return touched and assisted sales and first-touch, last-touch and linear revenue per channel.

    A user's ``sale_event`` rows with the same timestamp form one sale, whose revenue is the sum of
    their finite values. Every other event is a touch, with its event type as the channel. Touches
    are ordered by timestamp, id and channel. Sales without touches are attributed to the null
    channel, so each attribution model sums to total revenue. Events with a null user, timestamp or
    type are ignored. Events are not deduplicated.
    """
    sale_window = Window.partitionBy("user_id", "sale_ts")
    is_touch = col("channel").isNotNull()
    total_touches = F.sum(when(is_touch, col("touches"))).over(sale_window)
    channel_shares = (
        _assign_to_sales(_aggregate_events(events, sale_event))
        .repartition("user_id", "sale_ts")
        .groupBy("user_id", "sale_ts", "channel")
        .agg(*_touch_aggregates())
        .select(
            "channel",
            zeroifnull(F.sum("revenue").over(sale_window)).alias("revenue"),
            col("first").eqNullSafe(F.min("first").over(sale_window)).alias("is_first"),
            col("last").eqNullSafe(F.max("last").over(sale_window)).alias("is_last"),
            coalesce(col("touches") / total_touches, lit(1.0)).alias("share"),
        )
        .filter(is_touch | col("is_last"))
    )

    def sum_weighted_revenue(weight_col: str) -> Column:
        return F.sum(col("revenue") * col(weight_col).cast("double"))

    return channel_shares.groupBy("channel").agg(
        count("*").alias("sales_touched"),
        count_if(~col("is_last")).alias("assisted_sales"),
        sum_weighted_revenue("is_first").alias("first_touch_revenue"),
        sum_weighted_revenue("is_last").alias("last_touch_revenue"),
        sum_weighted_revenue("share").alias("linear_revenue"),
    )


def conversion_lag_by_channel(
    events: DataFrame,
    window_days: Sequence[int] = WINDOW_DAYS,
    sale_event: str = SALE_EVENT,
) -> DataFrame:
    """Return the sales within each attribution window of their first touch, by first-touch channel.

    This shows how much of a channel's credit each window would retain. Sales and touches are
    defined as in ``attribute_revenue_by_channel``. Sales without touches have no lag and are
    excluded.
    """
    conversion_lag = col("sale_ts") - col("first.ts")

    def build_window_metrics(days: int) -> Column:
        is_within_window = conversion_lag <= make_dt_interval(lit(days))
        return struct(
            lit(days).alias("window_days"),
            count_if(is_within_window).alias("sales_within"),
            zeroifnull(F.sum(when(is_within_window, col("revenue")))).alias(
                "revenue_within"
            ),
        )

    return (
        _assign_to_sales(_aggregate_events(events, sale_event))
        .groupBy("user_id", "sale_ts")
        .agg(*_touch_aggregates())
        .filter(col("first").isNotNull())
        .groupBy(col("first.channel").alias("channel"))
        .agg(
            count("*").alias("sales"),
            array(*map(build_window_metrics, window_days)).alias("windows"),
        )
        .select("channel", "sales", inline("windows"))
        .withColumn("share_within", safe_divide("sales_within", "sales"))
    )


def _aggregate_events(events: DataFrame, sale_event: str) -> DataFrame:
    """Aggregate events by user, timestamp and channel. Sale rows have a null channel."""
    is_touch = col("event_type") != sale_event
    channel = col("channel")

    def build_touch_struct(event_id: Column) -> Column:
        return when(
            channel.isNotNull(), struct("ts", event_id.alias("event_id"), channel)
        )

    return (
        events.dropna(subset=["user_id", "ts", "event_type"])
        .groupBy("user_id", "ts", when(is_touch, col("event_type")).alias("channel"))
        .agg(
            count("*").alias("touches"),
            F.sum(when(~is_touch, finite_or_null(col("value")))).alias("revenue"),
            F.min("event_id").alias("first"),
            F.max("event_id").alias("last"),
        )
        .withColumns(
            {
                "first": build_touch_struct(col("first")),
                "last": build_touch_struct(col("last")),
            }
        )
    )


def _assign_to_sales(aggregated_events: DataFrame) -> DataFrame:
    """Aggregate events by hour and next sale time (``sale_ts``), dropping events with no sale."""
    is_sale = col("channel").isNull()
    sale_ts = col("sale_ts")
    hour_window = Window.partitionBy("user_id", "hour")
    min_sale_ts = F.min(when(is_sale, col("ts")))
    is_boundary_row = sale_ts.isNull() | (is_sale & (sale_ts == col("first_sale")))
    cross_hour_window = Window.partitionBy("user_id", when(~is_boundary_row, sale_ts))
    # Unmatched rows sort before their own hour's sale, so they only match sales in later hours.
    later_hours_window = cross_hour_window.orderBy(
        desc("hour"), asc_nulls_first("sale_ts")
    )
    return (
        aggregated_events.withColumn("hour", hour_start(col("ts")))
        .withColumn("sale_ts", min_sale_ts.over(hour_window.orderBy(desc("ts"))))
        .withColumn("first_sale", min_sale_ts.over(hour_window))
        .groupBy("user_id", "hour", "first_sale", "sale_ts", "channel")
        .agg(*_touch_aggregates())
        .withColumn("sale_ts", F.min(sale_ts).over(later_hours_window))
        .filter(sale_ts.isNotNull())
    )


def _touch_aggregates() -> list[Column]:
    return [
        F.sum("touches").alias("touches"),
        F.sum("revenue").alias("revenue"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
