"""Engagement by recent email frequency, used to detect fatigue and set a frequency cap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, zeroifnull

from liftgauge.errors import InputError
from liftgauge.functions.rates import safe_divide
from liftgauge.mailing.activity import (
    funnel_counts,
    funnel_rates,
    sum_funnel_counts,
    with_send_columns,
)

RECENT_DAYS = 7


def send_fatigue(
    engagement: DataFrame, sends: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return funnel metrics by ``recent_emails``, the emails received in the lookback window.

    Engaged subscribers tend to receive more email, which can mask fatigue. To control for this,
    ``open_index`` divides actual opens by those expected from each recipient's overall open rate;
    a value below 1 means fewer opens than usual. Emails sent on the same day do not count towards
    each other, and emails with no matching send are ignored.
    """
    if lookback_days < 1:
        raise InputError("the look-back must be at least one day")
    # Pre-aggregation limits skew: even a hot subscriber key has only one row per send date.
    subscriber_window = Window.partitionBy("subscriber_id")
    lookback_window = subscriber_window.orderBy("day").rangeBetween(-lookback_days, -1)
    open_rate = F.sum("opens").over(subscriber_window) / F.sum("emails_sent").over(
        subscriber_window
    )
    return (
        with_send_columns(engagement, sends, unix_date("send_date").alias("day"))
        .groupBy("subscriber_id", "day")
        .agg(*funnel_counts())
        .withColumns(
            {
                "recent_emails": zeroifnull(F.sum("emails_sent").over(lookback_window)),
                "expected": col("emails_sent") * open_rate,
            }
        )
        .groupBy("recent_emails")
        .agg(
            *sum_funnel_counts(),
            safe_divide(F.sum("opens"), F.sum("expected")).alias("open_index")
        )
        .withColumns(funnel_rates())
        .orderBy("recent_emails")
    )
