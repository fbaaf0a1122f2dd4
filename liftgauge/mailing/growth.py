"""Subscriber growth and engagement by signup cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from liftgauge.functions.dates import month_label, month_number, month_start
from liftgauge.functions.rates import percent
from liftgauge.mailing.activity import headcount, with_send_columns


def subscriber_growth_by_month(subscribers: DataFrame) -> DataFrame:
    """Count signups per month regardless of current status, omitting months with no signups."""
    return _monthly_signups(subscribers).orderBy("signup_month")


def cumulative_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the running total of signups by month, without subtracting churn."""
    running_total = F.sum("new_subscribers").over(Window.orderBy("signup_month"))
    signups = _monthly_signups(subscribers).withColumn(
        "cumulative_subscribers", running_total
    )
    return signups.orderBy("signup_month")


def signup_cohort_engagement(
    engagement: DataFrame, subscribers: DataFrame, sends: DataFrame
) -> DataFrame:
    """Count recipients and openers by signup month and calendar months since signup.

    Emails sent before the signup date are ignored. Subscriber counts are exact.
    """
    # Pre-aggregate by subscriber and day so that a heavily mailed address cannot skew the join.
    daily_engagement = (
        with_send_columns(engagement, sends, "send_date")
        .groupBy("subscriber_id", "send_date")
        .agg(count("*").alias("emails"), F.max(col("opened") == 1).alias("any_open"))
    )
    tenure = (month_number("send_date") - month_number("signup_date")).alias(
        "months_since_signup"
    )
    cohort_totals = (
        daily_engagement.join(subscribers, "subscriber_id")
        .filter(col("send_date") >= col("signup_date"))
        .groupBy(
            "subscriber_id", month_start("signup_date").alias("signup_month"), tenure
        )
        .agg(F.sum("emails").alias("emails"), F.max("any_open").alias("any_open"))
        .groupBy("signup_month", "months_since_signup")
        .agg(
            F.sum("emails").alias("emails_sent"),
            count("*").alias("subscribers_mailed"),
            count_if("any_open").alias("subscribers_opened"),
        )
        .withColumn("signup_month", month_label("signup_month"))
    )
    return cohort_totals.join(_monthly_signups(subscribers), "signup_month").select(
        "signup_month",
        "months_since_signup",
        col("new_subscribers").alias("cohort_size"),
        "emails_sent",
        "subscribers_mailed",
        "subscribers_opened",
        percent("subscribers_opened", "subscribers_mailed", 1).alias("opened_pct"),
    )


def _monthly_signups(subscribers: DataFrame) -> DataFrame:
    return (
        subscribers.groupBy(month_start("signup_date").alias("signup_month"))
        .agg(headcount(subscribers).alias("new_subscribers"))
        .withColumn("signup_month", month_label("signup_month"))
    )
