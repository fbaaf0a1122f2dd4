"""Shared metric definitions for email analytics.

Each engagement row counts as one email, even for duplicate (send, subscriber) pairs. Opens and
clicks are sums of the stored flags, regardless of the timestamps.

Engagement is by far the largest table and can be skewed towards one send or subscriber, so it is
pre-aggregated by send or subscriber before joining wherever possible.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, signum, struct, when, zeroifnull

from liftgauge.errors import InputError
from liftgauge.functions.dates import month_start, start_of_day
from liftgauge.functions.rates import percent
from liftgauge.operators.joins import join_dimension

FUNNEL = ("emails_sent", "opens", "clicks")
KEEP = "keep"
WIN_BACK = "win_back"
SUPPRESS = "suppress"
ACTIVE, INACTIVE = "active", "inactive"


@dataclass(frozen=True)
class SunsetPolicy:
    """Subscriber inactivity thresholds for each sunset stage, relative to the analysis date."""

    as_of: date = date(2026, 6, 1)
    win_back_days: int = 90
    suppress_days: int = 180

    def __post_init__(self):
        if not 0 <= self.win_back_days <= self.suppress_days:
            raise InputError(
                "the win-back limit must lie between 0 and the suppression limit"
            )

    @property
    def win_back_cutoff(self) -> date:
        """Subscribers with no open on or after this date are due a win-back email."""
        return self.as_of - timedelta(self.win_back_days)

    @property
    def suppress_cutoff(self) -> date:
        """Subscribers with no open on or after this date are inactive."""
        return self.as_of - timedelta(self.suppress_days)

    def stage(self) -> Column:
        """Derive the sunset stage from ``last_open``. Opens after ``as_of`` count as recent."""
        last_open = col("last_open")
        return (
            when(last_open >= start_of_day(self.win_back_cutoff), KEEP)
            .when(last_open >= start_of_day(self.suppress_cutoff), WIN_BACK)
            .otherwise(SUPPRESS)
        )

    def status(self) -> Column:
        """Return ``inactive`` for subscribers due to be suppressed, otherwise ``active``."""
        return when(self.stage() == SUPPRESS, INACTIVE).otherwise(ACTIVE)


DEFAULT_POLICY = SunsetPolicy()


def totals_by_send(engagement: DataFrame) -> DataFrame:
    """Aggregate ``emails_sent``, ``opens`` and ``clicks`` by ``send_id``, including unknown IDs."""
    return engagement.groupBy("send_id").agg(*funnel_counts())


def totals_by_subscriber(engagement: DataFrame) -> DataFrame:
    """Aggregate ``emails_sent``, ``opens``, ``clicks`` and ``last_open`` per mailed subscriber."""
    last_open = F.max(when(_is_engaged(), col("open_datetime"))).alias("last_open")
    return engagement.groupBy("subscriber_id").agg(*funnel_counts(), last_open)


def with_totals(subscribers: DataFrame, subscriber_totals: DataFrame) -> DataFrame:
    """Left join subscribers to their ``totals_by_subscriber``, filling missing counts with 0."""
    return subscribers.join(subscriber_totals, "subscriber_id", "left").fillna(
        0, FUNNEL
    )


def with_last_open(
    subscribers: DataFrame, engagement: DataFrame, since: date | None = None
) -> DataFrame:
    """Add ``last_open``, the latest open time among each subscriber's opened or clicked emails.

    Recency uses the open time even for clicks. If opens before a given date are irrelevant, pass
    that date as ``since`` to filter them out at the scan.
    """
    opens_df = opens_since(engagement, since)
    last_open_df = opens_df.groupBy("subscriber_id").agg(
        F.max("open_datetime").alias("last_open")
    )
    return subscribers.join(last_open_df, "subscriber_id", "left")


def opens_since(engagement: DataFrame, since: date | None) -> DataFrame:
    """Return opened or clicked emails, limited to those opened on or after ``since`` if given."""
    return engagement.filter(is_open_since(since) if since else _is_engaged())


def is_open_since(since: date) -> Column:
    """Check whether an email was opened or clicked, with an open time on or after ``since``."""
    return _is_engaged() & (col("open_datetime") >= start_of_day(since))


def roll_up_subscribers(subscribers: DataFrame, policy: SunsetPolicy) -> DataFrame:
    """Pre-aggregate ``with_totals`` output to the grain needed for metrics by source or month.

    These metrics count subscribers with ``headcount``, so they can share a single scan of the list.
    """
    activity_flags = (signum(name) for name in ("emails_sent", "opens"))
    segment = struct(policy.stage(), *activity_flags).alias("kind")
    signup_month = month_start("signup_date").alias("signup_date")
    return subscribers.groupBy("source", "status", signup_month, segment).agg(
        *sum_funnel_counts(),
        F.max("last_open").alias("last_open"),
        count("*").alias("headcount")
    )


def headcount(subscribers: DataFrame, condition: Column | bool = True) -> Column:
    """Return an aggregate counting matching subscribers in individual or rolled-up rows."""
    row_weight = col("headcount") if "headcount" in subscribers.columns else lit(1)
    return zeroifnull(F.sum(when(lit(condition), row_weight)))


def with_send_columns(
    engagement: DataFrame, sends: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return engagement rows for the given sends, enriched with the selected send ``columns``."""
    dimension_df = sends.select("send_id", *columns)
    return join_dimension(
        engagement, dimension_df, "send_id", spread_by="engagement_id"
    )


def funnel_counts() -> list[Column]:
    """Return aggregate expressions that compute funnel counts from engagement rows."""
    return [
        count("*").alias("emails_sent"),
        F.sum("opened").alias("opens"),
        F.sum("clicked").alias("clicks"),
    ]


def sum_funnel_counts() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated funnel counts."""
    return [F.sum(name).alias(name) for name in FUNNEL]


def funnel_rates() -> dict[str, Column]:
    """Return the open, click and click-to-open rates as percentages."""
    return {
        "open_rate_pct": percent("opens", "emails_sent", 1),
        "click_rate_pct": percent("clicks", "emails_sent", 1),
        "ctor_pct": percent("clicks", "opens", 1),
    }


def _is_engaged() -> Column:
    return (col("opened") == 1) | (col("clicked") == 1)
