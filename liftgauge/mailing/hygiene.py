"""List hygiene: unengaged subscribers, their sources and the impact of suppressing them.

Mailbox providers base sender reputation on recipient engagement, so mailing subscribers who never
open hurts inbox placement for everyone else. Subscribers who were never mailed or have just
signed up have no opens either, and also count as unengaged.

``subscriber_activity`` is the output of ``activity.with_totals``. Where only recency matters, the
cheaper ``activity.with_last_open`` is sufficient.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from liftgauge.functions.dates import start_of_day
from liftgauge.functions.rates import percent
from liftgauge.mailing.activity import (
    ACTIVE,
    DEFAULT_POLICY,
    FUNNEL,
    INACTIVE,
    KEEP,
    SUPPRESS,
    SunsetPolicy,
    funnel_counts,
    funnel_rates,
    headcount,
    sum_funnel_counts,
    totals_by_subscriber,
    with_last_open,
    with_send_columns,
    with_totals,
)
from liftgauge.operators.totals import overall, combine_summaries


def sunset_candidates(
    subscriber_activity: DataFrame, policy: SunsetPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return subscribers with no open since the win-back cutoff, earliest signup first."""
    return (
        subscriber_activity.filter(policy.stage() != KEEP)
        .select("subscriber_id", "email", "source", "signup_date", "status")
        .orderBy("signup_date", "subscriber_id")
    )


def sunset_by_source(
    subscriber_activity: DataFrame, policy: SunsetPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the subscribers eligible for suppression in each source."""
    count_col = f"sunset_candidates_{policy.suppress_days}d"
    return (
        subscriber_activity.filter(policy.stage() == SUPPRESS)
        .groupBy("source")
        .agg(headcount(subscriber_activity).alias(count_col))
        .orderBy(desc(count_col))
    )


def sunset_stages(
    subscriber_activity: DataFrame, policy: SunsetPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each subscriber's ``last_open`` and ``stage``, ignoring their stored status."""
    return subscriber_activity.select(
        "subscriber_id", "email", "last_open", policy.stage().alias("stage")
    )


def refresh_status(
    subscribers: DataFrame, engagement: DataFrame, policy: SunsetPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute ``status`` from recent opens, keeping the old value in ``previous_status``."""
    return (
        with_last_open(subscribers, engagement, since=policy.suppress_cutoff)
        .withColumns({"previous_status": col("status"), "status": policy.status()})
        .select(*subscribers.columns, "previous_status")
    )


def status_changes(refreshed: DataFrame) -> DataFrame:
    """Return each refreshed subscriber's old and new status, and whether the strings differ."""
    changed = ~col("status").eqNullSafe(col("previous_status"))
    return refreshed.select(
        "subscriber_id", "previous_status", "status", changed.alias("changed")
    )


def never_opened_by_source(subscriber_activity: DataFrame) -> DataFrame:
    """Count subscribers with no opens per source, split by whether they were ever mailed."""
    return (
        subscriber_activity.filter(col("opens") == 0)
        .groupBy("source")
        .agg(
            headcount(subscriber_activity).alias("subscribers"),
            headcount(subscriber_activity, col("emails_sent") == 0).alias(
                "never_mailed"
            ),
            headcount(subscriber_activity, col("emails_sent") > 0).alias(
                "mailed_but_never_opened"
            ),
        )
        .orderBy(desc("subscribers"))
    )


def least_engaged(subscriber_activity: DataFrame, limit: int = 25) -> DataFrame:
    """Return subscribers with the fewest opens and clicks, breaking ties by most emails received."""
    return (
        subscriber_activity.withColumnRenamed("emails_sent", "emails_received")
        .select(
            "subscriber_id", "source", "status", "emails_received", "opens", "clicks"
        )
        .orderBy("opens", "clicks", desc("emails_received"), "subscriber_id")
        .limit(limit)
    )


def list_health_by_source(subscribers: DataFrame) -> DataFrame:
    """Count stored statuses per source. Unrecognized status values count only toward the total."""
    return (
        subscribers.groupBy("source")
        .agg(
            headcount(subscribers).alias("total_subscribers"),
            *_status_counts(subscribers),
        )
        .withColumn("active_pct", percent("active_subscribers", "total_subscribers", 1))
        .orderBy(desc("active_pct"))
    )


def list_overview(
    subscribers: DataFrame, sends: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Return one row of table sizes, status counts and funnel metrics. Undefined rates are 0."""
    counts = combine_summaries(
        subscribers.agg(*list_counts(subscribers)),
        sends.agg(count("*").alias("send_count")),
        engagement.agg(*funnel_counts()),
    )
    return with_overview_rates(counts)


def list_counts(subscribers: DataFrame) -> list[Column]:
    """Return aggregate expressions for the total and per-status subscriber counts."""
    return [count("*").alias("subscriber_count"), *_status_counts(subscribers)]


def with_overview_rates(counts: DataFrame) -> DataFrame:
    """Build the ``list_overview`` result from a row of precomputed counts."""
    count_cols = (
        "subscriber_count",
        "active_subscribers",
        "inactive_subscribers",
        "send_count",
    )
    return counts.select(*count_cols, *FUNNEL).withColumns(funnel_rates()).fillna(0)


def source_quality_scorecard(
    subscribers: DataFrame,
    subscriber_totals: DataFrame,
    policy: SunsetPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each source's list share, funnel metrics, recent activity and stale status count."""
    source_totals = (
        with_totals(subscribers, subscriber_totals)
        .groupBy("source")
        .agg(
            count("*").alias("people"),
            *sum_funnel_counts(),
            count_if(policy.stage() == KEEP).alias("recent"),
            count_if(policy.stage() == SUPPRESS).alias("cold"),
            count_if(~policy.status().eqNullSafe(col("status"))).alias(
                "status_mismatches"
            ),
        )
    )
    return source_totals.withColumns(funnel_rates()).select(
        "source",
        col("people").alias("subscriber_count"),
        percent("people", overall(subscribers, count("*")), 1).alias("list_share_pct"),
        "emails_sent",
        "open_rate_pct",
        "click_rate_pct",
        percent("recent", "people", 1).alias(f"active_{policy.win_back_days}d_pct"),
        col("cold").alias(f"cold_{policy.suppress_days}d"),
        "status_mismatches",
    )


def open_rate_after_suppression(
    subscribers: DataFrame,
    sends: DataFrame,
    engagement: DataFrame,
    policy: SunsetPolicy = DEFAULT_POLICY,
    decision_date: date | None = None,
) -> DataFrame:
    """Backtest suppression, returning funnel metrics for ``kept``, ``suppressed`` and ``all``.

    The rule uses only data from before ``decision_date`` (default: the policy's win-back cutoff)
    and exempts subscribers who had not signed up yet. It is evaluated on sends from that date on.
    """
    past_policy = replace(policy, as_of=decision_date or policy.win_back_cutoff)
    prior_opens = engagement.filter(
        col("open_datetime") < start_of_day(past_policy.as_of)
    )
    later_sends = sends.filter(col("send_date") >= past_policy.as_of)
    later_totals = totals_by_subscriber(with_send_columns(engagement, later_sends))

    suppressed = (col("signup_date") < past_policy.as_of) & (
        past_policy.stage() == SUPPRESS
    )
    audiences = [
        struct(
            lit(audience).alias("audience"),
            *(F.sum(when(condition, col(name))).alias(name) for name in FUNNEL),
        )
        for audience, condition in (
            ("kept", ~suppressed),
            ("suppressed", suppressed),
            ("all", lit(True)),
        )
    ]
    return (
        with_last_open(subscribers, prior_opens, since=past_policy.suppress_cutoff)
        .join(later_totals.drop("last_open"), "subscriber_id")
        .agg(array(*audiences).alias("audiences"))
        .select(inline("audiences"))
        .fillna(0)
        .withColumn("open_rate_pct", percent("opens", "emails_sent", 1))
    )


def _status_counts(subscribers: DataFrame) -> list[Column]:
    return [
        headcount(subscribers, col("status") == status).alias(f"{status}_subscribers")
        for status in (ACTIVE, INACTIVE)
    ]
