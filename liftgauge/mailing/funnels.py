"""Open and click funnel metrics: overall, by campaign and by acquisition source.

``send_totals`` and ``subscriber_totals`` are the aggregates from ``activity``. Sends are grouped
into campaigns by exact name. Overall rates cover all engagement, including rows with no matching
send or subscriber, and comparisons against them use unrounded rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from liftgauge.functions.rates import percent, safe_divide
from liftgauge.mailing.activity import funnel_rates, headcount, sum_funnel_counts
from liftgauge.operators.totals import overall, with_rank

# With fewer opens than this, the click-to-open rate is mostly noise.
MIN_OPENS = 30


def engagement_summary(send_totals: DataFrame) -> DataFrame:
    """Return one row of overall funnel metrics, the benchmark for the other results."""
    return (
        send_totals.agg(*sum_funnel_counts())
        .fillna({"emails_sent": 0})
        .withColumns(funnel_rates())
        .withColumnsRenamed({"opens": "total_opens", "clicks": "total_clicks"})
    )


def engagement_by_campaign(send_totals: DataFrame, sends: DataFrame) -> DataFrame:
    """Return funnel metrics per campaign and send date, highest open rate first."""
    return (
        send_totals.join(sends, "send_id")
        .groupBy("campaign_name", "send_date")
        .agg(*sum_funnel_counts())
        .withColumns(funnel_rates())
        .orderBy(safe_divide("opens", "emails_sent").desc())
    )


def engagement_by_source(subscriber_totals: DataFrame) -> DataFrame:
    """Return funnel metrics per source. ``subscribers_engaged`` counts all mailed subscribers."""
    return (
        subscriber_totals.filter(col("emails_sent") > 0)
        .groupBy("source")
        .agg(
            headcount(subscriber_totals).alias("subscribers_engaged"),
            *sum_funnel_counts(),
        )
        .withColumns(funnel_rates())
        .orderBy(safe_divide("opens", "emails_sent").desc())
    )


def ctor_by_campaign(
    send_totals: DataFrame, sends: DataFrame, min_opens: int = MIN_OPENS
) -> DataFrame:
    """Return campaigns with at least ``min_opens`` opens, highest click-to-open rate first."""
    return (
        _totals_by_campaign(send_totals, sends)
        .filter(col("opens") >= min_opens)
        .select(
            "campaign_name",
            "opens",
            "clicks",
            percent("clicks", "opens", 1).alias("ctor_pct"),
        )
        .orderBy(safe_divide("clicks", "opens").desc())
    )


def rank_campaigns_by_click_rate(send_totals: DataFrame, sends: DataFrame) -> DataFrame:
    """Rank campaigns by rounded click rate, so that equal displayed rates tie."""
    click_rate = percent("clicks", "emails_sent", 2)
    campaigns = _totals_by_campaign(send_totals, sends).withColumn(
        "click_rate_pct", click_rate
    )
    return (
        with_rank(campaigns, "click_rate_rank", "click_rate_pct")
        .select(
            "click_rate_rank",
            "campaign_name",
            "emails_sent",
            "clicks",
            "click_rate_pct",
        )
        .orderBy("click_rate_rank", "campaign_name")
    )


def campaigns_below_avg_open_rate(
    send_totals: DataFrame, sends: DataFrame
) -> DataFrame:
    """Return campaigns whose open rate is below the overall rate, lowest first."""
    count_cols = ["emails_sent", "opens"]
    return (
        _with_overall_totals(
            _join_sends(send_totals, sends), "campaign_name", count_cols, send_totals
        )
        .filter(_rate_difference_from_overall("opens", "emails_sent") < 0)
        .withColumn("open_rate_pct", percent("opens", "emails_sent", 1))
        .withColumn(
            "overall_open_rate_pct", percent("whole.opens", "whole.emails_sent", 1)
        )
        .drop("whole")
        .orderBy(safe_divide("opens", "emails_sent"))
    )


def sources_above_avg_click_rate(
    subscriber_totals: DataFrame, all_totals: DataFrame
) -> DataFrame:
    """Return sources whose click rate exceeds that of ``all_totals`` (any grain), highest first."""
    return (
        _with_overall_totals(
            subscriber_totals, "source", ["emails_sent", "clicks"], all_totals
        )
        .filter(_rate_difference_from_overall("clicks", "emails_sent") > 0)
        .withColumn("click_rate_pct", percent("clicks", "emails_sent", 2))
        .withColumn(
            "overall_click_rate_pct", percent("whole.clicks", "whole.emails_sent", 2)
        )
        .drop("whole")
        .orderBy(safe_divide("clicks", "emails_sent").desc())
    )


def campaign_content_diagnosis(
    send_totals: DataFrame, sends: DataFrame, min_opens: int = MIN_OPENS
) -> DataFrame:
    """Classify campaigns with at least ``min_opens`` opens against the overall rates.

    A low open rate suggests a weak subject line. A low click-to-open rate suggests weak content.
    """
    low_open_rate = _rate_difference_from_overall("opens", "emails_sent") < 0
    low_ctor = _rate_difference_from_overall("clicks", "opens") < 0
    diagnosis = (
        when(low_open_rate & low_ctor, "weak_both")
        .when(low_open_rate, "weak_subject")
        .when(low_ctor, "weak_content")
        .otherwise("strong")
    )
    count_cols = ["emails_sent", "opens", "clicks"]
    return (
        _with_overall_totals(
            _join_sends(send_totals, sends), "campaign_name", count_cols, send_totals
        )
        .filter(col("opens") >= min_opens)
        .withColumns({**funnel_rates(), "diagnosis": diagnosis})
        .select("campaign_name", "opens", "open_rate_pct", "ctor_pct", "diagnosis")
    )


def _totals_by_campaign(send_totals: DataFrame, sends: DataFrame) -> DataFrame:
    return (
        send_totals.join(sends, "send_id")
        .groupBy("campaign_name")
        .agg(*sum_funnel_counts())
    )


def _rate_difference_from_overall(numerator: str, denominator: str) -> Column:
    return safe_divide(numerator, denominator) - safe_divide(
        f"whole.{numerator}", f"whole.{denominator}"
    )


def _join_sends(send_totals: DataFrame, sends: DataFrame) -> DataFrame:
    # Use a null-safe join: plain equality would push a not-null filter into the engagement scan.
    # The overall totals have no such filter, so they could no longer reuse that scan.
    return send_totals.join(sends, send_totals["send_id"].eqNullSafe(sends["send_id"]))


def _with_overall_totals(
    totals: DataFrame, group_col: str, count_cols: Sequence[str], all_totals: DataFrame
) -> DataFrame:
    """Sum ``count_cols`` by ``group_col``, adding the ``all_totals`` sums as struct ``whole``."""
    sums = [F.sum(name).alias(name) for name in count_cols]
    return (
        totals.groupBy(group_col)
        .agg(*sums)
        .withColumn("whole", overall(all_totals, struct(*sums)))
    )
