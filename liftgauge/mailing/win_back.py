"""Measure the effectiveness of the win-back step as of a past decision date."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, when, zeroifnull

from liftgauge.functions.rates import percent
from liftgauge.mailing.activity import (
    DEFAULT_POLICY,
    WIN_BACK,
    SunsetPolicy,
    opens_since,
)
from liftgauge.operators.totals import union_all

# The policy as of the latest decision date whose outcome is fully known on the analysis date.
PAST_DECISION = replace(DEFAULT_POLICY, as_of=DEFAULT_POLICY.win_back_cutoff)


def win_back_response(
    subscribers: DataFrame, engagement: DataFrame, policy: SunsetPolicy = PAST_DECISION
) -> DataFrame:
    """Count the subscribers due a win-back mailing on ``policy.as_of`` and those won back.

    A subscriber is won back if they open again before their suppression date, measured from their
    own last open. Returns one row per source, and always includes a total row with a null source.
    """
    open_date = F.col("open_datetime").cast("date")
    win_back_cohort = (
        opens_since(engagement, policy.suppress_cutoff)
        .groupBy("subscriber_id")
        .agg(
            F.max(when(open_date < policy.as_of, F.col("open_datetime"))).alias(
                "last_open"
            ),
            F.min(when(open_date >= policy.as_of, open_date)).alias("next_day"),
        )
        .filter(policy.stage() == WIN_BACK)
    )
    is_won_back = (
        datediff("next_day", F.col("last_open").cast("date")) <= policy.suppress_days
    )
    by_source = (
        subscribers.join(win_back_cohort, "subscriber_id")
        .groupBy("source")
        .agg(
            count("*").alias("win_back_subscribers"),
            count_if(is_won_back).alias("won_back"),
        )
    )
    total = by_source.agg(
        *(zeroifnull(F.sum(col)).alias(col) for col in by_source.columns[1:])
    )
    return union_all([by_source, total]).withColumns(
        {
            "suppressed": F.col("win_back_subscribers") - F.col("won_back"),
            "won_back_pct": percent("won_back", "win_back_subscribers", 1),
        }
    )
