"""Query definitions and summary metrics for the standard email report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, zeroifnull

from liftgauge.mailing import funnels, growth, hygiene
from liftgauge.mailing.activity import KEEP, SUPPRESS, SunsetPolicy, headcount
from liftgauge.operators.totals import combine_summaries
from liftgauge.plans.report import Question


def questions(
    subscribers: DataFrame,
    rollup: DataFrame,
    sends: DataFrame,
    send_totals: DataFrame,
    policy: SunsetPolicy,
) -> list[Question]:
    """Return the fourteen report queries in display order.

    Only two need row-level ``subscribers``. The other subscriber queries use the pre-aggregated
    ``rollup``.
    """
    return [
        Question(
            "engagement_summary",
            "How does the list respond as a whole?",
            lambda: funnels.engagement_summary(send_totals),
        ),
        Question(
            "engagement_by_campaign",
            "How did each campaign do on each date it went out?",
            lambda: funnels.engagement_by_campaign(send_totals, sends),
        ),
        Question(
            "engagement_by_source",
            "How do people respond, by where they signed up?",
            lambda: funnels.engagement_by_source(rollup),
        ),
        Question(
            "ctor_by_campaign",
            "Whose content best turns an open into a click?",
            lambda: funnels.ctor_by_campaign(send_totals, sends),
        ),
        Question(
            "campaigns_below_avg_open_rate",
            "Which campaigns are opened less often than the list's mail overall?",
            lambda: funnels.campaigns_below_avg_open_rate(send_totals, sends),
        ),
        Question(
            "sources_above_avg_click_rate",
            "Which sources click more often than the list overall?",
            lambda: funnels.sources_above_avg_click_rate(rollup, send_totals),
        ),
        Question(
            "subscriber_growth_by_month",
            "How many people joined in each month?",
            lambda: growth.subscriber_growth_by_month(rollup),
        ),
        Question(
            "cumulative_subscribers",
            "How many had ever joined by the end of each month?",
            lambda: growth.cumulative_subscribers(rollup),
        ),
        Question(
            "rank_campaigns_by_click_rate",
            "Where does each campaign stand on clicks per email?",
            lambda: funnels.rank_campaigns_by_click_rate(send_totals, sends),
        ),
        Question(
            f"sunset_candidates_{policy.win_back_days}d",
            f"Who has been quiet for {policy.win_back_days} days and is due a win-back mailing?",
            lambda: hygiene.sunset_candidates(subscribers, policy),
        ),
        Question(
            f"sunset_by_source_{policy.suppress_days}d",
            f"Where did the people quiet for {policy.suppress_days} days come from?",
            lambda: hygiene.sunset_by_source(rollup, policy),
        ),
        Question(
            "never_opened_by_source",
            "Of those without a single open, how many were even mailed?",
            lambda: hygiene.never_opened_by_source(rollup),
        ),
        Question(
            "list_health_by_source",
            "What share of each source is marked active?",
            lambda: hygiene.list_health_by_source(rollup),
        ),
        Question(
            "subscriber_profile",
            "Who has responded least to the most mail?",
            lambda: hygiene.least_engaged(subscribers),
        ),
    ]


def headline(
    rollup: DataFrame, sends: DataFrame, send_totals: DataFrame, policy: SunsetPolicy
) -> DataFrame:
    """Return a single-row report summary.

    Includes the overall funnel metrics and counts of below-average campaigns, above-average
    sources, and total, cold and never-opened subscribers.
    """
    below_avg_campaigns = funnels.campaigns_below_avg_open_rate(send_totals, sends)
    above_avg_sources = funnels.sources_above_avg_click_rate(rollup, send_totals)
    return combine_summaries(
        funnels.engagement_summary(send_totals).drop("total_opens", "total_clicks"),
        below_avg_campaigns.agg(count("*").alias("campaigns_below_average")),
        above_avg_sources.agg(count("*").alias("sources_above_average")),
        rollup.agg(
            headcount(rollup).alias("subscriber_count"),
            headcount(rollup, policy.stage() != KEEP).alias(
                f"cold_{policy.win_back_days}d"
            ),
            headcount(rollup, policy.stage() == SUPPRESS).alias(
                f"cold_{policy.suppress_days}d"
            ),
            headcount(rollup, zeroifnull("opens") == 0).alias("never_opened"),
        ),
    )
