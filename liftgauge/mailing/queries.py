"""Email analytics entry points that run on a data directory containing the three email tables.

Queries that write results use a new directory under the cluster's shared directory. To customise
the output path, dates or thresholds, call the functions in ``jobs`` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from liftgauge.mailing import (
    affinity,
    audience,
    estimates,
    fatigue,
    funnels,
    growth,
    hygiene,
    jobs,
    stage_history,
    tenure,
    win_back,
)
from liftgauge.mailing.activity import (
    DEFAULT_POLICY,
    funnel_counts,
    totals_by_subscriber,
)
from liftgauge.mailing.store import EmailTables
from liftgauge.plans.saved_sql import load_queries_from_table, run_catalog
from liftgauge.runtime import new_run_folder
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table, read_tables


def email_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the three tables with refreshed statuses, and return a load summary."""
    return jobs.load_database(spark, data_dir, new_run_folder(spark, "email-load"))


def email_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fourteen standard report results and return the summary metrics."""
    return jobs.run_report(
        spark, data_dir, new_run_folder(spark, "email-report")
    ).headline


def query_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the email queries saved in ``sql_files`` and return the status of each."""
    queries = load_queries_from_table(read_table(spark, data_dir, "sql_files"), "email")
    output = OutputFolder(spark, new_run_folder(spark, "email-questions"))
    return run_catalog(
        jobs.create_sql_runner(spark, data_dir), queries, output
    ).headline


def list_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, stored status counts and funnel metrics for the current tables."""
    return hygiene.list_overview(**read_tables(spark, data_dir, jobs.TABLES))


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall open, click and click-to-open rates."""
    tables = EmailTables(spark, data_dir)
    return funnels.engagement_summary(tables.by_send())


def engagement_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics by campaign and send date."""
    tables = EmailTables(spark, data_dir)
    return funnels.engagement_by_campaign(tables.by_send(), tables.sends)


def engagement_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics by acquisition source."""
    tables = EmailTables(spark, data_dir)
    return funnels.engagement_by_source(tables.people())


def ctor_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with at least 30 opens, ordered by click-to-open rate."""
    tables = EmailTables(spark, data_dir)
    return funnels.ctor_by_campaign(tables.by_send(), tables.sends)


def campaigns_below_avg_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns whose open rate is below the overall rate."""
    tables = EmailTables(spark, data_dir)
    return funnels.campaigns_below_avg_open_rate(tables.by_send(), tables.sends)


def sources_above_avg_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sources whose click rate is above the overall rate."""
    tables = EmailTables(spark, data_dir)
    overall_totals = tables.engagement.agg(*funnel_counts())
    return funnels.sources_above_avg_click_rate(tables.people(), overall_totals)


def rank_campaigns_by_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by click rate."""
    tables = EmailTables(spark, data_dir)
    return funnels.rank_campaigns_by_click_rate(tables.by_send(), tables.sends)


def campaign_content_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each campaign as underperforming on subject line, content, both or neither."""
    tables = EmailTables(spark, data_dir)
    return funnels.campaign_content_diagnosis(tables.by_send(), tables.sends)


def subscriber_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new signups per month."""
    tables = EmailTables(spark, data_dir)
    return growth.subscriber_growth_by_month(tables.subscribers)


def cumulative_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of signups by month."""
    tables = EmailTables(spark, data_dir)
    return growth.cumulative_subscribers(tables.subscribers)


def signup_cohort_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement by monthly signup cohort and months since signup."""
    return growth.signup_cohort_engagement(**read_tables(spark, data_dir, jobs.TABLES))


def sunset_candidates_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers with no open or click in the last 90 days."""
    tables = EmailTables(spark, data_dir)
    return hygiene.sunset_candidates(tables.recency(DEFAULT_POLICY.win_back_cutoff))


def sunset_by_source_180d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers with no open or click in the last 180 days, by source."""
    tables = EmailTables(spark, data_dir)
    return hygiene.sunset_by_source(tables.recency(DEFAULT_POLICY.suppress_cutoff))


def never_opened_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers with no opens by source, split by whether they were ever mailed."""
    tables = EmailTables(spark, data_dir)
    return hygiene.never_opened_by_source(tables.people())


def list_health_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive subscribers per source, using the stored status."""
    tables = EmailTables(spark, data_dir)
    return hygiene.list_health_by_source(tables.subscribers)


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 least engaged subscribers with their lifetime counts."""
    tables = EmailTables(spark, data_dir)
    return hygiene.least_engaged(tables.people())


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list share, funnel metrics, 90-day active rate and stale status count by source."""
    tables = EmailTables(spark, data_dir)
    subscriber_totals = totals_by_subscriber(tables.engagement)
    return hygiene.source_quality_scorecard(tables.subscribers, subscriber_totals)


def open_rate_after_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 180-day suppression rule against the last 90 days of sends."""
    return hygiene.open_rate_after_suppression(
        **read_tables(spark, data_dir, jobs.TABLES)
    )


def activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every subscriber's status from 180 days of engagement and flag the changes."""
    return jobs.refresh_statuses(spark, data_dir, new_run_folder(spark, "statuses"))


def sunset_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the win-back and suppression lists, and return every subscriber's stage."""
    return jobs.run_sunset(spark, data_dir, new_run_folder(spark, "sunset"))


def subscriber_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each subscriber's keep, win-back and suppress date intervals."""
    return jobs.rebuild_stage_history(
        spark, data_dir, new_run_folder(spark, "stage-history")
    )


def daily_list_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical daily counts of subscribers in each sunset stage and of those won back."""
    tables = EmailTables(spark, data_dir)
    opens = tables.between("engagement", "open_datetime", last=DEFAULT_POLICY.as_of)
    return stage_history.daily_stage_counts(
        stage_history.stage_history(tables.subscribers, opens)
    )


def win_back_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of a past win-back list that re-engaged before suppression, by source."""
    tables = EmailTables(spark, data_dir)
    return win_back.win_back_response(tables.subscribers, tables.engagement)


def engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into engagement and return the merged table."""
    return jobs.merge_updates(spark, data_dir, new_run_folder(spark, "merge"))


def engagement_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables, merge the change feed and summarise changes per monthly partition."""
    store_dir = new_run_folder(spark, "email-store")
    jobs.publish_version(spark, data_dir, store_dir)
    return jobs.update_store(spark, data_dir, store_dir)


def send_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each send to all subscribers who signed up on or before its send date."""
    tables = EmailTables(spark, data_dir)
    return audience.send_eligibility(tables.subscribers, tables.sends)


def audience_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 500 recipients per send, favouring the source that its segment targets."""
    tables = EmailTables(spark, data_dir)
    return audience.audience_sample(tables.subscribers, tables.sends)


def tenure_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's engagement decay factor, based on its recipient's tenure."""
    return tenure.tenure_decay(
        tenure.with_tenure(**read_tables(spark, data_dir, jobs.TABLES))
    )


def tenure_half_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the engagement decay half-life for each source."""
    return tenure.fit_half_lives(
        tenure.with_tenure(**read_tables(spark, data_dir, jobs.TABLES))
    )


def audience_adjusted_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each send's open rate, adjusted for its recipients' propensity to open."""
    tables = EmailTables(spark, data_dir)
    return affinity.audience_adjusted_open_rate(tables.engagement)


def send_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics by the number of emails sent to the recipient in the prior week."""
    tables = EmailTables(spark, data_dir)
    return fatigue.send_fatigue(tables.engagement, tables.sends)


def open_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the open probability of each recent email with a model trained on earlier ones."""
    return jobs.score_opens(spark, data_dir, new_run_folder(spark, "open-scores"))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of recipients and openers, monthly and cumulative."""
    tables = EmailTables(spark, data_dir)
    return estimates.approx_monthly_reach(tables.engagement, tables.sends)


def approx_open_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate time-to-open percentiles for each campaign."""
    tables = EmailTables(spark, data_dir)
    return estimates.approx_open_delay_percentiles(tables.engagement, tables.sends)
