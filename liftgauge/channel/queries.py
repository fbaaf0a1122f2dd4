"""Entry points for running the channel analyses on a data folder containing ``video_export``."""

from pyspark.sql import DataFrame, SparkSession

from liftgauge.channel import lift, robustness, shifts
from liftgauge.channel.privacy import publish_rates_only
from liftgauge.channel.videos import tag_periods
from liftgauge.plans.saved_sql import SqlDesk, load_queries_from_table
from liftgauge.runtime import new_run_folder
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table


def period_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos with a valid or empty date, tagged Before or After the change date."""
    return tag_periods(read_table(spark, data_dir, "video_export"))


def weighted_ctr_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impression-weighted click-through rate (CTR) before and after the change date."""
    return lift.weighted_ctr_by_period(_load_video_aggregates(spark, data_dir))


def simple_vs_weighted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unweighted and weighted mean CTR per period."""
    return lift.simple_vs_weighted_ctr(_load_video_aggregates(spark, data_dir))


def ctr_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percent change in weighted CTR from Before to After."""
    return lift.ctr_percent_change(_load_video_aggregates(spark, data_dir))


def weighted_ctr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted CTR per month."""
    return lift.weighted_ctr_by_month(_load_video_aggregates(spark, data_dir))


def retention_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean percentage viewed per period."""
    return lift.retention_by_period(_load_video_aggregates(spark, data_dir))


def views_index_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views per video, indexed to Before = 100."""
    return lift.views_index_by_period(_load_video_aggregates(spark, data_dir))


def subscribers_index_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers gained per video, indexed to Before = 100."""
    return lift.subscribers_index_by_period(_load_video_aggregates(spark, data_dir))


def top_videos_by_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five videos with the highest CTR."""
    return lift.top_videos_by_ctr(period_tag(spark, data_dir))


def lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with each period's weighted CTR and the lift."""
    return lift.lift_summary(_load_video_aggregates(spark, data_dir))


def retention_vs_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean CTR and mean retention per period."""
    return lift.retention_vs_ctr(_load_video_aggregates(spark, data_dir))


def months_above_overall_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose weighted CTR exceeds the all-time rate."""
    return lift.months_above_overall_ctr(_load_video_aggregates(spark, data_dir))


def lift_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year lift for each month after the change."""
    return lift.lift_year_over_year(_load_video_aggregates(spark, data_dir))


def lift_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift with and without videos above the 99th percentile of impressions."""
    return robustness.lift_without_outliers(period_tag(spark, data_dir))


def lift_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for the lift."""
    return robustness.lift_bootstrap_interval(period_tag(spark, data_dir))


def ctr_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest change points in weighted CTR."""
    return shifts.ctr_change_points(period_tag(spark, data_dir))


def lift_net_of_confounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the step change in CTR at the change date, adjusted for trend and upload volume."""
    return shifts.lift_net_of_confounds(period_tag(spark, data_dir))


def rates_only_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish results of the channel queries in ``sql_files`` that expose no raw audience count."""
    queries = load_queries_from_table(
        read_table(spark, data_dir, "sql_files"), "channel"
    )
    runner = SqlDesk(spark, lambda session: {"videos": period_tag(session, data_dir)})
    output = OutputFolder(spark, new_run_folder(spark, "channel-questions"))
    statuses = publish_rates_only(runner, queries, output)
    return statuses.select("file_path", "status", "leaked_columns", "rows_published")


def _load_video_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return lift.tally(period_tag(spark, data_dir))
