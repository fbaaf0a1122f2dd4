"""Campaign queries over a data directory containing ``campaign_rows`` and ``campaign_files``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from liftgauge.campaigns import attribution, history, jobs, kpis, response, summaries
from liftgauge.operators.totals import union_with_label
from liftgauge.runtime import new_run_folder, run_concurrently
from liftgauge.sources.landed_files import check_headers, read_contents
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, revenue, ROAS and cost per acquisition for each channel."""
    return summaries.channel_summary(_read_campaign_rows(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of spend, impressions and revenue, and its profit or loss."""
    return summaries.channel_mix(_read_campaign_rows(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rate, revenue per conversion and ROAS for each segment."""
    return summaries.segment_summary(_read_campaign_rows(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend, revenue and ROAS, with the month-over-month change in revenue."""
    return summaries.monthly_trend(_read_campaign_rows(spark, data_dir))


def channel_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics by channel and segment, to separate steady from seasonal results."""
    return summaries.channel_segment_trend(_read_campaign_rows(spark, data_dir))


def top_bottom_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five channel-segment pairs by ROAS."""
    return summaries.top_bottom_performers(_read_campaign_rows(spark, data_dir))


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thirteen campaign KPIs as a single row."""
    return kpis.campaign_kpis(_read_campaign_rows(spark, data_dir))


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thirteen campaign KPIs as labelled rows with their definitions."""
    return kpis.kpi_table(campaign_kpis(spark, data_dir))


def roas_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each campaign row as profitable or underwater (below break-even ROAS)."""
    return summaries.flag_profitability(_read_campaign_rows(spark, data_dir))


def line_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five ratio metrics to each campaign row, returning null on division by zero."""
    return summaries.with_line_ratios(_read_campaign_rows(spark, data_dir))


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of revenue to spend for each channel and segment."""
    return response.fit_spend_response(_read_campaign_rows(spark, data_dir))


def budget_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend where to raise or cut spend based on marginal ROAS."""
    return response.recommend_budget_changes(_read_campaign_rows(spark, data_dir))


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report from the stored campaign rows and return each table's row count."""
    output = OutputFolder(spark, new_run_folder(spark, "campaign-report"))
    written_tables = jobs.write_report(
        _read_campaign_rows(spark, data_dir), output, "campaign_rows"
    )
    row_count = count("*").alias("row_count")
    return union_with_label(
        "table_name",
        {name: table.agg(row_count) for name, table in written_tables.items()},
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to channels using first-touch, last-touch and linear models."""
    return attribution.attribute_revenue_by_channel(
        read_table(spark, data_dir, "events")
    )


def sale_lag_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per first-touch channel within attribution windows of 1 to 30 days."""
    return attribution.conversion_lag_by_channel(read_table(spark, data_dir, "events"))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed campaign files into one typed table and list rejected files."""
    output = OutputFolder(spark, new_run_folder(spark, "campaign-load"))
    return jobs.load_files(
        read_contents(read_table(spark, data_dir, "campaign_files")), output
    )


def campaign_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store campaign rows by month, overwrite partitions from landed files and return the changes."""
    store_dir = new_run_folder(spark, "campaign-history")
    tasks = [
        partial(history.store_history, _read_campaign_rows(spark, data_dir), store_dir),
        partial(read_contents, read_table(spark, data_dir, "campaign_files")),
    ]
    _, landed_records = run_concurrently(spark, tasks)
    return history.overwrite_month_partitions(landed_records, store_dir)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each landed campaign file's header."""
    files = read_table(spark, data_dir, "campaign_files")
    return check_headers(files, StructType.fromDDL(jobs.CAMPAIGN_ROWS_SCHEMA).names)


def _read_campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_rows")
