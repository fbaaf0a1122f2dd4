"""Campaign jobs: ingest landed files, maintain the monthly history and write the report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from liftgauge.campaigns import history, summaries
from liftgauge.campaigns.kpis import campaign_kpis, kpi_table
from liftgauge.campaigns.metrics import roas_band, roll_up_by_month
from liftgauge.operators.totals import overall, union_with_label, union_all
from liftgauge.runtime import checkpoint
from liftgauge.sources.csv_files import (
    count_cast_failures,
    read_strict_csv,
    require_no_cast_failures,
)
from liftgauge.sources.landed_files import (
    list_deliveries,
    read_deliveries,
    rejected_files,
    cast_records,
)
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import SCHEMAS, read_table

CAMPAIGN_ROWS_SCHEMA = SCHEMAS["campaign_rows"]


def load_files(records: DataFrame, output: OutputFolder) -> DataFrame:
    """Cast landed records to the schema, write them to ``campaign_rows`` and return the table.

    Unreadable files and files with missing columns are listed in ``rejected_files`` with a reason.
    """
    written_tables = output.write_tables(
        {
            "campaign_rows": cast_records(records, CAMPAIGN_ROWS_SCHEMA),
            "rejected_files": rejected_files(
                records, StructType.fromDDL(CAMPAIGN_ROWS_SCHEMA).names
            ),
        }
    )
    return written_tables["campaign_rows"]


def load_folder(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Load CSV files from a landing directory into one typed table and list rejected files."""
    output = OutputFolder(spark, output_dir, inputs=[landing_dir])
    return load_files(read_deliveries(list_deliveries(spark, landing_dir)), output)


def store_by_month(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Write ``campaign_rows`` partitioned by month, as the base history for restated exports."""
    return history.store_history(
        read_table(spark, data_dir, "campaign_rows"), store_dir
    )


def reload_months(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Overwrite only the month partitions covered by a directory of restated CSV files."""
    return history.overwrite_month_partitions(
        read_deliveries(list_deliveries(spark, landing_dir)), store_dir
    )


def run_report(
    spark: SparkSession,
    campaign_csv: str,
    output_dir: str,
    date_format: str | None = None,
) -> DataFrame:
    """Generate the report from a campaign CSV and return its ``digest``.

    Nothing is written if a required column is missing, the file is corrupt, or a date or amount
    cannot be parsed, because skipping invalid data would produce incorrect totals.
    """
    campaign_rows = read_strict_csv(
        spark, campaign_csv, CAMPAIGN_ROWS_SCHEMA, date=date_format
    )
    monthly_totals = require_no_cast_failures(
        checkpoint(roll_up_by_month(campaign_rows, count_cast_failures(campaign_rows))),
        campaign_csv,
    )
    output = OutputFolder(spark, output_dir)
    return digest(
        _publish_report(
            monthly_totals, output, campaign_csv.rstrip("/").rpartition("/")[2]
        )
    )


def write_report(
    campaign_rows: DataFrame, output: OutputFolder, source_name: str
) -> dict[str, DataFrame]:
    """Publish the five report sections as one version from a single scan and return the tables.

    A sixth table, ``cover``, has one row with the source name, row count and KPIs as columns.
    """
    return _publish_report(
        checkpoint(roll_up_by_month(campaign_rows)), output, source_name
    )


def digest(report: Mapping[str, DataFrame]) -> DataFrame:
    """Combine a report into one table of spend, revenue, conversions and ROAS by ``section``."""
    totals = report["cover"].select(
        *(
            col(f"total_{name}").alias(name)
            for name in ("spend", "revenue", "conversions")
        ),
        col("overall_roas").alias("roas"),
    )
    sections = {
        "kpi": totals.withColumn("roas_band", roas_band()),
        "channel": report["channels"],
        "segment": report["segments"],
        "trend": report["trend"],
    }
    performers = report["performers"].withColumnRenamed("side", "section")
    metric_cols = ("spend", "revenue", "conversions", "roas", "roas_band")
    combined = union_all([union_with_label("section", sections), performers])
    return combined.select("section", "channel", "segment", "month", *metric_cols)


def _publish_report(
    monthly_totals: DataFrame, output: OutputFolder, source_name: str
) -> dict[str, DataFrame]:
    kpis = checkpoint(campaign_kpis(monthly_totals))
    row_count = overall(monthly_totals, zeroifnull(F.sum("row_count")))
    sections = {
        "channels": summaries.channel_summary(monthly_totals),
        "segments": summaries.segment_summary(monthly_totals),
        "trend": summaries.monthly_trend(monthly_totals),
        "performers": summaries.top_bottom_performers(monthly_totals),
    }
    return output.publish_tables(
        {
            "kpis": kpi_table(kpis),
            **{
                name: df.withColumn("roas_band", roas_band())
                for name, df in sections.items()
            },
            "cover": kpis.select(
                lit(source_name).alias("source_name"), row_count.alias("row_count"), "*"
            ),
        }
    )
