"""Queries that export and reload a data folder's tables, returning what was actually written."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftgauge.operators.totals import union_with_label
from liftgauge.runtime import new_run_folder, run_concurrently
from liftgauge.sources import mixed_dates
from liftgauge.sources.csv_files import read_text_csv
from liftgauge.sources.landed_files import read_contents
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import LINE_NO, read_table

_DATE_COLUMNS = {
    "campaign_files": "date",
    "customer_export": "signup_date",
    "video_export": "publish_date",
}


def csv_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer export as CSV and read it back as strings, with NA tokens as nulls."""
    output = OutputFolder(spark, new_run_folder(spark, "customer-csv"))
    path = output.write_csv("customers", read_table(spark, data_dir, "customer_export"))
    text_df = read_text_csv(spark, path)
    return text_df.withColumn(LINE_NO, col(LINE_NO).cast("bigint"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export subscribers as CSV and read them back with their schema, in a lossless round trip."""
    output = OutputFolder(spark, new_run_folder(spark, "subscriber-csv"))
    return output.export_csv("subscribers", read_table(spark, data_dir, "subscribers"))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write engagement as a typed table, overwriting any previous load, and return it."""
    output = OutputFolder(spark, new_run_folder(spark, "engagement-copy"))
    return output.write_table("engagement", read_table(spark, data_dir, "engagement"))


def mixed_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports and each campaign file with parsed dates, rejecting inputs that fail."""
    output = OutputFolder(spark, new_run_folder(spark, "dated"))

    def load_source(name: str, column: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        if name == "campaign_files":
            return mixed_dates.load_files(read_contents(df), name, column, output)
        return mixed_dates.load_table(df, name, column, output)

    outcomes = run_concurrently(
        spark, [partial(load_source, *item) for item in _DATE_COLUMNS.items()]
    )
    return union_with_label(
        "table_name", dict(zip(_DATE_COLUMNS, outcomes, strict=True))
    )
