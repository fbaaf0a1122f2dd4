"""Schemas for the input tables, and readers for the data folders that contain them.

A data folder stores a table either as ``<name>.parquet`` (a single file or a folder of part files)
or in its published versions (see ``versions``).
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftgauge.errors import InputError
from liftgauge.functions.text import column_named
from liftgauge.operators.cleaning import require_columns
from liftgauge.sources.layouts import MONTH, month_code
from liftgauge.sources.versions import VersionedStore

_ENGAGEMENT_SCHEMA = (
    "engagement_id bigint, send_id bigint, subscriber_id bigint, opened int, clicked int, "
    "open_datetime timestamp_ntz, click_datetime timestamp_ntz"
)

SCHEMAS = {
    "video_export": (
        "video_title string, publish_date string, impressions bigint, ctr_percent double, "
        "views bigint, avg_percent_viewed double, subscribers_gained bigint"
    ),
    "subscribers": (
        "subscriber_id bigint, email string, signup_date date, source string, status string"
    ),
    "sends": (
        "send_id bigint, campaign_id bigint, campaign_name string, send_date date, segment string"
    ),
    "engagement": _ENGAGEMENT_SCHEMA,
    "engagement_updates": f"update_id bigint, changed_at timestamp_ntz, {_ENGAGEMENT_SCHEMA}",
    "campaign_rows": (
        "date date, channel string, segment string, spend double, impressions bigint, "
        "clicks bigint, conversions bigint, revenue double"
    ),
    "campaign_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "customer_export": (
        "line_no bigint, customer_id string, name string, email string, phone string, "
        "city string, signup_date string"
    ),
    "order_export": (
        "line_no bigint, order_id string, customer_id string, price string, quantity string, "
        "discount_pct string"
    ),
    "rule_files": "rule_set string, rules_json string",
    "sql_files": "file_path string, sql_text string",
}

# Metadata column in exports: each row's position in its source file, used only for ordering.
LINE_NO = "line_no"


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class DataFolder:
    """Reads the tables in a data folder, with all published tables pinned to one version.

    Uses the version that is current when the folder is opened, unless ``version`` is given.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path
        self.version = VersionedStore(spark, path).open(version)

    def table(self, name: str) -> DataFrame:
        """A published table as it was published, or else a plain one under any declared schema."""
        if name in self.version.entries:
            return self.version.table(name)
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        try:
            return reader.parquet(table_path(self.path, name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise InputError(f"table {name} is absent from {self.path}") from error
            raise

    def between(
        self,
        name: str,
        column: str,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Return rows whose date or timestamp ``column`` falls on days ``first`` through ``last``.

        If the table is partitioned by month on that column, all other partitions are pruned.
        """
        event_time = column_named(column)
        month = col(MONTH)
        row_filter = event_time.isNotNull()
        partition_filter = month.isNotNull()
        if first:
            row_filter &= event_time >= first
            partition_filter &= month >= month_code(lit(first))
        if last:
            row_filter &= event_time < last + timedelta(1)
            partition_filter &= month <= month_code(lit(last))
        entry = self.version.entries.get(name)
        can_prune = entry is not None and entry.layout.months_of == column
        return (
            self.version.table(name, partition_filter)
            if can_prune
            else self.table(name)
        ).where(row_filter)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a data folder."""
    return DataFolder(spark, folder).table(name)


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables from the same version of a data folder, keyed by name."""
    data_folder = DataFolder(spark, folder)
    return {name: data_folder.table(name) for name in names}


def as_declared(rows: DataFrame, name: str) -> DataFrame:
    """Select, order and cast columns to match the declared schema of table ``name``."""
    schema = StructType.fromDDL(SCHEMAS[name])
    columns = [col(field.name).cast(field.dataType) for field in schema]
    return require_columns(rows, schema.names).select(columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it starts no Python worker."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )
