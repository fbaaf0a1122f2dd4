"""Transform a channel's per-video export into the videos table used by every analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from liftgauge.functions.dates import leading_date
from liftgauge.functions.numbers import nan_to_null
from liftgauge.sources.csv_files import read_typed_csv
from liftgauge.sources.tables import SCHEMAS

CHANGE_DATE = date(2025, 10, 1)
BEFORE, AFTER = "Before", "After"


def read_export_csv(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read the export's seven columns. Dates stay strings so invalid ones can be reported as is."""
    return read_typed_csv(
        spark, path, SCHEMAS["video_export"], publish_date=date_format
    )


def tag_periods(export_df: DataFrame, change_date: date = CHANGE_DATE) -> DataFrame:
    """Build the videos table: parse dates, replace NaN with null and add a ``period`` column.

    Videos published on or after the change date are After. All others, including undated videos,
    are Before. Rows with invalid dates are dropped; ``find_invalid_dates`` returns exactly those.
    """
    parsed_date = leading_date(col("publish_date"))
    return export_df.filter(~_has_invalid_date()).withColumns(
        {
            "video_title": nullif("video_title", lit("")),
            "publish_date": parsed_date,
            "ctr_percent": nan_to_null(col("ctr_percent")),
            "avg_percent_viewed": nan_to_null(col("avg_percent_viewed")),
            "period": when(parsed_date >= change_date, AFTER).otherwise(BEFORE),
        }
    )


def find_invalid_dates(export_df: DataFrame) -> DataFrame:
    """Return rows with a non-empty, unparseable date, which cannot be assigned a period."""
    return export_df.filter(_has_invalid_date())


def _has_invalid_date() -> Column:
    raw_date = col("publish_date")
    return raw_date.isNotNull() & (raw_date != "") & leading_date(raw_date).isNull()
