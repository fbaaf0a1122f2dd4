"""Register cleaning and scorecard queries over the ``facility_file`` table in a data directory.

The individual cleaning steps keep ``line_no`` so that values can be traced to their source line.
"""

from pyspark.sql import DataFrame, SparkSession

from liftgauge.facilities import jobs, register, scorecards
from liftgauge.operators import cleaning
from liftgauge.runtime import cached, new_run_folder
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import LINE_NO, read_table

SAVED_SLICERS = {
    "state": ("QA", "XA", "ZB", "NA"),
    "hospital_type": ("General Acute", "Rural Access"),
}

_RATING_COLUMN = "overall_rating"
_DASHBOARD_COLUMNS = ("state", "hospital_type", _RATING_COLUMN, "safety_measure_count")


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the eighteen required columns, converting null tokens to null."""
    return register.select_and_rename(_read_raw_facilities(spark, data_dir), LINE_NO)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns with leading and trailing whitespace trimmed."""
    columns = register.TEXT_COLUMNS.values()
    return cleaning.trim_text(select_rename(spark, data_dir), columns).select(
        LINE_NO, *columns
    )


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and measure counts as integers, with null for invalid values."""
    columns = register.INTEGER_COLUMNS.values()
    coerced_df = cleaning.coerce_integer(select_rename(spark, data_dir), columns)
    return coerced_df.select(LINE_NO, *columns)


def membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's rating and ``is_top_rated`` flag, which is false for unrated rows."""
    return register.flag_top_rated(
        coerce_integer(spark, data_dir).select(LINE_NO, _RATING_COLUMN)
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed rows with a non-null facility ID."""
    return cleaning.drop_null_keys(trim_text(spark, data_dir), register.KEY_COLUMN)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by facility ID, keeping the first row in file order."""
    return cleaning.keep_first(
        drop_null_keys(spark, data_dir), register.KEY_COLUMN, LINE_NO
    )


def facility_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned register, with nineteen columns and one row per facility."""
    return register.clean(_read_raw_facilities(spark, data_dir), LINE_NO)


def vertical_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned register as two typed Parquet tables and return their join."""
    output = OutputFolder(spark, new_run_folder(spark, "facility-tables"))
    with cached(facility_clean(spark, data_dir)) as facilities:
        return register.join_measures(**output.write_tables(register.split(facilities)))


def facility_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five measures over a cube of state and hospital type."""
    tables = register.split(_load_facilities(spark, data_dir, *_DASHBOARD_COLUMNS))
    return jobs.build_dashboard(**tables, output_dir=new_run_folder(spark, "dashboard"))


def sliced_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five measures for facilities matching ``SAVED_SLICERS``."""
    facilities = _load_facilities(spark, data_dir, *_DASHBOARD_COLUMNS)
    return scorecards.scorecard(facilities, slicers=SAVED_SLICERS)


def facility_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities by state and availability of emergency services."""
    group_cols = ("state", "emergency_services")
    return scorecards.scorecard(
        _load_facilities(spark, data_dir, *group_cols), "facility_count", by=group_cols
    )


def rated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rated facilities by hospital type to show where rating coverage is low."""
    facilities = _load_facilities(spark, data_dir, "hospital_type", _RATING_COLUMN)
    return scorecards.scorecard(
        facilities, "facility_count", "rated_count", by=["hospital_type"]
    )


def avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospital types by mean star rating."""
    facilities = _load_facilities(spark, data_dir, "hospital_type", _RATING_COLUMN)
    return scorecards.rank_by_rating(facilities, by="hospital_type")


def top_rated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rated facilities with four or more stars, by ownership type."""
    group_cols = ["hospital_ownership"]
    facilities = _load_facilities(spark, data_dir, *group_cols, _RATING_COLUMN)
    return scorecards.scorecard(
        facilities, "rated_count", "top_rated_share", by=group_cols
    )


def avg_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of quality measures in each measure group, by hospital type."""
    measure_cols = register.MEASURE_COLUMNS.values()
    return scorecards.avg_measure_counts(
        _load_facilities(spark, data_dir, "hospital_type", *measure_cols)
    )


def rating_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by mean star rating, including the number of rated hospitals in each."""
    return scorecards.rank_by_rating(
        _load_facilities(spark, data_dir, "state", _RATING_COLUMN)
    )


def count_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals by ownership type."""
    facilities = _load_facilities(spark, data_dir, "hospital_ownership")
    return scorecards.count_by(facilities, "hospital_ownership")


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of hospitals with and without a star rating."""
    return scorecards.rating_coverage(_load_facilities(spark, data_dir, _RATING_COLUMN))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of hospitals by star rating."""
    return scorecards.rating_distribution(
        _load_facilities(spark, data_dir, _RATING_COLUMN)
    )


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of hospitals by ownership, type and emergency services."""
    return scorecards.category_mix(
        _load_facilities(spark, data_dir, *scorecards.CATEGORY_COLUMNS)
    )


def _load_facilities(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return register.deduplicate_facilities(
        _read_raw_facilities(spark, data_dir), LINE_NO, only=columns
    )


def _read_raw_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_file")
