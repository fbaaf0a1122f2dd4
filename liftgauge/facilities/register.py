"""Cleaning transformations for the wide hospital register."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from liftgauge.operators import cleaning

KEY_COLUMN = "facility_id"

# Source placeholders for missing values. "NA" is excluded because it is a state code.
NULL_TOKENS = ("", "Not Available")
TOP_RATINGS = (4, 5)

# Source columns to select, mapped to their names in the cleaned tables.
TEXT_COLUMNS = {
    "facility_id": "facility_id",
    "facility_name": "facility_name",
    "address": "address",
    "city_town": "city",
    "state": "state",
    "zip_code": "zip_code",
    "county_parish": "county",
    "telephone_number": "telephone",
    "hospital_type": "hospital_type",
    "hospital_ownership": "hospital_ownership",
    "emergency_services": "emergency_services",
    "meets_criteria_for_birthing_friendly_designation": "birthing_friendly",
}
MEASURE_COLUMNS = {
    "mort_group_measure_count": "mortality_measure_count",
    "safety_group_measure_count": "safety_measure_count",
    "readm_group_measure_count": "readmission_measure_count",
    "pt_exp_group_measure_count": "patient_exp_measure_count",
    "te_group_measure_count": "timely_effective_measure_count",
}
INTEGER_COLUMNS = {"hospital_overall_rating": "overall_rating", **MEASURE_COLUMNS}
COLUMN_MAPPING = {**TEXT_COLUMNS, **INTEGER_COLUMNS}


def normalise_headers(raw_df: DataFrame) -> DataFrame:
    """Convert column names to snake_case, e.g. ``City/Town`` to ``city_town``."""
    return raw_df.toDF(
        *("_".join(re.findall(r"\w+", name.lower())) for name in raw_df.columns)
    )


def select_and_rename(
    raw_df: DataFrame, position_col: str, only: Collection[str] = ()
) -> DataFrame:
    """Select and rename the eighteen mapped columns, converting null tokens to null.

    ``only`` limits the selection to the key and the given target names. ``position_col`` is always
    included. Raises a single error listing all missing required columns.
    """
    mapping = {
        old: new
        for old, new in COLUMN_MAPPING.items()
        if not only or new in (KEY_COLUMN, *only)
    }
    return (
        raw_df.transform(cleaning.require_columns, mapping)
        .transform(cleaning.select_rename, {position_col: position_col, **mapping})
        .transform(cleaning.null_tokens, NULL_TOKENS)
    )


def flag_top_rated(df: DataFrame) -> DataFrame:
    """Add ``is_top_rated``, which is false when the rating is null."""
    return cleaning.membership_flag(df, "is_top_rated", "overall_rating", TOP_RATINGS)


def deduplicate_facilities(
    raw_df: DataFrame, position_col: str, only: Collection[str] = ()
) -> DataFrame:
    """Keep the first row per non-null facility ID, ordered by ``position_col``.

    Returns the columns from ``select_and_rename``, trimmed and cast to their target types.
    """
    return (
        select_and_rename(raw_df, position_col, only)
        .transform(cleaning.trim_text, [KEY_COLUMN])
        .transform(cleaning.drop_null_keys, KEY_COLUMN)
        .transform(cleaning.keep_first, KEY_COLUMN, position_col)
        .transform(cleaning.trim_text, set(TEXT_COLUMNS.values()) - {KEY_COLUMN})
        .transform(cleaning.coerce_integer, INTEGER_COLUMNS.values())
    )


def clean(raw_df: DataFrame, position_col: str) -> DataFrame:
    """Return the cleaned register, with nineteen columns and one row per facility."""
    return flag_top_rated(deduplicate_facilities(raw_df, position_col)).select(
        *TEXT_COLUMNS.values(),
        "overall_rating",
        "is_top_rated",
        *MEASURE_COLUMNS.values()
    )


def split(facilities: DataFrame) -> dict[str, DataFrame]:
    """Split facilities into ``hospitals`` and ``measures`` tables, both keyed by facility ID."""
    measure_cols = [
        name for name in facilities.columns if name in MEASURE_COLUMNS.values()
    ]
    column_groups = {
        "hospitals": facilities.drop(KEY_COLUMN, *measure_cols).columns,
        "measures": measure_cols,
    }
    return cleaning.vertical_split(facilities, KEY_COLUMN, column_groups)


def join_measures(hospitals: DataFrame, measures: DataFrame) -> DataFrame:
    """Left join the two tables one-to-one, so that a filter on either applies to both."""
    return hospitals.join(measures, KEY_COLUMN, "left")
