"""Tests for date formats used by spreadsheet and web exports. All values are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    lit,
    posexplode,
    timestamp_seconds,
)

from liftgauge.errors import InputError
from liftgauge.functions.dates import (
    EXPORT_FORMATS,
    normalise_date_text,
    formatted_date,
)
from liftgauge.operators.date_vote import LOADED, infer_date_format, score_date_formats
from liftgauge.sources.csv_files import INFER, read_typed_csv
from liftgauge.sources.tables import create_small_df
from tests.helpers import row_traffic, rows, write_file

FIRST, LAST = date(1969, 1, 1), date(2068, 12, 31)
SAMPLE_DATES = [
    FIRST + timedelta(days) for days in range(0, (LAST - FIRST).days, 173)
] + [LAST]


def create_cells_df(spark, *cells):
    return create_small_df(spark, [(cell,) for cell in cells], "cell string")


def test_every_export_format_round_trips_and_is_inferred(spark):
    dates_df = create_small_df(spark, [(day,) for day in SAMPLE_DATES], "day date")
    text_cols = [date_format("day", pattern) for pattern in EXPORT_FORMATS]
    for day, *parsed in rows(
        dates_df.select("day", *map(formatted_date, text_cols, EXPORT_FORMATS))
    ):
        assert set(parsed) == {day}

    cells_df = dates_df.select(posexplode(array(*text_cols)), lit(1))
    cells_df = cells_df.toDF("file_id", "cell", "records").withColumn(
        "cell", normalise_date_text(col("cell"))
    )
    scores_df = score_date_formats(cells_df, EXPORT_FORMATS).select(
        "file_id", "date_format", "status"
    )
    assert sorted(rows(scores_df)) == [
        (*entry, LOADED) for entry in enumerate(EXPORT_FORMATS)
    ]


def test_normalisation_simplifies_dates_and_preserves_unrecognised_text(spark):
    expected = {
        "Sunday, January 5th, 2025 at 9:30 PM": "Jan 5, 2025",
        "Sun, 05 Jan 2025 23:30:00 -0500": "05 Jan 2025",
        "2025-01-05T23:30:00.123Z": "2025-01-05",
        "1/5/25, 9:30 AM": "1/5/25",
        "21st of AUGUST 2025": "21 AUG 2025",
        "Sept. 2nd 2025": "Sep 2 2025",
    }
    unchanged = [
        None,
        "",
        "Monday",
        "Marchers 5, 2025",
        "Sunny 5 Jan 2025",
        "2025-01-05 25:00",
    ]
    expected |= {cell: cell for cell in unchanged}
    assert (
        dict(
            rows(
                create_cells_df(spark, *expected).select(
                    "cell", normalise_date_text(col("cell"))
                )
            )
        )
        == expected
    )


def test_csv_with_long_form_dates_loads_with_inferred_format(spark, tmp_path):
    cells = [
        "Thursday, October 2nd, 2025",
        "May 30, 2025 14:00",
        "February 30, 2025",
        "NA",
    ]
    path = write_file(
        tmp_path / "in.csv", "day\n" + "".join(f'"{cell}"\n' for cell in cells)
    )
    parsed = [
        day
        for (day,) in rows(
            read_typed_csv(spark, path, "day date", day=INFER).sort("day")
        )
    ]
    assert parsed == [None, None, date(2025, 5, 30), date(2025, 10, 2)]


def test_ambiguous_two_digit_year_position_is_rejected(spark):
    with pytest.raises(InputError, match="could be d-M-yy or yy-MM-dd"):
        infer_date_format(create_cells_df(spark, "25-01-05", "25-02-14"), "cell")


def test_inference_on_timestamps_shuffles_only_distinct_dates(spark):
    timestamp_col = date_format(
        timestamp_seconds(col("id") * 61 + 10**9), "d/M/yyyy HH:mm:ss"
    )
    timestamps_df = spark.range(0, 50_000, 1, 4).select(timestamp_col.alias("cell"))
    with row_traffic(spark) as metrics:
        assert infer_date_format(timestamps_df, "cell") == "d/M/yyyy"
    assert metrics["shuffled"] < 500
