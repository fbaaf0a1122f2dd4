"""Tests for column expressions, mostly compared with pure-Python reference implementations."""

import csv
import io
import itertools
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform

from liftgauge.functions import csv_text, dates, numbers, rates, text
from liftgauge.sources.tables import create_small_df
from tests import by_hand
from tests.awkward import AMOUNTS, BLANKS, NAN, NBSP, NOT_NUMBERS, RATINGS, TEXTS

SHORT_STRINGS = [
    "".join(chars)
    for size in range(6)
    for chars in itertools.product("04.e-_ $", repeat=size)
]
EXTREMES = [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "-9223372036854775809",
    "9007199254740993.0",
    "4.0000000000000000000001",
    "1e-400",
    "0e999",
    "1e18",
    "1e19",
    "+1E+2",
    "0" * 50 + "7",
    "7." + "0" * 50,
    "1" + "0" * 50 + "e-49",
    "0." + "0" * 50 + "3e51",
    "\N{FULLWIDTH DIGIT FIVE}",
    "+NaN",
    "infinite",
    "1f",
    "5\n",
    "\v5.0\f",
]
CELLS = SHORT_STRINGS + EXTREMES + BLANKS + TEXTS + AMOUNTS + NOT_NUMBERS + RATINGS


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.is_missing, by_hand.is_missing),
        (text.is_blank, lambda cell: not (cell or "").strip()),
        (text.strip, lambda cell: cell and cell.strip()),
        (numbers.looks_numeric, by_hand.looks_numeric),
        (numbers.plain_number, by_hand.plain_number),
        (numbers.whole_number, by_hand.whole_number),
    ],
    ids=lambda function: function.__name__,
)
def test_expressions_match_python_reference(spark, expression, expected):
    results = zip(CELLS, evaluate(spark, expression, CELLS), strict=True)
    assert [
        (cell, actual) for cell, actual in results if actual != expected(cell)
    ] == []


def test_whitespace_constant_matches_unicode_whitespace():
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_na_tokens_require_exact_match(spark):
    assert set(text.READER_NA_TOKENS) == by_hand.STR_NA_VALUES
    cells = ["N/A", " N/A ", "none", "None", "-"]
    assert evaluate(spark, text.null_if_token, cells) == [
        None,
        " N/A ",
        "none",
        None,
        "-",
    ]


def test_very_long_values_are_parsed_without_truncation(spark):
    padding, digits = NBSP * 200_000, "1_" * 200_000
    assert evaluate(spark, text.is_missing, [f"{padding}NA", f"{padding}x"]) == [
        True,
        False,
    ]
    assert evaluate(spark, numbers.looks_numeric, [f"{digits}1", f"{digits}x"]) == [
        True,
        False,
    ]
    quoted = '"' + 'a""\n' * 200_000
    assert evaluate(spark, csv_text.is_well_formed, [f'{quoted}"', quoted]) == [
        True,
        False,
    ]


def test_safe_divide_returns_null_for_undefined_quotients(spark):
    divisors = [2.0, 0.0, -0.0, None, NAN, 1e-320]
    quotients = evaluate(
        spark, lambda col: rates.safe_divide(lit(1), col), divisors, "double"
    )
    assert quotients == [0.5, None, None, None, None, None]


def test_percent_rounds_half_away_from_zero(spark):
    numerators = range(-1999, 2000, 2)
    rounded = evaluate(
        spark, lambda col: rates.percent(col, lit(2000), 1), numerators, "bigint"
    )
    assert rounded == [(n + (1 if n > 0 else -1)) // 2 / 10 for n in numerators]


def test_cents_sum_exactly_and_sub_cent_amounts_are_preserved(spark):
    def sum_cents(amounts):
        return evaluate(
            spark, lambda col: F.sum(rates.to_hundredths(col)), amounts, "double"
        )[0]

    assert sum_cents([0.07, 0.29, 1.1, -1.46]) == 0
    assert sum_cents([0.00004]) == pytest.approx(0.004)


def test_date_parsers_accept_only_valid_iso_dates(spark):
    cells = [
        "2024-02-29",
        "2024-02-29 10:00",
        "2025-02-29",
        " 2024-02-29",
        "2024-2-9",
        "2024",
        "",
    ]
    leap_day = date(2024, 2, 29)
    assert evaluate(spark, dates.leading_date, cells) == [leap_day] * 2 + [None] * 5
    assert evaluate(spark, dates.exact_date, cells) == [leap_day] + [None] * 6


def test_hour_truncation_does_not_shift_timestamps_in_dst_gap(spark):
    hours = evaluate(
        spark, dates.hour_start, [datetime(2026, 3, 8, 2, 59, 59)], "timestamp_ntz"
    )
    assert hours == [datetime(2026, 3, 8, 2)]


FILES = st.lists(
    st.lists(st.text('a ,"\r\n\\', max_size=4), min_size=1, max_size=4), max_size=4
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(FILES, min_size=20, max_size=20), st.sampled_from(["\n", "\r\n"]))
def test_csv_text_round_trips(spark, files, line_end):
    def serialise_csv(records):
        lines = []
        for record in records:
            buffer = io.StringIO()
            csv.writer(buffer).writerow(record)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        return line_end.join(lines)

    def parse_csv(content):
        return transform(csv_text.split_records(content), csv_text.split_fields)

    assert evaluate(spark, parse_csv, map(serialise_csv, files)) == files


def test_records_with_misplaced_or_unclosed_quotes_are_malformed(spark):
    records = ['a,"b""c",', '"a"b', 'a"b', '"a', ' "a"']
    assert evaluate(spark, csv_text.is_well_formed, records) == [True] + [False] * 4
