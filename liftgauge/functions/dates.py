"""Date and time helpers that are independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    find_in_set,
    hour,
    lit,
    lower,
    overlay,
    regexp_replace,
    timestamp_add,
    trunc,
    try_to_date,
    when,
    year,
)

from liftgauge.functions.text import PADDING_PATTERN

# Candidates for date format inference, in order of preference.
DATE_FORMATS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d.M.yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "MMM d, yyyy",
    "d MMM yyyy",
)
# Adds spreadsheet and web export formats, as they appear after ``normalise_date_text``.
EXPORT_FORMATS = (
    *DATE_FORMATS,
    "yyyy.M.d",
    "M-d-yyyy",
    "d-M-yyyy",
    "MMM d yyyy",
    "d MMM, yyyy",
    "d-MMM-yyyy",
    "d/MMM/yyyy",
    "MMM-d-yyyy",
    "yyyy-MMM-d",
    "yyyy MMM d",
    "M/d/yy",
    "d/M/yy",
    "yy/MM/dd",
    "M-d-yy",
    "d-M-yy",
    "yy-MM-dd",
    "d.M.yy",
    "yy.MM.dd",
    "d-MMM-yy",
    "d MMM yy",
)
FULL_MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_NAMES = tuple(name[:3] for name in FULL_MONTH_NAMES)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
# Two-digit years map to 1969-2068, as in POSIX.
_TWO_DIGIT_YEAR_PIVOT = "69"

_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "yy": "(?<year>[0-9]{2})",
    "MMM": f"(?<month>(?i:{'|'.join(MONTH_NAMES)}))",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
}
_TIME_PATTERN = r"[ T](?:[01]?\d|2[0-3]):[0-5]\d.*+"
_MONTH_PATTERN = "|".join([*FULL_MONTH_NAMES, "sept", *MONTH_NAMES])
_WEEKDAY_PATTERN = "|".join([*WEEKDAYS, *(name[:3] for name in WEEKDAYS)])
_DATE_CLEANUP_PATTERN = (
    rf"(?s)\A{PADDING_PATTERN}(?i:{_WEEKDAY_PATTERN})\.?,? (?=\w)"
    rf"|\b(?=(?i:{_MONTH_PATTERN})\b)(\w{{3}})\w*+\.?"
    rf"|(?<=\d)(?:(?i:st|nd|rd|th)\b(?: of)?|(?:,| at)?{_TIME_PATTERN})"
)
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MIXED_DATE_PATTERN = (
    rf"(?s)\A{PADDING_PATTERN}"
    r"(?:(?!0000)(\d{4})([-/])(\d\d?)\2(\d\d?)"
    r"|(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
    r"|(?!0000)(\d{4})(\d\d)(\d\d))"
    rf"(?:{_TIME_PATTERN}|{PADDING_PATTERN})\z"
)


def leading_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix, ignoring any trailing text; return null if invalid."""
    return when(
        text.rlike(_ISO_DATE_PATTERN),
        text.substr(1, len("yyyy-MM-dd")).try_cast("date"),
    )


def exact_date(text: Column) -> Column:
    """Parse the entire text as a ``yyyy-MM-dd`` date; return null if invalid."""
    return when(text.rlike(rf"{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def mixed_date(text: Column) -> Column:
    """Parse ``yyyy-M-d``, ``yyyy/M/d``, ``M/d/yyyy`` or ``yyyyMMdd``; return null if invalid.

    Ignores padding, as well as a trailing time and anything after it, including a time zone.
    """
    iso_text = regexp_replace(text, _MIXED_DATE_PATTERN, "$1$7$8-$3$5$9-$4$6$10")
    return when(text.rlike(_MIXED_DATE_PATTERN), iso_text.try_cast("date"))


def normalise_date_text(text: Column) -> Column:
    """Strip the weekday, ordinal suffix and time (with its zone), and abbreviate the month.

    For example, ``Sunday, January 5th, 2025 at 9:30 PM`` becomes ``Jan 5, 2025``.
    """
    return regexp_replace(text, _DATE_CLEANUP_PATTERN, "$1")


def formatted_date(text: Column, pattern: str) -> Column:
    """Parse a date using a ``pattern`` from ``EXPORT_FORMATS``; return null if invalid.

    Padding is ignored. Unlike ``to_date``, this does not depend on the Spark configuration.
    """
    date_regex = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match[0]],
        re.escape(pattern),
    )
    anchored_regex = rf"(?s)\A{PADDING_PATTERN}{date_regex}{PADDING_PATTERN}\z"
    iso_text = regexp_replace(text, anchored_regex, "${year}-${month}-${day}")
    if "yyyy" not in pattern:
        iso_text = concat(
            when(iso_text >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20"), iso_text
        )
    if "MMM" in pattern:
        month_pos = len("yyyy-") + 1
        month = find_in_set(
            lower(iso_text.substr(month_pos, 3)), lit(",".join(MONTH_NAMES))
        )
        iso_text = overlay(iso_text, month.cast("string"), month_pos, 3)
    return when(text.rlike(anchored_regex), iso_text.try_cast("date"))


def to_iso_date(text: Column, pattern: str) -> Column:
    """Convert dates matching a Spark pattern (e.g. ``MMM d, yyyy``) to ISO; keep other text as is."""
    return coalesce(try_to_date(text, pattern).cast("string"), text)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the month. Group by this and format afterwards, as formatting is slower."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a month index for computing calendar-month differences, ignoring the day."""
    return year(date_col) * 12 + F.month(date_col)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift times in a DST gap."""
    return timestamp_add(
        "HOUR", hour(moment), moment.cast("date").cast("timestamp_ntz")
    )
