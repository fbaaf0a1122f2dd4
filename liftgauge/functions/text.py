"""Helpers for trimming whitespace and detecting missing values in exported data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, when

# The characters with the Unicode White_Space property, and the equivalent regex.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

# Values that CSV readers conventionally load as null. Matched case-sensitively, without trimming.
READER_NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Hand-entered missing-value placeholders. Matching ignores case and surrounding whitespace.
MISSING_TOKENS = ("", "na", "n/a", "null", "none", "nan", "-", "--")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique, ignoring case, by appending underscores to later duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        while name.casefold() in seen:
            name += "_"
        seen[name.casefold()] = name
    return list(seen.values())


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` removes only ASCII spaces."""
    is_trimmed = _starts_with_printable_ascii(text) & _starts_with_printable_ascii(
        text.substr(-1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    """Check whether a value is null, empty or only whitespace. Never returns null."""
    return text.isNull() | (
        ~_starts_with_printable_ascii(text) & text.rlike(rf"\A{PADDING_PATTERN}\z")
    )


def is_missing(text: Column) -> Column:
    """Check whether a value is null, blank or one of ``MISSING_TOKENS``. Never returns null."""
    # Non-empty tokens start with "-", "N" or "n", so two range checks usually skip the regex.
    cannot_match = text.between("0", "N") | text.between("O", "n")
    matches_token = text.rlike(
        rf"\A{PADDING_PATTERN}(?i:{'|'.join(MISSING_TOKENS)}){PADDING_PATTERN}\z"
    )
    return text.isNull() | (~cannot_match & matches_token)


def null_if_token(text: Column, tokens: Sequence[str] = READER_NA_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text) if tokens else text


def _starts_with_printable_ascii(text: Column) -> Column:
    """Return true only if the first character is printable ASCII. Much cheaper than a regex."""
    return text.between("!", "~")
