"""Parse numbers from string columns.

A plain cast is insufficient: it accepts Java literals such as ``15d`` and ``0x1p3``, rejects
``4.0`` as an integer and truncates ``4.5``. These parsers validate the format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    length,
    lit,
    nanvl,
    regexp_extract,
    regexp_substr,
    replace,
    rtrim,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from liftgauge.functions.text import PADDING_PATTERN, strip

# Formatting symbols that are ignored when detecting and parsing formatted numbers.
NUMBER_FORMAT_SYMBOLS = ("$", ",", "%")


def _decimal_pattern(digits: str) -> str:
    """Build a regex for an unsigned number with an optional decimal point and exponent."""
    return rf"(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


_DECIMAL = _decimal_pattern("[0-9]++")
_UNDERSCORED_DECIMAL = _decimal_pattern("[0-9]++(?:_[0-9]++)*+")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, so that aggregates skip it and it does not sort as the largest value."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input gives null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def looks_numeric(text: Column) -> Column:
    """Check whether text is numeric, allowing formats like ``$1,300.50`` or ``15 %``. Never null."""
    cleaned = text
    for symbol in NUMBER_FORMAT_SYMBOLS:
        cleaned = replace(cleaned, lit(symbol))
    number_regex = rf"[+-]?(?:{_UNDERSCORED_DECIMAL}|(?i:inf|infinity|nan))"
    # Fast paths avoid string copies for most values: plain digits, and text starting with a letter
    # that cannot begin "inf" or "nan".
    is_word = text.between("A", "~") & ~lit("IiNn").contains(text.substr(1, 1))
    is_digits = text.rlike(r"\A[0-9]++\.?+[0-9]*+\z")
    matches_format = cleaned.rlike(
        rf"\A{PADDING_PATTERN}{number_regex}{PADDING_PATTERN}\z"
    )
    return text.isNotNull() & ~is_word & (is_digits | matches_format)


def parse_formatted_number(text: Column) -> Column:
    """Parse text that passes ``looks_numeric`` as a double, else return null. ``5%`` parses as 5."""
    cleaned = strip(translate(text, "".join(NUMBER_FORMAT_SYMBOLS) + "_", ""))
    return when(looks_numeric(text), cleaned.try_cast("double"))


def plain_number(text: Column) -> Column:
    """Parse an unformatted number or infinity as a double; return null for any other text."""
    matches_format = text.rlike(rf"\A\s*+[+-]?(?:{_DECIMAL}|(?i:inf|infinity))\s*+\z")
    return when(matches_format, text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse an integer such as ``4``, ``+04``, ``4.0`` or ``4e0`` as a bigint, else return null."""
    # The lambda keeps the rare formats out of codegen. If inlined, a few such columns would make
    # the generated method too large for the JVM to compile, slowing down every row.
    fallback = get(transform(array(text), _parse_integral_decimal), 0)
    return when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), text.try_cast("bigint")).otherwise(
        fallback
    )


def _parse_integral_decimal(text: Column) -> Column:
    """Parse an integral decimal, checking its digits directly to avoid double precision loss."""
    mantissa = regexp_extract(text, r"[0-9.]++", 0)
    exponent = zeroifnull(regexp_substr(text, lit(r"(?<=[eE])\S++")).try_cast("double"))
    significant_digits = length(rtrim(replace(mantissa, lit(".")), lit("0")))
    integer_digits = length(substring_index(mantissa, ".", 1)) + exponent
    return (
        when(~text.rlike(rf"\A\s*+[+-]?{_DECIMAL}\s*+\z"), None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= integer_digits,
            text.try_cast("decimal(19,0)").try_cast("bigint"),
        )
    )
