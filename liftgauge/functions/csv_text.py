"""The library's shared CSV grammar: RFC 4180, with LF or CRLF line endings.

Spark's built-in parser requires one schema for all rows, silently repairs malformed quoting, drops
space-only records and treats a lone CR as a line ending. Here a CR is treated as data unless it is
followed by LF or the end of the input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?>{_QUOTED_FIELD_PREFIX}"|[^",\n]*+)'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
# A record ends at the next unquoted line ending. Empty lines do not match and are skipped.
_RECORD = rf'{_BYTE_ORDER_MARK}((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))++)'


def split_records(content: Column) -> Column:
    """Split file content into raw records, skipping the byte order mark and empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def first_record(content: Column) -> Column:
    """Return a file's raw header record, or an empty string if there is none."""
    return regexp_extract(content, _RECORD, 1)


def is_well_formed(content: Column) -> Column:
    """Check that every quote in a file opens a field, closes it or is escaped by doubling."""
    pattern = rf"\A{_BYTE_ORDER_MARK}(?:{_FIELD}(?:,|\r?\n|\r?\z))*+\z"
    return ~content.contains('"') | content.rlike(pattern)


def is_well_formed_line(line: Column, starts_inside: bool) -> Column:
    """Check the quoting of a single line, which may start or end inside a quoted field."""
    prefixed_line = concat(lit('"'), line) if starts_inside else line
    return ~line.contains('"') | prefixed_line.rlike(
        rf"\A(?:{_FIELD},)*+(?:{_QUOTED_FIELD_PREFIX}|{_FIELD}\r?)\z"
    )


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd quote count, meaning the line opens or closes a multiline quoted field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def split_fields(record: Column) -> Column:
    """Split a well-formed record into unquoted field values."""
    unquoted = transform(split_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def split_raw_fields(record: Column) -> Column:
    """Split a well-formed record into raw fields, preserving quotes."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def parse_field(field: Column) -> Column:
    """Unquote a raw field. An empty field gives null if unquoted, or an empty string if quoted."""
    return when(field != "", _unquote(field))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
