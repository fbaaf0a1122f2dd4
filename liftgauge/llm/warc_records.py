"""Read, write and parse web archive records (WARC, ISO 28500).

Records are stored in a binary ``record`` column: a header, a blank line and a content block.
"""

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    rtrim,
    sha1,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from liftgauge.errors import InputError
from liftgauge.functions.binding import let
from liftgauge.llm.batches import Columns, map_batches

_BLANK_LINE = "\r\n\r\n"
_DECLARED_LENGTH = re.compile(
    rb"\AWARC/1\.\d\r\n.*?^content-length: *(\d+)", re.I | re.S | re.M
)
_BASE32_FROM = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_TO = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# URL namespace for name-based UUIDs (RFC 4122).
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from gzip-compressed WARC archives at a file, directory or glob path.

    Each file is streamed through one task. Non-gzip files are rejected because Spark would split
    them mid-record. Truncated records are returned with the available bytes, and any data between
    records is skipped.
    """
    raw_df = spark.read.text(path, lineSep=_BLANK_LINE)
    if non_gzip_files := [
        file for file in raw_df.inputFiles() if not file.endswith(".gz")
    ]:
        raise InputError(f"{non_gzip_files[0]} is not compressed with gzip")
    fragments_df = raw_df.select(
        col("value").cast("binary"), col("_metadata.file_path")
    )
    return map_batches(fragments_df, _join_fragments, "record binary")


def write_records(records: DataFrame, path: str) -> None:
    """Write records to a new directory, with one gzip-compressed archive per partition."""
    lines_df = records.filter(col("record").isNotNull()).select(
        col("record").cast("string")
    )
    lines_df.write.text(path, compression="gzip", lineSep=_BLANK_LINE)


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a record from the non-null header fields, adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": length(block),
    }
    lines = (
        concat(lit(f"{name}: "), translate(value.cast("string"), "\r\n", "  "))
        for name, value in fields.items()
    )
    header = concat(concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(_BLANK_LINE))
    return concat(header.cast("binary"), block)


def split_message(message: Column) -> Column:
    """Parse a WARC record or HTTP message into a struct of ``first_line``, ``fields`` and ``body``.

    Header fields are structs of ``name`` and ``value``, with order and duplicates preserved. The
    body is null if the header is not terminated by a blank line.
    """

    def parse(header: Column) -> Column:
        lines = split(rtrim(make_valid_utf8(header), lit("\r")), r"\r?\n(?![ \t])")
        size = octet_length(header)
        body_offset = size + when(
            substr(message, size + 2, lit(1)) == b"\r", 3
        ).otherwise(2)
        body = when(size < length(message), substr(message, body_offset + 1))
        return let(
            lines,
            lambda header_lines: struct(
                header_lines[0].alias("first_line"),
                transform(
                    F.slice(header_lines, 2, F.size(header_lines)), _parse_field
                ).alias("fields"),
                body.alias("body"),
            ),
        )

    # Unlike a regex, substring_index scans raw bytes without decoding and stops after the header.
    header = substring_index(
        substring_index(message.cast("string"), "\n\r\n", 1), "\n\n", 1
    )
    return let(header, parse)


def field_value(fields: Column | str, name: str) -> Column:
    """Return the first value of the named header field (case-insensitive), or null if absent."""
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def digest(content: Column) -> Column:
    """Return the SHA-1 digest in WARC format: ``sha1:`` followed by 32 Base32 characters."""

    def format_digest(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        )
        base32hex = concat(*(lpad(group, 8, "0") for group in groups))
        return concat(lit("sha1:"), translate(base32hex, _BASE32_FROM, _BASE32_TO))

    return let(sha1(content), format_digest)


def record_id(name: Column) -> Column:
    """Return the UUIDv5 of a name, so IDs are deterministic across reruns and task retries."""

    def format_uuid(hex_digest: Column) -> Column:
        variant = translate(
            substring(hex_digest, 17, 1), "01234567cdef", "89ab89ab89ab"
        )
        spans = (1, 8), (9, 4), (14, 3), (18, 3), (21, 12)
        parts = [substring(hex_digest, *span) for span in spans]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(sha1(concat(lit(_URL_NAMESPACE), name.cast("binary"))), format_uuid)


def _parse_field(line: Column) -> Column:
    name = substring_index(line, ":", 1)
    value = regexp_replace(substr(line, length(name) + 2), r"\r?\n\s+", " ")
    return struct(rtrim(name).alias("name"), btrim(value, lit(" \t")).alias("value"))


def _join_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Reassemble records from blank-line-delimited fragments using each header's Content-Length."""
    parts, remaining_bytes, current_file = [], 0, None
    for batch in batches:
        records = []
        for fragment, file in zip(*batch.to_pydict().values(), strict=True):
            chunk = fragment + _BLANK_LINE.encode()
            if parts and file == current_file:
                parts.append(chunk[:remaining_bytes])
                chunk = chunk[remaining_bytes:]
                remaining_bytes = remaining_bytes - len(parts[-1])
            if parts and (not remaining_bytes or file != current_file):
                records.append(b"".join(parts))
                parts = []
            if header := _DECLARED_LENGTH.match(chunk.lstrip(b"\r\n")):
                parts = [header.string]
                remaining_bytes = int(header[1])
                current_file = file
        yield {"record": records}
    yield {"record": [b"".join(parts)] if parts else []}
