"""Parse landed CSV files, each with its own header, once into a single table of records.

The source is either a landing folder or a table with a ``file_id`` and ``content`` per file. In
both cases the result has one row per data record: ``file_id``, the file's ``header``, a 1-based
``record_no``, and the ``cells``, padded to the header's length and with NA tokens set to null.
A file with no records produces one row with a null ``record_no``. So does an unreadable file, with
the reason in ``problem``.
"""

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    nullif,
    posexplode_outer,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from liftgauge.errors import InputError
from liftgauge.functions.csv_text import (
    first_record,
    is_well_formed,
    split_fields,
    split_records,
)
from liftgauge.functions.numbers import finite_or_null
from liftgauge.functions.text import null_if_token
from liftgauge.operators.joins import skew_join
from liftgauge.runtime import STEP_ERRORS, checkpoint, stored
from liftgauge.sources import storage
from liftgauge.sources.csv_files import cast_columns
from liftgauge.sources.csv_scan import CsvScan, scan_csv, ensure_visible_path
from liftgauge.sources.tables import create_small_df

DELIVERIES = "path string, size bigint, modified bigint"

_READ_ATTEMPTS = 3


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List one file, or a folder's ``.csv`` files (case-insensitive), in ``as_deliveries`` format.

    The folder is listed directly because Spark's readers skip empty and hidden files.
    """
    statuses = storage.list_files(spark, folder)
    if not storage.is_file(spark, folder):
        statuses = [file for file in statuses if file.path.lower().endswith(".csv")]
    return as_deliveries(create_small_df(spark, statuses, DELIVERIES))


def as_deliveries(files: DataFrame) -> DataFrame:
    """Add ``file_name`` and a ``file_id`` that changes when a file is redelivered."""
    return files.withColumns(
        {
            "file_id": format_string(
                "%s?size=%d&modified=%d", "path", "size", "modified"
            ),
            "file_name": substring_index("path", "/", -1),
        }
    )


def read_deliveries(deliveries: DataFrame) -> DataFrame:
    """Read records from the listed files only. Large files are read in parallel."""
    spark = deliveries.sparkSession
    manifest = deliveries.select("file_id", "path", "size", "modified").collect()
    signatures = storage.get_file_signatures(spark, (file.path for file in manifest))
    entries, patterns = [], []
    for (file_id, *status), signature in zip(manifest, signatures, strict=True):
        if signature is not None:
            source = ensure_visible_path(spark, status[0])
            status = (
                status if source == status[0] else storage.list_files(spark, source)[0]
            )
            patterns.append(re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", source))
        entries.append((file_id, *status))
    scan, parsed_df = _snapshot(spark, patterns)

    file_stats = parsed_df.groupBy("file_no").agg(
        F.max(when(col("record_no") == 0, col("cells"))).alias("header"),
        F.max(F.size("cells")).alias("widest"),
        F.max("record_no").alias("last_record"),
    )
    scanned_files = {
        _delivery_key(*file[1:4]): (file.file_no, file.broken) for file in scan.files
    }
    expected_df = create_small_df(
        spark,
        [
            (key, status[1], *scanned_files.get(_delivery_key(*status), (None, None)))
            for key, *status in entries
        ],
        "file_id string, size bigint, file_no bigint, broken boolean",
    )
    was_replaced = col("file_no").isNull() & (col("size") > len(codecs.BOM_UTF8))
    problem = when(was_replaced, "changed while it was read").otherwise(
        _detect_file_problem(col("header"), col("broken"), col("widest"))
    )
    files = checkpoint(
        expected_df.join(file_stats, "file_no", "left").withColumn("problem", problem)
    )
    has_records = col("problem").isNull() & (col("last_record") > 0)
    metadata_columns = ["file_id", "header", "problem"]
    data_df = parsed_df.filter(col("record_no") > 0)
    nonempty_files = files.filter(has_records).select("file_no", *metadata_columns)
    return _select_output_columns(
        skew_join(
            data_df, nonempty_files, ["file_no"], spread_by="record_no", how="inner"
        ).unionByName(
            files.filter(~has_records).select(metadata_columns),
            allowMissingColumns=True,
        )
    )


def read_contents(files: DataFrame) -> DataFrame:
    """Parse a table of file contents into records, in a single scan and without a shuffle."""
    content = col("content")
    parsed = col("parsed")
    header = get(parsed, 0)
    max_fields = array_max(transform(parsed, lambda x: F.size(x)))
    data = when(col("problem").isNull(), F.slice(parsed, 2, F.size(parsed)))
    problem = _detect_file_problem(header, ~is_well_formed(content), max_fields)
    records = (
        files.withColumn("parsed", transform(split_records(content), split_fields))
        .withColumns({"header": header, "problem": problem})
        .select(
            "file_id",
            "header",
            "problem",
            posexplode_outer(data).alias("place", "cells"),
        )
        .withColumn("record_no", col("place") + 1)
    )
    return stored(_select_output_columns(records), "records")


def get_file_metadata(records: DataFrame) -> DataFrame:
    """Return each file's ``file_id``, ``header`` and ``problem``."""
    is_first = col("record_no").isNull() | (col("record_no") == 1)
    return records.filter(is_first).select("file_id", "header", "problem")


def get_cell_by_name(name: str) -> Column:
    """Look up a record's cell by exact column name, returning null if its file lacks the column."""
    return get("cells", array_position("header", name).cast("int") - 1)


def check_headers(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate each file's header, returning an ``accepted`` flag and any ``missing_columns``."""
    record = col("record")
    header = when(is_well_formed(record), split_fields(record)).otherwise(array())
    return (
        files.select("file_id", first_record(col("content")).alias("record"))
        .select("file_id", _missing_columns(required, header).alias("missing_columns"))
        .select(
            "file_id",
            col("missing_columns").isNull().alias("accepted"),
            "missing_columns",
        )
    )


def cast_records(records: DataFrame, schema: str) -> DataFrame:
    """Cast the records of all valid files to ``schema``, keeping ``file_id`` and ``record_no``.

    Columns are resolved by name in each file's header, and extra columns are ignored. NA tokens,
    infinities and values that cannot be cast to their column's type become null.
    """
    fields = StructType.fromDDL(schema)
    double_columns = [field.name for field in fields if field.dataType == DoubleType()]
    return (
        records.filter(
            col("record_no").isNotNull() & _rejection_reason(fields.names).isNull()
        )
        .select(
            "file_id",
            "record_no",
            *(get_cell_by_name(name).alias(name) for name in fields.names)
        )
        .select("file_id", "record_no", *cast_columns(fields))
        .withColumns({name: finite_or_null(col(name)) for name in double_columns})
    )


def rejected_files(records: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the files that are unreadable or lack a required column, each with its ``reason``."""
    reasons = get_file_metadata(records).select(
        "file_id", _rejection_reason(required).alias("reason")
    )
    return reasons.filter(col("reason").isNotNull())


def _snapshot(
    spark: SparkSession, patterns: Sequence[str]
) -> tuple[CsvScan, DataFrame]:
    """Parse and materialize the files so that validation and loading see identical data.

    Senders may redeliver a file at any time. If that happens between the scan's passes, the scan is
    retried and then detects that the file no longer matches the listing.
    """
    cells = split_fields(col("record")).alias("cells")
    for _ in range(_READ_ATTEMPTS):
        scan = scan_csv(spark, patterns)
        try:
            parsed_df = stored(
                scan.records.select("file_no", "record_no", cells), "records"
            )
        except STEP_ERRORS:
            if scan.is_current():
                raise
        else:
            if scan.is_current():
                return scan, parsed_df
    raise InputError(
        "the landed files keep changing; land each under its name when it is complete"
    )


def _detect_file_problem(header: Column, broken: Column, max_fields: Column) -> Column:
    return (
        when(broken, "broken quoting")
        .when(header.isNull(), "no header")
        .when(max_fields > F.size(header), "record longer than the header")
        .when(F.size(array_distinct(header)) < F.size(header), "repeated header name")
    )


def _select_output_columns(records: DataFrame) -> DataFrame:
    cells = transform("header", lambda _, index: null_if_token(get("cells", index)))
    return records.select(
        "file_id",
        when(col("problem").isNull(), col("header")).alias("header"),
        "problem",
        "record_no",
        when(col("record_no").isNotNull(), cells).alias("cells"),
    )


def _rejection_reason(required: Sequence[str]) -> Column:
    message = concat(
        lit("missing columns: "), _missing_columns(required, col("header"))
    )
    return coalesce("problem", message)


def _missing_columns(required: Sequence[str], header: Column) -> Column:
    """Return the required columns missing from the header, comma-separated, or null if none."""
    names = lit(list(required)).cast("array<string>")
    return nullif(array_join(array_except(names, header), ","), lit(""))


def _delivery_key(path: str, size: int, modified_ms: int) -> tuple:
    """Build a delivery's lookup key, ignoring the URI scheme and the slashes that follow it."""
    return path.partition("/")[2].lstrip("/"), size, modified_ms
