"""CSV readers and write options that preserve cell values exactly."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    concat,
    explode,
    get,
    lit,
    raise_error,
    shiftleft,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from liftgauge.errors import InputError
from liftgauge.functions.cell_types import compatible_type_mask, narrowest_type, read_as
from liftgauge.functions.csv_text import parse_field, split_raw_fields, split_fields
from liftgauge.functions.dates import (
    to_iso_date,
    normalise_date_text,
    exact_date,
    formatted_date,
    mixed_date,
)
from liftgauge.functions.numbers import plain_number, whole_number
from liftgauge.functions.text import (
    READER_NA_TOKENS,
    column_named,
    is_missing,
    null_if_token,
)
from liftgauge.operators.cleaning import require_columns
from liftgauge.operators.date_vote import infer_date_format
from liftgauge.sources.csv_scan import CsvScan, scan_csv, ensure_visible_path

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Optional column for sorting records in file order.
POSITION = "_file_position"
_RECORD_BITS = 38

# Pass instead of a date pattern to infer the format from the column's values.
INFER = "infer"
# Struct column that holds each row's cast failure counts, one field per data column.
CAST_FAILURES = "_lost"


def read_text_csv(
    spark: SparkSession,
    path: str,
    *,
    null_tokens: Sequence[str] = READER_NA_TOKENS,
    with_position: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, with all columns as strings.

    Empty cells and ``null_tokens`` become null, and short records are padded with nulls.
    ``with_position`` adds the ``POSITION`` column.

    A missing header, duplicate column names or malformed quoting raises ``InputError`` immediately.
    A record with too many fields, or a mismatched header, fails the first job that reads the data.
    """
    try:
        scan = scan_csv(spark, [ensure_visible_path(spark, path)])
    except AnalysisException as error:
        raise InputError(f"there is no CSV file at {path}") from error
    header = _read_header(scan, path)

    record = F.col("record")
    is_header = F.col("record_no") == 0
    matches_header = split_fields(record) == lit(header)
    is_data = (
        when(~is_header, True)
        .when(matches_header, False)
        .otherwise(_raise_csv_error("headers differ"))
    )
    length_check = when(size("cells") <= len(header), True).otherwise(
        _raise_csv_error("record is too long")
    )
    cells = transform(
        split_raw_fields(record),
        lambda field: null_if_token(parse_field(field), null_tokens),
    )
    position = shiftleft("file_no", _RECORD_BITS) + F.col("record_no")
    columns = [get("cells", index).alias(name) for index, name in enumerate(header)]
    if with_position:
        columns.append(position.alias(POSITION))
    # Use a generator (explode) so each record is split only once, however many cells are selected.
    parsed_df = scan.records.filter(is_data).withColumn("cells", explode(array(cells)))
    return parsed_df.filter(length_check).select(columns)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    **date_patterns: str | None,
) -> DataFrame:
    """Read the ``schema`` columns by name, raising a single error that lists any missing columns.

    Without a schema, an extra pass infers the narrowest compatible type for each column. Dates
    remain strings in that case.

    Dates are parsed as ``yyyy-MM-dd``. Keyword arguments add a pattern for a column
    (``day="M/d/yyyy"``) or infer one (``day=INFER``). Inference raises if the format is ambiguous.
    """
    if schema is None:
        return with_inferred_types(
            _respelled(read_text_csv(spark, path), date_patterns)
        )
    fields = StructType.fromDDL(schema)
    raw_df = require_columns(read_text_csv(spark, path, null_tokens=()), fields.names)
    return _respelled(raw_df, date_patterns).select(cast_columns(fields))


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type compatible with all of its values."""
    renamed_df = raw_df.toDF(*(f"_{index}" for index in range(len(raw_df.columns))))
    columns = list(map(F.col, renamed_df.columns))
    dtypes = renamed_df.agg(
        *(narrowest_type(bit_and(compatible_type_mask(col))) for col in columns)
    ).first()
    return renamed_df.select(*map(read_as, columns, dtypes)).toDF(*raw_df.columns)


def read_strict_csv(
    spark: SparkSession, path: str, schema: str, **date_patterns: str | None
) -> DataFrame:
    """Read like ``read_typed_csv``, flagging values that fail to cast in ``CAST_FAILURES``.

    To avoid an extra pass, include ``count_cast_failures`` in your first aggregation and pass the
    result to ``require_no_cast_failures``. Unless their format is inferred, dates may use any
    format that ``mixed_date`` accepts.
    """
    fields = StructType.fromDDL(schema)
    date_parser = exact_date if INFER in date_patterns.values() else mixed_date
    raw_df = require_columns(read_text_csv(spark, path, null_tokens=()), fields.names)
    typed_struct = struct(*cast_columns(fields, date_parser)).alias("_typed")

    def flag_cast_failure(name: str) -> Column:
        has_value = ~is_missing(null_if_token(column_named(name)))
        return (F.col("_typed")[name].isNull() & has_value).cast("int").alias(name)

    combined_df = _respelled(raw_df, date_patterns).select(
        *map(column_named, fields.names), typed_struct
    )
    return combined_df.select(
        "_typed.*", struct(*map(flag_cast_failure, fields.names)).alias(CAST_FAILURES)
    )


def count_cast_failures(df: DataFrame) -> Column:
    """Return an aggregate that sums ``CAST_FAILURES`` per column, aliased to the same name."""
    names = df.schema[CAST_FAILURES].dataType.names
    return struct(
        *(F.sum(F.col(CAST_FAILURES)[name]).alias(name) for name in names)
    ).alias(CAST_FAILURES)


def require_no_cast_failures(df: DataFrame, path: str) -> DataFrame:
    """Drop ``CAST_FAILURES``, or raise ``InputError`` listing the columns with failed casts."""
    counts = df.agg(count_cast_failures(df)).first()[CAST_FAILURES].asDict()
    if details := ", ".join(
        f"{count} in {name}" for name, count in sorted(counts.items()) if count
    ):
        raise InputError(f"{path} has cells that cannot be read: {details}")
    return df.drop(CAST_FAILURES)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV written with ``WRITE_OPTIONS`` and cast it back to ``schema``."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = require_columns(read_text_csv(spark, path, null_tokens=()), fields.names)
    return raw_df.select(
        [column_named(field.name).cast(field.dataType) for field in fields]
    )


def cast_columns(
    fields: StructType, date_parser: Callable[[Column], Column] = exact_date
) -> list[Column]:
    """Cast string columns to their declared types. Invalid values become null."""
    parsers = {
        "string": lambda text: text,
        "date": date_parser,
        "bigint": whole_number,
        "double": plain_number,
    }
    return [
        parsers[field.dataType.simpleString()](column_named(field.name)).alias(
            field.name
        )
        for field in fields
    ]


def _respelled(raw_df: DataFrame, date_patterns: Mapping[str, str | None]) -> DataFrame:
    def to_iso_format(name: str, pattern: str) -> Column:
        col = column_named(name)
        if pattern != INFER:
            return to_iso_date(col, pattern)
        if (inferred := infer_date_format(raw_df, name)) is None:
            return col
        return coalesce(
            formatted_date(normalise_date_text(col), inferred).cast("string"), col
        )

    patterns = {name: fmt for name, fmt in date_patterns.items() if fmt}
    return raw_df.withColumns(
        {name: to_iso_format(name, fmt) for name, fmt in patterns.items()}
    )


def _read_header(scan: CsvScan, path: str) -> list[str]:
    """Validate the quoting and header, and return the column names verbatim."""
    if malformed_paths := [file.path for file in scan.files if file.broken]:
        raise InputError(f"{malformed_paths[0]} has broken quoting")
    names = scan.any_header()
    if names is None:
        raise InputError(f"{path} has no header")
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InputError(
            f"the header of {path} repeats: {', '.join(map(repr, duplicates))}"
        )
    return names


def _raise_csv_error(reason: str) -> Column:
    return raise_error(concat(lit(f"CSV {reason}: "), "record"))
