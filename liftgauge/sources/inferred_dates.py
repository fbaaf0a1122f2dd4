"""Load inputs that each use a single, unknown date format.

Each input's format is inferred from its values (see ``operators.date_vote``). An input is loaded in
full, or rejected in full if the format is ambiguous or any value fails to parse. A load overwrites
three tables: ``<name>`` (the loaded records), ``<name>_formats`` (the inference result for each
input, which is also returned) and ``<name>_refused`` (the rejected inputs, with reasons).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    map_filter,
    map_from_arrays,
    when,
)

from liftgauge.functions.dates import DATE_FORMATS, formatted_date
from liftgauge.functions.text import column_named
from liftgauge.operators.date_vote import (
    LOADED,
    score_date_formats,
    score_column_date_formats,
)
from liftgauge.operators.joins import join_dimension
from liftgauge.runtime import checkpoint
from liftgauge.sources.landed_files import (
    get_cell_by_name,
    list_deliveries,
    read_deliveries,
    rejected_files,
)
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table, table_path


def load_folder(
    spark: SparkSession, landing_dir: str, column: str, output_dir: str
) -> DataFrame:
    """Load the CSV files in a folder, inferring the date format of each file separately."""
    records = read_deliveries(list_deliveries(spark, landing_dir))
    return load_files(
        records, "records", column, OutputFolder(spark, output_dir, [landing_dir])
    )


def load_stored(
    spark: SparkSession, data_dir: str, name: str, column: str, output_dir: str
) -> DataFrame:
    """Copy a stored table, parsing a string column as dates in its inferred format."""
    output = OutputFolder(spark, output_dir, [table_path(data_dir, name)])
    return load_table(read_table(spark, data_dir, name), name, column, output)


def load_table(
    df: DataFrame, name: str, column: str, output: OutputFolder
) -> DataFrame:
    """Load a table with ``column`` parsed as a date, or reject the entire table."""
    formats = checkpoint(score_column_date_formats(df, column))
    inference = formats.first()
    date_col = _parse_date(
        column_named(column).cast("string"), lit(inference.date_format)
    )
    parsed = df.withColumn(column, date_col).filter(lit(inference.status == LOADED))
    return _write_outputs(output, name, parsed, formats, _build_rejections(formats))


def load_files(
    records: DataFrame, name: str, column: str, output: OutputFolder
) -> DataFrame:
    """Load each landed file independently, keeping other columns by name in the ``cells`` map."""
    text = get_cell_by_name(column)
    is_record = col("record_no").isNotNull()
    usable = records.filter(array_contains("header", column))
    cells = usable.select(
        "file_id", text.alias("cell"), is_record.cast("int").alias("records")
    )
    formats = checkpoint(score_date_formats(cells))

    accepted = formats.filter(col("status") == LOADED).select("file_id", "date_format")
    other_cells = map_filter(
        map_from_arrays("header", "cells"), lambda key, _: key != column
    )
    date_col = _parse_date(text, col("date_format"))
    parsed = join_dimension(
        usable.filter(is_record), accepted, "file_id", spread_by="record_no"
    ).select("file_id", "record_no", date_col.alias(column), other_cells.alias("cells"))
    invalid_files = rejected_files(records, [column])
    rejected = _build_rejections(formats).unionByName(
        invalid_files, allowMissingColumns=True
    )
    return _write_outputs(output, name, parsed, formats, rejected)


def _parse_date(text: Column, date_format: Column) -> Column:
    candidates = (
        when(date_format == fmt, formatted_date(text, fmt)) for fmt in DATE_FORMATS
    )
    return coalesce(*candidates)


def _build_rejections(formats: DataFrame) -> DataFrame:
    reason = concat("status", lit(" dates")).alias("reason")
    rejected = formats.filter(col("status") != LOADED)
    return rejected.select(
        "file_id", reason, "date_format", "rival_formats", "unread_count"
    )


def _write_outputs(
    output: OutputFolder,
    name: str,
    parsed: DataFrame,
    formats: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    tables = {name: parsed, f"{name}_formats": formats, f"{name}_refused": rejected}
    return output.write_tables(tables)[f"{name}_formats"]
