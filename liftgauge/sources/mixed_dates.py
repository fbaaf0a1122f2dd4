"""Load inputs with mixed date formats, rejecting any input that contains an unparseable date.

Each load overwrites two tables: ``<name>``, with the records of the accepted inputs, and
``<name>_refused``, with the rejected inputs and the reason. It returns the ``row_count`` per input,
``outcome`` and ``parsed_date``, and whether the input was ``loaded``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    lit,
    map_filter,
    map_from_arrays,
    when,
)

from liftgauge.functions.dates import mixed_date
from liftgauge.functions.text import column_named, is_missing, null_if_token
from liftgauge.operators.cleaning import require_columns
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

PARSED = "parsed"
MISSING = "missing"
UNREADABLE = "unreadable"


def load_folder(
    spark: SparkSession, landing_dir: str, column: str, output_dir: str
) -> DataFrame:
    """Load the CSV files in a folder whose dates all parse, and record the rest as rejected."""
    records = read_deliveries(list_deliveries(spark, landing_dir))
    return load_files(
        records, "records", column, OutputFolder(spark, output_dir, [landing_dir])
    )


def load_stored(
    spark: SparkSession, data_dir: str, name: str, column: str, output_dir: str
) -> DataFrame:
    """Copy a table, parsing a string column as dates. Reject it if any date is unparseable."""
    output = OutputFolder(spark, output_dir, [table_path(data_dir, name)])
    return load_table(read_table(spark, data_dir, name), name, column, output)


def load_table(
    df: DataFrame, name: str, column: str, output: OutputFolder
) -> DataFrame:
    """Load one table, all or nothing, with ``column`` parsed as a date."""
    raw_date = column_named(column)
    cells = require_columns(df, [column]).select(lit(None).cast("bigint"), raw_date)
    outcomes = _summarize_parse_outcomes(cells.toDF("file_id", "cell"))
    is_valid = outcomes.filter(~col("loaded")).isEmpty()
    parsed_df = df.withColumn(column, mixed_date(raw_date)).filter(lit(is_valid))
    output.write_tables(
        {name: parsed_df, f"{name}_refused": _build_rejections(outcomes, column)}
    )
    return outcomes


def load_files(
    records: DataFrame, name: str, column: str, output: OutputFolder
) -> DataFrame:
    """Load or reject each file independently. Other columns go in a ``cells`` map keyed by name."""
    raw_date = get_cell_by_name(column)
    candidate_df = records.filter(
        col("record_no").isNotNull() & array_contains("header", column)
    )
    outcomes = _summarize_parse_outcomes(
        candidate_df.select("file_id", raw_date.alias("cell"))
    )
    valid_files = outcomes.filter("loaded").select("file_id").distinct()
    other_cells = map_filter(
        map_from_arrays("header", "cells"), lambda key, _: key != column
    )
    parsed_df = join_dimension(
        candidate_df, valid_files, "file_id", spread_by="record_no"
    ).select(
        "file_id",
        "record_no",
        mixed_date(raw_date).alias(column),
        other_cells.alias("cells"),
    )
    rejected_df = _build_rejections(outcomes, column).unionByName(
        rejected_files(records, [column]), allowMissingColumns=True
    )
    output.write_tables({name: parsed_df, f"{name}_refused": rejected_df})
    return outcomes


def _summarize_parse_outcomes(cells: DataFrame) -> DataFrame:
    """Count rows per input, parse outcome and date, and flag the inputs that can be loaded.

    Window size is bounded by the number of distinct dates, so it stays small for any input size.
    """
    all_parseable = F.min(col("outcome") != UNREADABLE).over(
        Window.partitionBy("file_id")
    )
    return checkpoint(
        cells.withColumn("parsed_date", mixed_date(col("cell")))
        .groupBy("file_id", _parse_outcome().alias("outcome"), "parsed_date")
        .agg(count("*").alias("row_count"))
        .withColumn("loaded", all_parseable)
    )


def _parse_outcome() -> Column:
    return (
        when(col("parsed_date").isNotNull(), PARSED)
        .when(is_missing(null_if_token(col("cell"))), MISSING)
        .otherwise(UNREADABLE)
    )


def _build_rejections(outcomes: DataFrame, column: str) -> DataFrame:
    return outcomes.filter(col("outcome") == UNREADABLE).select(
        "file_id",
        lit("unreadable dates").alias("reason"),
        lit(column).alias("column_name"),
        col("row_count").alias("unreadable_cells"),
    )
