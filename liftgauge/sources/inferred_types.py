"""Load CSV files that have no schema into a single table with inferred types.

Columns are matched by exact name, and columns missing from a file are filled with nulls. Each load
publishes four tables as one version of its output folder:

``records``
    every record of every readable file, with its ``_file_id`` and ``_record_no``
``column_types``
    each column's inferred type across all files, and its ``stored_name`` in ``records``
``file_types``
    the inferred types per file, and whether the file ``widens`` the type that most files fit
``rejected_files``
    the unreadable files, with the rejection reason
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from liftgauge.errors import InputError
from liftgauge.functions.cell_types import (
    TYPE_BITS,
    compatible_type_mask,
    narrowest_type,
    read_as,
)
from liftgauge.functions.numbers import finite_or_null, plain_number
from liftgauge.functions.text import deduplicate_names
from liftgauge.runtime import checkpoint, run_concurrently
from liftgauge.sources.landed_files import (
    get_cell_by_name,
    list_deliveries,
    read_deliveries,
    rejected_files,
)
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import create_small_df

# Exceeding this limit suggests headerless files whose first records are being parsed as headers.
MAX_COLUMNS = 5_000

_LINEAGE_COLUMNS = {"file_id": "_file_id", "record_no": "_record_no"}
_PROFILE_COLUMNS = (
    "column_name",
    "inferred_type",
    "row_count",
    "filled_count",
    "value_total",
)
_COLUMN_TYPES_SCHEMA = (
    "column_name string, inferred_type string, row_count bigint, filled_count bigint, "
    "value_total double, usual_type string, stored_name string"
)


def load_csv(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Load a CSV file or folder, inferring column types that are compatible with every value."""
    return load_records(read_deliveries(list_deliveries(spark, csv_path)), output_dir)


def load_records(
    records: DataFrame, output_dir: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Load the records of landed files and return the inferred types per file and column.

    Rows with a null ``file_id`` summarize the whole input. ``value_total`` sums the finite values
    of a numeric column, as a control total for reconciling the load with its source.
    """
    spark = records.sparkSession
    file_stats = checkpoint(_compute_file_stats(records))
    row_count_df = file_stats.filter(col("place") == 0).agg(
        zeroifnull(F.sum("row_count"))
    )
    (row_count,), column_stats = run_concurrently(
        spark,
        [
            row_count_df.first,
            partial(_merge_file_stats(file_stats).take, max_columns + 1),
        ],
    )
    if len(column_stats) > max_columns:
        raise InputError(
            f"the files have more than {max_columns} different column names"
        )

    # Parquet does not allow empty column names, and Spark resolves names case-insensitively.
    names = [
        *_LINEAGE_COLUMNS.values(),
        *(row.column_name or "unnamed" for row in column_stats),
    ]
    fields = list(
        zip(
            column_stats, deduplicate_names(names)[len(_LINEAGE_COLUMNS) :], strict=True
        )
    )
    lineage = [col(source).alias(name) for source, name in _LINEAGE_COLUMNS.items()]
    values = [
        read_as(get_cell_by_name(source), dtype).alias(name)
        for (source, dtype, *_), name in fields
    ]
    typed_df = records.filter(col("record_no").isNotNull()).select(*lineage, *values)
    column_types = create_small_df(
        spark,
        [(*row[:2], row_count, *row[2:], name) for row, name in fields],
        _COLUMN_TYPES_SCHEMA,
    )
    tables = {
        "records": typed_df,
        "column_types": column_types,
        "file_types": _infer_file_types(file_stats, column_types),
        "rejected_files": rejected_files(records, ()),
    }
    published = OutputFolder(spark, output_dir).publish_tables(tables)
    file_types = published["file_types"].select("file_id", *_PROFILE_COLUMNS)
    return file_types.unionByName(
        column_types.select(*_PROFILE_COLUMNS), allowMissingColumns=True
    )


def _compute_file_stats(records: DataFrame) -> DataFrame:
    cell = col("cell")
    return (
        records.select("*", posexplode("header").alias("place", "column_name"))
        .withColumn("cell", get("cells", "place"))
        .groupBy("file_id", "place", "column_name")
        .agg(
            bit_and(compatible_type_mask(cell)).alias("fits"),
            count("record_no").alias("row_count"),
            count(cell).alias("filled_count"),
            F.sum(finite_or_null(plain_number(cell))).alias("total"),
        )
    )


def _merge_file_stats(file_stats: DataFrame) -> DataFrame:
    """Aggregate each column's statistics across files, ordered by average header position."""
    mask = col("fits")
    majority_mask = sum(
        when(2 * count_if(mask.bitwiseAND(bit) != 0) > count(mask), bit).otherwise(0)
        for bit in TYPE_BITS.values()
    )
    return (
        file_stats.groupBy("column_name")
        .agg(
            narrowest_type(bit_and(mask)).alias("inferred_type"),
            F.sum("filled_count").alias("filled_count"),
            _if_numeric(bit_and(mask), F.sum("total")).alias("value_total"),
            narrowest_type(majority_mask).alias("usual_type"),
            avg("place").alias("place"),
        )
        .orderBy("place", "column_name")
        .drop("place")
    )


def _infer_file_types(file_stats: DataFrame, column_types: DataFrame) -> DataFrame:
    mask = col("fits")
    majority_type = col("usual_type")
    mismatches = (
        when(majority_type == dtype, mask.bitwiseAND(bit) == 0)
        for dtype, bit in TYPE_BITS.items()
    )
    return (
        file_stats.join(
            broadcast(column_types.select("column_name", majority_type)), "column_name"
        )
        .withColumn("inferred_type", narrowest_type(mask))
        .withColumn("value_total", _if_numeric(mask, col("total")))
        .select(
            "file_id",
            *_PROFILE_COLUMNS,
            coalesce(*mismatches, lit(False)).alias("widens"),
        )
    )


def _if_numeric(type_mask: Column, total: Column) -> Column:
    return when(type_mask.bitwiseAND(TYPE_BITS["double"]) != 0, total)
