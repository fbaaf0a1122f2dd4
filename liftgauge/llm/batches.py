"""Helpers for running vectorised functions on Arrow batches of text and appending the results."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftgauge.functions.text import column_named
from liftgauge.sources import storage

# Intermediate arrays take tens of bytes per input byte. This size roughly fits them in CPU cache.
CHUNK_BYTES = 1 << 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23
_SMALL_TABLE_BYTES = 1 << 27
_MAX_ID = 2**63 - 1

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]
TextBatchFunction = Callable[[list[bytes]], Columns]


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to binary so malformed UTF-8 cannot fail a task. Null becomes empty."""
    return coalesce(column_named(name).cast("binary"), lit(b""))


def decode_texts(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 texts, replacing malformed bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts. Only a chunk's last text can overrun the limit."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def apply_text_udf(
    func: TextBatchFunction, schema: str, text: Column, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF, returning a ``schema`` struct per row."""
    _set_default_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk].to_pylist())
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Marked nondeterministic only to stop Spark re-evaluating it for each filter on its result.
    return arrow_udf(process_batch, spark_schema).asNondeterministic()(text)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _set_default_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        spark_schema,
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns ``annotate`` derives from the text, returning the original rows."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return annotate(nested_df).where(condition).select("row.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def document_key() -> tuple[Column, Column]:
    """Return a composite key that identifies and orders documents despite null or duplicate ids.

    Rows with the same id and text are treated as one document. Null ids sort last.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return doc_id, xxhash64(text_bytes())


def spread(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input consists of a few small files."""
    spark = docs.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = docs.inputFiles()
    has_few_files = 0 < len(files) <= parallelism // 2
    if (
        has_few_files
        and sum(storage.size(spark, file) for file in files) <= _SMALL_TABLE_BYTES
    ):
        return docs.repartition(parallelism)
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since several copies of each batch are held off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
