"""Duplicate key detection in a single shuffle, salted to avoid skew from hot keys.

A key that occurs twice in a batch is already known to be a duplicate. Only one row per key and
batch needs to be colocated with rows from other batches; the rest are salted across partitions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, greatest, lit

from liftgauge.llm.arrays import run_start_mask
from liftgauge.llm.batches import Columns, iter_chunk_slices, map_batches

_BATCH_BYTES = 1 << 23


def find_duplicate_keys(
    texts: DataFrame, extract_keys: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``extract_keys`` to batches of texts and return the rows with a duplicate ``key``.

    ``texts`` must contain ``text`` plus other columns that uniquely identify each row.
    """

    def extract_salted_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _BATCH_BYTES):
                columns = extract_keys(batch[chunk_slice])
                yield {**columns, "lane": _assign_salts(columns["key"])}

    # Sort so that a retried task builds the same batches and therefore assigns the same salts.
    sorted_df = texts.sortWithinPartitions(texts.drop("text").columns)
    salted_df = map_batches(sorted_df, extract_salted_keys, f"{schema}, lane int")
    key_count = count("*").over(Window.partitionBy("key", greatest("lane", lit(0))))
    return (
        salted_df.withColumn("repeats", (col("lane") != 0) | (key_count > 1))
        .filter("repeats")
        .drop("repeats", "lane")
    )


def _assign_salts(keys: np.ndarray) -> np.ndarray:
    """Return the salt (the ``lane`` column) for each row in a batch.

    For a key with ``n`` rows, one row gets ``1 - n`` (zero if unique) and the rest get 1, 2, ...
    """
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    group_sizes = np.diff(group_starts, append=len(keys))
    salts = np.empty(len(keys), np.int32)
    salts[order] = np.arange(len(keys)) - np.repeat(group_starts, group_sizes)
    salts[order[group_starts]] = 1 - group_sizes
    return salts
