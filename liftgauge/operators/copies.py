"""Detect duplicate rows and duplicate keys.

All counts use partial aggregation, so even a heavily skewed value is shuffled as a single row per
task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    nullif,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from liftgauge.functions.text import column_named
from liftgauge.operators.joins import BROADCAST_ROWS, skew_join
from liftgauge.operators.totals import combine_summaries, union_all
from liftgauge.runtime import checkpoint


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_rows``, which excludes first occurrences.

    Nulls compare equal to each other, as do NaNs.
    """
    counts = df.groupBy(*map(column_named, df.columns)).agg(count("*").alias("_rows"))
    total = zeroifnull(F.sum("_rows"))
    return counts.agg(
        total.alias("row_count"), (total - count("*")).alias("duplicate_rows")
    )


def count_duplicate_rows_and_keys(
    df: DataFrame, key: str, bitmap_words: int = BROADCAST_ROWS
) -> DataFrame:
    """Return one row with the ``duplicate_rows`` and ``repeated_key_values`` counts.

    To avoid shuffling most of the data, a first pass groups by key and row hash. Duplicate hashes
    set bits in a bitmap of at most ``bitmap_words`` 64-bit words, and only rows that match the
    bitmap are compared in full.
    """
    # Spark cannot hash map columns. Excluding them only adds false-positive candidates.
    hashable_cols = [
        column_named(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    hashed = df.withColumn("_hash", xxhash64(lit(0), *hashable_cols))
    word_index = pmod(shiftright("_hash", 6), lit(bitmap_words)).alias("_word")
    mask = expr("shiftleft(1L, int(_hash & 63))")

    counts = (
        hashed.groupBy(column_named(key), "_hash")
        .count()
        .toDF("_key", "_hash", "_rows")
    )
    bitmap = (
        counts.filter(col("_rows") > 1)
        .groupBy(word_index)
        .agg(bit_or(mask).alias("_bits"))
    )
    by_key = counts.groupBy("_key").agg(F.sum("_rows").alias("_rows"))
    dup_keys = count_if(col("_key").isNotNull() & (col("_rows") > 1))
    # Union the bitmap and the duplicate key count so they share one scan and shuffle.
    combined = checkpoint(
        union_all([bitmap, by_key.agg(dup_keys.alias("repeated_key_values"))])
    )

    bitmap = combined.filter(col("_word").isNotNull()).select("_word", "_bits")
    candidates = (
        hashed.select("*", word_index)
        .join(broadcast(bitmap), "_word")
        .filter(lit(not bitmap.isEmpty()) & (col("_bits").bitwiseAND(mask) != 0))
        .drop("_hash", "_word", "_bits")
    )
    dup_rows = count_duplicate_rows(candidates).select("duplicate_rows")
    return combine_summaries(dup_rows, combined.select("repeated_key_values"))


def find_duplicate_key_values(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its number of ``occurrences``."""
    return (
        df.select(column_named(key).alias("key_value"))
        .filter(col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )


def with_first_occurrences(
    df: DataFrame, position: str, **column_sets: Sequence[str]
) -> DataFrame:
    """Annotate duplicates with the ``position`` of their first occurrence; other rows get null.

    Each keyword names an output column, and its value lists the columns to compare with null-safe
    equality. Only duplicated values are joined back.
    """
    annotated = df
    for name, columns in column_sets.items():
        duplicates = (
            df.groupBy(*map(column_named, columns))
            .agg(F.min(position).alias(name), count("*").alias("_rows"))
            .filter(col("_rows") > 1)
            .drop("_rows")
        )
        annotated = skew_join(
            annotated,
            duplicates,
            columns,
            spread_by=position,
            nulls_match=True,
            counted_on=df,
        ).withColumn(name, nullif(name, position))
    return annotated
