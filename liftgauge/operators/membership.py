"""Split a large table by key membership without shuffling the whole table."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from liftgauge.functions.text import column_named
from liftgauge.operators import joins
from liftgauge.runtime import checkpoint, stored

# 16 bits per key gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# About 200 MB when broadcast. Beyond 64 million keys, the false positive rate rises.
MOST_BLOCKS = 2_000_000
# With fewer bits per key, a third of all rows would pass, so the filter is not worth the scan.
_LEAST_BITS_PER_KEY = 4
_WORDS = [f"_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


def split_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the semi-join and anti-join of ``df`` with ``keys``.

    ``keys`` is a narrow table of ``key_count`` rows. Small key sets are broadcast. Larger ones use
    a size-capped Bloom filter, and only rows that pass it are shuffled for an exact join. Key sets
    too large for the filter fall back to a regular join. All strategies give the same results.
    """
    matched, unshuffled, shuffled = split_by_keys_three_way(df, keys, key_count)
    return matched, unshuffled.unionByName(shuffled)


def split_by_keys_three_way(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like ``split_by_keys``, but split the anti-join into unshuffled and shuffled rows."""
    key_cols, empty_df = keys.columns, df.limit(0)
    if key_count <= joins.BROADCAST_ROWS:
        keys = broadcast(keys)
        return (
            df.join(keys, key_cols, "left_semi"),
            df.join(keys, key_cols, "left_anti"),
            empty_df,
        )
    blocks = min(math.ceil(key_count * BITS_PER_KEY / _BLOCK_BITS), MOST_BLOCKS)
    if blocks * _BLOCK_BITS < key_count * _LEAST_BITS_PER_KEY:
        return (
            df.join(keys, key_cols, "left_semi"),
            empty_df,
            df.join(keys, key_cols, "left_anti"),
        )
    hits, misses = split_by_bloom_filter(df, keys, blocks)
    hits = stored(hits, "passed")
    return (
        hits.join(keys, key_cols, "left_semi"),
        misses,
        hits.join(keys, key_cols, "left_anti"),
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007): a key sets one bit in each
    of the eight words of one block. Each block is stored as a row, so the filter is built with an
    aggregation and probed with a broadcast join.
    """
    # Equal numbers of different types hash differently, so cast both sides to a common type.
    common_schema = df.select(*map(column_named, keys.columns)).union(keys).schema
    values = [column_named(field.name).cast(field.dataType) for field in common_schema]
    block, masks = _bloom_position(values, blocks)
    words = [bit_or(mask).alias(word) for word, mask in masks.items()]
    bloom_filter = checkpoint(keys.groupBy(block.alias("_block")).agg(*words))

    bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    may_match = reduce(
        and_, bit_checks + [value.isNotNull() for value in values]
    ).eqNullSafe(True)
    probed = df.withColumn("_block", block).join(
        broadcast(bloom_filter), "_block", "left"
    )
    hits = probed.filter(may_match)
    misses = probed.filter(~may_match)
    return hits.drop("_block", *_WORDS), misses.drop("_block", *_WORDS)


def _bloom_position(
    values: Sequence[Column], blocks: int
) -> tuple[Column, dict[str, Column]]:
    """Return a key's block index and its bit mask for each word."""
    block_hash = xxhash64(*values)
    bit_hash = xxhash64(block_hash)
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(bit_hash, 6 * index).bitwiseAND(63) for index in range(len(_WORDS))
    )
    masks = [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
    return pmod(block_hash, lit(blocks)), dict(zip(_WORDS, masks, strict=True))
