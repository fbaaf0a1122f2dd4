"""Deterministic, hash-based random sampling.

Random values are hashes of a seed and the data. Unlike ``rand``, they do not depend on row order or
partitioning, so reruns and task retries on other executors produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)


def random_int_below(size: Column | int, *seed: Column | str) -> Column:
    """Return a uniform random integer in ``[0, size)``, determined by the ``seed`` columns."""
    return pmod(xxhash64(*seed), lit(size))


def sample_distinct_ints(size: Column, count: Column, *seed: Column | str) -> Column:
    """Sample ``count`` integers uniformly from ``[0, size)`` without replacement.

    Returns an array in draw order. ``count`` must be between 1 and ``size``. Cost scales with
    ``count`` rather than ``size``: small ranges are permuted in full, while large ranges are
    oversampled and deduplicated.
    """
    keyed_range = transform(
        sequence(lit(0).cast("bigint"), size - 1),
        lambda index: struct(
            xxhash64(*seed, index).alias("luck"), index.alias("index")
        ),
    )
    permuted = sort_array(keyed_range)["index"]
    # A draw is a duplicate with probability at most 1/4, so the chance of too few distinct values
    # is below 1e-30. In that case the result is padded with the smallest unused integers.
    draws = transform(
        sequence(lit(1), count * 3 + 64),
        lambda attempt: random_int_below(size, *seed, attempt),
    )
    distinct = array_union(draws, sequence(lit(0).cast("bigint"), count - 1))
    return F.slice(
        when(size <= count * 4, permuted).otherwise(distinct), 1, count.cast("int")
    )
