"""Approximate aggregations that use fixed memory regardless of row count or cardinality."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hll_sketch_agg, lit

# 2**14 registers give a standard error under 1% in 16 KB.
_HLL_LG_CONFIG_K = 14
# Enough counters to keep the frequency error under 0.1% of the row count.
_MAX_ITEMS_TRACKED = 6000


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HLL sketch of the non-null values, for use with ``hll_sketch_estimate``."""
    return hll_sketch_agg(value, _HLL_LG_CONFIG_K)


def frequent_values(value: Column, k: int) -> Column:
    """Return the approximate top ``k`` values, including null, as ``(item, count)`` structs.

    Values whose frequency is within the sketch's error bound are omitted.
    """
    return call_function("approx_top_k", value, lit(k), lit(_MAX_ITEMS_TRACKED))
