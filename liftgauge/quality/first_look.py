"""Approximate column profiling for large tables: one scan, shuffling only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    get,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from liftgauge.functions.sketches import distinct_sketch, frequent_values
from liftgauge.functions.text import column_named


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact ``value_count``, approximate distinct count and top value.

    Nulls are ignored. If no value's frequency exceeds the sketch's error bound, ``top_value``
    falls back to the minimum value with a count of 1.
    """
    profiles = []
    for name in df.columns:
        string_col = column_named(name).cast("string")
        # Hash the values first, because the distinct-count sketch skips empty strings.
        hll_sketch = distinct_sketch(when(string_col.isNotNull(), xxhash64(string_col)))
        # Null is ranked too, so the most frequent non-null value is among the top two.
        top_items = frequent_values(string_col, 2)
        top_item = get(F.filter(top_items, lambda entry: entry["item"].isNotNull()), 0)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count(string_col).alias("value_count"),
                hll_sketch_estimate(hll_sketch).alias("distinct_estimate"),
                coalesce(top_item["item"], F.min(string_col)).alias("top_value"),
                coalesce(top_item["count"], least(count(string_col), lit(1))).alias(
                    "top_count_estimate"
                ),
            )
        )
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))
