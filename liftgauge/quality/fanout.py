"""Measure how fan-out in an orders-to-customers join affects revenue, without running that join.

An inner join repeats an order for each matching customer row and drops unmatched orders. Both
tables are first aggregated to one row per join key, so skew on both sides adds no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from liftgauge.functions.numbers import parse_formatted_number, finite_or_null
from liftgauge.functions.text import column_named, is_missing
from liftgauge.operators.cleaning import require_columns


def order_amount() -> Column:
    """Return price times quantity, or null unless both look numeric and the product is finite."""
    price, quantity = (
        parse_formatted_number(col(name).cast("string"))
        for name in ("price", "quantity")
    )
    return finite_or_null(price * quantity)


def count_matches_per_key(
    orders: DataFrame, customers: DataFrame, join_key: str, amount: Column | None = None
) -> DataFrame:
    """Return ``customer_matches``, ``order_rows`` and revenue for each ``key_value`` in orders.

    Keys must match exactly. Missing keys never match and are grouped under null. Orders identical
    in all columns are duplicates: ``revenue`` includes their ``amount`` once, and
    ``copied_revenue`` sums the rest.
    """
    amount = order_amount() if amount is None else amount
    key_text = column_named(join_key).cast("string")
    key_value = when(~is_missing(key_text), key_text).alias("key_value")
    order_totals = (
        require_columns(orders, [join_key])
        .groupBy(*map(column_named, orders.columns))
        .agg(count("*").alias("_copies"))
        .select(key_value, "_copies", coalesce(amount, lit(0.0)).alias("amount"))
        .groupBy("key_value")
        .agg(
            F.sum("_copies").alias("order_rows"),
            F.sum("amount").alias("revenue"),
            F.sum(col("amount") * (col("_copies") - 1)).alias("copied_revenue"),
        )
    )
    customer_counts = require_columns(customers, [join_key]).groupBy(key_value).count()
    return order_totals.join(customer_counts, "key_value", "left").select(
        "key_value",
        zeroifnull("count").alias("customer_matches"),
        *order_totals.columns[1:]
    )


def summarize_fanout(matches_per_key: DataFrame) -> DataFrame:
    """Aggregate order counts and revenue by ``customer_matches``, before and after the join."""
    matches = col("customer_matches")
    return matches_per_key.groupBy(matches).agg(
        count("key_value").alias("customer_ids"),
        F.sum("order_rows").alias("order_rows"),
        (F.sum("order_rows") * matches).alias("joined_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("copied_revenue").alias("copied_revenue"),
        when(matches > 0, (F.sum("revenue") + F.sum("copied_revenue")) * matches)
        .otherwise(0.0)
        .alias("joined_revenue"),
    )
