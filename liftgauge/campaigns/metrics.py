"""Aggregations and ratio metrics shared by the campaign summaries.

Ratios are computed from sums, are not rounded, and are null when the denominator is 0. Duplicate
rows and negative corrections are included; null and NaN amounts are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, nanvl, when

from liftgauge.functions.dates import month_start
from liftgauge.functions.rates import to_hundredths, safe_divide

MONEY_COLUMNS = ("spend", "revenue")
AMOUNT_COLUMNS = ("spend", "impressions", "clicks", "conversions", "revenue")

# Ratio name -> (numerator, denominator).
RATIOS = {
    "roas": ("revenue", "spend"),
    "ctr": ("clicks", "impressions"),
    "conversion_rate": ("conversions", "clicks"),
    "cpa": ("spend", "conversions"),
    "revenue_per_conversion": ("revenue", "conversions"),
}

BREAK_EVEN_ROAS = 1


def roll_up_by_month(campaign_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate campaign rows by month, channel and segment, adding a ``row_count``.

    Summaries at monthly or coarser grain give the same results on this rollup, so they can share a
    single scan. ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    return campaign_rows.groupBy(
        month_start("date").alias("date"), "channel", "segment"
    ).agg(*amount_sums(), count("*").alias("row_count"), *extra_aggs)


def summarise(campaign_rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute all totals and ratios by ``group_cols``, excluding rows with a null grouping key."""
    return with_ratios(
        campaign_rows.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(*amount_sums())
    )


def amount_sums() -> list[Column]:
    """Return sum expressions for the five amount columns.

    Monetary values are summed in whole cents, so the result is independent of row order and fully
    refunded spend is exactly 0.
    """

    def sum_amount(name: str) -> Column:
        if name in MONEY_COLUMNS:
            return F.sum(to_hundredths(nanvl(name, lit(0.0)))) / 100
        return F.sum(name)

    return [coalesce(sum_amount(name), lit(0)).alias(name) for name in AMOUNT_COLUMNS]


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add the ``RATIOS`` columns to aggregated totals."""
    ratios = {name: safe_divide(*operands) for name, operands in RATIOS.items()}
    # Divide whole cents so that mathematically equal ROAS values are equal as doubles and tie.
    ratios["roas"] = safe_divide(*(to_hundredths(col(name)) for name in RATIOS["roas"]))
    return totals.withColumns(ratios)


def profit() -> Column:
    """Return revenue minus spend."""
    return (to_hundredths(col("revenue")) - to_hundredths(col("spend"))) / 100


def roas_band() -> Column:
    """Label ``roas`` as ``profitable`` (at least break-even) or ``underwater``, preserving nulls."""
    roas = col("roas")
    return when(roas >= BREAK_EVEN_ROAS, "profitable").when(
        roas < BREAK_EVEN_ROAS, "underwater"
    )


def revenue_change(within: Sequence[str] = ()) -> Column:
    """Return the fractional change in revenue from the previous ``month`` that has data."""
    previous_revenue = lag("revenue").over(Window.partitionBy(*within).orderBy("month"))
    return safe_divide("revenue", previous_revenue) - 1
