"""Marketing performance summaries computed from campaign rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_last,
    row_number,
    struct,
)

from liftgauge.campaigns.metrics import (
    AMOUNT_COLUMNS,
    MONEY_COLUMNS,
    RATIOS,
    profit,
    revenue_change,
    roas_band,
    summarise,
)
from liftgauge.functions.dates import month_label, month_start
from liftgauge.functions.numbers import nan_to_null
from liftgauge.functions.rates import safe_divide
from liftgauge.operators.totals import overall, union_with_label

CHANNEL_SEGMENT_KEYS = ("channel", "segment")


def channel_summary(campaign_rows: DataFrame) -> DataFrame:
    """Return totals, ROAS, CPA and conversion rate per channel, highest ROAS first."""
    return (
        summarise(campaign_rows, ["channel"])
        .select("channel", *AMOUNT_COLUMNS, "roas", "cpa", "conversion_rate")
        .orderBy(desc_nulls_last("roas"))
    )


def channel_mix(campaign_rows: DataFrame) -> DataFrame:
    """Return profit and share of spend, impressions and revenue per channel, lowest profit first."""
    share_cols = ("spend", "impressions", "revenue")
    channels = summarise(campaign_rows, ["channel"])
    totals = overall(
        channels, struct(*(F.sum(name).alias(name) for name in share_cols))
    )
    return (
        channels.withColumn("totals", totals)
        .select(
            "channel",
            *(
                safe_divide(name, f"totals.{name}").alias(f"{name}_share")
                for name in share_cols
            ),
            profit().alias("profit"),
        )
        .orderBy("profit")
    )


def segment_summary(campaign_rows: DataFrame) -> DataFrame:
    """Return conversion metrics and ROAS per customer segment, highest conversion rate first."""
    amount_cols = ("clicks", "conversions", "revenue", "spend")
    return (
        summarise(campaign_rows, ["segment"])
        .select(
            "segment", *amount_cols, "conversion_rate", "revenue_per_conversion", "roas"
        )
        .orderBy(desc_nulls_last("conversion_rate"))
    )


def monthly_trend(campaign_rows: DataFrame) -> DataFrame:
    """Return totals, ROAS and month-over-month revenue change for each month that has data."""
    mom_change = revenue_change().alias("mom_revenue_change")
    return (
        _summarise_by_month(campaign_rows)
        .select(
            "month", "spend", "revenue", "clicks", "conversions", "roas", mom_change
        )
        .orderBy("month")
    )


def channel_segment_trend(campaign_rows: DataFrame) -> DataFrame:
    """Return monthly metrics, including profit per conversion, for each channel-segment pair."""
    return _summarise_by_month(campaign_rows, *CHANNEL_SEGMENT_KEYS).select(
        *CHANNEL_SEGMENT_KEYS,
        "month",
        "spend",
        "revenue",
        "roas",
        safe_divide(profit(), "conversions").alias("net_per_conversion"),
        revenue_change(within=CHANNEL_SEGMENT_KEYS).alias("mom_revenue_change"),
    )


def daily_roas(campaign_rows: DataFrame) -> DataFrame:
    """Return daily ROAS and ROAS band per channel. Also supports streaming DataFrames."""
    return summarise(campaign_rows, ["date", "channel"]).select(
        "date", "channel", "spend", "revenue", "roas", roas_band().alias("roas_band")
    )


def top_bottom_performers(campaign_rows: DataFrame, n: int = 5) -> DataFrame:
    """Return the top and bottom ``n`` channel-segment pairs, each list ranked from best to worst.

    Pairs are ranked by ROAS, then revenue, then name. A pair with no spend has null ROAS and ranks
    last. The two lists overlap when there are fewer than ``2 * n`` pairs.
    """
    best_first = [
        desc_nulls_last("roas"),
        desc("revenue"),
        *map(asc, CHANNEL_SEGMENT_KEYS),
    ]
    worst_first = [
        asc_nulls_first("roas"),
        asc("revenue"),
        *map(desc, CHANNEL_SEGMENT_KEYS),
    ]
    rank = row_number().over(Window.orderBy(*best_first)).alias("place")
    metric_cols = ("spend", "clicks", "conversions", "revenue", "roas")
    pair_metrics = summarise(campaign_rows, CHANNEL_SEGMENT_KEYS).select(
        *CHANNEL_SEGMENT_KEYS, *metric_cols
    )
    rankings = {
        label: pair_metrics.orderBy(*sort_order).limit(n).select(rank, "*")
        for label, sort_order in (("top", best_first), ("bottom", worst_first))
    }
    return union_with_label("side", rankings)


def with_line_ratios(campaign_rows: DataFrame) -> DataFrame:
    """Add the five ratio metrics to each campaign row. Undefined ratios are null."""
    return campaign_rows.withColumns(
        {name: nan_to_null(col(name)) for name in MONEY_COLUMNS}
    ).withColumns({name: safe_divide(*operands) for name, operands in RATIOS.items()})


def flag_profitability(campaign_rows: DataFrame) -> DataFrame:
    """Flag each campaign row as ``profitable`` or ``underwater`` based on its ROAS."""
    return with_line_ratios(campaign_rows).select(
        "date",
        *CHANNEL_SEGMENT_KEYS,
        *MONEY_COLUMNS,
        "roas",
        roas_band().alias("roas_band"),
    )


def _summarise_by_month(campaign_rows: DataFrame, *group_cols: str) -> DataFrame:
    monthly_summary = summarise(
        campaign_rows.withColumn("month", month_start("date")), [*group_cols, "month"]
    )
    return monthly_summary.withColumn("month", month_label("month"))
