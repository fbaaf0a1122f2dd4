"""The thirteen top-level KPIs, computed across all campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    grouping,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from liftgauge.campaigns.metrics import AMOUNT_COLUMNS, amount_sums, with_ratios

# (column, label, definition) for each KPI, in report order.
KPIS = (
    ("total_spend", "Total spend", "Sum of spend"),
    ("total_revenue", "Total revenue", "Sum of revenue"),
    ("overall_roas", "Overall ROAS", "Revenue divided by spend"),
    ("total_conversions", "Total conversions", "Sum of conversions"),
    ("conversion_rate", "Conversion rate", "Conversions divided by clicks"),
    ("total_clicks", "Total clicks", "Sum of clicks"),
    ("total_impressions", "Total impressions", "Sum of impressions"),
    ("overall_ctr", "Overall CTR", "Clicks divided by impressions"),
    ("cpa", "Cost per acquisition", "Spend divided by conversions"),
    (
        "revenue_per_conversion",
        "Revenue per conversion",
        "Revenue divided by conversions",
    ),
    ("best_channel_by_roas", "Best channel", "Highest revenue divided by spend"),
    ("worst_channel_by_roas", "Worst channel", "Lowest revenue divided by spend"),
    (
        "best_segment_by_conversion",
        "Best segment",
        "Highest conversions divided by clicks",
    ),
)


def campaign_kpis(campaign_rows: DataFrame) -> DataFrame:
    """Return one row of overall totals, ratios and best and worst performers, using a single scan.

    Totals include rows with a null channel or segment. Rankings exclude groups with a null name or
    ratio, and ties are broken by name in ascending order.
    """
    group_totals = campaign_rows.groupingSets(
        [("channel",), ("segment",)], "channel", "segment"
    ).agg(*amount_sums(), grouping("channel").alias("is_segment"))
    roas = col("roas")
    conversion_rate = col("conversion_rate")
    segment_amounts = {
        name: when(col("is_segment") == 1, col(name)) for name in AMOUNT_COLUMNS
    }
    performers = {
        "best_channel_by_roas": _lowest("channel", -roas),
        "worst_channel_by_roas": _lowest("channel", roas),
        "best_segment_by_conversion": _lowest("segment", -conversion_rate),
    }
    totals = (
        with_ratios(group_totals)
        .withColumns(segment_amounts)
        .agg(*amount_sums(), *(expr.alias(name) for name, expr in performers.items()))
    )
    amount_cols = ("spend", "revenue", "impressions", "clicks", "conversions")
    return with_ratios(totals).select(
        *(col(name).alias(f"total_{name}") for name in amount_cols),
        col("roas").alias("overall_roas"),
        col("ctr").alias("overall_ctr"),
        "conversion_rate",
        "cpa",
        "revenue_per_conversion",
        *performers,
    )


def kpi_table(kpis: DataFrame) -> DataFrame:
    """Unpivot ``campaign_kpis`` into rows, with numbers in ``value`` and text in ``text_value``."""
    string_cols = {name for name, dtype in kpis.dtypes if dtype == "string"}
    kpi_structs = [
        struct(
            lit(position).alias("position"),
            lit(label).alias("metric"),
            (lit(None) if column in string_cols else col(column))
            .cast("double")
            .alias("value"),
            (col(column) if column in string_cols else lit(None))
            .cast("string")
            .alias("text_value"),
            lit(definition).alias("definition"),
        )
        for position, (column, label, definition) in enumerate(KPIS, start=1)
    ]
    return kpis.select(inline(array(*kpi_structs)))


def _lowest(label_col: str, score: Column) -> Column:
    """Return an aggregate for the label with the lowest score, ignoring null labels and scores."""
    is_candidate = col(label_col).isNotNull() & score.isNotNull()
    return min_by(label_col, when(is_candidate, struct(score, label_col)))
