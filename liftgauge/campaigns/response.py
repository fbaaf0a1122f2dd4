"""Spend response modelling to guide budget allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from liftgauge.campaigns.metrics import BREAK_EVEN_ROAS
from liftgauge.campaigns.summaries import CHANNEL_SEGMENT_KEYS
from liftgauge.functions.numbers import is_finite

MIN_ROWS_FOR_FIT = 30


def fit_spend_response(
    campaign_rows: DataFrame, min_rows: int = MIN_ROWS_FOR_FIT
) -> DataFrame:
    """Fit a least-squares regression of log revenue on log spend per channel and segment.

    The slope, ``elasticity``, is the percentage change in revenue for a 1% increase in spend. Rows
    must have a channel, a segment, and positive spend and revenue. The fit is null with fewer than
    ``min_rows`` rows or if either amount is constant. It runs as a single aggregation, so only a
    few partial aggregates per group are shuffled.
    """
    return _fit_log_log_regression(campaign_rows, min_rows).drop("roas")


def recommend_budget_changes(
    campaign_rows: DataFrame, min_rows: int = MIN_ROWS_FOR_FIT
) -> DataFrame:
    """Recommend ``raise`` or ``cut`` for each fitted channel-segment pair based on marginal ROAS.

    ``marginal_roas`` is the revenue from one additional dollar of spend, or elasticity times ROAS
    under the fitted model. A pair can be profitable on average but unprofitable at the margin.
    """
    marginal_roas = col("marginal_roas")
    return (
        _fit_log_log_regression(campaign_rows, min_rows)
        .filter(col("elasticity").isNotNull())
        .select(*CHANNEL_SEGMENT_KEYS, "roas", "elasticity")
        .withColumn("marginal_roas", col("elasticity") * col("roas"))
        .withColumn(
            "move", when(marginal_roas >= BREAK_EVEN_ROAS, "raise").otherwise("cut")
        )
        .orderBy(marginal_roas.desc())
    )


def _fit_log_log_regression(campaign_rows: DataFrame, min_rows: int) -> DataFrame:
    spend, revenue = col("spend"), col("revenue")
    log_cols = col("log_revenue"), col("log_spend")
    has_variance = (F.min(spend) < F.max(spend)) & (F.min(revenue) < F.max(revenue))
    can_fit = has_variance & (count("*") >= min_rows)
    return (
        campaign_rows.dropna(subset=list(CHANNEL_SEGMENT_KEYS))
        .filter((spend > 0) & (revenue > 0) & is_finite(spend) & is_finite(revenue))
        .withColumns({"log_revenue": log(revenue), "log_spend": log(spend)})
        .groupBy(*CHANNEL_SEGMENT_KEYS)
        .agg(
            count("*").alias("rows_used"),
            when(can_fit, regr_slope(*log_cols)).alias("elasticity"),
            when(can_fit, regr_intercept(*log_cols)).alias("intercept"),
            when(can_fit, regr_r2(*log_cols)).alias("r_squared"),
            (F.sum(revenue) / F.sum(spend)).alias("roas"),
        )
    )
