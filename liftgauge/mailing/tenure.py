"""Engagement decay over subscriber tenure: score emails and fit the half-life to observed opens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    when,
)

from liftgauge.mailing.activity import with_send_columns
from liftgauge.operators.joins import join_dimension

# Engagement is a constant baseline plus a component that halves every HALF_LIFE_DAYS.
HALF_LIFE_DAYS = 270
RESIDUAL_INTEREST = 0.25

CANDIDATE_HALF_LIVES = tuple(range(30, 1081, 30))

# Errors within this tolerance of each other are ties, and errors below it are treated as zero.
_ERROR_TOLERANCE = 1e-10


def with_tenure(
    engagement: DataFrame, subscribers: DataFrame, sends: DataFrame
) -> DataFrame:
    """Return emails with a matching send, plus subscriber columns and ``tenure_days`` at send."""
    with_send_date = with_send_columns(engagement, sends, "send_date")
    return join_dimension(
        with_send_date,
        subscribers,
        "subscriber_id",
        spread_by="engagement_id",
        counted_on=engagement,
    ).withColumn("tenure_days", datediff("send_date", "signup_date"))


def decay(tenure_days: Column, half_life_days: Column | int = HALF_LIFE_DAYS) -> Column:
    """Return the fraction of initial engagement remaining, or 0 on or before the signup date."""
    remaining = RESIDUAL_INTEREST + F.pow(lit(0.5), tenure_days / half_life_days)
    return when(tenure_days > 0, least(remaining, lit(1.0))).otherwise(0.0)


def tenure_decay(emails: DataFrame, half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """Compute the ``decay_factor`` for each email returned by ``with_tenure``."""
    factor = decay(col("tenure_days"), half_life_days)
    return emails.select("engagement_id", "tenure_days", factor.alias("decay_factor"))


def fit_half_lives(
    emails: DataFrame, candidates: Sequence[int] = CANDIDATE_HALF_LIVES
) -> DataFrame:
    """Fit each source's half-life and base open rate to observed opens by least squares.

    Uses the emails from ``with_tenure`` sent after the signup date, aggregated once by source and
    tenure day. For each candidate half-life, the optimal base rate has a closed form: the ratio of
    two sums over those days. Ties are broken by the shortest half-life.
    """
    sent = col("emails_used")
    opens = col("opens")
    factor = col("faded")
    counts_by_tenure = (
        emails.filter(col("tenure_days") > 0)
        .groupBy("source", "tenure_days")
        .agg(
            count("*").alias("emails_used"), count_if(col("opened") == 1).alias("opens")
        )
    )
    sum_xy = F.sum(opens * factor)
    sum_xx = F.sum(sent * factor * factor)
    candidate_fits = (
        counts_by_tenure.withColumn("half_life_days", explode(lit(list(candidates))))
        .withColumn("faded", decay(col("tenure_days"), col("half_life_days")))
        .groupBy("source", "half_life_days")
        .agg(
            F.sum(sent).alias("emails_used"),
            (sum_xy / sum_xx).alias("base_open_rate"),
            ((F.sum(opens) - sum_xy * sum_xy / sum_xx) / F.sum(sent)).alias("error"),
        )
    )
    mse = col("error")
    source_window = Window.partitionBy("source")
    best_half_life = when(
        mse <= col("least_error") + _ERROR_TOLERANCE, col("half_life_days")
    )
    return (
        candidate_fits.withColumn("least_error", F.min(mse).over(source_window))
        .withColumn("chosen", F.min(best_half_life).over(source_window))
        .filter(col("half_life_days") == col("chosen"))
        .withColumn(
            "mean_squared_error", when(mse < _ERROR_TOLERANCE, 0.0).otherwise(mse)
        )
        .select(
            "source",
            "emails_used",
            "half_life_days",
            "base_open_rate",
            "mean_squared_error",
        )
    )
