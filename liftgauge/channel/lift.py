"""Standard before/after metrics. All are rates or indexes, so none reveals audience size.

Weighted CTR is sum(impressions * CTR) / sum(impressions), which gives equal weight to each
impression rather than each video. Impressions with a null CTR still count in the denominator.

Metrics are computed from tallies, which are additive partial aggregates. ``tally`` produces one row
per video. ``roll_up_by_month`` pre-aggregates them so that many metrics can share a single scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from liftgauge.channel.videos import AFTER, BEFORE
from liftgauge.functions.dates import month_label, month_start
from liftgauge.functions.rates import (
    to_hundredths,
    percent,
    percent_change,
    safe_divide,
)

_MEAN_COLUMNS = ("ctr_percent", "avg_percent_viewed", "views", "subscribers_gained")
_GROUP_KEYS = ("period", "month")


def tally(videos: DataFrame) -> DataFrame:
    """Return each video's contribution to the sums and counts for its period and month."""
    return videos.select(
        "period",
        month_start("publish_date").alias("month"),
        lit(1).alias("video_count"),
        col("impressions").cast("double").alias("weight"),
        weighted_points().alias("weighted_points"),
        *(col(name).cast("double").alias(f"{name}_sum") for name in _MEAN_COLUMNS),
        *(isnotnull(name).cast("int").alias(f"{name}_count") for name in _MEAN_COLUMNS),
    )


def roll_up_by_month(tallies: DataFrame) -> DataFrame:
    """Sum tallies by period and month. Metrics computed from them are unchanged by the rollup."""
    sums = [
        F.sum(name).alias(name) for name in tallies.columns if name not in _GROUP_KEYS
    ]
    return tallies.groupBy(*_GROUP_KEYS).agg(*sums)


def weighted_points() -> Column:
    """Return impressions times CTR in basis points, which usually sums without rounding error."""
    return col("impressions") * to_hundredths(col("ctr_percent"))


def weighted_ctr(condition: Column | None = None) -> Column:
    """Aggregate ``weighted_points`` and ``weight`` to a CTR percentage, with an optional filter."""
    include = lit(True) if condition is None else condition
    points, weight = (
        F.sum(when(include, col(name))) for name in ("weighted_points", "weight")
    )
    return safe_divide(points, weight) / 100


def weighted_ctr_by_period(tallies: DataFrame) -> DataFrame:
    """Return weighted CTR before and after the change."""
    return _aggregate_by_period(
        tallies, weighted_ctr_percent=F.round(weighted_ctr(), 2)
    )


def simple_vs_weighted_ctr(tallies: DataFrame) -> DataFrame:
    """Compare unweighted and weighted mean CTR per period to show the effect of weighting."""
    return _aggregate_by_period(
        tallies,
        simple_avg_ctr_percent=F.round(_mean("ctr_percent"), 2),
        weighted_ctr_percent=F.round(weighted_ctr(), 2),
        video_count=F.sum("video_count"),
    )


def lift_summary(tallies: DataFrame) -> DataFrame:
    """Return one row with each period's weighted CTR and the percent lift from unrounded rates."""
    rates = tallies.agg(
        weighted_ctr(col("period") == BEFORE).alias("before"),
        weighted_ctr(col("period") == AFTER).alias("after"),
    )
    return rates.select(
        F.round("before", 2).alias("before_weighted_ctr"),
        F.round("after", 2).alias("after_weighted_ctr"),
        F.round(percent_change(col("before"), col("after")), 1).alias("lift_percent"),
    )


def ctr_percent_change(tallies: DataFrame) -> DataFrame:
    """Return only the percent change in weighted CTR from Before to After."""
    return lift_summary(tallies).select(col("lift_percent").alias("ctr_percent_change"))


def weighted_ctr_by_month(tallies: DataFrame) -> DataFrame:
    """Return weighted CTR for each month with videos, to distinguish a step change from a trend."""
    return _format_monthly_ctr(
        tallies.groupBy("month").agg(weighted_ctr().alias("rate"))
    )


def months_above_overall_ctr(tallies: DataFrame) -> DataFrame:
    """Return the months whose unrounded weighted CTR is strictly above the all-time rate."""
    all_months = Window.partitionBy()
    points = F.sum("weighted_points")
    weight = F.sum("weight")
    monthly_rates = (
        tallies.groupBy("month")
        .agg(
            weighted_ctr().alias("rate"),
            points.alias("weighted_points"),
            weight.alias("weight"),
        )
        .withColumn(
            "overall",
            safe_divide(points.over(all_months), weight.over(all_months)) / 100,
        )
    )
    return _format_monthly_ctr(monthly_rates.filter(col("rate") > col("overall")))


def lift_year_over_year(tallies: DataFrame) -> DataFrame:
    """Compare each After month with the same month a year earlier, if that month has Before data.

    This comparison controls for seasonality.
    """
    is_after = col("period") == AFTER
    aligned_month = when(is_after, col("month")).otherwise(add_months("month", 12))
    rates = tallies.groupBy(aligned_month.alias("month")).agg(
        weighted_ctr(~is_after).alias("before"), weighted_ctr(is_after).alias("after")
    )
    return (
        rates.dropna()
        .select(
            month_label("month").alias("month"),
            F.round("before", 2).alias("year_earlier_ctr"),
            F.round("after", 2).alias("weighted_ctr_percent"),
            F.round(percent_change(col("before"), col("after")), 1).alias(
                "lift_percent"
            ),
        )
        .orderBy("month")
    )


def retention_by_period(tallies: DataFrame) -> DataFrame:
    """Return the unweighted mean percentage viewed per period."""
    return _aggregate_by_period(
        tallies, avg_percent_viewed=F.round(_mean("avg_percent_viewed"), 1)
    )


def retention_vs_ctr(tallies: DataFrame) -> DataFrame:
    """Return mean CTR and mean retention per period to show any trade-off between them."""
    return _aggregate_by_period(
        tallies,
        avg_ctr_percent=F.round(_mean("ctr_percent"), 2),
        avg_percent_viewed=F.round(_mean("avg_percent_viewed"), 1),
    )


def views_index_by_period(tallies: DataFrame) -> DataFrame:
    """Return views per video, indexed to Before = 100."""
    return _index_by_period(tallies, "views", "views_index_before_100")


def subscribers_index_by_period(tallies: DataFrame) -> DataFrame:
    """Return subscribers gained per video, indexed to Before = 100."""
    return _index_by_period(
        tallies, "subscribers_gained", "subscribers_index_before_100"
    )


def headline(tallies: DataFrame) -> DataFrame:
    """Summarize each period: video count, weighted CTR, and views index and lift versus Before."""
    rate = col("rate")
    mean_views = col("mean_views")
    periods = tallies.groupBy("period").agg(
        F.sum("video_count").alias("video_count"),
        weighted_ctr().alias("rate"),
        _mean("views").alias("mean_views"),
    )
    return periods.select(
        "period",
        "video_count",
        F.round(rate, 2).alias("weighted_ctr_percent"),
        percent(mean_views, _baseline(mean_views), 0).alias("views_index_before_100"),
        F.round(percent_change(_baseline(rate), rate), 1).alias("lift_percent"),
    ).transform(_order_by_period)


def top_videos_by_ctr(videos: DataFrame, count: int = 5) -> DataFrame:
    """Return the videos with the highest CTR regardless of impressions, breaking ties by title."""
    return (
        videos.select("video_title", "period", "ctr_percent")
        .orderBy(
            desc_nulls_last("ctr_percent"), asc_nulls_last("video_title"), "period"
        )
        .limit(count)
    )


def _mean(column: str) -> Column:
    return safe_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def _baseline(value: Column) -> Column:
    """Return the Before period's value on every row of a per-period result."""
    return F.max(when(col("period") == BEFORE, value)).over(Window.partitionBy())


def _order_by_period(periods: DataFrame) -> DataFrame:
    return periods.orderBy(col("period") != BEFORE)


def _aggregate_by_period(tallies: DataFrame, **measures: Column) -> DataFrame:
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return _order_by_period(tallies.groupBy("period").agg(*agg_exprs))


def _index_by_period(
    tallies: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    index = percent("mean", _baseline(col("mean")), 0)
    means = tallies.groupBy("period").agg(_mean(input_column).alias("mean"))
    return _order_by_period(means.select("period", index.alias(output_column)))


def _format_monthly_ctr(monthly_rates: DataFrame) -> DataFrame:
    return monthly_rates.select(
        month_label("month").alias("month"),
        F.round("rate", 2).alias("weighted_ctr_percent"),
    ).orderBy("month")
