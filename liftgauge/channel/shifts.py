"""Change point detection and confounder-adjusted lift for click-through rate.

Both analyses aggregate the videos to daily or monthly sums in one pass, so the size of the
aggregates is bounded by the date range regardless of the number of videos.
"""

from datetime import date
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, row_number, struct, when

from liftgauge.channel.lift import weighted_points
from liftgauge.channel.robustness import measured
from liftgauge.channel.videos import CHANGE_DATE
from liftgauge.functions.dates import month_start
from liftgauge.functions.rates import safe_divide
from liftgauge.sources.tables import create_small_df

_COEFFICIENTS_SCHEMA = (
    "video_count bigint, intercept double, step_points double, drift_per_day double, "
    "volume_effect double"
)


def ctr_change_points(videos: DataFrame, max_splits: int = 3) -> DataFrame:
    """Detect the strongest change points in weighted CTR using binary segmentation.

    The daily series starts as one segment. Each iteration (``round_no``) picks the split that most
    reduces the impression-weighted squared error, breaking ties by earliest date. ``before_ctr``
    and ``after_ctr`` are the means of the two resulting segments at the time of that split.
    """
    daily_totals = (
        _filter_dated_videos(videos)
        .groupBy(col("publish_date").alias("day"))
        .agg(
            F.sum(col("impressions").cast("double")).alias("weight"),
            F.sum(weighted_points()).alias("points"),
        )
        .withColumn(
            "cut", lit(None).cast("struct<round_no:int,before:double,after:double>")
        )
    )
    for round_no in range(1, max_splits + 1):
        daily_totals = _mark_best_split(daily_totals, round_no)
    return (
        daily_totals.filter(col("cut").isNotNull())
        .select(
            "cut.round_no",
            col("day").alias("change_date"),
            (col("cut.before") / 100).alias("before_ctr"),
            (col("cut.after") / 100).alias("after_ctr"),
        )
        .orderBy("round_no")
    )


def lift_net_of_confounds(
    videos: DataFrame, change_date: date = CHANGE_DATE
) -> DataFrame:
    """Estimate the step change in CTR at the change date, adjusted for trend and upload volume.

    Uses impression-weighted least squares to fit

        ctr = intercept + step_points * after + drift_per_day * days + volume_effect * share

    where ``days`` is the offset from the change date and ``share`` is the fraction of videos
    published in the same month. The coefficients are null if the predictors are collinear. The four
    normal equations are solved in exact rational arithmetic, so this check needs no tolerance.
    """
    day_offset = datediff("publish_date", lit(change_date)).cast("bigint")
    daily_totals = (
        _filter_dated_videos(videos)
        .groupBy("publish_date")
        .agg(
            count("*").alias("videos"),
            F.sum(col("impressions").cast("double"))
            .cast("decimal(25,0)")
            .alias("weight"),
            F.sum(weighted_points()).alias("points"),
        )
        .withColumn(
            "volume",
            F.sum("videos").over(Window.partitionBy(month_start("publish_date"))),
        )
        .select(
            "*", day_offset.alias("days"), (day_offset >= 0).cast("int").alias("after")
        )
    )
    moments = daily_totals.groupBy("after", "volume").agg(
        F.sum("videos").alias("videos"),
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col("days")).alias("weight_days"),
        F.sum(col("weight") * (col("days") * col("days"))).alias("weight_days_squared"),
        F.sum("points").alias("points"),
        F.sum(col("points") * col("days")).alias("points_days"),
    )

    # Collects at most one row per month and period. Only ``days`` varies within each group.
    video_count = 0
    equations = np.full((4, 5), Fraction(0))
    trend = np.array([0, 0, 1, 0], dtype=object)
    for row in moments.collect():
        fixed_terms = np.array([1, row.after, 0, row.volume], dtype=object)
        weight = int(row.weight)
        weight_days = int(row.weight_days)
        equations[:, :4] += np.outer(
            fixed_terms, fixed_terms * weight + trend * weight_days
        )
        equations[2, :4] += fixed_terms * weight_days + trend * int(
            row.weight_days_squared
        )
        equations[:, 4] += fixed_terms * Fraction(row.points) + trend * Fraction(
            row.points_days
        )
        video_count += row.videos

    solution = _solve_normal_equations(equations)
    scales = (1, 1, 1, video_count)
    coefs = (
        [None] * 4
        if solution is None
        else [float(coef) for coef in solution * scales / 100]
    )
    return create_small_df(
        videos.sparkSession, [(video_count, *coefs)], _COEFFICIENTS_SCHEMA
    )


def _filter_dated_videos(videos: DataFrame) -> DataFrame:
    return measured(videos).filter(col("publish_date").isNotNull())


def _mark_best_split(daily_totals: DataFrame, round_no: int) -> DataFrame:
    """Set ``cut`` on the best day to start a new segment, if any segment can still be split."""
    segment_window = Window.partitionBy("stretch").orderBy("day")
    left_frame = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_weight = F.sum("weight").over(left_frame)
    total_weight = F.sum("weight").over(full_frame)
    left_points = F.sum("points").over(left_frame)
    total_points = F.sum("points").over(full_frame)
    right_weight = total_weight - left_weight

    # The reduction in squared error depends only on the weights and means of the two segments.
    gain = col("balance") * F.pow(col("before") - col("after"), 2)
    is_best = row_number().over(Window.orderBy(gain.desc_nulls_last(), "day")) == 1
    split = struct(lit(round_no).alias("round_no"), "before", "after")
    return (
        daily_totals.withColumn("stretch", count("cut").over(Window.orderBy("day")))
        .select(
            *daily_totals.columns,
            safe_divide(left_points, left_weight).alias("before"),
            safe_divide(total_points - left_points, right_weight).alias("after"),
            (left_weight * right_weight / total_weight).alias("balance"),
        )
        .withColumn(
            "cut", when(is_best & gain.isNotNull(), split).otherwise(col("cut"))
        )
        .select(daily_totals.columns)
    )


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray | None:
    """Solve normal equations by Gauss-Jordan elimination, or return None if they are singular.

    For normal equations, a zero pivot implies that there is no unique solution.
    """
    for row in range(len(equations)):
        if equations[row, row] == 0:
            return None
        pivot_row = equations[row] / equations[row, row]
        equations = equations - np.outer(equations[:, row], pivot_row)
        equations[row] = pivot_row
    return equations[:, -1]
