"""Robustness checks for the lift: outlier sensitivity and bootstrap confidence intervals."""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    least,
    lit,
    log1p,
    signum,
    struct,
    when,
    xxhash64,
)

from liftgauge.channel.lift import weighted_ctr, weighted_points
from liftgauge.channel.videos import AFTER, BEFORE
from liftgauge.functions.numbers import is_finite
from liftgauge.functions.rates import percent_change
from liftgauge.operators.totals import overall, union_all, with_prefix_sum
from liftgauge.runtime import checkpoint, self_contained, shuffle_partitions

MIN_VIDEOS_FOR_INTERVAL = 30

# Inverse transform sampling: each draw uses 16 random bits to index a quantile table of this size.
_NUM_QUANTILES = 1 << 16
_DRAWS_PER_BLOCK = 1 << 17
# SplitMix64 constants: the increment, and the shift and multiplier for each round.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def measured(videos: DataFrame) -> DataFrame:
    """Filter to videos with at least one impression and a finite CTR."""
    return videos.filter((col("impressions") > 0) & is_finite(col("ctr_percent")))


def lift_without_outliers(videos: DataFrame, percentile: int = 99) -> DataFrame:
    """Return the lift for ``all`` videos and ``without_outliers`` above an impressions percentile.

    The exact percentile comes from a cumulative count over distinct values, bucketed by magnitude.
    This avoids sorting the videos or moving all values into a single task.
    """
    impressions = col("impressions")
    weight = coalesce(impressions, lit(0)).cast("double")
    histogram = checkpoint(
        videos.groupBy("impressions", "period").agg(
            F.count("*").alias("video_count"),
            F.sum(impressions.cast("double")).alias("weight"),
            F.sum(weighted_points()).alias("weighted_points"),
        )
    )
    # A bucket width of 0.001 on a log scale covers all 64-bit values in under 90,000 buckets.
    bucketed = histogram.filter(impressions.isNotNull()).withColumn(
        "magnitude", floor(signum(weight) * log1p(F.abs(weight)) * 1000)
    )
    cumulative_counts = with_prefix_sum(
        bucketed,
        "below",
        col("video_count"),
        blocks=["magnitude"],
        within=["impressions", "period"],
    )
    within_percentile = (
        col("below") * 100 < overall(bucketed, F.sum("video_count")) * percentile
    )
    threshold = overall(cumulative_counts.filter(within_percentile), F.max(impressions))

    scope_filters = {"all": lit(True), "without_outliers": col("ordinary")}
    scope_structs = [
        struct(
            lit(scope).alias("scope"),
            coalesce(F.sum(when(include, col("video_count"))), lit(0)).alias(
                "video_count"
            ),
            weighted_ctr(include & (col("period") == BEFORE)).alias(
                "before_weighted_ctr"
            ),
            weighted_ctr(include & (col("period") == AFTER)).alias(
                "after_weighted_ctr"
            ),
        )
        for scope, include in scope_filters.items()
    ]
    lift = percent_change(col("before_weighted_ctr"), col("after_weighted_ctr"))
    return (
        histogram.withColumn(
            "ordinary", impressions.isNull() | (impressions <= threshold)
        )
        .agg(array(*scope_structs).alias("rows"))
        .select(inline("rows"))
        .withColumn("lift_percent", lift)
    )


def lift_bootstrap_interval(
    videos: DataFrame,
    *,
    confidence: float = 0.95,
    replicates: int = 1000,
    seed: int = 42
) -> DataFrame:
    """Return one row with the lift and its percentile bootstrap confidence interval.

    Uses a Poisson bootstrap, which approximates resampling each period with replacement without
    coordination between tasks. Tasks shuffle only their per-replicate sums. The interval is null
    if either period has fewer than ``MIN_VIDEOS_FOR_INTERVAL`` videos.
    """
    video_count = col("video_count")
    # Videos have no primary key, so group identical rows and seed each group by hashing its values.
    groups = checkpoint(
        measured(videos)
        .groupBy("period", "impressions", weighted_points().alias("points"))
        .agg(F.count("*").alias("video_count"))
        .withColumn("seed", xxhash64(lit(seed), "period", "impressions", "points"))
        .repartition(shuffle_partitions(videos.sparkSession), "seed")
        .sortWithinPartitions("video_count", "period", "seed")
    )
    totals = groups.withColumns(
        {
            "weight": video_count * col("impressions").cast("double"),
            "weighted_points": video_count * col("points"),
        }
    )
    is_before = col("period") == BEFORE
    is_after = col("period") == AFTER
    lift = percent_change(weighted_ctr(is_before), weighted_ctr(is_after))
    sample_sizes = [
        F.sum(when(cond, col("video_count")).otherwise(0))
        for cond in (is_before, is_after)
    ]

    observed = totals.agg(
        coalesce(F.sum("video_count"), lit(0)).alias("video_count"),
        lift.alias("lift_percent"),
        ((least(*sample_sizes) >= MIN_VIDEOS_FOR_INTERVAL) & lift.isNotNull()).alias(
            "enough"
        ),
    )
    partial_sums = groups.mapInArrow(
        partial(_resample_partition, replicates),
        "period string, replicate bigint, weight double, weighted_points double",
    )
    bootstrap_lifts = partial_sums.groupBy("replicate").agg(
        F.round(lift, 8).alias("redrawn_lift")
    )
    tail_prob = (1 - confidence) / 2
    return union_all([observed, bootstrap_lifts]).agg(
        F.max("video_count").alias("video_count"),
        F.max("lift_percent").alias("lift_percent"),
        when(F.max("enough"), F.percentile("redrawn_lift", tail_prob)).alias(
            "lift_low"
        ),
        when(F.max("enough"), F.percentile("redrawn_lift", 1 - tail_prob)).alias(
            "lift_high"
        ),
    )


@self_contained
def _resample_partition(
    replicates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resample one partition and yield its partial sums for each period and replicate."""
    totals = defaultdict(lambda: np.zeros((2, replicates)))
    get_quantiles = lru_cache(maxsize=1)(_poisson_quantiles)
    for batch in batches:
        for block in _split_into_blocks(batch, max(1, _DRAWS_PER_BLOCK // replicates)):
            period, video_count = (
                block[name][0].as_py() for name in ("period", "video_count")
            )
            draws = get_quantiles(video_count).take(
                _generate_random_uint16(block["seed"].to_numpy(), replicates)
            )
            values = np.array(
                [block["impressions"].to_numpy(), block["points"].to_numpy()], float
            )
            totals[period] += values @ draws
    for period, (weight, points) in totals.items():
        yield pa.record_batch(
            {
                "period": [period] * replicates,
                "replicate": np.arange(replicates),
                "weight": weight,
                "weighted_points": points,
            }
        )


def _split_into_blocks(
    batch: pa.RecordBatch, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_rows`` rows sharing a period and video count."""
    is_start = np.arange(len(batch)) % max_rows == 0
    for column in (batch["video_count"], batch["period"].dictionary_encode().indices):
        is_start[1:] |= np.diff(column.to_numpy()) != 0
    starts = np.flatnonzero(is_start).tolist()
    return (
        batch[start:end]
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False)
    )


def _poisson_quantiles(mean: int) -> np.ndarray:
    """Return evenly spaced Poisson quantiles, truncated ten standard deviations from the mean."""
    half_width = int(10 * mean**0.5)
    support = np.arange(max(mean - half_width, 0), mean + half_width + 1, dtype=float)
    log_probs = np.append(0, np.cumsum(np.log(mean / support[1:])))
    unnormalized_cdf = np.cumsum(np.exp(log_probs - log_probs.max()))
    quantile_levels = (np.arange(_NUM_QUANTILES) + 0.5) / _NUM_QUANTILES
    return support[
        unnormalized_cdf.searchsorted(quantile_levels * unnormalized_cdf[-1])
    ]


def _generate_random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of ``count`` random uint16 values per seed, determined only by that seed."""
    offsets = np.arange(1, count // 4 + 2, dtype=np.uint64) * np.uint64(
        _SPLITMIX_INCREMENT
    )
    states = seeds.view(np.uint64)[:, None] + offsets
    for shift, multiplier in _SPLITMIX_ROUNDS:
        states = (states ^ states >> np.uint64(shift)) * np.uint64(multiplier)
    return states.view(np.uint16)[:, :count]
