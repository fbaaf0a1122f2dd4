"""Send eligibility and stratified random sampling of eligible subscribers."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    least,
    lit,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from liftgauge.errors import InputError
from liftgauge.operators.joins import join_dimension, join_on_or_before
from liftgauge.operators.sampling import sample_distinct_ints
from liftgauge.operators.totals import with_prefix_sum
from liftgauge.runtime import checkpoint, shuffle_partitions

# Default pool for subscribers whose source does not match any send's segment.
_UNNAMED = ""


def send_eligibility(subscribers: DataFrame, sends: DataFrame) -> DataFrame:
    """Pair each send with every subscriber who signed up on or before its send date."""
    signups = subscribers.select("subscriber_id", "signup_date")
    send_dates = sends.select("send_id", "send_date")
    pairs = join_on_or_before(signups, "signup_date", send_dates, "send_date")
    return pairs.select("send_id", "subscriber_id")


def audience_sample(
    subscribers: DataFrame,
    sends: DataFrame,
    quota: int = 500,
    matching_share: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Sample up to ``quota`` eligible recipients per send, independently and without replacement.

    If the send's segment is the name of a source, up to ``matching_share`` of the quota comes from
    that source (stratum ``matching``) and the rest from all others (``other``). Otherwise there is
    a single stratum (``all``). Sampling is uniform within each stratum.

    Full audiences are never materialized. Subscribers are indexed once in signup order, so those
    eligible for a send form a prefix from which it samples indices. The cost is
    O(subscribers + samples) instead of O(subscribers * sends).
    """
    if quota < 0 or not 0 <= matching_share <= 1:
        raise InputError(
            "the quota must not be negative, and the share must lie from 0 to 1"
        )
    matching_quota = math.floor(Fraction(str(matching_share)) * quota)

    pools = sends.select(
        col("segment").alias("source"), _segment_pool().alias("pool")
    ).distinct()
    pool_members = (
        join_dimension(
            subscribers, pools, "source", spread_by="subscriber_id", how="left"
        )
        .fillna({"pool": _UNNAMED})
        .select("subscriber_id", "signup_date", "pool")
    )
    samples = _sample_indices(
        _eligible_counts(pool_members, sends), quota, matching_quota, seed
    )
    return samples.join(_number_by_signup(pool_members), ["pool", "number"]).select(
        "send_id", "stratum", "draw_no", "subscriber_id"
    )


def _segment_pool() -> Column:
    return concat(lit("source:"), "segment")


def _number_by_signup(pool_members: DataFrame) -> DataFrame:
    """Assign each subscriber a zero-based index within their pool, ordered by signup date.

    A bulk import can skew signups toward one date, so each date is bucketed by the leading bits of
    a hash. Rows within a date sort by the full hash, so the order is independent of bucket count.
    """
    bucket_bits = shuffle_partitions(pool_members.sparkSession).bit_length()
    bucketed = pool_members.withColumn("luck", xxhash64("subscriber_id")).withColumn(
        "lane", shiftright("luck", 64 - bucket_bits)
    )
    return with_prefix_sum(
        bucketed,
        "number",
        lit(1),
        by=["pool"],
        blocks=["signup_date", "lane"],
        within=["luck", "subscriber_id"],
    )


def _eligible_counts(pool_members: DataFrame, sends: DataFrame) -> DataFrame:
    """Return the ``stratum`` and the ``eligible`` subscriber count for each send and pool."""
    signups = checkpoint(pool_members.groupBy("pool", "signup_date").count())
    send_dates = sends.select("send_id", "segment", "send_date")
    target_pools = signups.select(col("pool").alias("target")).distinct()
    stratum = (
        when(col("target").isNull(), "all")
        .when(col("target") == col("pool"), "matching")
        .otherwise("other")
    )
    return (
        join_on_or_before(signups, "signup_date", send_dates, "send_date")
        .groupBy("send_id", "segment", "pool")
        .agg(F.sum("count").alias("eligible"))
        .join(target_pools, _segment_pool() == col("target"), "left")
        .select("send_id", stratum.alias("stratum"), "pool", "eligible")
    )


def _sample_indices(
    counts: DataFrame, quota: int, matching_quota: int, seed: int
) -> DataFrame:
    """Return one row per sampled recipient, with its ``pool`` and index (``number``) in that pool.

    A stratum's pools occupy consecutive index ranges. Each pool recomputes the stratum's sample,
    which is deterministic given the seed, and keeps the indices in its own range.
    """
    eligible = col("eligible")
    start = col("start")
    size = col("size")
    is_matching = col("stratum") == "matching"
    send_window = Window.partitionBy("send_id")
    stratum_window = Window.partitionBy("send_id", "stratum")

    matching_count = F.sum(when(is_matching, eligible).otherwise(0)).over(send_window)
    stratum_quota = when(is_matching, col("matched")).otherwise(quota - col("matched"))
    sampled_indices = sample_distinct_ints(size, col("take"), "own_seed")
    return (
        counts.withColumn("matched", least(matching_count, lit(matching_quota)))
        .withColumn("size", F.sum(eligible).over(stratum_window))
        .withColumn(
            "start", F.sum(eligible).over(stratum_window.orderBy("pool")) - eligible
        )
        .withColumn("take", least(size, stratum_quota))
        .withColumn("own_seed", xxhash64(lit(seed), "send_id", "stratum"))
        .filter(col("take") > 0)
        .select("*", posexplode(sampled_indices).alias("place", "drawn"))
        .withColumns({"draw_no": col("place") + 1, "number": col("drawn") - start})
        .filter(col("number").between(0, eligible - 1))
    )
