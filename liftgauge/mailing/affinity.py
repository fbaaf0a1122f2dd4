"""Open rates adjusted for differences in audience engagement between sends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from liftgauge.operators.joins import join_counted
from liftgauge.runtime import cached, checkpoint, shuffle_partitions


def audience_adjusted_open_rate(
    engagement: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each send's open rate, controlling for the affinity of its recipients.

    Open probability is modeled as the send's base rate times the subscriber's affinity, which is
    initialized to 1. Each iteration first sets every base rate to the send's opens divided by the
    sum of its recipients' affinities. It then sets every affinity to
    (opens + 1) / (expected opens + 1), which shrinks it toward 1 for subscribers with few emails.
    ``adjusted_open_rate`` is the final base rate and ``audience_affinity`` is the mean final
    affinity over the send's emails.

    Engagement is aggregated to one row per subscriber and send, then repartitioned by subscriber
    once. This bounds the rows per subscriber by the number of sends. As long as the base rates are
    small enough to broadcast, each iteration shuffles only per-send sums.
    """
    subscriber_window = Window.partitionBy("subscriber_id")
    pairs = (
        engagement.groupBy("subscriber_id", "send_id")
        .agg(count("*").alias("emails"), count_if(col("opened") == 1).alias("opens"))
        .repartition(shuffle_partitions(engagement.sparkSession), "subscriber_id")
        .withColumn("own_opens", F.sum("opens").over(subscriber_window))
    )
    emails, opens = col("emails"), col("opens")
    affinity = (col("own_opens") + 1) / (
        F.sum(emails * col("base")).over(subscriber_window) + 1
    )
    totals = [F.sum(emails).alias("emails"), F.sum(opens).alias("opens")]

    with cached(pairs):
        # A send's reach is the sum of affinity over its emails.
        sends = checkpoint(
            pairs.groupBy("send_id").agg(*totals, F.sum(emails).alias("reach"))
        )
        send_count = sends.count()
        for _ in range(iterations):
            base_rates = sends.select("send_id", (opens / col("reach")).alias("base"))
            sends = checkpoint(
                join_counted(
                    pairs,
                    base_rates,
                    send_count,
                    ["send_id"],
                    spread_by="subscriber_id",
                )
                .withColumn("reach", emails * affinity)
                .groupBy("send_id")
                .agg(
                    *totals, F.sum("reach").alias("reach"), F.max("base").alias("base")
                )
            )
    return sends.select(
        "send_id",
        emails.alias("emails_sent"),
        (opens / emails).alias("open_rate"),
        col("base").alias("adjusted_open_rate"),
        (col("reach") / emails).alias("audience_affinity"),
    )
