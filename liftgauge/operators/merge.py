"""Merge a change feed into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from liftgauge.operators.joins import broadcast_if_small
from liftgauge.operators.membership import split_by_keys
from liftgauge.runtime import checkpoint


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``, with nulls sorting lowest.

    Each task aggregates its own rows before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matching ``target`` rows with ``changes``, nulls included, and insert new rows.

    Both inputs must have one row per key. The result has the target's columns plus
    ``merge_action``, which is ``inserted``, ``updated`` or ``kept``. The target is scanned in full,
    but shuffle volume scales with the changes (see ``split_by_keys``).
    """
    keys = list(keys)
    changes = checkpoint(changes.select(target.columns))
    change_count = changes.count()
    matched, unchanged = split_by_keys(target, changes.select(keys), change_count)
    updated_keys = matched.select(*keys, lit("updated").alias("merge_action"))
    upserted = changes.join(
        broadcast_if_small(updated_keys, change_count), keys, "left"
    )
    unchanged = unchanged.withColumn("merge_action", lit("kept"))
    return unchanged.unionByName(upserted.fillna({"merge_action": "inserted"}))
