"""Upsert changed rows into a published table, rewriting only the affected monthly partitions.

A single scan finds the existing rows that match the changed keys. No-op updates are dropped, and
the remaining changes determine which partitions lose or gain rows. Only those are reread and
rewritten. Shuffle volume scales with the changes rather than the table (see ``split_by_keys``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from liftgauge.functions.text import column_named
from liftgauge.operators.membership import split_by_keys_three_way, split_by_keys
from liftgauge.runtime import checkpoint
from liftgauge.sources.layouts import MONTH, is_in_months, month_code
from liftgauge.sources.versions import Draft

# The changelog's sign column: 1 for an inserted row and -1 for a deleted row.
MOVE = "_move"


def merge_into(
    draft: Draft, name: str, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Stage an upsert of ``changes`` into a month-partitioned table, matching on ``keys``.

    Keys must be unique and non-null on both sides. New keys are inserted, and a row whose date
    changes moves to its new partition. Returns the deleted and inserted rows, marked by ``MOVE``.
    The merge is idempotent: reapplying the same changes returns no rows and writes nothing.
    """
    changes = checkpoint(draft.for_months_of(name, changes))
    key_cols = list(map(column_named, keys))
    sign = col(MOVE)
    matched_df, _ = split_by_keys(
        draft.table(name), changes.select(key_cols), changes.count()
    )
    changelog = checkpoint(
        changes.withColumn(MOVE, lit(1))
        .unionByName(matched_df.withColumn(MOVE, lit(-1)))
        .groupBy(*map(column_named, changes.columns))
        .agg(F.sum(sign).alias(MOVE))
        .filter(sign != 0)
    )
    month = month_code(column_named(draft.entry(name).layout.months_of))
    # Safe to collect: there is only one row per affected month.
    delete_counts = dict(changelog.groupBy(month).agg(count_if(sign < 0)).collect())
    if delete_counts:
        affected_df = draft.table(name, is_in_months(col(MONTH), delete_counts))
        delete_keys = changelog.filter(sign < 0).select(key_cols)
        inserts = changelog.filter(sign > 0).drop(MOVE)
        _, unshuffled_df, shuffled_df = split_by_keys_three_way(
            affected_df, delete_keys, sum(delete_counts.values())
        )
        # Rows shuffled by the join must be rebalanced to avoid writing a file per task and bucket.
        draft.amend_months(
            name, delete_counts, unshuffled_df, inserts.unionByName(shuffled_df)
        )
    return changelog
