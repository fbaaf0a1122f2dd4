"""Apply the engagement change feed: late-arriving opens and clicks, retracted opens and new emails.

Each update contains the full new state of one engagement row. Updates can arrive late or be
duplicated, so they are deduplicated by change timestamp rather than arrival order.
"""

from pyspark.sql import DataFrame

from liftgauge.operators.merge import latest_per_key, upsert

KEY = ("engagement_id",)
VERSION_ORDER = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each email, breaking ties by the highest ``update_id``."""
    return latest_per_key(updates, KEY, VERSION_ORDER)


def apply_updates(engagement: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the feed into engagement and set each row's ``merge_action``. No rows are deleted."""
    return upsert(engagement.drop("merge_action"), get_latest_updates(updates), KEY)
