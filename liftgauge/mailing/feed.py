"""Incremental updates to the published email tables from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from liftgauge.functions.dates import month_label, month_start
from liftgauge.mailing.activity import SunsetPolicy
from liftgauge.mailing.hygiene import refresh_status
from liftgauge.mailing.store import NOT_NULL_RULES
from liftgauge.mailing.updates import KEY, get_latest_updates
from liftgauge.quality.constraints import raise_on_violations
from liftgauge.sources.layouts import MONTH, is_in_months, month_code
from liftgauge.sources.tables import as_declared
from liftgauge.sources.upserts import MOVE, merge_into
from liftgauge.sources.versions import Draft, VersionedStore


def publish_feed(
    updates: DataFrame, store_dir: str, policy: SunsetPolicy | None = None
) -> DataFrame:
    """Upsert the feed into a new store version, refreshing statuses if ``policy`` is given.

    Late-arriving opens and the resulting statuses are committed atomically. Files for sends and
    for unchanged engagement partitions are reused. A null in a required column rejects the whole
    feed. Stored rows have no update timestamp, so a later feed overwrites an earlier one: pass
    updates that may be out of order in the same feed.

    Returns one row per ``month`` of open time (null for no open), with its load action (``added``,
    ``replaced``, ``emptied`` or ``kept``), rows removed and added, and current funnel counts.
    """
    updates = as_declared(updates, "engagement_updates")
    rules = NOT_NULL_RULES["engagement"]
    raise_on_violations(
        rules.take_observed(updates.agg(*rules.metrics()).first().asDict())
    )
    latest_updates = as_declared(get_latest_updates(updates), "engagement")
    with VersionedStore(updates.sparkSession, store_dir).draft() as draft:
        row_changes = merge_into(draft, "engagement", latest_updates, KEY)
        if policy is not None:
            _stage_statuses(draft, policy)
    return _summarize_by_month(draft, row_changes)


def _stage_statuses(draft: Draft, policy: SunsetPolicy) -> None:
    """Recompute all statuses in the draft, since subscribers can go inactive without an update."""
    recent = draft.table(
        "engagement", col(MONTH) >= month_code(lit(policy.suppress_cutoff))
    )
    refreshed = refresh_status(draft.table("subscribers"), recent, policy).drop(
        "previous_status"
    )
    draft.write("subscribers", refreshed, draft.entry("subscribers").layout)


def _summarize_by_month(published: Draft, row_changes: DataFrame) -> DataFrame:
    old, new = (
        version.entry("engagement").months for version in (published.base, published)
    )
    month_key = month_code(col("month"))
    change_sign = col(MOVE)
    action = (
        when(is_in_months(month_key, new.keys() - old.keys()), "added")
        .when(is_in_months(month_key, old.keys() - new.keys()), "emptied")
        .when(is_in_months(month_key, dict(old.items() & new.items())), "kept")
        .otherwise("replaced")
    )
    flags = {"opens": "opened", "clicks": "clicked"}
    stored_flags = {
        name: when(change_sign.isNull(), col(flag)) for name, flag in flags.items()
    }
    return (
        published.table("engagement")
        .unionByName(row_changes, allowMissingColumns=True)
        .groupBy(month_start("open_datetime").alias("month"))
        .agg(
            count_if(change_sign < 0).alias("rows_removed"),
            count_if(change_sign > 0).alias("rows_added"),
            count_if(change_sign.isNull()).alias("emails_sent"),
            *(
                zeroifnull(F.sum(flag)).alias(name)
                for name, flag in stored_flags.items()
            ),
        )
        .withColumns({"month": month_label("month"), "load_action": action})
    )
