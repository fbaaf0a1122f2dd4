"""Versioned storage for the three email tables, published together and laid out for common queries.

Most queries are per subscriber, so subscribers and engagement are co-bucketed by ``subscriber_id``.
List hygiene queries read only recent opens, so engagement is also partitioned by open month.
Partition pruning then skips unopened emails too, which make up most of the table.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from liftgauge.mailing import hygiene
from liftgauge.mailing.activity import (
    ACTIVE,
    SunsetPolicy,
    funnel_counts,
    is_open_since,
    sum_funnel_counts,
    totals_by_send,
    totals_by_subscriber,
    with_last_open,
    with_send_columns,
    with_totals,
)
from liftgauge.operators.copies import find_duplicate_key_values
from liftgauge.operators.totals import union_all
from liftgauge.quality.constraints import (
    NotNull,
    PrimaryKey,
    Violation,
    count_duplicate_rows,
    raise_on_violations,
)
from liftgauge.quality.standards import EMAIL_PRIMARY_KEYS
from liftgauge.runtime import run_concurrently, shuffle_partitions, stored
from liftgauge.sources.layouts import PLAIN, TableLayout
from liftgauge.sources.tables import DataFolder, as_declared, create_small_df
from liftgauge.sources.versions import Draft, VersionedStore

TABLES = ("subscribers", "sends", "engagement")
NOT_NULL_RULES = {
    rule.table: rule for rule in EMAIL_PRIMARY_KEYS if isinstance(rule, NotNull)
}

_PRIMARY_KEYS = {
    rule.table: rule.column
    for rule in EMAIL_PRIMARY_KEYS
    if isinstance(rule, PrimaryKey)
}


class EmailTables(DataFolder):
    """Reader for a single version of a data directory's email tables and their aggregates."""

    @cached_property
    def subscribers(self) -> DataFrame:
        """The subscribers table, with one row per subscriber."""
        return self.table("subscribers")

    @cached_property
    def sends(self) -> DataFrame:
        """The sends table, with one row per campaign send."""
        return self.table("sends")

    @cached_property
    def engagement(self) -> DataFrame:
        """The engagement table, with one row per email sent."""
        return self.table("engagement")

    def opened_since(self, since: date) -> DataFrame:
        """Return emails with an open timestamp on or after ``since``."""
        return self.between("engagement", "open_datetime", first=since)

    def recency(self, since: date) -> DataFrame:
        """Return all subscribers with their ``last_open``, ignoring opens before ``since``."""
        return with_last_open(self.subscribers, self.opened_since(since))

    def people(self) -> DataFrame:
        """Return all subscribers with their lifetime engagement totals."""
        return with_totals(self.subscribers, totals_by_subscriber(self.engagement))

    def by_send(self) -> DataFrame:
        """Return funnel counts per ``send_id``."""
        return totals_by_send(self.engagement)


@dataclass(frozen=True)
class PublishedVersion:
    """The result of a publish: the new version number and its ``hygiene.list_overview``."""

    version: int
    overview: DataFrame


def publish_tables(
    subscribers: DataFrame,
    sends: DataFrame,
    engagement: DataFrame,
    store_dir: str,
    *,
    policy: SunsetPolicy | None = None,
    buckets: int | None = None,
) -> PublishedVersion:
    """Publish the three tables as a new version, refreshing statuses if ``policy`` is given.

    A duplicate primary key or a null in a required column fails the whole load, and the error lists
    every violation. Engagement rows with no matching send or subscriber are retained. ``buckets``
    defaults to the number of shuffle partitions.

    Engagement is scanned twice, concurrently. The write also collects null counts and overview
    metrics, while a column-pruned scan finds both duplicate IDs and recent openers.
    """
    spark = engagement.sparkSession
    subscribers, sends, engagement = map(
        as_declared, (subscribers, sends, engagement), TABLES
    )
    buckets = buckets or shuffle_partitions(spark)
    layouts = {
        "subscribers": TableLayout(key="subscriber_id", buckets=buckets),
        "sends": PLAIN,
        "engagement": TableLayout("open_datetime", "subscriber_id", buckets),
    }
    with VersionedStore(spark, store_dir).draft() as draft:
        loader = _TableLoader(draft, layouts)
        tasks = [
            partial(loader.stage, "engagement", engagement),
            partial(loader.stage_subscribers, subscribers, engagement, policy),
            partial(loader.stage, "sends", sends),
            partial(loader.check_key, "subscribers", subscribers),
            partial(loader.check_key, "sends", sends),
        ]
        run_concurrently(spark, tasks)
        raise_on_violations(loader.violations)
    schema = ", ".join(f"{name} bigint" for name in loader.figures)
    counts = create_small_df(spark, [list(loader.figures.values())], schema)
    return PublishedVersion(draft.number, hygiene.with_overview_rates(counts))


def compare_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return subscriber and funnel counts by source for every published version.

    An email is counted only if both its send and its subscriber exist in the same version.
    """
    versions = VersionedStore(spark, store_dir).numbers()

    def aggregate_by_source(version: int) -> DataFrame:
        tables = EmailTables(spark, store_dir, version)
        totals = totals_by_subscriber(
            with_send_columns(tables.engagement, tables.sends)
        )
        return (
            with_totals(tables.subscribers, totals)
            .groupBy("source")
            .agg(
                lit(version == versions[-1]).alias("is_current"),
                F.count("*").alias("subscriber_count"),
                count_if(col("status") == ACTIVE).alias("active_subscribers"),
                *sum_funnel_counts(),
            )
            .select(lit(version).alias("version"), "*")
        )

    return union_all(
        run_concurrently(
            spark,
            [partial(aggregate_by_source, version) for version in versions or [1]],
        )
    )


class _TableLoader:
    """Stages and validates one load, collecting ``violations`` and metrics in ``figures``."""

    def __init__(self, draft: Draft, layouts: Mapping[str, TableLayout]):
        self.violations: list[Violation] = []
        self.figures: dict[str, int | None] = {}
        self._draft = draft
        self._layouts = layouts

    def stage(self, table_name: str, df: DataFrame) -> None:
        not_null_rule = NOT_NULL_RULES[table_name]
        metrics = [*_overview_counts(table_name, df), *not_null_rule.metrics()]
        observed = dict(
            self._draft.write(table_name, df, self._layouts[table_name], metrics)
        )
        self.violations += not_null_rule.take_observed(observed)
        self.figures.update(observed)

    def check_key(self, table_name: str, df: DataFrame) -> None:
        self._note_repeats(
            table_name, find_duplicate_key_values(df, _PRIMARY_KEYS[table_name])
        )

    def stage_subscribers(
        self, subscribers: DataFrame, engagement: DataFrame, policy: SunsetPolicy | None
    ) -> None:
        """Stage subscribers, refreshing their statuses if ``policy`` is given.

        Also validates the engagement primary key, since the status refresh uses the same scan.
        """
        if policy is None:
            duplicates = find_duplicate_key_values(engagement, "engagement_id")
        else:
            duplicates, openers = _find_duplicates_and_openers(
                engagement, policy.suppress_cutoff
            )
            joined = subscribers.join(openers, "subscriber_id", "left")
            subscribers = joined.withColumn("status", policy.status()).select(
                subscribers.columns
            )
        tasks = [
            partial(self.stage, "subscribers", subscribers),
            partial(self._note_repeats, "engagement", duplicates),
        ]
        run_concurrently(engagement.sparkSession, tasks)

    def _note_repeats(self, table_name: str, duplicates: DataFrame) -> None:
        count = duplicates.agg(count_duplicate_rows()).first()[0]
        self.violations.append(
            Violation(table_name, _PRIMARY_KEYS[table_name], PrimaryKey.kind, count)
        )


def _find_duplicates_and_openers(
    engagement: DataFrame, since: date
) -> tuple[DataFrame, DataFrame]:
    """Compute ``occurrences`` per duplicate ID and ``last_open`` per opener in a single scan."""
    engagement_id = col("engagement_id")
    subscriber_id = col("subscriber_id")
    is_duplicate = engagement_id.isNotNull() & (col("occurrences") > 1)
    key_stats = stored(
        engagement.withColumn(
            "subscriber_id", when(is_open_since(since), subscriber_id)
        )
        .groupingSets([[engagement_id], [subscriber_id]], engagement_id, subscriber_id)
        .agg(
            F.count("*").alias("occurrences"), F.max("open_datetime").alias("last_open")
        )
        .filter(is_duplicate | subscriber_id.isNotNull()),
        "engagement-keys",
    )
    return key_stats.filter(is_duplicate), key_stats.filter(
        subscriber_id.isNotNull()
    ).select(subscriber_id, "last_open")


def _overview_counts(table_name: str, df: DataFrame) -> list[Column]:
    if table_name == "subscribers":
        return hygiene.list_counts(df)
    return (
        funnel_counts()
        if table_name == "engagement"
        else [F.count("*").alias("send_count")]
    )
