"""Atomic multi-table publishing to a versioned directory.

Each load writes its tables to separate directories under ``tables``, then commits a small manifest
under ``versions`` that lists the directories of every table. Readers rely only on the manifests, so
they never see a partial load, and files referenced by a version are immutable.

Tables and month partitions that a load does not write are carried over by reference. A store
supports a single writer at a time and any number of readers.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from liftgauge.errors import InputError
from liftgauge.functions.text import column_named
from liftgauge.runtime import configured
from liftgauge.sources import storage
from liftgauge.sources.layouts import (
    MONTH,
    PLAIN,
    TableLayout,
    month_code,
    parse_partition_month,
)

# By default, Spark uses a bucketed scan only for joins and aggregations.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


@dataclass(frozen=True)
class TableMetadata:
    """The manifest entry for one table. ``schema`` is in Spark's JSON format."""

    schema: dict
    layout: TableLayout
    folders: list[str]

    @property
    def months(self) -> dict[int | None, str]:
        """The directory of each non-empty ``month_code``, if the table is partitioned by month."""
        if not self.layout.months_of:
            return {}
        return {parse_partition_month(folder): folder for folder in self.folders}


class VersionedStore:
    """A directory of versioned tables. Version numbers start at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        names = storage.list_names(self.spark, f"{self.path}/versions")
        return sorted(
            int(name[:-5]) for name in names if re.fullmatch(r"[0-9]+\.json", name)
        )

    def open(self, number: int | None = None) -> "Version":
        """Open a version. Defaults to the latest, or an empty version 0 before the first load."""
        published = self.numbers()
        if number is None and not published:
            return Version(self, 0, {})
        number = published[-1] if number is None else number
        if number not in published:
            raise InputError(f"{self.path} has no version {number}")
        manifest = json.loads(storage.read_text(self.spark, self.marker(number)))
        entries = {
            name: TableMetadata(
                table["schema"], TableLayout(**table["layout"]), table["folders"]
            )
            for name, table in manifest.items()
        }
        return Version(self, number, entries)

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Yield a draft of the next version and publish it on exit, unless the block raises."""
        draft = Draft(self.open())
        try:
            yield draft
            if draft.number in self.numbers():
                raise InputError(
                    f"another load has published to {self.path} meanwhile; run again"
                )
        except Exception:
            draft.discard()
            raise
        manifest = {name: asdict(entry) for name, entry in draft.entries.items()}
        storage.write_atomically(
            self.spark, self.marker(draft.number), json.dumps(manifest, indent=1)
        )

    def marker(self, number: int) -> str:
        """Return the path of the manifest that marks a version as committed."""
        return f"{self.path}/versions/{number:06}.json"

    def root_of(self, name: str) -> str:
        """Return the root directory that contains all loads of a table."""
        return storage.qualify_path(self.spark, f"{self.path}/tables/{name}")


class Version:
    """A snapshot of a store's tables, unaffected by later loads."""

    def __init__(
        self, store: VersionedStore, number: int, entries: Mapping[str, TableMetadata]
    ):
        self.store = store
        self.number = number
        self.entries = dict(entries)

    def entry(self, name: str) -> TableMetadata:
        """Return a table's schema, layout and directories."""
        if name not in self.entries:
            raise InputError(
                f"table {name} has not been published to {self.store.path}"
            )
        return self.entries[name]

    def table(self, name: str, month_filter: Column | None = None) -> DataFrame:
        """Read a table. ``month_filter``, a predicate on ``layouts.MONTH``, prunes partitions."""
        entry = self.entry(name)
        root = self.store.root_of(name)
        schema = StructType.fromJson(entry.schema)
        df = entry.layout.read(self.store.spark, root, entry.folders, schema)
        filtered_df = df if month_filter is None else df.filter(month_filter)
        return filtered_df.select(*map(column_named, schema.names))


class Draft(Version):
    """An uncommitted version, visible only to its writer. Threads may write different tables."""

    def __init__(self, base: Version):
        super().__init__(base.store, base.number + 1, base.entries)
        self.base = base
        self._made: list[str] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = PLAIN,
        metrics: Sequence[Column] = (),
    ) -> dict:
        """Stage a table, replacing any existing table with the same name.

        Returns the ``metrics`` by name. These aggregates are observed during the write, so they
        need no extra scan. They run after the last shuffle, so a retried task is counted once.
        """
        prepared_df = layout.arrange(df)
        observation = Observation()
        if metrics:
            prepared_df = prepared_df.observe(observation, *metrics)
        folders = self._stage(name, prepared_df, layout)
        self.entries[name] = TableMetadata(
            df.schema.toNullable().jsonValue(), layout, folders
        )
        return observation.get if metrics else {}

    def replace_months(self, name: str, df: DataFrame) -> list[int | None]:
        """Stage an overwrite of the month partitions present in ``df`` and return those months.

        This is a dynamic partition overwrite. Spark's built-in version deletes a partition before
        moving in the new one, so a failure in between loses it. Here the manifest commit replaces
        all partitions atomically.
        """
        previous = self.entry(name)
        self.write(name, self.for_months_of(name, df), previous.layout)
        staged = self.entries[name].months
        self.entries[name] = replace(
            previous, folders=list((previous.months | staged).values())
        )
        return list(staged)

    def amend_months(
        self,
        name: str,
        months: Collection[int | None],
        retained_df: DataFrame,
        new_df: DataFrame,
    ) -> None:
        """Stage a rewrite of the given month partitions from ``retained_df`` and ``new_df``.

        Only the new rows are shuffled. Retained rows are compacted directly into one new file per
        bucket, so small files do not accumulate. Partitions left empty are dropped.
        """
        entry = self.entry(name)
        base_df = retained_df.withColumn(
            MONTH, month_code(column_named(entry.layout.months_of))
        )
        prepared_df = base_df.unionByName(entry.layout.arrange(new_df))
        with configured(retained_df.sparkSession, _BUCKETED_SCAN_SETTINGS):
            staged = self._stage(name, prepared_df, entry.layout)
        unchanged = [
            folder for month, folder in entry.months.items() if month not in months
        ]
        self.entries[name] = replace(entry, folders=unchanged + staged)

    def for_months_of(self, name: str, df: DataFrame) -> DataFrame:
        """Return ``df`` in a month-partitioned table's column order. Raises on schema mismatch."""
        entry = self.entry(name)
        column_types = {
            field.name: field.dataType for field in StructType.fromJson(entry.schema)
        }
        if not entry.layout.months_of:
            raise InputError(f"table {name} is not stored by month")
        if column_types != {
            field.name: field.dataType for field in df.schema.toNullable()
        }:
            raise InputError(
                f"the new rows differ from table {name} in their columns or types"
            )
        return df.select(*map(column_named, column_types))

    def discard(self) -> None:
        """Delete the directories staged by this draft. No published version references them."""
        for path in self._made:
            storage.remove(self.store.spark, path)

    def _stage(
        self, name: str, prepared_df: DataFrame, layout: TableLayout
    ) -> list[str]:
        root = self.store.root_of(name)
        load_dir = f"load_id=v{self.number}-{uuid.uuid4().hex[:12]}"
        self._made.append(f"{root}/{load_dir}")
        return layout.write(prepared_df, root, load_dir)


def restore_version(spark: SparkSession, store_dir: str, version: int) -> str:
    """Roll back to an earlier version by republishing its tables as the next version.

    No data is copied, and the intermediate versions remain readable.
    """
    store = VersionedStore(spark, store_dir)
    with store.draft() as draft:
        draft.entries = store.open(version).entries
    return f"version {draft.number} has the tables of version {version}"
