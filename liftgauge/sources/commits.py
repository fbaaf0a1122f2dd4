"""Parquet tables with atomic commits.

Each commit is written to its own numbered folder and becomes visible only once Spark writes the
``_SUCCESS`` marker. No atomic rename is required, so this also works on object stores. Each table
supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from liftgauge.operators.membership import split_by_keys
from liftgauge.operators.merge import latest_per_key
from liftgauge.operators.totals import union_all
from liftgauge.sources import storage
from liftgauge.sources.tables import create_small_df

COMMIT_NO = "commit_no"
SNAPSHOT_INTERVAL = 50

_APPENDED_IN = "appended_in"


class CommitFolder:
    """A folder of numbered commits, read as a single table partitioned by ``commit_no``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema

    def numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        markers = storage.find(self.spark, f"{self.path}/{COMMIT_NO}=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def latest(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        return max(self.numbers(), default=-1)

    def is_finished(self, commit_no: int) -> bool:
        """Check whether a commit has a success marker, without listing the other commits."""
        return storage.exists(self.spark, f"{self.location(commit_no)}/_SUCCESS")

    def write(self, commit_no: int, df: DataFrame) -> None:
        """Commit ``df`` as ``commit_no``, overwriting any output from an interrupted attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.location(commit_no), mode="overwrite")

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next commit and return its number."""
        commit_no = self.latest() + 1
        self.write(commit_no, df)
        return commit_no

    def read(self, commit_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, or all completed commits by default."""
        selected = self.numbers() if commit_numbers is None else commit_numbers
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.option("basePath", self.path).parquet(
            *map(self.location, selected)
        )

    def location(self, commit_no: int) -> str:
        """Return the path of a commit's Parquet folder."""
        return f"{self.path}/{COMMIT_NO}={commit_no}"


class AppendOnlyTable:
    """An append-only table with commits numbered consecutively from 0.

    Every ``fold_every`` commits, all rows are also compacted into a snapshot in a sibling folder.
    Readers load the latest snapshot and subsequent commits without listing the earlier ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, fold_every: int = SNAPSHOT_INTERVAL
    ):
        self._commits = CommitFolder(spark, path)
        self._snapshots = CommitFolder(spark, f"{self._commits.path}_folded")
        self._fold_every = fold_every

    def latest(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        snapshot_no, pending = self._parts()
        return snapshot_no + len(pending)

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next commit. Interrupted compaction is retried on the next append."""
        snapshot_no, pending = self._parts()
        commit_no = snapshot_no + len(pending) + 1
        self._commits.write(commit_no, df)
        if commit_no - snapshot_no >= self._fold_every:
            self._snapshots.write(
                commit_no, self.read().withColumnRenamed(COMMIT_NO, _APPENDED_IN)
            )

    def read(self) -> DataFrame:
        """Read all rows, each with the ``commit_no`` that added it. Requires a completed commit."""
        snapshot_no, pending = self._parts()
        if snapshot_no < 0:
            return self._commits.read(pending)
        snapshot = self._snapshots.read([snapshot_no]).drop(COMMIT_NO)
        snapshot = snapshot.withColumnRenamed(_APPENDED_IN, COMMIT_NO)
        return (
            snapshot.unionByName(self._commits.read(pending)) if pending else snapshot
        )

    def _parts(self) -> tuple[int, list[int]]:
        """Return the latest snapshot number (-1 if none) and the completed commits after it."""
        snapshot_no = self._snapshots.latest()
        return snapshot_no, list(
            takewhile(self._commits.is_finished, count(snapshot_no + 1))
        )


class KeyedTable:
    """A persistent table with one row per key, updated by upserts.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    A full snapshot is also written on the first upsert and every ``fold_every`` upserts after it,
    which bounds the read cost. Rows with the same key are deduplicated by highest ``newest_by``,
    with ties broken by the latest upsert. ``initial`` is the table's content before any upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        initial: DataFrame | None = None,
        fold_every: int = SNAPSHOT_INTERVAL,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._snapshots = CommitFolder(spark, f"{path}/snapshots", schema)
        self._changes = CommitFolder(spark, f"{path}/changes", schema)
        self._keys = list(keys)
        self._newest_by = newest_by
        self._initial = initial
        self._fold_every = fold_every

    def version(self) -> int:
        """Return the version of the latest completed upsert, or -1 if there is none."""
        return max(self._snapshots.latest(), self._changes.latest())

    def read(self) -> DataFrame:
        """Read the current rows. Later upserts do not affect the returned DataFrame."""
        snapshot = self._snapshot()
        pending = self._pending()
        if snapshot is None:
            return create_small_df(self._spark, [], self._schema.toDDL())
        if not pending:
            return snapshot.select(self._schema.names)
        # Deduplicate only the changed keys to avoid shuffling the rest of the snapshot.
        changes = self._changes.read(pending)
        changed, unchanged = split_by_keys(
            snapshot, changes.select(self._keys), changes.count()
        )
        return unchanged.unionByName(self._latest(changed, changes)).select(
            self._schema.names
        )

    def upsert(self, version: int, updates: DataFrame) -> None:
        """Upsert ``updates`` as ``version``, which must be greater than the current version.

        The batch may contain duplicate keys only if ``newest_by`` distinguishes those rows.
        """
        if version <= self.version():
            raise ValueError(f"version {version} is not newer than the stored table")
        if self._newest_by:
            updates = latest_per_key(updates, self._keys, self._newest_by)
        is_first = not self._snapshots.numbers()
        if is_first and self._initial is None:
            self._snapshots.write(version, updates.select(self._schema.names))
            return
        self._changes.write(version, updates.select(self._schema.names))
        if is_first or len(self._pending()) >= self._fold_every:
            self._snapshots.write(version, self.read())

    def superseded(self) -> list[str]:
        """Return the folders older than the latest snapshot, for a retention policy to expire."""
        snapshot_no = self._snapshots.latest()
        return [
            folder.location(commit_no)
            for folder in (self._snapshots, self._changes)
            for commit_no in folder.numbers()
            if commit_no < snapshot_no
        ]

    def _snapshot(self) -> DataFrame | None:
        snapshot_no = self._snapshots.latest()
        if snapshot_no >= 0:
            return self._snapshots.read([snapshot_no])
        return (
            None
            if self._initial is None
            else self._initial.withColumn(COMMIT_NO, lit(snapshot_no))
        )

    def _pending(self) -> list[int]:
        """Return the numbers of the change commits after the latest snapshot."""
        snapshot_no = self._snapshots.latest()
        return [
            commit_no
            for commit_no in self._changes.numbers()
            if commit_no > snapshot_no
        ]

    def _latest(self, *versions: DataFrame) -> DataFrame:
        return latest_per_key(
            union_all(versions), self._keys, [*self._newest_by, COMMIT_NO]
        )
