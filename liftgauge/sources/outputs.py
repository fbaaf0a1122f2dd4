"""Write a job's named results to its output folder."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from liftgauge.errors import InputError
from liftgauge.runtime import run_concurrently
from liftgauge.sources import storage
from liftgauge.sources.csv_files import WRITE_OPTIONS, read_written_csv
from liftgauge.sources.tables import create_small_df, table_path
from liftgauge.sources.versions import Version, VersionedStore


class OutputFolder:
    """Writes each result by name, overwriting the output of any previous or interrupted run.

    Nothing else in the folder is modified. ``inputs`` are the paths that the job reads. A write
    that would overwrite one of them is rejected, since Spark would delete it before reading it.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self._inputs = [storage.qualify_path(spark, source) for source in inputs]

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and return the table read back from storage."""
        path = self._apart_from_inputs(table_path(self.path, name))
        if name in self._published.entries:
            raise InputError(
                f"{self.path} has a published table {name}, which would hide this one"
            )
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return them, read back from storage."""
        for name in tables:
            self._apart_from_inputs(table_path(self.path, name))
        writes = [partial(self.write_table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def publish_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically publish related tables as the folder's next version, and return them.

        Readers continue to see the complete previous version unless and until all writes succeed.
        """
        with VersionedStore(self.spark, self.path).draft() as draft:
            run_concurrently(
                self.spark, [partial(draft.write, *item) for item in tables.items()]
            )
        self._published = draft
        return {name: draft.table(name) for name in tables}

    def withdraw(self, name: str) -> None:
        """Empty a previous run's table, if any, so that stale data is not mistaken for current."""
        path = table_path(self.path, name)
        if storage.exists(self.spark, path) and not self._holds_input(path):
            self.write_table(name, create_small_df(self.spark, [], "withdrawn boolean"))

    def table_names(self, folder: str) -> list[str]:
        """List the table names in a subfolder, in the form that ``write_table`` accepts."""
        paths = storage.find(self.spark, table_path(self.path, f"{folder}/*"))
        return [
            f"{folder}/{path.rpartition('/')[2].removesuffix('.parquet')}"
            for path in paths
        ]

    def csv_path(self, name: str) -> str:
        """Return the folder where ``write_csv`` writes the part files for ``name``."""
        return f"{self.path}/{name}.csv"

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write UTF-8 CSV (header, doubled quotes, nulls as empty fields) and return its path."""
        path = self._apart_from_inputs(self.csv_path(name))
        df.write.csv(path, mode="overwrite", **WRITE_OPTIONS)
        return path

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` with ``write_csv`` and read it back with its original schema."""
        return read_written_csv(self.spark, self.write_csv(name, df), df.schema)

    def write_text(self, file_name: str, text: str) -> str:
        """Write a small text file and return its path."""
        path = self._apart_from_inputs(f"{self.path}/{file_name}")
        storage.write_text(self.spark, path, text)
        return path

    @cached_property
    def _published(self) -> Version:
        return VersionedStore(self.spark, self.path).open()

    def _apart_from_inputs(self, path: str) -> str:
        if self._holds_input(path):
            raise InputError(
                f"{path} holds an input of this job; choose another output folder"
            )
        return path

    def _holds_input(self, path: str) -> bool:
        target = storage.qualify_path(self.spark, path)
        return any(f"{source}/".startswith(f"{target}/") for source in self._inputs)
