"""Streaming upserts into a stored table, with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftgauge.errors import InputError
from liftgauge.runtime import PARTITIONS_SETTING, shuffle_partitions
from liftgauge.sources import storage
from liftgauge.sources.commits import KeyedTable
from liftgauge.sources.tables import SCHEMAS

# By default, Spark ignores late files that are over a week older than the newest file.
UNBOUNDED_AGE = "36500d"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table from ``data_dir`` using its declared schema. Each new file is read once."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNBOUNDED_AGE
    )
    # Use a glob so the path can match either a single file or a directory of part files.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


class LiveTable:
    """Upserts a stream of changed rows into a ``KeyedTable``.

    ``changes_df`` is usually a streaming aggregation that emits the updated groups in each batch.
    ``to_rows`` transforms a batch into table rows when needed. Set ``large_state`` if the state
    grows with the data: it is then kept on disk in RocksDB, unless the session sets a state store.

    The checkpoint is stored alongside the table. Each batch ID becomes the table's version number,
    so a batch replayed after a restart is detected and not applied twice.
    """

    def __init__(
        self,
        changes_df: DataFrame,
        table: KeyedTable,
        *,
        to_rows: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        large_state: bool = False,
    ):
        self._changes = changes_df
        self._table = table
        self._checkpoint = f"{table.path}/checkpoint"
        self._to_rows = to_rows
        self._defaults = {
            PARTITIONS_SETTING: str(shuffle_partitions(changes_df.sparkSession)),
            **(_ROCKSDB_STATE_SETTINGS if large_state else {}),
        }

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self._changes.sparkSession
        if self._table.version() >= 0 and not storage.find(spark, self._checkpoint):
            raise InputError(f"the table cannot be resumed without {self._checkpoint}")
        writer = (
            self._changes.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._apply)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the config can be restored immediately.
        with _defaults(spark, self._defaults):
            return writer.start()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._table.version()
        if batch_id == version + 1:
            self._table.upsert(batch_id, self._to_rows(batch_df))
        elif batch_id == version:
            # This batch is already committed, but Spark must still run it to update its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise InputError(
                f"{self._checkpoint} is at batch {batch_id}, the table at {version}"
            )


@contextmanager
def _defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
