"""Streaming quality gate for incoming files.

The gate's verdict table tracks which files have been loaded, so replaying a batch after a restart
is idempotent and late files are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from liftgauge.quality.gate import QualityGate
from liftgauge.sources.landed_files import as_deliveries, list_deliveries
from liftgauge.sources.tables import create_small_df
from liftgauge.streaming.live_table import UNBOUNDED_AGE

SWEEP_INTERVAL_SECONDS = 60


def gate_contents(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Run the gate on a stream's available ``file_id`` and ``content`` rows; return the ledger."""
    spark = files_df.sparkSession
    writer = _create_stream_writer(files_df, output_dir).foreachBatch(
        lambda batch_df, _: QualityGate(batch_df.sparkSession, output_dir).load(
            batch_df
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    gate = QualityGate(spark, output_dir)
    if not gate.exists():
        gate.load(create_small_df(spark, [], files_df.schema.toDDL()))
    return gate.ledger()


def keep_gating(
    spark: SparkSession, landing_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Stream a landing directory through the quality gate, resuming from the last checkpoint."""
    folder_gate = FolderQualityGate(spark, landing_dir, output_dir)
    if every is None:
        return folder_gate.catch_up()
    folder_gate.follow(every).awaitTermination()
    return folder_gate.gate.ledger()


class FolderQualityGate:
    """Streams the CSV files in a landing directory through the quality gate.

    Spark's file source detects new file names but skips empty files, hidden files and files
    redelivered under an existing name. A periodic directory sweep picks those up. Write each file
    with a different extension and rename it when complete, or the partial file is ingested as a
    separate delivery.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        self.gate = QualityGate(spark, output_dir)
        self._spark = spark
        self._landing_dir = landing_dir
        self._output_dir = output_dir

    def catch_up(self) -> DataFrame:
        """Process all files that have landed since the last run, stop, and return the ledger."""
        self._stream(SWEEP_INTERVAL_SECONDS).trigger(
            availableNow=True
        ).start().awaitTermination()
        self._sweep()
        return self.gate.ledger()

    def follow(
        self, every: str = "10 seconds", sweep_seconds: int = SWEEP_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Process new files until the returned query is stopped."""
        return self._stream(sweep_seconds).trigger(processingTime=every).start()

    def _stream(self, sweep_seconds: int) -> DataStreamWriter:
        # Only metadata columns are selected, so this source never opens a file.
        files_df = (
            self._spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .load(
                self._landing_dir,
                pathGlobFilter="*.[cC][sS][vV]",
                maxFileAge=UNBOUNDED_AGE,
            )
            .select("path", "length", unix_millis("modificationTime"))
            .toDF("path", "size", "modified")
        )
        rate_df = self._spark.readStream.format("rate").load()
        sweep_ticks_df = rate_df.filter(col("value") % sweep_seconds == 0)
        events_df = files_df.unionByName(
            sweep_ticks_df.select(), allowMissingColumns=True
        )
        return _create_stream_writer(events_df, self._output_dir).foreachBatch(
            self._take_up
        )

    def _take_up(self, events_df: DataFrame, _batch_id: int) -> None:
        """Process a micro-batch. Only new files cause writes, so storage is constant while idle."""
        file_count, event_count = events_df.agg(count("path"), count("*")).first()
        if event_count > file_count:
            self._sweep()
        elif file_count:
            QualityGate(events_df.sparkSession, self._output_dir).load(
                as_deliveries(events_df)
            )

    def _sweep(self) -> None:
        self.gate.load(list_deliveries(self._spark, self._landing_dir))


def _create_stream_writer(stream_df: DataFrame, output_dir: str) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
