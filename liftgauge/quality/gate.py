"""Quality gate that audits each landed CSV file and loads only the accepted ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, map_from_arrays

from liftgauge.operators.joins import join_dimension
from liftgauge.quality.file_audit import audit_files
from liftgauge.quality.grading import DEFAULT_THRESHOLDS, Grade, Thresholds
from liftgauge.runtime import checkpoint
from liftgauge.sources.commits import SNAPSHOT_INTERVAL, CommitFolder, AppendOnlyTable
from liftgauge.sources.landed_files import read_contents, read_deliveries


class QualityGate:
    """Loads records from PASS and REVIEW files into a target table, at most once per delivery.

    Records are written first and become visible once the verdicts are committed under the same
    version. An interrupted load therefore exposes no partial data, and the next load reprocesses
    its files. Verdicts are compacted every ``fold_every`` loads to limit the directories read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        fold_every: int = SNAPSHOT_INTERVAL,
    ):
        self._verdicts = AppendOnlyTable(spark, f"{path}/verdicts", fold_every)
        self._records = CommitFolder(spark, f"{path}/records")
        self._thresholds = thresholds

    def load(self, files_df: DataFrame) -> None:
        """Audit files with a new ``file_id`` and load the accepted ones.

        ``files_df`` either has a ``content`` column or lists deliveries. Files that were already
        processed are not opened or parsed.
        """
        version = self._verdicts.latest() + 1
        if version > 0:
            files_df = files_df.join(self.verdicts(), "file_id", "left_anti")
            if files_df.isEmpty():
                return
        records_df = (
            read_contents(files_df)
            if "content" in files_df.columns
            else read_deliveries(files_df)
        )
        verdicts_df = checkpoint(
            audit_files(records_df, thresholds=self._thresholds)
            .withColumn("reasons", col("findings.reason"))
            .select("file_id", "verdict", "exit_code", "row_count", "reasons")
        )
        accepted_ids_df = verdicts_df.filter(_is_accepted()).select("file_id")
        cells = map_from_arrays("header", "cells").alias("cells")
        accepted_df = join_dimension(
            records_df, accepted_ids_df, "file_id", spread_by="record_no"
        )
        self._records.write(version, accepted_df.select("file_id", "record_no", cells))
        self._verdicts.append(verdicts_df)

    def exists(self) -> bool:
        """Return whether any load has been committed, meaning the tables can be read."""
        return self._verdicts.latest() >= 0

    def verdicts(self) -> DataFrame:
        """Return each delivery's ``verdict``, ``exit_code``, ``row_count`` and ``reasons``."""
        return self._verdicts.read()

    def records(self) -> DataFrame:
        """Read the target table. File schemas vary, so ``cells`` maps column names to values."""
        return self._records.read(range(self._verdicts.latest() + 1))

    def held(self) -> DataFrame:
        """Return FAIL and ERROR deliveries with their reasons. Rejected files are not moved."""
        return self.verdicts().filter(~_is_accepted())

    def ledger(self) -> DataFrame:
        """Return each file's verdict with ``rows_loaded``, its row count in the target table."""
        counts_df = (
            self.records().groupBy("file_id").agg(count("*").alias("rows_loaded"))
        )
        return (
            self.verdicts()
            .join(counts_df, "file_id", "left")
            .fillna({"rows_loaded": 0})
            .select("file_id", "verdict", "exit_code", "row_count", "rows_loaded")
        )


def _is_accepted() -> Column:
    return col("verdict").isin(Grade.PASS.name, Grade.REVIEW.name)
