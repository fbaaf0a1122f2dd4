"""Partition and bucket stored tables so that downstream queries scan and shuffle less data."""

import hashlib
import threading
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, year
from pyspark.sql.types import StructType

from liftgauge.functions.text import column_named
from liftgauge.sources import storage

# The partition column of month-partitioned tables, e.g. 202506. It is not exposed to readers.
MONTH = "year_month"

# Each bucket is read by a single task. Above both thresholds, that costs more than a shuffle.
HOT_BUCKET_BYTES = 1 << 30
_HOT_BUCKET_FACTOR = 4

_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_OF_FILE = r"_(\d+)\.[^/]*$"
_CATALOG_LOCK = threading.Lock()


def month_code(day: Column) -> Column:
    """Return the ``MONTH`` partition value for a date or timestamp."""
    return year(day) * 100 + F.month(day)


def is_in_months(year_month: Column, months: Collection[int | None]) -> Column:
    """Check whether a ``month_code`` is in ``months``, where None matches rows with a null date."""
    is_match = year_month.isin([month for month in months if month is not None])
    return is_match | year_month.isNull() if None in months else is_match


def parse_partition_month(partition_dir: str) -> int | None:
    """Parse the ``month_code`` from a partition path, returning None for the null partition."""
    value = partition_dir.rpartition("=")[2]
    return None if value == _NO_MONTH else int(value)


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: monthly partitions on ``months_of``, sorted buckets on ``key``.

    Partitioning lets queries prune the months they do not need. Identically bucketed tables can be
    grouped and joined on the key without a shuffle. Partitioning and bucketing are both optional.
    """

    months_of: str | None = None
    key: str | None = None
    buckets: int = 1

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition and bucket. Spark splits skewed months or keys over tasks."""
        layout_columns = {}
        if self.months_of:
            layout_columns[MONTH] = month_code(column_named(self.months_of))
        if self.key:
            layout_columns["_bucket"] = pmod(
                F.hash(column_named(self.key)), lit(self.buckets)
            )
        if conflicts := layout_columns.keys() & map(str.lower, df.columns):
            raise ValueError(
                f"this layout needs the column name {conflicts.pop()} for itself"
            )
        if not layout_columns:
            return df
        return (
            df.withColumns(layout_columns)
            .hint("rebalance", *layout_columns)
            .drop("_bucket")
        )

    def write(self, arranged_df: DataFrame, root: str, load_dir: str) -> list[str]:
        """Write to a new ``load_dir`` under ``root`` and return the folders with its data files."""
        spark = arranged_df.sparkSession
        path = f"{root}/{load_dir}"
        writer = arranged_df.write.format("parquet").option("path", path)
        if self.months_of:
            writer = writer.partitionBy(MONTH)
        if self.key:
            # Bucketed writes require a catalog table. Dropping an external table keeps its files.
            name = _catalog_name([path])
            writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(
                f"{name}_new"
            )
            spark.sql(f"DROP TABLE {name}_new")
        else:
            writer.save()
        if not self.months_of:
            return [load_dir]
        names = storage.list_names(spark, path)
        return [f"{load_dir}/{name}" for name in names if name.startswith(f"{MONTH}=")]

    def read(
        self, spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read ``folders`` under ``root``, including ``MONTH`` if the table is partitioned."""
        paths = [f"{root}/{folder}" for folder in folders]
        if self.months_of:
            schema = StructType([*schema]).add(MONTH, "integer")
        if self.key and paths and not self._has_hot_bucket(spark, paths):
            return spark.table(self._declare(spark, root, paths, schema))
        reader = spark.read.schema(schema)
        return (reader.option("basePath", root) if self.months_of else reader).parquet(
            *paths
        )

    def _declare(
        self, spark: SparkSession, root: str, paths: list[str], schema: StructType
    ) -> str:
        """Register bucketed files in the session catalog, so that no metastore is needed."""
        name = _catalog_name(paths)
        key = "`" + self.key.replace("`", "``") + "`"
        partition_by = f"PARTITIONED BY ({MONTH})" if self.months_of else ""
        with _CATALOG_LOCK:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_by} "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS "
                f"LOCATION {_quote_literal(root if self.months_of else paths[0])}"
            )
            if self.months_of:
                partitions = " ".join(
                    f"PARTITION ({MONTH} = {parse_partition_month(path) or 'NULL'}) "
                    f"LOCATION {_quote_literal(path)}"
                    for path in paths
                )
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        return name

    def _has_hot_bucket(self, spark: SparkSession, paths: list[str]) -> bool:
        """Detect bucket skew from file sizes alone. Skewed tables are read without bucketing."""
        total_bytes = sum(storage.total_size(spark, path) for path in paths)
        if total_bytes <= HOT_BUCKET_BYTES:
            return False
        files = spark.read.format("binaryFile").load(paths)
        buckets = files.groupBy(regexp_extract("path", _BUCKET_OF_FILE, 1))
        max_bytes = (
            buckets.agg(F.sum("length").alias("size")).agg(F.max("size")).first()[0]
            or 0
        )
        return max_bytes > max(
            HOT_BUCKET_BYTES, _HOT_BUCKET_FACTOR * total_bytes / self.buckets
        )


PLAIN = TableLayout()


def _catalog_name(paths: Sequence[str]) -> str:
    """Hash paths into a table name. Folders are immutable, so it always refers to the same rows."""
    digest = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
    return f"spark_catalog.default.liftgauge_{digest[:32]}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
