"""Split CSV files of any size into records in parallel, with support for multiline fields.

A file split cannot tell on its own whether it starts inside a quoted field. A first pass therefore
counts and validates its lines under both assumptions, producing one summary row per split. These
rows resolve the state: a split starts inside quotes if and only if an odd number of quotes precede
it. Records are then read from the source files using the same byte ranges. No data is copied, and
no line leaves the JVM.

Only the lines of multiline records are shuffled, and only for files with valid quoting, so an
unmatched quote never pulls the rest of its file into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count_if,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from liftgauge.functions.csv_text import (
    has_odd_quotes,
    is_well_formed_line,
    split_fields,
)
from liftgauge.operators.joins import broadcast_if_small
from liftgauge.operators.totals import union_all
from liftgauge.runtime import new_run_folder, create_isolated_session
from liftgauge.sources import storage
from liftgauge.sources.tables import create_small_df

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_MASK = (1 << 33) - 1
_RESOLVED_SPLIT_SCHEMA = (
    "split bigint, first_row bigint, last_row bigint, inverted boolean, shift bigint, "
    "file_no bigint"
)


class ScannedFile(NamedTuple):
    """Metadata for a non-empty file, numbered in path order. ``broken`` flags malformed quoting."""

    file_no: int
    path: str
    size: int
    modified: int
    broken: bool


@dataclass(frozen=True)
class CsvScan:
    """The scanned files and the records of those with valid quoting.

    ``parts`` holds the single-line records, followed by the multiline records if there are any.
    """

    files: list[ScannedFile]
    parts: list[DataFrame]

    @property
    def records(self) -> DataFrame:
        """All records, with ``file_no``, ``record_no`` (0 for the header) and raw ``record``."""
        return union_all(self.parts)

    def any_header(self) -> list[str] | None:
        """Return the column names from any one file's header, reading as little as possible."""
        for part in self.parts:
            if (
                header_row := part.filter("record_no = 0")
                .select(split_fields(col("record")))
                .first()
            ):
                return header_row[0]
        return None

    def is_current(self) -> bool:
        """Check that every file's size and modification time are unchanged since the scan."""
        signatures = storage.get_file_signatures(
            self.parts[0].sparkSession, (file.path for file in self.files)
        )
        return signatures == [(file.size, file.modified) for file in self.files]


def scan_csv(spark: SparkSession, paths: Sequence[str]) -> CsvScan:
    """Scan CSV files, folders or globs. Accepts LF or CRLF line endings and skips empty records.

    The files must not change while the records are in use.
    """
    lines = _read_numbered_lines(
        _create_fixed_split_session(spark, frozenset(spark.conf.getAll.items())), paths
    )
    # Safe to collect: one row per split, no more than Spark already lists to plan the scan.
    splits = _summarize_splits(lines).collect()
    files, resolved = _resolve_splits(splits)
    splits_df = broadcast_if_small(
        create_small_df(spark, resolved, _RESOLVED_SPLIT_SCHEMA), len(resolved)
    )

    in_scanned_range = col("row").between(col("first_row"), col("last_row"))
    file_changed_error = raise_error("a CSV file changed while it was read")
    in_quotes = col("flipped") != col("inverted")
    records_started = when(col("inverted"), col("begun_flipped")).otherwise(
        col("begun_unflipped")
    )
    indexed_lines = (
        splits_df.join(lines, "split", "right")
        .filter(
            when(in_scanned_range, col("file_no").isNotNull()).otherwise(
                file_changed_error
            )
        )
        .withColumn("record_no", col("shift") + records_started - in_quotes.cast("int"))
        .withColumn("is_part", col("odd") | in_quotes)
    )
    record_key = ["file_no", "record_no"]
    parts = [indexed_lines.filter(~col("is_part") & col("filled"))]
    if any(split.flips for split in splits):
        sorted_lines = sort_array(collect_list(struct("first_byte", "row", "line")))[
            "line"
        ]
        multiline_record = array_join(sorted_lines, "\n").alias("line")
        parts.append(
            indexed_lines.filter("is_part").groupBy(record_key).agg(multiline_record)
        )
    text = regexp_replace("line", r"\r\z", "")
    text = when(col("line").endswith("\r"), text).otherwise(col("line"))
    return CsvScan(
        files, [part.select(*record_key, text.alias("record")) for part in parts]
    )


def ensure_visible_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of a scratch copy if Spark would skip the file as hidden."""
    name = path.rpartition("/")[2]
    if not (name.startswith(("_", ".")) and storage.is_file(spark, path)):
        return path
    return storage.copy(spark, path, f"{new_run_folder(spark, 'unhidden')}/copy{name}")


@lru_cache(maxsize=4)
def _create_fixed_split_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Create a session with pinned settings so that file splits are stable across jobs.

    Spark recomputes file splits for every job from the settings of the session that opened the
    table and, unless those override it, from the cluster's current core count.
    """
    min_partitions = dict(settings).get(
        _MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
    )
    return create_isolated_session(spark, {_MIN_PARTITIONS_SETTING: min_partitions})


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with running counts over the preceding lines in its partition.

    ``flipped`` is true if those lines contain an odd number of quotes. The ``begun`` columns count
    the non-empty ones for each quote parity, since records start at only one of the two parities.
    """
    line = col("value")
    metadata = col("_metadata")
    non_empty = col("filled")
    odd_parity = col("flipped")
    lines = spark.read.text(list(paths), lineSep="\n").select(
        line.alias("line"),
        metadata.file_path.alias("path"),
        metadata.file_size.alias("size"),
        unix_millis(metadata.file_modification_time).alias("modified"),
        metadata.file_block_start.alias("first_byte"),
        xxhash64(
            metadata.file_path, metadata.file_block_start, metadata.file_block_length
        ).alias("split"),
        _evaluation_counter().alias("row"),
        has_odd_quotes(line).alias("odd"),
        (~line.isin("", "\r")).alias("filled"),
        is_well_formed_line(line, starts_inside=False).alias("sound_outside"),
        is_well_formed_line(line, starts_inside=True).alias("sound_inside"),
    )
    return (
        lines.withColumn("earlier_flips", _count_preceding_rows(col("odd")))
        .withColumn("flipped", col("earlier_flips") % 2 == 1)
        .withColumn("begun_unflipped", _count_preceding_rows(non_empty & ~odd_parity))
        .withColumn("begun_flipped", _count_preceding_rows(non_empty & odd_parity))
    )


def _count_preceding_rows(condition: Column) -> Column:
    """Count the preceding rows in the partition that match ``condition``.

    A window function would shuffle every line. Instead, each branch has its own counter, which
    increments only for rows that take that branch.
    """
    return when(condition, _evaluation_counter()).otherwise(
        col("row") - _evaluation_counter()
    )


def _evaluation_counter() -> Column:
    return monotonically_increasing_id().bitwiseAND(_ROW_MASK)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Aggregate the lines into one summary row per split.

    Each array holds two values: one assuming records start at even quote parity, and one at odd.
    """
    parities = ~col("flipped"), col("flipped")

    def all_well_formed(outside_quotes: Column) -> Column:
        return F.min(
            when(outside_quotes, col("sound_outside")).otherwise(col("sound_inside"))
        )

    return lines.groupBy("path", "size", "modified", "first_byte", "split").agg(
        F.min("row").alias("first_row"),
        F.max("row").alias("last_row"),
        (F.min("earlier_flips") % 2 == 1).alias("starts_flipped"),
        count_if("odd").alias("flips"),
        array(F.min("begun_unflipped"), F.min("begun_flipped")).alias("begun_before"),
        array(*(count_if(col("filled") & parity) for parity in parities)).alias(
            "begun"
        ),
        array(*map(all_well_formed, parities)).alias("sound"),
    )


def _resolve_splits(splits: Sequence[Row]) -> tuple[list[ScannedFile], list[tuple]]:
    """Return the files, and each split's quote parity correction (``inverted``) and record offset.

    Splits of a malformed file have a null ``file_no``.
    """
    files, resolved = [], []
    for (path, *signature), file_splits in groupby(
        sorted(splits), lambda split: split[:3]
    ):
        split_states, in_quotes, record_count, well_formed = [], False, 0, True
        for split in file_splits:
            inverted = in_quotes != split.starts_flipped
            offset = record_count - split.begun_before[inverted]
            split_states.append(
                (split.split, split.first_row, split.last_row, inverted, offset)
            )
            record_count += split.begun[inverted]
            well_formed &= split.sound[inverted]
            in_quotes ^= split.flips % 2 == 1
        file = ScannedFile(
            len(files), unquote(path), *signature, broken=in_quotes or not well_formed
        )
        files.append(file)
        resolved += [
            (*state, None if file.broken else file.file_no) for state in split_states
        ]
    return files, resolved
