"""Joins that preserve parallelism: salted skew joins, range joins and size-checked broadcasts."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from liftgauge.functions.dates import month_number
from liftgauge.functions.sketches import frequent_values
from liftgauge.functions.text import column_named
from liftgauge.operators.totals import overall
from liftgauge.runtime import checkpoint, shuffle_partitions

# A million rows with a few numeric columns take tens of megabytes when broadcast.
BROADCAST_ROWS = 1_000_000
_NARROW_ROW_BYTES = 48

# A key is hot if it has at least this many rows and would also fill half a shuffle partition.
HOT_ROWS = 10_000
_SKETCHED_KEYS = 500
# Expected sampled rows for a key at the hot threshold, which estimates its count to about 10%.
_SAMPLED_HOT_ROWS = 100
# Salt buckets are much smaller than partitions because several will hash to the same partition.
_LANES_PER_PARTITION = 16
_MOST_LANES_PER_MONTH = 256


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    nulls_match: bool = False,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting hot keys to avoid skew.

    The join keys are scanned first to detect hot keys. Their rows are salted across partitions by
    ``spread_by``, a high-cardinality column, and only their matches in ``table`` are replicated.
    The result is the same as for an unsalted join.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    ``counted_on``.
    """
    key_hash = xxhash64(
        *(column_named(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    salt_counts = _hot_key_salt_counts(
        rows if counted_on is None else counted_on, key_hash
    )
    if salt_counts:
        rows, table = (side.withColumn("_lane", key_hash) for side in (rows, table))
        num_salts = _salt_count("_lane", salt_counts)
        rows = rows.withColumn("_lane", pmod(F.hash(spread_by), num_salts))
        table = table.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
        keys = [*keys, "_lane"]
    if not nulls_match:
        return rows.join(table, list(keys), how).drop("_lane")
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    cond = [column_named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), cond, how).drop(
        "_lane", *aliases.values()
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join a dimension table, broadcasting it if small and using ``skew_join`` otherwise.

    The dimension is scanned to estimate its size, so it should be cheap to compute. String and
    binary columns are measured in bytes, so a few very wide rows are not treated as a small table.
    """
    byte_lengths = [
        coalesce(octet_length(column_named(name)), lit(0)).cast("bigint")
        for name, dtype in dimension.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = (
        dimension.agg(F.sum(sum(byte_lengths, lit(_NARROW_ROW_BYTES)))).first()[0] or 0
    )
    equivalent_rows = math.ceil(size_bytes / _NARROW_ROW_BYTES)
    return join_counted(
        rows,
        dimension,
        equivalent_rows,
        [key],
        spread_by=spread_by,
        how=how,
        counted_on=counted_on,
    )


def join_counted(
    rows: DataFrame,
    table: DataFrame,
    row_count: int,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow table of ``row_count`` rows by broadcast if small, else with ``skew_join``."""
    if row_count <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    return skew_join(
        rows, table, keys, spread_by=spread_by, how=how, counted_on=counted_on
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast threshold.

    Spark cannot tell at planning time that an aggregate of a large table is small. By the time
    runtime statistics are available, the other side of the join is already being shuffled.
    """
    return broadcast(table) if row_count <= BROADCAST_ROWS else table


def join_on_or_before(
    rows: DataFrame, row_date_col: str, events: DataFrame, event_date_col: str
) -> DataFrame:
    """Join each event to the rows dated on or before it.

    An inequality alone would require a nested loop join. Exploding each event over the months from
    the earliest row to the event date turns it into an equi-join. The exploded events are broadcast
    if small. Otherwise the month key is salted, since it has low cardinality and may be skewed.
    """
    last_month = month_number(event_date_col)
    by_month = checkpoint(
        events.withColumn(
            "_first_month", overall(rows, month_number(F.min(row_date_col)))
        )
        .filter(col("_first_month") <= last_month)
        .select(
            *events.columns,
            explode(sequence("_first_month", last_month)).alias("_month"),
        )
    )
    partitions = shuffle_partitions(rows.sparkSession)
    binned = rows.withColumn("_month", month_number(row_date_col))
    if by_month.count() <= BROADCAST_ROWS:
        # The join fans out, so repartition even if the input fits in a single split.
        joined = binned.repartition(partitions, *rows.columns).join(
            broadcast(by_month), "_month"
        )
    else:
        salts = min(partitions, _MOST_LANES_PER_MONTH)
        replicated = by_month.withColumn(
            "_lane", explode(sequence(lit(0), lit(salts - 1)))
        )
        salted = binned.withColumn("_lane", pmod(F.hash(*rows.columns), lit(salts)))
        # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast.
        joined = salted.join(replicated.hint("merge"), ["_month", "_lane"])
    return joined.filter(col(row_date_col) <= col(event_date_col)).drop(
        "_month", "_lane"
    )


def _hot_key_salt_counts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key hash to its number of salts. There are at most two hot keys per partition.

    A frequent-items sketch finds hot keys without shuffling rows. If there could be more than the
    sketch can resolve, counts are estimated from a sample of a few hundred rows per partition,
    which affects only the query plan. Salt counts are proportional to each key's share of the rows,
    so the partition count bounds their total.
    """
    top_keys, total = rows.agg(
        frequent_values(key_hash, _SKETCHED_KEYS), F.count("*")
    ).first()
    partitions = shuffle_partitions(rows.sparkSession)
    hot_threshold = max(HOT_ROWS, total / partitions / 2)
    if total > _SKETCHED_KEYS * hot_threshold:
        fraction = min(_SAMPLED_HOT_ROWS / hot_threshold, 1.0)
        sampled = rows.select(key_hash.alias("value")).sample(fraction, seed=0)
        estimates = sampled.groupBy("value").agg(
            (F.count("*") / fraction).alias("rows")
        )
        top_keys = estimates.filter(col("rows") >= hot_threshold).collect()
    return {
        key: math.ceil(_LANES_PER_PARTITION * partitions * count / total)
        for key, count in top_keys
        if count >= hot_threshold
    }


def _salt_count(name: str, salt_counts: Mapping[int, int]) -> Column:
    """Return the salt count for the key hash in column ``name``, or 1 if the key is not hot.

    Counts are rounded up to a power of two, so each row needs only a few set lookups regardless of
    the number of hot keys.
    """
    groups = defaultdict(list)
    for key_hash, count in salt_counts.items():
        groups[1 << (count - 1).bit_length()].append(f"{key_hash}L")
    cases = (
        f"WHEN {name} IN ({', '.join(keys)}) THEN {count}"
        for count, keys in groups.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")
