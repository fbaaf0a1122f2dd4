"""Steps that turn a raw export into a tidy table. Chain them with ``DataFrame.transform``."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct

from liftgauge.errors import MissingColumnsError
from liftgauge.functions.numbers import whole_number
from liftgauge.functions.text import (
    READER_NA_TOKENS,
    column_named,
    null_if_token,
    strip,
)


def require_columns(table: DataFrame, names: Collection[str]) -> DataFrame:
    """Return the table, or raise once with every name it lacks. Case matters; no job runs."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise MissingColumnsError(missing)
    return table


def select_rename(table: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Keep those columns of ``names`` that exist, in its order and under their new names."""
    present = set(table.columns)
    return table.select(
        [
            column_named(raw).alias(clean)
            for raw, clean in names.items()
            if raw in present
        ]
    )


def null_tokens(
    table: DataFrame, tokens: Sequence[str] = READER_NA_TOKENS
) -> DataFrame:
    """Turn cells that are exactly one of ``tokens`` into nulls, in every text column."""
    text_columns = [name for name, kind in table.dtypes if kind == "string"]
    return _transform_columns(
        table, text_columns, lambda cell: null_if_token(cell, tokens)
    )


def trim_text(table: DataFrame, columns: Collection[str]) -> DataFrame:
    """Strip Unicode white space from ``columns``. Absent columns are skipped."""
    return _transform_columns(table, columns, strip)


def coerce_integer(table: DataFrame, columns: Collection[str]) -> DataFrame:
    """Read text ``columns`` as integers. Junk and fractions become null, never 0."""
    return _transform_columns(trim_text(table, columns), columns, whole_number)


def membership_flag(
    table: DataFrame, flag: str, column: str, values: Sequence
) -> DataFrame:
    """Add ``flag``: whether ``column`` is one of ``values``. It is false for a null."""
    return table.withColumn(
        flag, coalesce(column_named(column).isin(*values), lit(False))
    )


def drop_null_keys(table: DataFrame, key: str) -> DataFrame:
    """Drop the rows without a key. An empty string is a key."""
    return table.filter(column_named(key).isNotNull())


def keep_first(table: DataFrame, key: str, position: str) -> DataFrame:
    """One row per key: the one with the lowest ``position``, which must be unique.

    This is an aggregate, so a key with very many rows shrinks to one per task before the shuffle.
    """
    first = min_by(struct("*"), position).alias("first")
    return table.groupBy(column_named(key)).agg(first).select("first.*")


def vertical_split(
    table: DataFrame, key: str, groups: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Cut a wide table into named narrow ones, which join back one to one on ``key``."""
    return {name: table.select(key, *columns) for name, columns in groups.items()}


def _transform_columns(
    table: DataFrame, columns: Collection[str], change: Callable[[Column], Column]
) -> DataFrame:
    return table.withColumns(
        {name: change(column_named(name)) for name in table.columns if name in columns}
    )
