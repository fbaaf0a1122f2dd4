"""Grand totals, running totals and ranks that avoid moving a large table to a single partition."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row, computing them in parallel without a join."""
    combined = union_all(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in row-level expressions.

    If ``df`` is a grouped result that the outer query also reads, Spark reuses its shuffle instead
    of scanning the input again.
    """
    return df.agg(aggregate).scalar()


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    blocks: Sequence[str],
    within: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each ``by`` group as ``output_col``.

    Rows are ordered by ``blocks``, then ``within``; together these must be unique and non-null.
    Each block is summed independently, and only one subtotal per block goes through the group-wide
    window, so groups can be arbitrarily large as long as the number of blocks is modest.
    """
    keys = [*by, *blocks]
    block_window = Window.partitionBy(*by).orderBy(*blocks)
    row_window = Window.partitionBy(*keys).orderBy(*within)
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *keys,
            _exclusive_prefix_sum(col("_subtotal"), block_window).alias("_offset"),
        )
    )
    return (
        df.join(offsets, keys)
        .withColumn(
            output_col, col("_offset") + _exclusive_prefix_sum(value, row_window)
        )
        .drop("_offset")
    )


def with_rank(df: DataFrame, rank_col: str, score: str) -> DataFrame:
    """Add the rank by descending ``score`` as ``rank_col``. Ties leave gaps, as in SQL ``RANK``.

    Only distinct scores are sorted. The score should be non-null and have bounded cardinality, such
    as a rounded percentage.
    """
    num_higher = _exclusive_prefix_sum(col("count"), Window.orderBy(desc(score)))
    ranks = (
        df.groupBy(score)
        .count()
        .select(score, (num_higher + 1).cast("int").alias(rank_col))
    )
    return df.join(ranks, score)


def first_per_group(
    df: DataFrame,
    rank_col: str,
    limit: int,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _exclusive_prefix_sum(value: Column, order: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
