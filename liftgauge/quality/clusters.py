"""Cluster rows linked by shared identifiers, so each group of duplicates is reviewed once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    when,
)

from liftgauge.functions.text import column_named, is_missing, strip
from liftgauge.operators.components import connected_components
from liftgauge.operators.joins import skew_join
from liftgauge.runtime import checkpoint


def find_duplicate_clusters(
    table: DataFrame, id_cols: tuple[str, str], position_col: str
) -> DataFrame:
    """Return each row's ``cluster_id`` (the lowest position in its cluster) and ``cluster_size``.

    Rows are linked if they match on either identifier, ignoring case and surrounding whitespace.
    Missing values never match. A cluster is a connected component of these links.

    Row pairs are never generated. Each value is represented by its first row, and each row is one
    edge between the representatives of its two values. This leaves few nontrivial components.
    """
    edges = _build_edges(table, id_cols, position_col)
    components = connected_components(edges).toDF("a", "cluster_id")
    groups = checkpoint(
        edges.groupBy("a")
        .count()
        .join(components, "a", "left")
        .filter((col("count") > 1) | col("cluster_id").isNotNull())
        .withColumn("cluster_id", coalesce("cluster_id", "a"))
    )
    cluster_sizes = groups.groupBy("cluster_id").agg(
        F.sum("count").alias("cluster_size")
    )
    groups_with_size = skew_join(groups, cluster_sizes, ["cluster_id"], spread_by="a")
    return skew_join(edges, groups_with_size, ["a"], spread_by="row").select(
        col("row").alias(position_col),
        coalesce("cluster_id", "row").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_edges(
    table: DataFrame, id_cols: tuple[str, str], position_col: str
) -> DataFrame:
    """Build an edge per ``row`` between the first rows that share each of its identifiers.

    ``a`` is the lower endpoint and ``b`` the higher. If no identifier is shared, ``a`` is ``row``.
    """
    normalized = checkpoint(
        table.select(
            col(position_col).alias("row"),
            *(
                _normalize_identifier(name).alias(key)
                for name, key in zip(id_cols, "ab", strict=True)
            ),
        )
    )
    linked = normalized
    for key in "ab":
        shared_ids = (
            normalized.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("row").alias(f"first_{key}"), count("*").alias("count"))
            .filter(col("count") > 1)
        )
        linked = skew_join(
            linked,
            shared_ids.drop("count"),
            [key],
            spread_by="row",
            counted_on=normalized,
        )
    return checkpoint(
        linked.select(
            "row",
            least("first_a", "first_b", "row").alias("a"),
            greatest("first_a", "first_b").alias("b"),
        )
    )


def _normalize_identifier(name: str) -> Column:
    text = column_named(name)
    return when(~is_missing(text), lower(strip(text)))
