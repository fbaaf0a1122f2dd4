"""Star-rating aggregations over cleaned facilities, with optional filtering and grouping.

Many hospitals have no rating. A null rating is never treated as 0, and every mean is reported
with its hospital count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    desc_nulls_last,
    get,
    grouping_id,
    lit,
    struct,
    when,
)

from liftgauge.facilities.register import MEASURE_COLUMNS, TOP_RATINGS
from liftgauge.functions.rates import safe_divide
from liftgauge.operators.totals import overall, union_all

CATEGORY_COLUMNS = ("hospital_ownership", "hospital_type", "emergency_services")


def measures(*measure_names: str) -> list[Column]:
    """Return aggregate expressions for the named dashboard measures, or all five by default."""
    rating = col("overall_rating")
    agg_exprs = {
        "facility_count": F.count("*"),
        "rated_count": F.count(rating),
        "avg_rating": avg(rating),
        "top_rated_share": safe_divide(
            count_if(rating >= min(TOP_RATINGS)), F.count(rating)
        ),
        "avg_safety_measures": avg("safety_measure_count"),
    }
    return [agg_exprs[name].alias(name) for name in measure_names or agg_exprs]


def scorecard(
    facilities: DataFrame,
    *measure_names: str,
    by: Sequence[str] = (),
    slicers: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Filter facilities by all ``slicers`` and compute the named ``measures`` per ``by`` group."""
    for column, selected_values in (slicers or {}).items():
        facilities = facilities.filter(col(column).isin(list(selected_values)))
    return facilities.groupBy(*by).agg(*measures(*measure_names))


def rank_by_rating(
    facilities: DataFrame, by: str = "state", top: int | None = None
) -> DataFrame:
    """Sort groups by descending mean rating, nulls last, optionally limited to ``top`` rows."""
    ratings_df = scorecard(facilities, "rated_count", "avg_rating", by=[by])
    ranked_df = ratings_df.orderBy(desc_nulls_last("avg_rating"), by)
    return ranked_df if top is None else ranked_df.limit(top)


def count_by(facilities: DataFrame, by: str) -> DataFrame:
    """Count facilities per group, sorted by descending count."""
    return scorecard(facilities, "facility_count", by=[by]).orderBy(
        desc("facility_count")
    )


def avg_measure_counts(facilities: DataFrame, by: str = "hospital_type") -> DataFrame:
    """Compute the mean number of quality measures in each of the five measure groups."""
    avg_exprs = [
        avg(name).alias(f"avg_{name.removesuffix('_measure_count')}")
        for name in MEASURE_COLUMNS.values()
    ]
    return facilities.groupBy(by).agg(*measures("facility_count"), *avg_exprs)


def dashboard(facilities: DataFrame) -> DataFrame:
    """Compute all measures over a cube of state and hospital type, including the grand total.

    ``slice_by`` identifies the grouping set: ``all``, ``state``, ``type`` or ``state_type``. It
    distinguishes a rolled-up dimension from a null value in the data.
    """
    slice_by = get(
        lit(["state_type", "state", "type", "all"]), grouping_id().cast("int")
    )
    cube_df = facilities.cube("state", "hospital_type").agg(
        slice_by.alias("slice_by"), *measures()
    )
    # A cube over empty input has no grand total row, so merge in a default with zero counts.
    default_total_df = scorecard(facilities.filter(lit(False)))
    return (
        union_all([cube_df, default_total_df.withColumn("slice_by", lit("all"))])
        .groupBy("slice_by", "state", "hospital_type")
        .agg(*(F.max(name).alias(name) for name in default_total_df.columns))
    )


def rating_coverage(facilities: DataFrame) -> DataFrame:
    """Return a single row with the shares of rated and unrated facilities."""
    total_count = col("facility_count")
    rated_count = col("rated_count")
    return scorecard(facilities, "facility_count", "rated_count").withColumns(
        {
            "rated_share": safe_divide(rated_count, total_count),
            "unrated_share": safe_divide(total_count - rated_count, total_count),
        }
    )


def rating_distribution(facilities: DataFrame) -> DataFrame:
    """Count facilities per rating, with each rating's share of all and of rated facilities.

    Unrated facilities are grouped under a null rating.
    """
    count = col("facility_count")
    rated_count = when(col("rating").isNotNull(), count)
    counts_df = facilities.groupBy(col("overall_rating").alias("rating")).agg(
        *measures("facility_count")
    )
    totals = overall(
        counts_df, struct(F.sum(count).alias("all"), F.sum(rated_count).alias("rated"))
    )
    return (
        counts_df.withColumn("totals", totals)
        .withColumn("share_of_all", safe_divide(count, "totals.all"))
        .withColumn("share_of_rated", safe_divide(rated_count, "totals.rated"))
        .drop("totals")
    )


def category_mix(
    facilities: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the facility count and share of total per category for each of ``columns``."""
    count = col("facility_count")
    counts_df = (
        facilities.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(*measures("facility_count"))
    )
    total_count = overall(counts_df, F.sum(count) / len(columns))
    return counts_df.withColumn("facility_share", count / total_count)
