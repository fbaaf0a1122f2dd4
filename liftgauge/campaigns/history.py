"""Campaign history partitioned by month, with partition overwrites for restated exports.

The store is a regular data directory, so every campaign query can run on it.
``DataFolder.between`` uses partition pruning to read only the months in a date range.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.types import StructType

from liftgauge.functions.dates import month_label, month_start
from liftgauge.functions.numbers import nan_to_null
from liftgauge.operators.totals import union_with_label
from liftgauge.runtime import run_concurrently
from liftgauge.sources.landed_files import rejected_files, cast_records
from liftgauge.sources.layouts import MONTH, TableLayout, is_in_months, month_code
from liftgauge.sources.tables import SCHEMAS, as_declared
from liftgauge.sources.versions import Version, VersionedStore

HISTORY = "campaign_rows"


def store_history(lines: DataFrame, store_dir: str) -> DataFrame:
    """Overwrite the full history and return it. Undated rows go to the null month partition."""
    with VersionedStore(lines.sparkSession, store_dir).draft() as draft:
        draft.write(HISTORY, as_declared(lines, HISTORY), TableLayout(months_of="date"))
    return draft.table(HISTORY)


def overwrite_month_partitions(records: DataFrame, store_dir: str) -> DataFrame:
    """Overwrite the month partitions covered by the landed records.

    Other partitions are unchanged. Rejected input is listed with a reason in ``rejected_files`` and
    ``undated_records``. All writes commit atomically, and reloading a delivery is idempotent.
    Returns the result of ``summarise_month_changes``.
    """
    spark = records.sparkSession
    columns = StructType.fromDDL(SCHEMAS[HISTORY]).names
    campaign_rows = cast_records(records, SCHEMAS[HISTORY])
    has_date = col("date").isNotNull()
    undated_rows = campaign_rows.filter(~has_date).withColumn(
        "reason", lit("no readable date")
    )
    with VersionedStore(spark, store_dir).draft() as draft:
        write_tasks = [
            partial(
                draft.replace_months,
                HISTORY,
                campaign_rows.filter(has_date).select(columns),
            ),
            partial(draft.write, "undated_records", undated_rows),
            partial(draft.write, "rejected_files", rejected_files(records, columns)),
        ]
        run_concurrently(spark, write_tasks)
    return summarise_month_changes(draft.base, draft)


def summarise_month_changes(before: Version, after: Version) -> DataFrame:
    """Return totals and the load action (``added``, ``replaced``, ``kept``) per month in ``after``.

    Only replaced partitions are read from ``before``. Null and NaN amounts are ignored.
    """
    old_months = before.entry(HISTORY).months
    new_months = after.entry(HISTORY).months
    added = [month for month in new_months if month not in old_months]
    replaced = [
        month
        for month in new_months
        if old_months.get(month, new_months[month]) != new_months[month]
    ]
    snapshots = {
        "before": before.table(HISTORY, is_in_months(col(MONTH), replaced)),
        "after": after.table(HISTORY),
    }
    month_key = month_code(col("month"))
    is_after = col("side") == "after"
    load_action = when(is_in_months(month_key, added), "added").when(
        is_in_months(month_key, replaced), "replaced"
    )
    is_before = ~is_after | (col("load_action") == "kept")

    def sum_if(amount_col: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, nan_to_null(col(amount_col)))))

    return (
        union_with_label("side", snapshots)
        .withColumn("month", month_start("date"))
        .withColumn("load_action", load_action.otherwise("kept"))
        .groupBy("month", "load_action")
        .agg(
            count_if(is_before).alias("rows_before"),
            sum_if("revenue", is_before).alias("revenue_before"),
            count_if(is_after).alias("row_count"),
            *(
                sum_if(amount_col, is_after).alias(amount_col)
                for amount_col in ("spend", "revenue")
            ),
        )
        .withColumn("month", month_label("month"))
    )
