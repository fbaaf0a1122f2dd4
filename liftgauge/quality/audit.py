"""Turn data quality metrics into findings and a verdict on whether a table is fit for analysis."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bround,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    map_from_arrays,
    min_by,
    printf,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from liftgauge.operators.copies import count_duplicate_rows_and_keys
from liftgauge.operators.totals import union_with_label, union_all
from liftgauge.quality.checks import profile_columns, overview
from liftgauge.quality.grading import (
    DEFAULT_THRESHOLDS,
    Grade,
    Thresholds,
    grade_name,
    review_if,
)
from liftgauge.quality.rules import Rules
from liftgauge.runtime import checkpoint, run_concurrently

FINDING_COLUMNS = (
    "check_name",
    "column_name",
    "affected",
    "severity",
    "verdict",
    "exit_code",
)

# Checks in reporting order. Each template receives the column name, the affected count and the
# percentage of rows, in that order.
_REASON_TEMPLATES = {
    "unreadable": "The file cannot be read: %1$s.",
    "no_rows": "The table has no rows.",
    "missing": "'%1$s' has no value on %3$.0f%% of rows.",
    "duplicate_rows": "Extra copies of whole rows: %2$d, or %3$.0f%% of the table.",
    "duplicate_key": "Values of the key '%1$s' that stand on several rows: %2$d.",
    "stray_text": "'%1$s' is mostly numbers. Cells that are not: %2$d.",
    "out_of_range": "Values of '%1$s' beyond its limits: %2$d, on %3$.0f%% of rows.",
    "absent_column": "There is a rule for '%1$s', but no such column.",
    "none": "Every check passed.",
}
CHECKS = list(_REASON_TEMPLATES)


def audit(
    table: DataFrame,
    key: str | None = None,
    rules: Rules | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Profile a table and return its ``findings``."""
    return findings(
        overview(table, key), profile_columns(table, rules), rules, thresholds
    )


def findings(
    summary: DataFrame,
    profile: DataFrame,
    rules: Rules | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Grade the output of ``overview`` and ``profile_columns``: one row per issue, FAIL first.

    Each row has the ``FINDING_COLUMNS``, a human-readable ``reason`` and a rank, ``finding_no``.
    The ``verdict`` is the highest severity. An empty table yields only ``no_rows``, and a table
    without issues only ``none``. A key column that is absent from the table is not an issue.
    """
    row_count = col("row_count")
    duplicates = col("duplicate_rows")
    name = col("column_name")
    duplicate_keys = col("repeated_key_values")
    missing = col("missing_count")
    out_of_range = col("out_of_range_count")
    numeric = col("numeric_count")
    filled = col("filled_count")
    has_stray_text = thresholds.has_stray_text(numeric, filled)

    table_checks = _candidates(
        summary,
        ("no_rows", None, 0, when(row_count == 0, Grade.FAIL.code)),
        (
            "duplicate_rows",
            None,
            duplicates,
            thresholds.grade_copies(duplicates, row_count),
        ),
        (
            "duplicate_key",
            col("key_column"),
            duplicate_keys,
            review_if(duplicate_keys > 0),
        ),
        ("none", None, 0, Grade.PASS.code),
        *(
            ("absent_column", column, 0, review_if(row_count > 0))
            for column in rules or ()
        ),
    )
    column_checks = _candidates(
        profile,
        ("missing", name, missing, thresholds.grade_missing(missing, row_count)),
        ("stray_text", name, filled - numeric, review_if(has_stray_text)),
        (
            "out_of_range",
            name,
            out_of_range,
            thresholds.grade_out_of_range(out_of_range, row_count),
        ),
    )

    # An unpartitioned window is safe: there are only a few candidates per column at any row count.
    global_window = Window.partitionBy()
    check, grade = col("check_name"), col("grade")
    existing_columns = collect_list(when(check == "missing", name)).over(global_window)
    check_no = array_position(lit(CHECKS), check)
    return (
        union_all([table_checks, column_checks])
        .withColumn("present", array_contains(existing_columns, name))
        .filter((check != "absent_column") | ~col("present"))
        .withColumn("exit_code", F.max(grade).over(global_window))
        .filter(
            when(col("exit_code") == Grade.PASS.code, check == "none").otherwise(
                grade > 0
            )
        )
        .withColumns(
            {"severity": grade_name(grade), "verdict": grade_name("exit_code")}
        )
        .select(
            row_number()
            .over(Window.orderBy(grade.desc(), check_no, name))
            .alias("finding_no"),
            *FINDING_COLUMNS,
            reason(check, name, col("affected"), row_count).alias("reason"),
        )
        .orderBy("finding_no")
    )


def reason(
    check: Column, subject: Column, affected: Column, row_count: Column
) -> Column:
    """Format a finding's message. ``subject`` is the column name, or why a file is unreadable."""
    templates = map_from_arrays(lit(CHECKS), lit(list(_REASON_TEMPLATES.values())))
    percent = bround(try_divide(affected * 100, row_count))
    return printf(templates[check], subject, affected, percent)


def verdict(findings_df: DataFrame) -> DataFrame:
    """Aggregate ``findings`` into one row: verdict, exit code, issue counts and first reason."""
    return findings_df.agg(
        F.max("verdict").alias("verdict"),
        F.max("exit_code").alias("exit_code"),
        count_if(col("severity") == Grade.FAIL.name).alias("fail_findings"),
        count_if(col("severity") == Grade.REVIEW.name).alias("review_findings"),
        min_by("reason", "finding_no").alias("first_reason"),
    )


def audit_tables(
    tables: Mapping[str, DataFrame], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a summary row with a verdict for each table, using its first column as the key.

    Each table is scanned twice, and a third time only if it may contain duplicate rows.
    """
    count_columns = (
        "row_count",
        "column_count",
        "duplicate_rows",
        "repeated_key_values",
    )
    has_stray_text = thresholds.has_stray_text(
        col("numeric_count"), col("filled_count")
    )

    def summarize_table(table: DataFrame) -> DataFrame:
        aliased = table.toDF(*(f"cell_{index}" for index in range(len(table.columns))))
        metric_jobs = [
            lambda: count_duplicate_rows_and_keys(aliased, "cell_0"),
            lambda: checkpoint(profile_columns(table)),
        ]
        return (
            union_all(run_concurrently(spark, metric_jobs))
            .withColumn("column_count", lit(len(table.columns)))
            .agg(
                *(F.max(name).alias(name) for name in count_columns),
                F.max("missing_count").alias("worst_missing"),
                count_if(has_stray_text).cast("int").alias("stray_text_columns"),
            )
        )

    spark = next(iter(tables.values())).sparkSession
    summaries = run_concurrently(
        spark, [partial(summarize_table, table) for table in tables.values()]
    )
    return union_with_label(
        "table_name", dict(zip(tables, summaries, strict=True))
    ).select(
        "table_name",
        *count_columns,
        zeroifnull(try_divide("worst_missing", "row_count")).alias("worst_null_rate"),
        "stray_text_columns",
        grade_name(thresholds.grade_table()).alias("verdict"),
    )


def _candidates(metrics: DataFrame, *checks: tuple) -> DataFrame:
    """Explode each metrics row into a candidate finding per (check, column, count, grade) tuple."""
    structs = [
        struct(
            lit(check).alias("check_name"),
            lit(column).cast("string").alias("column_name"),
            lit(affected).cast("bigint").alias("affected"),
            grade.alias("grade"),
        )
        for check, column, affected, grade in checks
    ]
    return metrics.select(inline(array(*structs)), "row_count")
