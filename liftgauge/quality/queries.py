"""Data quality queries over a data directory containing the customer and order exports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from liftgauge.functions import numbers
from liftgauge.operators.cleaning import null_tokens
from liftgauge.operators.copies import find_duplicate_key_values, with_first_occurrences
from liftgauge.operators.totals import union_with_label, union_all
from liftgauge.quality import (
    audit,
    checks,
    clusters,
    constraints,
    first_look,
    jobs,
    rules,
    standards,
)
from liftgauge.quality.standards import EXPORT_KEYS, ORDER_RANGES
from liftgauge.runtime import new_run_folder, run_concurrently
from liftgauge.sources.landed_files import read_contents
from liftgauge.sources.tables import LINE_NO, read_table, read_tables

WAREHOUSE_TABLES = (
    "orders",
    "lineitem",
    "events",
    "documents",
    "engagement",
    "video_export",
)


def audit_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's size, duplicate-row count and the uniqueness of each ID column."""
    return _check_each_export(
        spark,
        data_dir,
        lambda _, df: union_all(
            checks.overview(df.drop(LINE_NO), key) for key in EXPORT_KEYS.values()
        ),
    )


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of every export column, counting null placeholders as missing."""

    def compute_rates(_: str, df: DataFrame) -> DataFrame:
        return checks.compute_null_rates(
            checks.profile_columns(df.drop(LINE_NO), count_numbers=False)
        )

    return _check_each_export(spark, data_dir, compute_rates).orderBy(
        "table_name", desc("null_rate")
    )


def null_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export columns whose null rate reaches the review threshold, highest first."""
    return (
        null_rates(spark, data_dir)
        .filter(col("flag") != "ok")
        .orderBy(desc("null_rate"))
        .select("table_name", "column_name", "pct_missing", "flag")
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line numbers of each exact duplicate export row and its first occurrence."""

    def find_duplicates(_: str, df: DataFrame) -> DataFrame:
        flagged_df = with_first_occurrences(
            df, LINE_NO, first_line_no=df.drop(LINE_NO).columns
        )
        return flagged_df.select(LINE_NO, "first_line_no").filter(
            isnotnull("first_line_no")
        )

    return _check_each_export(spark, data_dir, find_duplicates)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in each export, most frequent first."""
    return _check_each_export(
        spark,
        data_dir,
        lambda name, df: find_duplicate_key_values(df, EXPORT_KEYS[name]),
    ).orderBy("table_name", desc("occurrences"), "key_value")


def looks_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order's amounts are numeric, allowing currency and percent signs."""
    return read_table(spark, data_dir, "order_export").select(
        LINE_NO,
        numbers.looks_numeric(col("price")).alias("price_numeric"),
        numbers.looks_numeric(col("quantity")).alias("quantity_numeric"),
        numbers.looks_numeric(col("discount_pct")).alias("discount_numeric"),
    )


def type_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mostly numeric export columns that contain non-numeric values, with examples."""
    return _check_each_export(
        spark, data_dir, lambda _, df: checks.find_type_problems(df, LINE_NO)
    )


def rules_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``rule_files`` into per-column bounds and flag invalid files."""
    return rules.rules_from_json(read_table(spark, data_dir, "rule_files"))


def range_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range order values for each valid rule set."""
    valid_rules_df = rules_from_json(spark, data_dir).filter(col("status") == "ok")
    return checks.range_problems(
        read_table(spark, data_dir, "order_export"), valid_rules_df, LINE_NO
    )


def audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's audit findings with severity and reason, most severe first."""
    return _check_each_export(spark, data_dir, _audit_export).orderBy(
        "table_name", "finding_no"
    )


def audit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per export with its verdict, exit code, finding count and first reason."""
    return _check_each_export(
        spark, data_dir, lambda *args: audit.verdict(_audit_export(*args))
    )


def audit_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for each of the typed ``WAREHOUSE_TABLES``."""
    return audit.audit_tables(read_tables(spark, data_dir, WAREHOUSE_TABLES))


def audit_gate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed campaign file and load only those graded PASS or REVIEW."""
    files_df = read_table(spark, data_dir, "campaign_files")
    return jobs.gate_files(files_df, new_run_folder(spark, "gate"))


def audit_folder_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed campaign file against the range rules and store a report per file."""
    files_df = read_table(spark, data_dir, "campaign_files").withColumn(
        "origin", col("file_id")
    )
    output_dir = new_run_folder(spark, "file-reports")
    range_rules = standards.AD_LINE_RANGES
    return jobs.report_on_files(
        files_df, read_contents(files_df), output_dir, rules=range_rules
    )


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid orders and quarantine the rest with rejection reasons."""
    return jobs.quarantine_orders(spark, data_dir, new_run_folder(spark, "quarantine"))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, not-null and foreign key violations in the tables and exports."""
    all_constraints = (
        *standards.EMAIL_PRIMARY_KEYS,
        *standards.EMAIL_FOREIGN_KEYS,
        *standards.EXPORT_CONSTRAINTS,
    )
    tables = read_tables(
        spark, data_dir, {constraint.table for constraint in all_constraints}
    )
    return constraints.check_constraints(tables, all_constraints)


def invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engagement and campaign rows that violate each business rule."""
    violation_conditions = {
        "engagement": standards.engagement_violation_conditions(),
        "campaign_rows": standards.campaign_violation_conditions(),
    }
    violation_counts = {
        name: constraints.count_violations(df, violation_conditions[name])
        for name, df in read_tables(spark, data_dir, violation_conditions).items()
    }
    return union_with_label("table_name", violation_counts)


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer rows that are transitively linked by a shared ID or email address."""
    customers_df = read_table(spark, data_dir, "customer_export")
    return clusters.find_duplicate_clusters(
        customers_df, ("customer_id", "email"), LINE_NO
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and revenue that a join to customers duplicates or drops, by match count."""
    return jobs.audit_order_join(spark, data_dir, new_run_folder(spark, "join-audit"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and most frequent value of each export column."""
    return _check_each_export(
        spark,
        data_dir,
        lambda _, df: first_look.approx_column_profile(df.drop(LINE_NO)),
    )


def _check_each_export(
    spark: SparkSession, data_dir: str, check: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``check(name, df)`` on both exports and union the results, labeled by ``table_name``."""
    exports = read_tables(spark, data_dir, EXPORT_KEYS)
    results = run_concurrently(
        spark, [partial(check, *item) for item in exports.items()]
    )
    return union_with_label("table_name", dict(zip(exports, results, strict=True)))


def _audit_export(name: str, export: DataFrame) -> DataFrame:
    range_rules = ORDER_RANGES if name == "order_export" else None
    return audit.audit(
        null_tokens(export.drop(LINE_NO)), EXPORT_KEYS[name], range_rules
    )
