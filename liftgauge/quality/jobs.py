"""Data quality jobs: audit CSV files, gate landed files, quarantine invalid rows, audit joins."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, inline, sha2
from pyspark.sql.types import StructType

from liftgauge.quality.fanout import summarize_fanout, count_matches_per_key
from liftgauge.quality.file_audit import audit_files, with_markdown_reports
from liftgauge.quality.gate import QualityGate
from liftgauge.quality.grading import DEFAULT_THRESHOLDS, Grade, Thresholds, grade_name
from liftgauge.quality.quarantine import with_rejection_reasons
from liftgauge.quality.report import AuditReport, render_error_report
from liftgauge.quality.rules import Rules, read_rules
from liftgauge.quality.standards import (
    EXPORT_KEYS,
    ORDER_RANGES,
    ORDER_REQUIRED_COLUMNS,
)
from liftgauge.runtime import STEP_ERRORS, cached, checkpoint, describe_error
from liftgauge.sources.commits import KeyedTable
from liftgauge.sources.csv_files import POSITION, read_text_csv
from liftgauge.sources.landed_files import list_deliveries, read_deliveries
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import LINE_NO, read_table, read_tables


@dataclass(frozen=True)
class AuditResult:
    """The outcome of an audit. The grade's value is the exit code; ERROR has no ``findings``."""

    grade: Grade
    message: str
    findings: DataFrame | None = None


def audit_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    key: str | None = None,
    rules_path: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> AuditResult:
    """Audit a CSV file as strings, and write a report and a findings table named after it.

    The grade is ERROR if the file or the rules cannot be read. In that case the report contains
    the error, and any previous findings under that name are removed.
    """
    output = OutputFolder(spark, output_dir, inputs=[csv_path])
    name = "audit-" + re.sub(r"[^\w.-]", "_", csv_path.rstrip("/").rpartition("/")[2])
    try:
        rules = read_rules(spark, rules_path) if rules_path else {}
        with cached(read_text_csv(spark, csv_path, with_position=True)) as raw_df:
            report = AuditReport(raw_df, POSITION, key, rules, thresholds)
            markdown = report.markdown(csv_path)
    except STEP_ERRORS as error:
        output.withdraw(name)
        output.write_text(
            f"{name}.md", render_error_report(csv_path, describe_error(error))
        )
        return AuditResult(Grade.ERROR, describe_error(error))

    findings_df = output.write_table(name, report.findings)
    return AuditResult(
        report.grade, f"see {output.write_text(f'{name}.md', markdown)}", findings_df
    )


def audit_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    key: str | None = None,
    rules_path: str | None = None,
) -> DataFrame:
    """Audit each CSV file in a directory independently and store a report of its issues."""
    rules = read_rules(spark, rules_path) if rules_path else {}
    files_df = list_deliveries(spark, landing_dir)
    with_origin_df = files_df.withColumn("origin", sha2("path", 256).substr(1, 12))
    return report_on_files(
        with_origin_df, read_deliveries(files_df), output_dir, key, rules
    )


def report_on_files(
    files_df: DataFrame,
    records_df: DataFrame,
    output_dir: str,
    key: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Audit landed files, upsert into ``file_reports``, and return one row per finding.

    Report names combine ``file_name`` and ``origin``, which distinguishes files of the same name.
    """
    report_name = concat_ws("-", "file_name", "origin").alias("report_name")
    names_df = files_df.select("file_id", "file_name", report_name)
    audits_df = audit_files(records_df, key, rules).join(names_df, "file_id")
    audits_df = checkpoint(with_markdown_reports(audits_df, records_df, key, rules))
    reports_table = file_reports(files_df.sparkSession, output_dir)
    reports_table.upsert(reports_table.version() + 1, audits_df)
    return audits_df.select("*", inline("findings")).select(
        *("file_id", "check_name", "column_name", "affected"),
        *(grade_name("grade").alias("severity"), "verdict", "report_name"),
    )


def file_reports(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of each audited file's latest Markdown ``page``, keyed by ``report_name``.

    A single table avoids the small-files problem when there are millions of inputs.
    """
    schema = StructType.fromDDL(
        "report_name string, file_name string, verdict string, page string"
    )
    return KeyedTable(spark, f"{output_dir}/reports", schema, ["report_name"])


def show_reports(spark: SparkSession, output_dir: str, file_name: str) -> str:
    """Return the stored audit reports for all files with the given name, as Markdown."""
    reports_df = (
        file_reports(spark, output_dir).read().filter(col("file_name") == file_name)
    )
    return "\n\n".join(row.page for row in reports_df.orderBy("report_name").collect())


def gate_files(
    files_df: DataFrame, output_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Audit new landed files, load the accepted ones, and return the full load history."""
    gate = QualityGate(files_df.sparkSession, output_dir, thresholds)
    gate.load(files_df)
    return gate.ledger()


def gate_folder(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Audit new CSV files in a landing directory and load those graded PASS or REVIEW."""
    return gate_files(list_deliveries(spark, landing_dir), output_dir)


def quarantine_rows(
    df: DataFrame,
    output: OutputFolder,
    *,
    position: str,
    key: str,
    required: Sequence[str],
    rules: Rules,
) -> DataFrame:
    """Write valid rows unchanged to ``accepted``, and invalid rows with reasons to ``quarantine``.

    Returns the ``position``, ``accepted`` flag and ``reasons`` of each written row.
    """
    is_valid = col("reasons").isNull()
    flagged_df = with_rejection_reasons(
        df, position=position, key=key, required=required, rules=rules
    )
    with cached(flagged_df):
        accepted_df, quarantined_df = output.write_tables(
            {
                "accepted": flagged_df.filter(is_valid).drop("reasons"),
                "quarantine": flagged_df.filter(~is_valid),
            }
        ).values()
    combined_df = quarantined_df.unionByName(accepted_df, allowMissingColumns=True)
    return combined_df.select(position, is_valid.alias("accepted"), "reasons")


def quarantine_orders(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load valid ``order_export`` rows and quarantine the rest with rejection reasons."""
    return quarantine_rows(
        read_table(spark, data_dir, "order_export"),
        OutputFolder(spark, output_dir),
        position=LINE_NO,
        key=EXPORT_KEYS["order_export"],
        required=ORDER_REQUIRED_COLUMNS,
        rules=ORDER_RANGES,
    )


def audit_join(
    orders_df: DataFrame, customers_df: DataFrame, key: str, output_dir: str
) -> DataFrame:
    """Summarize the orders that a join to customers on ``key`` would duplicate or drop.

    Writes the summary, grouped by match count, to ``fanout``. Join keys that match zero or multiple
    customer rows are written to ``ids_to_fix``.
    """
    match_counts_df = checkpoint(count_matches_per_key(orders_df, customers_df, key))
    tables = {
        "fanout": summarize_fanout(match_counts_df),
        "ids_to_fix": match_counts_df.filter(col("customer_matches") != 1),
    }
    return OutputFolder(orders_df.sparkSession, output_dir).write_tables(tables)[
        "fanout"
    ]


def audit_order_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    key: str = EXPORT_KEYS["customer_export"],
) -> DataFrame:
    """Audit the join of ``order_export`` to ``customer_export`` for fan-out and unmatched rows."""
    exports = read_tables(spark, data_dir, ["order_export", "customer_export"]).values()
    return audit_join(*(df.drop(LINE_NO) for df in exports), key, output_dir)
