"""Audit a batch of landed files, each independently and using its own columns.

The input is the records table from ``sources.landed_files``. Cells are aggregated before the
shuffle, so skewed file sizes are safe. Nothing is collected to the driver, whatever the file count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    flatten,
    format_string,
    get,
    lit,
    nvl,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from liftgauge.functions.numbers import looks_numeric
from liftgauge.functions.text import is_blank, is_missing
from liftgauge.operators.totals import first_per_group, union_all
from liftgauge.quality.audit import CHECKS, reason
from liftgauge.quality.checks import MAX_EXAMPLES
from liftgauge.quality.grading import (
    DEFAULT_THRESHOLDS,
    Grade,
    Thresholds,
    grade_name,
    review_if,
)
from liftgauge.quality.report import MAX_DUPLICATE_KEYS_SHOWN
from liftgauge.quality.rules import Rules, is_out_of_range
from liftgauge.sources.landed_files import get_cell_by_name


def audit_files(
    records: DataFrame,
    key: str | None = None,
    rules: Rules | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per file: ``verdict``, ``exit_code``, counts and ``findings`` (worst first).

    An unreadable file gets ERROR and a null ``row_count``. An absent key column is not an issue.
    """
    cell = col("cell")
    counts = struct(
        "place",
        "column_name",
        count_if(col("record_no").isNotNull() & is_missing(cell)).alias("missing"),
        count_if(~is_blank(cell)).alias("filled"),
        count_if(looks_numeric(cell)).alias("numeric"),
        count_if(_violates_rule(rules)).alias("outside"),
    )
    metrics = [
        _explode_cells(records)
        .groupBy("file_id", "problem", "place", "column_name")
        .agg(F.count("record_no").alias("rows"), counts.alias("counts")),
        records.groupBy("file_id", "cells")
        .agg((F.count("*") - 1).alias("copies"))
        .filter(col("copies") > 0)
        .drop("cells"),
        _repeated_keys(records, key).select("file_id", "occurrences"),
    ]
    return (
        union_all(metrics)
        .groupBy("file_id")
        .agg(
            F.max("problem").alias("problem"),
            when(F.max("problem").isNull(), F.max("rows")).alias("row_count"),
            zeroifnull(F.sum("copies")).alias("duplicate_rows"),
            F.count("occurrences").alias("repeated_key_values"),
            sort_array(collect_list("counts")).alias("columns"),
        )
        .withColumn("findings", _build_findings(key, rules or {}, thresholds))
        .withColumn("exit_code", col("findings")[0]["grade"])
        .withColumn("verdict", grade_name("exit_code"))
    )


def with_markdown_reports(
    audits: DataFrame,
    records: DataFrame,
    key: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Add a Markdown report with examples as ``page``. ``audits`` must include ``file_name``."""

    def format_finding(finding: Column) -> Column:
        matching_examples = F.filter(
            "examples",
            lambda example: (example.check_name == finding.check_name)
            & (example.column_name == finding.column_name),
        )
        line = format_string(
            "- **%s** %s", grade_name(finding.grade), _escape_markdown(finding.reason)
        )
        return concat_ws("\n", line, matching_examples["line"])

    def format_missing_rate(column: Column) -> Column:
        percent = zeroifnull(try_divide(column.missing * 100, "row_count"))
        name = _escape_markdown(column.column_name)
        return format_string("| %s | %d | %.1f |", name, column.missing, percent)

    key_state = (
        when(~array_contains("columns.column_name", key or ""), "not found")
        .when(col("repeated_key_values") == 0, "unique")
        .otherwise("repeated")
    )
    stats_sections = concat_ws(
        "\n",
        lit("\n## Overview\n"),
        format_string("- Rows: %d\n- Columns: %d", "row_count", size("columns")),
        format_string("- Extra copies of rows: %d", "duplicate_rows"),
        concat(
            lit("- Key "),
            _escape_markdown(lit(key).cast("string")),
            lit(": "),
            key_state,
        ),
        lit(
            "\n## Missing cells\n\n| column | missing | percent |\n| --- | --- | --- |"
        ),
        transform("columns", format_missing_rate),
    )
    page = concat_ws(
        "\n",
        format_string(
            "# Audit of %s: %s\n", _escape_markdown(col("file_name")), "verdict"
        ),
        transform("findings", format_finding),
        when(col("problem").isNull(), stats_sections),
    )
    examples = _select_examples(records, key, rules)
    return (
        audits.join(examples, "file_id", "left")
        .withColumn("page", page)
        .drop("examples")
    )


def _explode_cells(records: DataFrame) -> DataFrame:
    exploded_header = posexplode_outer("header").alias("place", "column_name")
    return records.select("*", exploded_header).withColumn(
        "cell", get("cells", col("place"))
    )


def _violates_rule(rules: Rules | None) -> Column:
    is_violation = lit(False)
    for name, bounds in (rules or {}).items():
        is_violation |= (col("column_name") == name) & is_out_of_range(
            col("cell"), bounds
        )
    return is_violation


def _repeated_keys(records: DataFrame, key: str | None) -> DataFrame:
    value = lit(None).cast("string") if key is None else get_cell_by_name(key)
    return (
        records.filter(value.isNotNull())
        .groupBy("file_id", value.alias("cell"))
        .agg(F.count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )


def _build_findings(key: str | None, rules: Rules, thresholds: Thresholds) -> Column:
    row_count, duplicates, duplicate_keys = map(
        col, ("row_count", "duplicate_rows", "repeated_key_values")
    )

    def make_finding(
        check: str, name: Column | str | None, count: Column | int, grade: Column
    ) -> Column:
        return struct(
            (-grade).alias("urgency"),
            lit(CHECKS.index(check)).alias("check_no"),
            lit(name).cast("string").alias("column_name"),
            lit(check).alias("check_name"),
            lit(count).cast("bigint").alias("affected"),
            grade.alias("grade"),
        )

    def check_column(counts: Column) -> Column:
        name = counts.column_name
        missing = counts.missing
        out_of_range = counts.outside
        has_stray_text = thresholds.has_stray_text(counts.numeric, counts.filled)
        return array(
            make_finding(
                "missing", name, missing, thresholds.grade_missing(missing, row_count)
            ),
            make_finding(
                "stray_text",
                name,
                counts.filled - counts.numeric,
                review_if(has_stray_text),
            ),
            make_finding(
                "out_of_range",
                name,
                out_of_range,
                thresholds.grade_out_of_range(out_of_range, row_count),
            ),
        )

    def add_reason(finding: Column) -> Column:
        message = reason(
            finding.check_name,
            nvl("problem", finding.column_name),
            finding.affected,
            row_count,
        )
        return finding.dropFields("urgency", "check_no").withField("reason", message)

    is_absent = {name: ~array_contains("columns.column_name", name) for name in rules}
    file_checks = array(
        make_finding(
            "duplicate_rows",
            None,
            duplicates,
            thresholds.grade_copies(duplicates, row_count),
        ),
        make_finding(
            "duplicate_key", key, duplicate_keys, review_if(duplicate_keys > 0)
        ),
        *(
            make_finding("absent_column", name, 1, review_if(is_absent[name]))
            for name in rules
        ),
    )
    candidates = concat(file_checks, flatten(transform("columns", check_column)))
    issues = sort_array(
        F.filter(candidates, lambda finding: finding.grade != Grade.PASS.code)
    )
    findings = (
        when(
            row_count.isNull(),
            array(make_finding("unreadable", None, 0, Grade.ERROR.code)),
        )
        .when(row_count == 0, array(make_finding("no_rows", None, 0, Grade.FAIL.code)))
        .when(size(issues) == 0, array(make_finding("none", None, 0, Grade.PASS.code)))
        .otherwise(issues)
    )
    return transform(findings, add_reason)


def _select_examples(
    records: DataFrame, key: str | None, rules: Rules | None
) -> DataFrame:
    """Select each file's first examples per potential finding and most frequent duplicate keys."""
    cell = col("cell")
    failed_check = when(_violates_rule(rules), "out_of_range").when(
        ~is_blank(cell) & ~looks_numeric(cell), "stray_text"
    )
    finding_key = ["file_id", "check_name", "column_name"]
    flagged = (
        _explode_cells(records)
        .withColumn("check_name", failed_check)
        .dropna(subset="check_name")
    )
    cell_examples = first_per_group(
        flagged, "rank", MAX_EXAMPLES, by=finding_key, order=["record_no"]
    ).withColumn(
        "line", format_string("  - record %d: %s", "record_no", _escape_markdown(cell))
    )
    frequency_order = [desc("occurrences"), cell]
    key_examples = first_per_group(
        _repeated_keys(records, key),
        "rank",
        MAX_DUPLICATE_KEYS_SHOWN,
        by=["file_id"],
        order=frequency_order,
    ).withColumns(
        {
            "check_name": lit("duplicate_key"),
            "column_name": lit(key).cast("string"),
            "line": format_string(
                "  - %s: %d rows", _escape_markdown(cell), "occurrences"
            ),
        }
    )
    example = struct("rank", "check_name", "column_name", "line")
    examples = union_all(
        df.select(*finding_key, "rank", "line") for df in (cell_examples, key_examples)
    )
    return examples.groupBy("file_id").agg(
        sort_array(collect_list(example)).alias("examples")
    )


def _escape_markdown(text: Column) -> Column:
    """Escape text so it cannot break a Markdown table or be interpreted as markup."""
    return regexp_replace(
        regexp_replace(text, r"[\\|`*<\[]", r"\\$0"), r"\r\n|\r|\n", "<br>"
    )
