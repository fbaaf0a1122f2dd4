"""Markdown audit reports. Each report table has at most a few rows per audited column."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from liftgauge.operators.copies import find_duplicate_key_values
from liftgauge.quality import checks
from liftgauge.quality.audit import findings
from liftgauge.quality.grading import Grade, Thresholds
from liftgauge.quality.rules import Rules
from liftgauge.runtime import checkpoint, run_concurrently
from liftgauge.sources.tables import create_small_df

MAX_DUPLICATE_KEYS_SHOWN = 25

_RULE_SCHEMA = "rule_set string, column_name string, min_value double, max_value double"


class AuditReport:
    """Audits a table eagerly on construction and renders the results with examples on request.

    ``position`` is the column that orders the rows; it is not audited. The table is scanned several
    times, so cache it if it is expensive to compute.
    """

    def __init__(
        self,
        table: DataFrame,
        position: str,
        key: str | None,
        rules: Rules,
        thresholds: Thresholds,
    ):
        self._table = table
        self._position = position
        self._key = key
        self._rules, self._thresholds = rules, thresholds
        data_df = table.drop(position)
        self._overview, self._profile = run_concurrently(
            table.sparkSession,
            [
                lambda: checkpoint(checks.overview(data_df, key)),
                lambda: checkpoint(checks.profile_columns(data_df, rules)),
            ],
        )
        self.findings = checkpoint(
            findings(self._overview, self._profile, rules, thresholds)
        )
        self._faults = self.findings.collect()
        self.grade = Grade(self._faults[0].exit_code)

    def markdown(self, source: str) -> str:
        """Render the verdict and findings (FAIL first), followed by statistics and examples."""
        sections = {
            "Overview": self._overview.collect,
            "Missing cells": self._missing_rates,
        }
        example_sections = {
            "duplicate_key": ("Most repeated keys", self._repeated_keys),
            "stray_text": ("Text among numbers", self._stray_text),
            "out_of_range": ("Values out of range", self._out_of_range),
        }
        # Each example section needs another scan, so only fetch examples for checks with findings.
        sections.update(
            section
            for check, section in example_sections.items()
            if self._columns_with(check)
        )
        section_rows = run_concurrently(
            self._table.sparkSession, list(sections.values())
        )

        lines = [f"# Audit of {_escape_markdown(source)}: {self.grade.name}", ""]
        lines += [
            f"- **{finding.severity}** {_escape_markdown(finding.reason)}"
            for finding in self._faults
        ]
        for title, rows in zip(sections, section_rows, strict=True):
            lines += ["", f"## {title}", "", *_render_markdown_table(rows)]
        return "\n".join(lines) + "\n"

    def _columns_with(self, check: str) -> list[str]:
        return [
            finding.column_name
            for finding in self._faults
            if finding.check_name == check
        ]

    def _missing_rates(self) -> list[Row]:
        null_rates_df = checks.compute_null_rates(self._profile, self._thresholds)
        return null_rates_df.orderBy(desc("null_rate")).drop("null_rate").collect()

    def _repeated_keys(self) -> list[Row]:
        duplicate_keys_df = find_duplicate_key_values(
            checks.melt_cells(self._table, [self._key], self._position), "cell"
        )
        return duplicate_keys_df.orderBy(desc("occurrences"), "key_value").head(
            MAX_DUPLICATE_KEYS_SHOWN
        )

    def _stray_text(self) -> list[Row]:
        non_numeric_df = checks.find_type_problems(
            self._table, self._position, self._thresholds, self._profile
        )
        return sorted(
            non_numeric_df.withColumn(
                "numeric_share", F.round("numeric_share", 3)
            ).collect()
        )

    def _out_of_range(self) -> list[Row]:
        violating_columns = self._columns_with("out_of_range")
        rule_rows = [("", name, *self._rules[name]) for name in violating_columns]
        rules_df = create_small_df(self._table.sparkSession, rule_rows, _RULE_SCHEMA)
        violations_df = checks.range_problems(
            self._table, rules_df, self._position, violating_columns
        )
        with_bounds_df = violations_df.join(rules_df, ["rule_set", "column_name"])
        return sorted(with_bounds_df.drop("rule_set", "problem").collect())


def render_error_report(source: str, message: str) -> str:
    """Render the Markdown report for an audit that could not run."""
    return f"# Audit of {_escape_markdown(source)}: ERROR\n\n- **ERROR** {_escape_markdown(message)}\n"


def _render_markdown_table(rows: Sequence[Row]) -> list[str]:
    header = [column.replace("_", " ") for column in rows[0].asDict()]
    body = [map(_escape_markdown, row) for row in rows]
    return [
        f"| {' | '.join(cells)} |" for cells in (header, ["---"] * len(header), *body)
    ]


def _escape_markdown(value: object) -> str:
    """Escape a value so it cannot break a Markdown table or be interpreted as markup."""
    text = "" if value is None else re.sub(r"[\\|`*<\[]", r"\\\g<0>", str(value))
    return re.sub(r"\r\n|\r|\n", "<br>", text)
