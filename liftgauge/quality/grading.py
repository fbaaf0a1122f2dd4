"""Thresholds for grading data quality checks as PASS, REVIEW or FAIL.

Grades are represented by exit codes that increase with severity, so the worst is the maximum.
"""

from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, get, greatest, lit, try_divide, when


class Grade(IntEnum):
    """An audit verdict and its exit code. ERROR means the audit could not run."""

    PASS = 0
    REVIEW = 1
    ERROR = 2
    FAIL = 3

    @property
    def code(self) -> Column:
        """The exit code as a literal column."""
        return lit(self.value)


def grade_name(code: Column | str) -> Column:
    """Return the grade name for an exit code."""
    return get(lit([grade.name for grade in Grade]), code)


def review_if(condition: Column) -> Column:
    """Return the REVIEW code if ``condition`` is true, otherwise the PASS code."""
    return when(condition, Grade.REVIEW.code).otherwise(Grade.PASS.code)


@dataclass(frozen=True)
class Thresholds:
    """Ratio thresholds that determine each check's grade. All thresholds are inclusive."""

    missing_review: float = 0.05
    missing_fail: float = 0.50
    copies_fail: float = 0.10
    out_of_range_fail: float = 0.10
    numeric_majority: float = 0.80

    def grade_missing(self, missing_count: Column, row_count: Column) -> Column:
        """Grade a column's missing-value rate. Rates below ``missing_review`` pass."""
        rate = try_divide(missing_count, row_count)
        return _fail_if(
            rate >= self.missing_fail, review_if(rate >= self.missing_review)
        )

    def grade_copies(self, duplicate_count: Column, row_count: Column) -> Column:
        """Grade the duplicate-row rate. Any duplicate results in at least REVIEW."""
        return _fail_if(
            try_divide(duplicate_count, row_count) >= self.copies_fail,
            review_if(duplicate_count > 0),
        )

    def grade_out_of_range(self, violation_count: Column, row_count: Column) -> Column:
        """Grade the out-of-range rate. Any violation results in at least REVIEW.

        The rate is computed over all rows, not only those with numeric values.
        """
        return _fail_if(
            try_divide(violation_count, row_count) >= self.out_of_range_fail,
            review_if(violation_count > 0),
        )

    def has_stray_text(self, numeric_count: Column, non_blank_count: Column) -> Column:
        """Return whether most, but not all, of a column's non-blank values look numeric."""
        return (numeric_count < non_blank_count) & (
            try_divide(numeric_count, non_blank_count) >= self.numeric_majority
        )

    def grade_table(self) -> Column:
        """Grade a table that has no range rules, using the columns of its summary row."""
        row_count = col("row_count")
        worst_grade = greatest(
            self.grade_missing(col("worst_missing"), row_count),
            self.grade_copies(col("duplicate_rows"), row_count),
            review_if(col("stray_text_columns") > 0),
            review_if(col("repeated_key_values") > 0),
        )
        return _fail_if(row_count == 0, worst_grade)


DEFAULT_THRESHOLDS = Thresholds()


def _fail_if(condition: Column, otherwise: Column) -> Column:
    return when(condition, Grade.FAIL.code).otherwise(otherwise)
