"""Post-hoc validation of key constraints and business rules that file formats cannot enforce."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, zeroifnull

from liftgauge.errors import InputError
from liftgauge.functions.text import column_named
from liftgauge.operators.copies import find_duplicate_key_values
from liftgauge.operators.totals import union_all


class Violation(NamedTuple):
    """The number of ``rows``, possibly zero, that violate a constraint of this ``kind``."""

    table: str
    column: str
    kind: str
    rows: int


@dataclass(frozen=True)
class PrimaryKey:
    """Values must be unique. Each row after the first for a non-null value is a violation."""

    table: str
    column: str
    kind = "primary_key"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row with ``column_name`` and ``violations``."""
        duplicates = find_duplicate_key_values(tables[self.table], self.column)
        return duplicates.agg(
            lit(self.column).alias("column_name"), count_duplicate_rows()
        )


@dataclass(frozen=True)
class NotNull:
    """The columns must not contain nulls.

    A single scan checks all columns and skips Parquet row groups whose statistics show no nulls.
    """

    table: str
    columns: Sequence[str]
    kind = "not_null"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per column with ``column_name`` and ``violations``."""
        null_checks = {name: column_named(name).isNull() for name in self.columns}
        rows_with_nulls = tables[self.table].filter(
            reduce(or_, null_checks.values(), lit(False))
        )
        return count_violations(rows_with_nulls, null_checks).toDF(
            "column_name", "violations"
        )

    def metrics(self) -> list[Column]:
        """Return null-count aggregates to observe during a write, avoiding a separate scan."""
        return [
            count_if(column_named(name).isNull()).alias(f"nulls in {name}")
            for name in self.columns
        ]

    def take_observed(self, observed: dict) -> list[Violation]:
        """Pop this constraint's ``metrics`` from ``observed`` and return them as violations."""
        return [
            Violation(self.table, name, self.kind, observed.pop(f"nulls in {name}"))
            for name in self.columns
        ]


@dataclass(frozen=True)
class ForeignKey:
    """Non-null values must exist in the same column of ``parent``. Orphan rows are violations."""

    table: str
    column: str
    parent: str
    kind = "foreign_key"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row with ``column_name`` and ``violations``."""
        value = column_named(self.column).alias("value")
        # Aggregate before joining so each key is looked up once, however often it occurs.
        child_key_counts = (
            tables[self.table].select(value).dropna().groupBy("value").count()
        )
        parent_keys = tables[self.parent].select(value).distinct()
        violation_count = zeroifnull(F.sum("count")).alias("violations")
        orphans = child_key_counts.join(parent_keys, "value", "left_anti")
        return orphans.agg(lit(self.column).alias("column_name"), violation_count)


Constraint = PrimaryKey | NotNull | ForeignKey


def check_constraints(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> DataFrame:
    """Return the number of ``violations`` for each constraint, including zero counts."""
    return union_all(
        constraint.violations(tables).select(
            lit(constraint.table).alias("table_name"),
            lit(constraint.kind).alias("constraint_type"),
            "*",
        )
        for constraint in constraints
    )


def count_duplicate_rows() -> Column:
    """Return an aggregate that sums ``occurrences``, excluding the first of each value."""
    return zeroifnull(F.sum(col("occurrences") - 1)).alias("violations")


def raise_on_violations(violations: Iterable[Violation]) -> None:
    """Raise a single ``InputError`` listing all violated constraints, if there are any."""
    messages = [
        f"{table}.{column} {kind} ({row_count} rows)"
        for table, column, kind, row_count in sorted(violations)
        if row_count
    ]
    if messages:
        raise InputError(f"constraints are violated: {'; '.join(messages)}")


def count_violations(
    table: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition in one scan, as ``violations`` per ``rule_name``."""
    counts = [
        struct(lit(rule).alias("rule_name"), count_if(condition).alias("violations"))
        for rule, condition in violation_conditions.items()
    ]
    return table.agg(array(*counts).alias("counts")).select(inline("counts"))
