"""Range rules. A rule file is JSON such as ``{"quantity": {"min": 1, "max": 50}}``."""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, inline, lit, udf

from liftgauge.errors import InputError
from liftgauge.functions.numbers import plain_number
from liftgauge.runtime import self_contained
from liftgauge.sources import storage

_RULE_ROWS_SCHEMA = (
    "array<struct<column_name:string,status:string,min_value:double,max_value:double>>"
)


class Bounds(NamedTuple):
    """Inclusive lower and upper bounds for a column. Both are optional."""

    low: float | None = None
    high: float | None = None


Rules = Mapping[str, Bounds]


def is_out_of_bounds(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Return whether a number is outside the inclusive bounds. Null bounds are ignored."""
    infinity = lit(float("inf"))
    return ~value.between(coalesce(lit(low), -infinity), coalesce(lit(high), infinity))


def is_out_of_range(text: Column, bounds: Bounds) -> Column:
    """Return whether a numeric string is outside ``bounds``.

    Only plain numbers are compared, so ``$5`` yields null.
    """
    return is_out_of_bounds(plain_number(text), *bounds)


def read_rules(spark: SparkSession, path: str) -> dict[str, Bounds]:
    """Read per-column bounds from a rule file. Raises ``InputError`` if the file is invalid."""
    text = storage.read_text(spark, path)
    try:
        return {
            column: Bounds(*bounds) for column, bounds in _parse_rules(text).items()
        }
    except ValueError as error:
        raise InputError(f"the rules in {path} cannot be used: {error}") from error


def rules_from_json(rule_files_df: DataFrame) -> DataFrame:
    """Parse a DataFrame of ``rule_set`` and ``rules_json`` into one row per rule.

    Valid rules have ``status`` ``ok``. An empty rule set yields a single ``no_rules`` row, and a
    malformed one yields a single ``invalid`` row.
    """
    parse_udf = udf(
        _parse_rule_rows, _RULE_ROWS_SCHEMA, useArrow=True
    ).asNondeterministic()
    return rule_files_df.select(
        "rule_set", parse_udf("rules_json").alias("rules")
    ).select("rule_set", inline("rules"))


@self_contained
def _parse_rule_rows(text: str | None) -> list[tuple]:
    try:
        rules = {} if text is None else _parse_rules(text)
    except ValueError:
        return [(None, "invalid", None, None)]
    rule_rows = [(column, "ok", *bounds) for column, bounds in rules.items()]
    return rule_rows or [(None, "no_rules", None, None)]


def _parse_rules(text: str) -> dict[str, tuple]:
    """Parse a rule file in Python, since Spark's JSON functions accept trailing content."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        rules = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if not isinstance(rules, dict) or not all(
        isinstance(rule, dict) for rule in rules.values()
    ):
        raise ValueError("expected an object with one object per column")
    bounds = {
        column: (rule.get("min"), rule.get("max")) for column, rule in rules.items()
    }
    if not all(
        isinstance(bound, float | None) for pair in bounds.values() for bound in pair
    ):
        raise ValueError("min and max must be numbers")
    return bounds
