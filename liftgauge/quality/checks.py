"""Data quality metrics for the audit. They work on any table, regardless of column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    count,
    count_if,
    inline,
    isnan,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from liftgauge.functions.numbers import looks_numeric, plain_number
from liftgauge.functions.text import is_blank, is_missing
from liftgauge.operators.copies import count_duplicate_rows, find_duplicate_key_values
from liftgauge.operators.joins import join_counted
from liftgauge.operators.totals import first_per_group, combine_summaries, union_all
from liftgauge.quality.grading import DEFAULT_THRESHOLDS, Grade, Thresholds
from liftgauge.quality.rules import Rules, is_out_of_range, is_out_of_bounds
from liftgauge.runtime import checkpoint

MAX_EXAMPLES = 5


def profile_columns(
    table: DataFrame, rules: Rules | None = None, *, count_numbers: bool = True
) -> DataFrame:
    """Return one row of counts per column, using a single scan that shuffles only the counts.

    ``missing_count`` counts nulls, NaNs and missing-value placeholders. ``filled_count`` counts
    non-blank strings and ``numeric_count`` those that look numeric. Both are 0 for non-string
    columns, or when ``count_numbers`` (the most expensive step) is off. ``out_of_range_count``
    counts values that violate the column's rule. Also supports streaming DataFrames.
    """
    zero = lit(0).cast("bigint")
    aliased, cols = _alias_columns_by_position(table)
    counts = []
    for index, ((name, dtype), col) in enumerate(zip(table.dtypes, cols, strict=True)):
        filled = numeric = out_of_range = zero
        if count_numbers and dtype == "string":
            filled = count_if(~is_blank(col))
            numeric = count_if(looks_numeric(col))
        if rules and name in rules:
            out_of_range = count_if(is_out_of_range(col.cast("string"), rules[name]))
        counts.append(
            struct(
                lit(index).alias("column_no"),
                lit(name).alias("column_name"),
                count_if(_is_missing_value(col, dtype)).alias("missing_count"),
                filled.alias("filled_count"),
                numeric.alias("numeric_count"),
                out_of_range.alias("out_of_range_count"),
            )
        )
    totals = aliased.agg(array(*counts).alias("columns"), count("*").alias("row_count"))
    return totals.select(inline("columns"), "row_count")


def overview(table: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row with the table's dimensions, duplicate row count and key uniqueness.

    ``key_state`` is ``unique``, ``repeated`` or ``not_found``, or null if no key is given.
    """
    aliased, cols = _alias_columns_by_position(table)
    summaries = [count_duplicate_rows(aliased)]
    duplicate_keys = F.col("repeated_key_values")
    if key in table.columns:
        keys = aliased.select(cols[table.columns.index(key)].alias("key"))
        key_summary = find_duplicate_key_values(keys, "key").agg(
            count("*").alias("repeated_key_values")
        )
        counts = combine_summaries(*summaries, key_summary)
        key_state = when(duplicate_keys == 0, "unique").otherwise("repeated")
    else:
        counts = combine_summaries(*summaries).withColumn(
            "repeated_key_values", lit(None).cast("bigint")
        )
        key_state = lit(None if key is None else "not_found")
    return counts.select(
        lit(key).cast("string").alias("key_column"),
        "row_count",
        lit(len(table.columns)).alias("column_count"),
        "duplicate_rows",
        key_state.cast("string").alias("key_state"),
        duplicate_keys,
    )


def compute_null_rates(
    profile: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each profiled column's null rate, flagged ``serious``, ``review`` or ``ok``."""
    missing = F.col("missing_count")
    row_count = F.col("row_count")
    grade = thresholds.grade_missing(missing, row_count)
    flag = when(grade == Grade.FAIL.code, "serious").when(
        grade == Grade.REVIEW.code, "review"
    )
    return profile.select(
        "column_name",
        missing,
        zeroifnull(try_divide(missing, row_count)).alias("null_rate"),
        zeroifnull(bround(try_divide(missing * 100, row_count), 1)).alias(
            "pct_missing"
        ),
        flag.otherwise("ok").alias("flag"),
    )


def find_type_problems(
    table: DataFrame,
    position_col: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return the first few distinct non-numeric values of each mostly numeric column, one per row.

    The profile (one row per column) is evaluated first. Only flagged columns are then searched for
    examples, so genuine text columns are never shuffled.
    """
    numeric = F.col("numeric_count")
    filled = F.col("filled_count")
    profile = profile_columns(table.drop(position_col)) if profile is None else profile
    flagged = (
        profile.filter(thresholds.has_stray_text(numeric, filled))
        .withColumns({"numeric_share": numeric / filled, "bad_count": filled - numeric})
        .select("column_name", "numeric_share", "bad_count")
        .toArrow()
    )
    cell = F.col("cell")
    non_numeric = (
        melt_cells(table, flagged["column_name"].to_pylist(), position_col)
        .filter(~looks_numeric(cell) & ~is_blank(cell))
        .groupBy("column_name", cell.alias("bad_example"))
        .agg(F.min("position").alias("position"))
    )
    return (
        first_per_group(
            non_numeric,
            "example_no",
            MAX_EXAMPLES,
            by=["column_name"],
            order=["position"],
        )
        .join(table.sparkSession.createDataFrame(flagged), "column_name")
        .select(
            "column_name", "example_no", "numeric_share", "bad_count", "bad_example"
        )
    )


def range_problems(
    table: DataFrame,
    rules: DataFrame,
    position_col: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Check a table, or just its ``columns``, against any number of rule sets in one scan.

    ``rules`` has ``rule_set``, ``column_name``, ``min_value`` and ``max_value``. A violated rule
    yields ``out_of_range`` rows for the first few distinct invalid values. A rule on a column
    absent from the table yields one ``absent_column`` row.
    """
    audited_columns = columns or [
        name for name in table.columns if name != position_col
    ]
    rule_key = ["rule_set", "column_name"]
    rules = checkpoint(rules)
    violations = checkpoint(
        melt_cells(table, audited_columns, position_col)
        .withColumn("value", plain_number(F.col("cell")))
        .transform(
            join_counted, rules, rules.count(), ["column_name"], spread_by="position"
        )
        .filter(
            is_out_of_bounds(F.col("value"), F.col("min_value"), F.col("max_value"))
        )
        # Pre-aggregating by raw string needs no sort, unlike picking the first row's string.
        .groupBy(*rule_key, "value", "cell")
        .agg(count("*").alias("rows"), F.min("position").alias("position"))
        .groupBy(*rule_key, "value")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("position").alias("position"),
            min_by("cell", "position").alias("bad_example"),
        )
    )
    out_of_range = (
        first_per_group(
            violations, "example_no", MAX_EXAMPLES, by=rule_key, order=["position"]
        )
        .join(
            violations.groupBy(rule_key).agg(F.sum("rows").alias("bad_count")), rule_key
        )
        .withColumn("problem", lit("out_of_range"))
        .select(*rule_key, "example_no", "problem", "bad_count", "bad_example")
    )
    absent_columns = rules.filter(~F.col("column_name").isin(audited_columns)).select(
        *rule_key, lit(0).alias("example_no"), lit("absent_column").alias("problem")
    )
    return union_all([out_of_range, absent_columns])


def melt_cells(
    table: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``position``, ``column_name`` and a string ``cell``."""
    aliased, cols = _alias_columns_by_position(table)
    cols_by_name = dict(zip(table.columns, cols, strict=True))
    pairs = array(
        *(struct(lit(name), cols_by_name[name].cast("string")) for name in columns)
    )
    return aliased.select(
        cols_by_name[position_col].alias("position"),
        inline(pairs.cast("array<struct<column_name:string,cell:string>>")),
    )


def _alias_columns_by_position(table: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Alias columns by position, as the original names may contain dots or differ only in case."""
    names = [f"cell_{index}" for index in range(len(table.columns))]
    return table.toDF(*names), [F.col(name) for name in names]


def _is_missing_value(col: Column, dtype: str) -> Column:
    if dtype == "string":
        return is_missing(col)
    if dtype in ("float", "double"):
        return col.isNull() | isnan(col)
    return col.isNull()
