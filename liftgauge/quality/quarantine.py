"""Row-level audit checks, used to load valid rows and quarantine invalid ones."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, nullif, when

from liftgauge.functions.numbers import looks_numeric
from liftgauge.functions.text import column_named, is_missing
from liftgauge.operators.cleaning import require_columns
from liftgauge.operators.copies import with_first_occurrences
from liftgauge.quality.rules import Rules, is_out_of_range


def with_rejection_reasons(
    df: DataFrame, *, position: str, key: str, required: Sequence[str], rules: Rules
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of each row's failed checks, or null if it is valid.

    The checks operate on string values:

    - ``missing``: a ``required`` column has a missing value.
    - ``duplicate_row``: an earlier row has identical values.
    - ``duplicate_key``: an earlier row, valid or not, has the same non-missing key.
    - ``stray_text``: a value in a column with a range rule is neither missing nor numeric.
    - ``out_of_range``: a plain number violates its range rule.
    """
    require_columns(df, [position, key, *required, *rules])
    data_columns = [name for name in df.columns if name != position]
    column_bounds = [(column_named(name), bounds) for name, bounds in rules.items()]
    violations = {
        "missing": _any(is_missing(column_named(name)) for name in required),
        "duplicate_row": F.col("_same_row").isNotNull(),
        "duplicate_key": F.col("_same_key").isNotNull()
        & ~is_missing(column_named(key)),
        "stray_text": _any(
            ~looks_numeric(col) & ~is_missing(col) for col, _ in column_bounds
        ),
        "out_of_range": _any(
            is_out_of_range(col, bounds) for col, bounds in column_bounds
        ),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in violations.items())
    )
    return (
        with_first_occurrences(df, position, _same_row=data_columns, _same_key=[key])
        .select(*map(column_named, df.columns), reasons.alias("reasons"))
        .withColumn("reasons", nullif("reasons", lit("")))
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
