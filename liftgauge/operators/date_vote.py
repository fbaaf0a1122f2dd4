"""Infer a column's date format by scoring candidate formats against all of its values.

``03/04/2025`` could be March or April, but a single ``25/04/2025`` anywhere in the column resolves
the ambiguity, so sampling is not sufficient. Identical values are aggregated before the shuffle,
and each distinct value is parsed only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    get,
    getbit,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from liftgauge.errors import InputError
from liftgauge.functions.dates import (
    DATE_FORMATS,
    EXPORT_FORMATS,
    normalise_date_text,
    formatted_date,
)
from liftgauge.functions.text import column_named, is_missing, null_if_token
from liftgauge.operators.cleaning import require_columns
from liftgauge.sources.tables import create_small_df

LOADED = "loaded"
AMBIGUOUS = "ambiguous"
UNREADABLE = "unreadable"


def score_date_formats(
    value_counts: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Score the candidate ``formats`` and return one row per file with the best match.

    ``value_counts`` has the columns ``file_id``, ``cell`` (a value) and ``records`` (its row
    count). Formats are scored by how many values they parse as valid dates, ignoring missing-value
    tokens.

    ``date_format`` is the best format, with ties going to the first listed, and ``unread_count`` is
    the number of records it cannot parse. ``rival_formats`` have the same score but parse some
    value as a different date. ``status`` is ``loaded``, with ``rows_loaded`` and the date range
    populated, only if there are no parse failures or conflicting formats.
    """
    value = col("cell")
    date = col("day")
    dates = col("days")
    parsed_dates = array(*(formatted_date(value, fmt) for fmt in formats))
    conflict_bits = [
        when(dates[index] != date, 1 << index) for index in range(len(formats))
    ]
    unparsed_count = when(col("is_voter") & date.isNull(), col("records"))
    scores = (
        value_counts.groupBy("file_id", "cell")
        .agg(F.sum("records").alias("records"))
        .withColumns(
            {"is_voter": ~is_missing(null_if_token(value)), "days": parsed_dates}
        )
        .select("*", posexplode(dates).alias("place", "day"))
        .groupBy("file_id", "place")
        .agg(
            struct(
                zeroifnull(F.sum(unparsed_count)).alias("unread"),
                "place",
                get(lit(list(formats)), "place").alias("pattern"),
                F.sum("records").alias("records"),
                F.min(date).alias("first_date"),
                F.max(date).alias("last_date"),
                bit_or(sum(map(zeroifnull, conflict_bits))).alias("dissenters"),
            ).alias("tally")
        )
    )
    best = col("ranked")[0]
    tied = F.filter("ranked", lambda score: score.unread == best.unread)
    conflicts = F.filter(tied, lambda score: getbit(best.dissenters, score.place) == 1)[
        "pattern"
    ]
    status = when(best.unread > 0, UNREADABLE).when(size(conflicts) > 0, AMBIGUOUS)
    is_valid = status.isNull()
    return (
        scores.groupBy("file_id")
        .agg(sort_array(collect_list("tally")).alias("ranked"))
        .select(
            "file_id",
            when(best.first_date.isNotNull(), best.pattern).alias("date_format"),
            best.unread.alias("unread_count"),
            status.otherwise(LOADED).alias("status"),
            when(is_valid, best.records).otherwise(0).alias("rows_loaded"),
            *(
                when(is_valid, best[bound]).alias(bound)
                for bound in ("first_date", "last_date")
            ),
            conflicts.alias("rival_formats"),
        )
    )


def score_column_date_formats(
    df: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Run ``score_date_formats`` on a whole column.

    Always returns one row with a null ``file_id``, even if ``df`` is empty.
    """
    text = column_named(column).cast("string")
    value_counts = require_columns(df, [column]).select(lit(None), text, lit(1))
    dummy_rows = [(None, None, 0)]
    dummy = create_small_df(
        df.sparkSession, dummy_rows, "file_id bigint, cell string, records int"
    )
    return score_date_formats(dummy.union(value_counts), formats)


def infer_date_format(df: DataFrame, column: str) -> str | None:
    """Return the format in ``EXPORT_FORMATS`` that parses the most values, or None if none match.

    Raises ``InputError`` if another format scores equally but yields different dates.
    ``normalise_date_text`` strips the time of day before aggregation, so each task shuffles one row
    per date rather than one per timestamp.
    """
    date_text = normalise_date_text(column_named(column).cast("string")).alias("day")
    dates_df = require_columns(df, [column]).select(date_text)
    result = score_column_date_formats(dates_df, "day", EXPORT_FORMATS).first()
    if result.rival_formats:
        formats = " or ".join([result.date_format, *result.rival_formats])
        raise InputError(f"the dates in {column} could be {formats}; give the pattern")
    return result.date_format
