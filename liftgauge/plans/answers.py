"""Publish the full results of saved queries, recording each query's question and any error."""

import hashlib
import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, posexplode_outer, struct, when, zeroifnull
from pyspark.sql.types import NumericType

from liftgauge.functions.text import column_named
from liftgauge.plans.saved_sql import SavedQuery, SqlDesk, prepare_for_write
from liftgauge.runtime import STEP_ERRORS, describe_error, run_concurrently
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import create_small_df

log = logging.getLogger(__name__)

_FOLDER = "answers"
_DECISION_FIELDS = {
    "file_path": "string",
    "status": "string",
    "leaked_columns": "string",
    "rows_published": "bigint",
    "table_name": "string",
    "question": "string",
    "error_message": "string",
    "columns": "array<struct<filled_count: bigint, value_total: double>>",
}


@dataclass(frozen=True)
class QuestionSet:
    """Saved queries, their runner, and a denylist of column names they must not expose."""

    desk: SqlDesk
    queries: Sequence[SavedQuery]
    denied: Collection[str] = ()


def publish_answers(sets: Sequence[QuestionSet], output: OutputFolder) -> DataFrame:
    """Write each query result under ``answers``, then write and return the ``decisions`` table.

    Each query gets one row with status ``published``, ``blocked`` or ``error``. A blocked or failed
    query does not stop the others. Results from earlier runs that are not republished are removed.
    """
    tasks = [
        partial(_publish_query, qset, query, output)
        for qset in sets
        for query in qset.queries
    ]
    decisions = run_concurrently(output.spark, tasks)
    published_tables = {decision.get("table_name") for decision in decisions}
    for name in set(output.table_names(_FOLDER)) - published_tables:
        output.withdraw(name)
    rows = [list(map(decision.get, _DECISION_FIELDS)) for decision in decisions]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _DECISION_FIELDS.items())
    return output.write_table("decisions", create_small_df(output.spark, rows, schema))


def column_summary(decisions: DataFrame) -> DataFrame:
    """Return one row per published column, and one with ``column_no`` 0 per unpublished query."""
    return decisions.select(
        "*", posexplode_outer("columns").alias("place", "column")
    ).select(
        "file_path",
        zeroifnull(F.col("place") + 1).alias("column_no"),
        "question",
        "status",
        when(F.col("status") == "published", F.col("rows_published")).alias(
            "row_count"
        ),
        "column.*",
        "error_message",
    )


def leaked_columns(df: DataFrame, denylist: Collection[str]) -> list[str]:
    """Return the lowercased column names of ``df`` that exactly match a ``denylist`` entry."""
    return sorted({name.lower() for name in df.columns}.intersection(denylist))


def _publish_query(own: QuestionSet, query: SavedQuery, output: OutputFolder) -> dict:
    metadata = {
        "file_path": query.file_path,
        "question": query.question,
        "rows_published": 0,
    }
    try:
        result = own.desk.result(query)
        if leaked := leaked_columns(result, own.denied):
            # Run the blocked query against the noop sink so runtime errors are still reported.
            result.write.format("noop").mode("append").save()
            return metadata | {"status": "blocked", "leaked_columns": ",".join(leaked)}
        name = _table_name(query.file_path)
        stats = _summarize_output(output.write_table(name, prepare_for_write(result)))
        return metadata | {"status": "published", "table_name": name} | stats
    except STEP_ERRORS as error:
        log.error("%s was not published: %s", query.file_path, describe_error(error))
        return metadata | {"status": "error", "error_message": describe_error(error)}


def _summarize_output(df: DataFrame) -> dict:
    column_stats = []
    for field in df.schema:
        col = column_named(field.name)
        numeric_col = col if isinstance(field.dataType, NumericType) else lit(None)
        column_stats.append(struct(count(col), F.sum(numeric_col.cast("double"))))
    row_count, *column_stats = df.agg(count("*"), *column_stats).first()
    return {"rows_published": row_count, "columns": list(map(tuple, column_stats))}


def _table_name(file_path: str) -> str:
    """Build a filesystem-safe table name, with a hash of the path to avoid collisions."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", file_path.removesuffix(".sql")).strip("_")[
        :100
    ]
    return f"{_FOLDER}/{slug}-{hashlib.sha256(file_path.encode()).hexdigest()[:10]}"
