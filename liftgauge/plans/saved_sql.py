"""Run analysts' saved SQL queries, one file per business question.

Each file must contain exactly one query. This prevents an accidental ``DROP`` or ``INSERT``, but
it is not a sandbox: queries run with the job's privileges, so only accept trusted files.
"""

import math
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, dropwhile, islice, takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from liftgauge.errors import InputError
from liftgauge.functions.text import column_named, deduplicate_names
from liftgauge.plans.report import Report
from liftgauge.runtime import (
    PARTITIONS_SETTING,
    STEP_ERRORS,
    describe_error,
    run_concurrently,
    shuffle_partitions,
    create_isolated_session,
    time_limit,
)
from liftgauge.sources import storage
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import create_small_df

PREVIEW_ROWS = 6

_ROWS_PER_TASK = 1_000_000
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
_RUNNER_SETTINGS = {
    "spark.sql.ansi.enabled": False,
    "spark.sql.runSQLOnFiles": False,
    "spark.sql.variable.substitute": False,
}
_OUTCOMES_SCHEMA = (
    "file_path string, run_order int, question string, status string, row_count bigint, "
    "error_message string"
)
_PREVIEWS_SCHEMA = "file_path string, row_no int, row_json string"

# SQLite's date('2026-06-01', '-90 day') and strftime('%Y-%m', day), and its format specifiers.
_DATE_SHIFT = re.compile(
    r"\bdate\(\s*(:?[\w.`]+|'[^']*')\s*,\s*'([+-]?\d+ (?:day|month|year)s?)'\s*\)",
    re.IGNORECASE,
)
_STRFTIME = re.compile(
    r"\bstrftime\(\s*'((?:%[YmdHMS]|[-: ])+)'\s*,\s*(:?[\w.`]+)\s*\)", re.IGNORECASE
)
_STRFTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
}
_QUOTED_OR_COMMENT = re.compile(
    r"""--[^\r\n]*|/\*.*?\*/|"((?:[^"]|"")*)"|'[^']*'|`[^`]*`""", re.DOTALL
)
_SUBQUERY_PREDICATE = re.compile(
    r"\b(?:(EXISTS)|IN)\s*\((?=\s*(?:SELECT|WITH)\b)", re.IGNORECASE
)
_JOIN_OPERATOR = re.compile(r"\w+Join\b|CartesianProduct")
_AGGREGATE_OPERATOR = re.compile(r"(?:Hash|Sort)Aggregate\b")


@dataclass(frozen=True, order=True)
class SavedQuery:
    """The path and contents of a SQL file."""

    file_path: str
    sql_text: str

    @property
    def question(self) -> str | None:
        """The comment lines under a ``-- Business question`` heading, joined into one string.

        Parsing stops at an empty comment, the next upper-case ``LABEL:`` or the start of the SQL.
        """
        comments = (
            line[2:].strip() if line.startswith("--") else ""
            for line in map(str.strip, re.split(r"\r\n|\r|\n", self.sql_text))
        )
        heading = dropwhile(
            lambda text: not text.lower().startswith("business question"), comments
        )
        body = takewhile(
            lambda text: text and not (text.isupper() and text.endswith(":")),
            islice(heading, 1, None),
        )
        return " ".join(body) or None


def load_queries_from_folder(spark: SparkSession, folder: str) -> list[SavedQuery]:
    """Load the ``.sql`` files in a folder, sorted by name."""
    paths = storage.find(spark, f"{folder.rstrip('/')}/*.sql")
    queries = [
        SavedQuery(path.rpartition("/")[2], storage.read_text(spark, path))
        for path in paths
    ]
    if not queries and not storage.exists(spark, folder):
        raise InputError(f"there is no folder at {folder}")
    return sorted(queries)


def load_queries_from_table(sql_files: DataFrame, folder: str) -> list[SavedQuery]:
    """Load the ``.sql`` files under ``folder`` from a table of ``file_path`` and ``sql_text``."""
    path = col("file_path")
    files = sql_files.filter(path.startswith(f"{folder}/") & path.endswith(".sql"))
    return sorted(
        SavedQuery(*row) for row in files.select("file_path", "sql_text").collect()
    )


class SqlDesk:
    """Run saved queries in an isolated session whose only views are the given tables.

    ``tables`` is called with that session and returns the tables by name. To match the SQLite
    behavior analysts expect, division by zero returns null, and a double-quoted token is an
    identifier if it resolves and a string literal otherwise.

    Queries can reference ``parameters`` by name, e.g. ``:as_of``. Spark binds them as typed values,
    which prevents SQL injection.

    Tables are counted once, and queries get one task per million rows in the largest table.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Callable[[SparkSession], Mapping[str, DataFrame]],
        parameters: Mapping[str, object] | None = None,
    ):
        self._session = create_isolated_session(spark, _RUNNER_SETTINGS)
        self._parameters = dict(parameters or {})
        views = tables(self._session)
        for name, table in views.items():
            table.createTempView(name)
        _tune_partitioning(self._session, views.values())

    def result(self, query: SavedQuery) -> DataFrame:
        """Return a lazy DataFrame, or raise without executing if the SQL is not a single query."""
        literals = set()
        param_names = set(re.findall(r":(\w+)", query.sql_text))
        params = {
            name: value
            for name, value in self._parameters.items()
            if name in param_names
        }
        while True:
            sql = _translate_sqlite_dates(
                _backtick_identifiers(query.sql_text, literals)
            )
            try:
                # DESCRIBE QUERY only accepts a query, so Spark's parser rejects other statements.
                self._session.sql(f"DESCRIBE QUERY {sql}", params)
                return self._session.sql(
                    self._with_reduced_subqueries(sql, params), params
                )
            except AnalysisException as error:
                unresolved = (error.getMessageParameters() or {}).get("objectName", "")
                if (
                    unresolved in literals
                    or f'"{unresolved[1:-1]}"' not in query.sql_text
                ):
                    raise
                literals.add(unresolved)

    def _with_reduced_subqueries(self, sql: str, params: dict[str, object]) -> str:
        """Deduplicate the rows of ``EXISTS`` and ``IN`` subqueries with ``DISTINCT``.

        Otherwise Spark shuffles all rows for a key to one task and sorts them, though one row is
        enough. A rewrite is applied only if it adds an aggregate to the plan and no join. Rewriting
        a subquery correlated on an inequality would add a nested loop join.
        """

        def count_operators(statement: str) -> tuple[int, int]:
            try:
                plan = self._session.sql(f"EXPLAIN {statement}", params).first()[0]
            except AnalysisException:
                return 0, 0
            return len(_JOIN_OPERATOR.findall(plan)), len(
                _AGGREGATE_OPERATOR.findall(plan)
            )

        # Rewrite in reverse order so the offsets of the remaining matches stay valid.
        for match in reversed(
            list(_SUBQUERY_PREDICATE.finditer(_mask_quotes_and_comments(sql)))
        ):
            rewritten = _wrap_subquery_in_distinct(sql, match)
            (joins, aggs), (new_joins, new_aggs) = count_operators(
                sql
            ), count_operators(rewritten)
            if new_joins == joins and new_aggs > aggs:
                sql = rewritten
        return sql


def prepare_for_write(result: DataFrame) -> DataFrame:
    """Make a result writable: suffix duplicate column names and cast void columns to string."""
    renamed = result.toDF(*deduplicate_names(result.columns))
    void_columns = [name for name, dtype in renamed.dtypes if dtype == "void"]
    return renamed.withColumns(
        {name: column_named(name).cast("string") for name in void_columns}
    )


def run_catalog(
    runner: SqlDesk,
    queries: Sequence[SavedQuery],
    output: OutputFolder,
    preview_rows: int = PREVIEW_ROWS,
    timeout_seconds: float | None = None,
) -> Report:
    """Run the queries sequentially and report each outcome, continuing after failures.

    Writes ``outcomes`` (one row per query) and ``previews`` (each result's first rows as JSON). A
    query that exceeds ``timeout_seconds`` is cancelled and recorded as failed.
    """
    if not queries:
        raise InputError("there are no .sql files to run")
    outcomes, previews, failures = [], [], {}
    for run_order, query in enumerate(queries, start=1):
        metadata = (query.file_path, run_order, query.question)
        try:
            with time_limit(output.spark, timeout_seconds):
                row_count, preview = _execute_with_preview(
                    runner.result(query), preview_rows
                )
        except STEP_ERRORS as error:
            failures[query.file_path] = describe_error(error)
            outcomes.append((*metadata, "error", None, failures[query.file_path]))
        else:
            outcomes.append((*metadata, "ok", row_count, None))
            previews += [(query.file_path, *row) for row in enumerate(preview, start=1)]
    written = output.write_tables(
        {
            "outcomes": create_small_df(output.spark, outcomes, _OUTCOMES_SCHEMA),
            "previews": create_small_df(output.spark, previews, _PREVIEWS_SCHEMA),
        }
    )
    return Report(written["outcomes"].orderBy("run_order"), failures)


def _tune_partitioning(session: SparkSession, tables: Iterable[DataFrame]) -> None:
    """Size scan and shuffle partitions by row count when a table is too large for one task.

    Spark splits files and coalesces shuffle partitions by compressed size. Low-cardinality columns
    compress so well that one task could otherwise get tens of millions of rows to sort or group.
    """
    counts = run_concurrently(
        session, [partial(_count_rows_or_zero, table) for table in tables]
    )
    num_tasks = math.ceil(max(counts, default=0) / _ROWS_PER_TASK)
    if num_tasks > 1:
        splits = (
            session.conf.get(_SPLITS_SETTING, None)
            or session.sparkContext.defaultParallelism
        )
        session.conf.set(_SPLITS_SETTING, max(num_tasks, int(splits)))
        session.conf.set(
            PARTITIONS_SETTING, max(num_tasks, shuffle_partitions(session))
        )
        session.conf.set(_COALESCE_SETTING, False)


def _count_rows_or_zero(table: DataFrame) -> int:
    try:
        return table.count()
    except STEP_ERRORS:
        # The queries that read this table will report the error, and the others can still run.
        return 0


def _execute_with_preview(
    result: DataFrame, preview_rows: int
) -> tuple[int, list[str]]:
    """Return the row count and first rows as JSON, without storing or sorting the full result.

    A plain ``count`` would prune the columns and miss errors in them. Counting the JSON-serialized
    rows forces every column to be evaluated.
    """
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("cells")
    df = prepare_for_write(result)
    count_df = df.select(row_json).agg(F.count("cells"))
    head_df = df.limit(preview_rows).select(row_json)
    ((count,),), preview = run_concurrently(
        result.sparkSession, [count_df.collect, head_df.collect]
    )
    return count, [row.cells for row in preview]


def _wrap_subquery_in_distinct(sql: str, match: re.Match) -> str:
    """Wrap the subquery between ``match`` and its closing parenthesis in ``SELECT DISTINCT``."""
    start = match.end()
    columns = "1" if match[1] else "*"
    depths = accumulate(
        (char == "(") - (char == ")") for char in _mask_quotes_and_comments(sql)[start:]
    )
    end = start + len(list(takewhile(lambda depth: depth >= 0, depths)))
    return f"{sql[:start]}SELECT DISTINCT {columns} FROM ({sql[start:end]}){sql[end:]}"


def _mask_quotes_and_comments(sql: str) -> str:
    """Replace comments and quoted tokens with spaces, preserving character offsets."""
    return _QUOTED_OR_COMMENT.sub(lambda token: " " * len(token[0]), sql)


def _translate_sqlite_dates(sql: str) -> str:
    """Translate the common SQLite ``date`` offset and ``strftime`` calls that Spark lacks."""

    def to_date_format(match: re.Match) -> str:
        pattern = re.sub(
            "%.", lambda specifier: _STRFTIME_TO_SPARK[specifier[0]], match[1]
        )
        return f"date_format({match[2]}, '{pattern}')"

    return _DATE_SHIFT.sub(
        r"date(date(\1) + INTERVAL \2)", _STRFTIME.sub(to_date_format, sql)
    )


def _backtick_identifiers(sql: str, literals: Collection[str]) -> str:
    """Backtick double-quoted names not in ``literals`` so Spark does not parse them as strings."""

    def requote(token: re.Match) -> str:
        if not token[1]:
            return token[0]
        name = "`" + token[1].replace('""', '"').replace("`", "``") + "`"
        return token[0] if name in literals else name

    return _QUOTED_OR_COMMENT.sub(requote, sql)
