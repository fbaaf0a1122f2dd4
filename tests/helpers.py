"""Helpers for building test DataFrames and comparing results with DuckDB."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand

from liftgauge.sources.commits import CommitFolder
from liftgauge.sources.tables import SCHEMAS, create_small_df


def data_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark: SparkSession, name: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the declared schema of the table ``name``."""
    return create_small_df(spark, records, SCHEMAS[name])


def rows(result: DataFrame) -> list[tuple]:
    return [tuple(row) for row in result.collect()]


def store(folder: Path, tables: Mapping[str, DataFrame]) -> str:
    """Write each table to ``folder`` as multiple Parquet files and return the folder path."""
    for name, df in tables.items():
        df.repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def list_file_mtimes(folder: Path) -> set[tuple[str, int]]:
    """Return the path and modification time of every file under ``folder``."""
    return {
        (str(path), path.stat().st_mtime_ns)
        for path in folder.rglob("*")
        if path.is_file()
    }


def failing(result: DataFrame) -> DataFrame:
    """Add a filter that fails any task evaluating the DataFrame."""
    return result.filter(assert_true(rand() + 1 < 0, "made to fail").isNull())


@contextmanager
def stopping_at(table_name: str) -> Iterator[None]:
    """Simulate an interrupted job by failing every commit to ``table_name``."""
    original_write = CommitFolder.write

    def write_or_fail(folder: CommitFolder, version: int, df: DataFrame) -> None:
        original_write(
            folder, version, failing(df) if folder.path.endswith(table_name) else df
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CommitFolder, "write", write_or_fail)
        yield


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*side.to_pydict().values(), strict=True) for side in (actual, expected))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected, strict=True)
        if left != right
        and not all(_is_close(*cells) for cells in zip(left, right, strict=True))
    ]
    assert mismatches[:3] == []


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan without the initial plans replaced by adaptive query execution."""
    lines, initial_plan_indent = [], None
    for line in result._jdf.queryExecution().executedPlan().toString().splitlines():
        if initial_plan_indent is not None and line[:initial_plan_indent].strip(" :"):
            initial_plan_indent = None
        if initial_plan_indent is None and "== Initial Plan ==" in line:
            initial_plan_indent = line.index("==")
        if initial_plan_indent is None:
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, filled on exit with the plans of the block's writes, checkpoints and actions."""
    label, plans = uuid.uuid4().hex, []
    spark.sparkContext.setJobDescription(label)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    entries = map(executions.apply, range(executions.size()))
    plans += [
        entry.physicalPlanDescription()
        for entry in entries
        if entry.description() == label
    ]


@contextmanager
def row_traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict, filled on exit with the row counts ``read`` and ``shuffled`` in the block."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = {}
    start_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        tracker.getStageInfo, range(start_id, context.dagScheduler().nextStageId())
    )
    stages = list(map(context.statusStore().lastStageAttempt, stage_ids))
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> list[str]:
    exact_keys = ["" if isinstance(cell, float) else repr(cell) for cell in row]
    return exact_keys + [f"{cell + 0.0:.6e}" for cell in row if isinstance(cell, float)]
