"""Test that queries match their reference SQL exactly and avoid inefficient plan operators."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from liftgauge import catalog
from tests.helpers import assert_matches_sql, data_dir, executed_plans

STATEMENTS = {
    name: statement
    for area in catalog.AREAS
    if importlib.util.find_spec(f"liftgauge.{area}.sql")
    for name in catalog.queries(area)
    if (
        statement := vars(importlib.import_module(f"liftgauge.{area}.sql")).get(
            name.upper()
        )
    )
}
INEFFICIENT_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# These queries may use a Python UDF to parse the few rule files with a strict JSON parser.
RULE_FILE_QUERIES = ("rules_from_json", "range_problems")


def check(spark, name, folder):
    with executed_plans(spark) as plans:
        result_df = catalog.queries()[name](spark, folder)
        assert_matches_sql(result_df, STATEMENTS[name], folder)
    inefficient_ops = {
        op for op in INEFFICIENT_OPERATORS for plan in plans if op in plan
    }
    assert plans and inefficient_ops <= (
        {"BatchEvalPython"} if name in RULE_FILE_QUERIES else set()
    )


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since one query on small tables leaves most cores idle."""
    folders = {
        "sample": data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(check, spark, name, folders[tables])
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
