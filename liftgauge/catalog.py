"""Registry of built-in queries. Each query takes a Spark session and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from liftgauge.sources.outputs import OutputFolder

AREAS = (
    "channel",
    "mailing",
    "facilities",
    "campaigns",
    "quality",
    "questions",
    "sources",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def queries(*areas: str) -> dict[str, Query]:
    """Return the public functions in each area's ``queries`` module. Defaults to all areas."""
    modules = [
        importlib.import_module(f"liftgauge.{area}.queries") for area in areas or AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a built-in query and, given an output directory, write the result under the query name."""
    result = queries()[query](spark, data_dir)
    return (
        OutputFolder(spark, output_dir).write_table(query, result)
        if output_dir
        else result
    )
