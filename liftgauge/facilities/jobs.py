"""Batch jobs that prepare the two cleaned register tables and build the dashboard table."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from liftgauge.facilities import register, scorecards
from liftgauge.runtime import cached, run_concurrently
from liftgauge.sources.csv_files import POSITION, read_text_csv, read_written_csv
from liftgauge.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

_PREPARED_COLUMNS = {
    "hospitals": [
        *(f"{name} string" for name in register.TEXT_COLUMNS.values()),
        "overall_rating bigint",
        "is_top_rated boolean",
    ],
    "measures": [
        f"{register.KEY_COLUMN} string",
        *(f"{name} bigint" for name in register.MEASURE_COLUMNS.values()),
    ],
}


@dataclass(frozen=True)
class PrepareResult:
    """Counts of the facilities written. Use ``read_prepared`` to load the tables."""

    facilities: int
    rated: int
    top_rated: int


def prepare(spark: SparkSession, register_csv: str, output_dir: str) -> PrepareResult:
    """Clean the raw register and write ``hospitals.csv`` and ``measures.csv``.

    Nothing is written if a required column is missing or the file is malformed.
    """
    raw_df = read_text_csv(spark, register_csv, null_tokens=(), with_position=True)
    output = OutputFolder(spark, output_dir, inputs=[register_csv])
    with cached(
        register.clean(register.normalise_headers(raw_df), POSITION)
    ) as facilities:
        counts = facilities.agg(
            count("*"), count("overall_rating"), count_if("is_top_rated")
        ).first()
        write_tasks = [
            partial(output.write_csv, *item)
            for item in register.split(facilities).items()
        ]
        run_concurrently(spark, write_tasks)
    log.info("wrote %d facilities: %d rated, %d top-rated", *counts)
    return PrepareResult(*counts)


def read_prepared(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the ``hospitals`` and ``measures`` tables written by ``prepare``."""
    prepared_folder = OutputFolder(spark, data_dir)
    read_tasks = [
        partial(
            read_written_csv, spark, prepared_folder.csv_path(name), ", ".join(columns)
        )
        for name, columns in _PREPARED_COLUMNS.items()
    ]
    return dict(
        zip(_PREPARED_COLUMNS, run_concurrently(spark, read_tasks), strict=True)
    )


def run_dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build the dashboard table from the two prepared CSV tables in ``data_dir``."""
    return build_dashboard(**read_prepared(spark, data_dir), output_dir=output_dir)


def build_dashboard(
    hospitals: DataFrame, measures: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the ``dashboard`` table, with measures for every slicer combination."""
    dashboard_df = scorecards.dashboard(register.join_measures(hospitals, measures))
    return OutputFolder(hospitals.sparkSession, output_dir).write_table(
        "dashboard", dashboard_df
    )
