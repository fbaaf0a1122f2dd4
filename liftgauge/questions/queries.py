"""Run the saved queries in a data directory's ``sql_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from liftgauge.plans.answers import column_summary
from liftgauge.plans.saved_sql import load_queries_from_table
from liftgauge.questions import jobs
from liftgauge.runtime import new_run_folder
from liftgauge.sources.tables import read_table


def saved_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each saved query's full result and return its per-column counts and totals."""
    sql_files = read_table(spark, data_dir, "sql_files")
    email, channel = (
        load_queries_from_table(sql_files, folder) for folder in ("email", "channel")
    )
    output_dir = new_run_folder(spark, "answers")
    return column_summary(
        jobs.answer_queries(spark, email, channel, data_dir, output_dir)
    )
