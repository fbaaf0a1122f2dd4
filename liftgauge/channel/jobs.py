"""Channel batch jobs: import the CSV export, publish the report and run saved SQL queries."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from liftgauge.channel import lift
from liftgauge.channel.privacy import publish_rates_only, require_rates_only
from liftgauge.channel.videos import (
    AFTER,
    BEFORE,
    CHANGE_DATE,
    read_export_csv,
    tag_periods,
    find_invalid_dates,
)
from liftgauge.operators.totals import combine_summaries
from liftgauge.plans.report import Question, Report, publish
from liftgauge.plans.saved_sql import SqlDesk, load_queries_from_folder
from liftgauge.runtime import cached, checkpoint
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VideoImport:
    """The persisted videos table and the row counts from the import."""

    videos: DataFrame
    loaded: int
    before: int
    after: int
    rejected: int


def import_videos(
    spark: SparkSession,
    export_csv: str,
    output_dir: str,
    change_date: date = CHANGE_DATE,
    date_format: str | None = None,
) -> VideoImport:
    """Import a per-video CSV export, tagging each video Before or After the change date.

    Overwrites the ``videos`` and ``rejected_videos`` tables; the latter holds rows with invalid
    dates. Nothing is written if a required column is missing or the file is malformed.
    """
    output = OutputFolder(spark, output_dir, inputs=[export_csv])
    with cached(read_export_csv(spark, export_csv, date_format)) as export_df:
        videos = tag_periods(export_df, change_date)
        rejected = find_invalid_dates(export_df)
        counts = combine_summaries(
            videos.agg(
                count("*").alias("loaded"),
                count_if(col("period") == BEFORE).alias("before"),
                count_if(col("period") == AFTER).alias("after"),
            ),
            rejected.agg(count("*").alias("rejected")),
        ).first()
        written_tables = output.write_tables(
            {"videos": videos, "rejected_videos": rejected}
        )
    log.info("loaded %d videos: %d Before, %d After; rejected %d", *counts)
    return VideoImport(written_tables["videos"], *counts)


def run_report(
    spark: SparkSession,
    export_csv: str,
    output_dir: str,
    change_date: date = CHANGE_DATE,
    date_format: str | None = None,
) -> Report:
    """Import the CSV export, then publish the eleven rates-only results under ``report``.

    The videos table holds raw counts and stays outside that folder, so the folder can be shared.
    """
    videos = import_videos(
        spark, export_csv, output_dir, change_date, date_format
    ).videos
    tallies = checkpoint(lift.roll_up_by_month(lift.tally(videos)))
    output = OutputFolder(spark, f"{output_dir}/report", inputs=[export_csv])
    failures = publish(
        output, standard_questions(videos, tallies), check=require_rates_only
    )
    return Report(lift.headline(tallies), failures)


def publish_saved_questions(
    spark: SparkSession, sql_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a folder of SQL files on the imported ``videos`` and publish the rates-only results."""
    runner = SqlDesk(
        spark, lambda session: {"videos": read_table(session, data_dir, "videos")}
    )
    queries = load_queries_from_folder(spark, sql_dir)
    return publish_rates_only(runner, queries, OutputFolder(spark, output_dir))


def standard_questions(videos: DataFrame, tallies: DataFrame) -> Sequence[Question]:
    """Return the report's questions in display order, each named after its query function."""
    questions = [
        (
            lift.weighted_ctr_by_period,
            tallies,
            "How often was a showing clicked, per period?",
        ),
        (
            lift.simple_vs_weighted_ctr,
            tallies,
            "How much does weighting by reach move the rate?",
        ),
        (
            lift.ctr_percent_change,
            tallies,
            "By what percentage did the weighted rate change?",
        ),
        (lift.weighted_ctr_by_month, tallies, "Was the change a step or a slow drift?"),
        (lift.retention_by_period, tallies, "How much of each video did people watch?"),
        (
            lift.views_index_by_period,
            tallies,
            "How do views per video compare with before?",
        ),
        (
            lift.subscribers_index_by_period,
            tallies,
            "Does a video now win more subscribers?",
        ),
        (
            lift.top_videos_by_ctr,
            videos,
            "Which five videos were clicked most readily?",
        ),
        (
            lift.lift_summary,
            tallies,
            "What were the rates before and after, and the lift?",
        ),
        (
            lift.retention_vs_ctr,
            tallies,
            "Did the extra clicks come at the cost of attention?",
        ),
        (
            lift.months_above_overall_ctr,
            tallies,
            "In which months was the all-time rate exceeded?",
        ),
    ]
    return [
        Question(query_fn.__name__, text, partial(query_fn, df))
        for query_fn, df, text in questions
    ]
