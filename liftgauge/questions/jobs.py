"""Jobs that run all saved queries and publish their results."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from liftgauge.channel.privacy import RAW_COUNT_COLUMNS
from liftgauge.channel.videos import tag_periods
from liftgauge.mailing.jobs import create_sql_runner
from liftgauge.plans.answers import QuestionSet, publish_answers
from liftgauge.plans.saved_sql import SavedQuery, SqlDesk, load_queries_from_folder
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table


def answer_folders(
    spark: SparkSession,
    email_sql_dir: str,
    channel_sql_dir: str,
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run every saved email and channel query and publish its full result or failure reason."""

    def load_prefixed(prefix: str, folder: str) -> list[SavedQuery]:
        queries = load_queries_from_folder(spark, folder)
        return [
            replace(query, file_path=f"{prefix}/{query.file_path}") for query in queries
        ]

    email = load_prefixed("email", email_sql_dir)
    channel = load_prefixed("channel", channel_sql_dir)
    return answer_queries(spark, email, channel, data_dir, output_dir)


def answer_queries(
    spark: SparkSession,
    email_queries: Sequence[SavedQuery],
    channel_queries: Sequence[SavedQuery],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the given queries and publish their results.

    Email queries can read the three email tables. Channel queries can read ``videos``, but are
    restricted to reporting rates.
    """

    def load_video_views(session: SparkSession) -> dict[str, DataFrame]:
        return {"videos": tag_periods(read_table(session, data_dir, "video_export"))}

    question_sets = [
        QuestionSet(create_sql_runner(spark, data_dir), email_queries),
        QuestionSet(
            SqlDesk(spark, load_video_views), channel_queries, RAW_COUNT_COLUMNS
        ),
    ]
    return publish_answers(question_sets, OutputFolder(spark, output_dir))
