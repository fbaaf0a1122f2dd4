"""The email programme's batch jobs. Each reads a data folder and writes to an output folder."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftgauge.errors import InputError
from liftgauge.mailing import feed, hygiene, report, store
from liftgauge.mailing.activity import (
    DEFAULT_POLICY,
    SUPPRESS,
    WIN_BACK,
    SunsetPolicy,
    roll_up_subscribers,
    totals_by_send,
    totals_by_subscriber,
    with_last_open,
    with_totals,
)
from liftgauge.mailing.propensity import OpenModel, evaluate_scores
from liftgauge.mailing.stage_history import stage_history
from liftgauge.mailing.store import TABLES, EmailTables
from liftgauge.mailing.tenure import with_tenure
from liftgauge.mailing.updates import apply_updates
from liftgauge.mailing.win_back import PAST_DECISION, win_back_response
from liftgauge.plans.report import Report, publish
from liftgauge.plans.saved_sql import (
    PREVIEW_ROWS,
    SqlDesk,
    load_queries_from_folder,
    run_catalog,
)
from liftgauge.runtime import cached, checkpoint, run_concurrently
from liftgauge.sources import storage
from liftgauge.sources.commits import COMMIT_NO, CommitFolder
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table, read_tables, table_path

log = logging.getLogger(__name__)


def load_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    policy: SunsetPolicy = DEFAULT_POLICY,
    buckets: int | None = None,
) -> DataFrame:
    """Load the three email tables, refresh subscriber statuses and return a summary row.

    The tables are published as a new version of the output, which is itself a data folder. A
    duplicate primary key or a null in a required column fails the load, and readers continue to
    see the previous version.
    """
    if storage.qualify_path(spark, data_dir) == storage.qualify_path(spark, output_dir):
        raise InputError(
            f"{output_dir} holds an input of this job; choose another output folder"
        )
    tables = read_tables(spark, data_dir, TABLES).values()
    return store.publish_tables(
        *tables, output_dir, policy=policy, buckets=buckets
    ).overview


def publish_version(
    spark: SparkSession, data_dir: str, store_dir: str, buckets: int | None = None
) -> DataFrame:
    """Validate the three email tables and publish them unchanged as a new store version."""
    tables = read_tables(spark, data_dir, TABLES).values()
    published = store.publish_tables(*tables, store_dir, buckets=buckets)
    log.info("published version %d", published.version)
    return published.overview


def update_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    policy: SunsetPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert ``engagement_updates`` and refresh statuses in a new store version.

    Only changed month partitions are rewritten. Returns a summary of the changes per month.
    """
    return feed.publish_feed(
        read_table(spark, data_dir, "engagement_updates"), store_dir, policy
    )


def run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    policy: SunsetPolicy = DEFAULT_POLICY,
) -> Report:
    """Publish the fourteen standard results, using two scans of engagement in total."""
    subscribers, sends, engagement = read_tables(spark, data_dir, TABLES).values()
    totals = with_totals(subscribers, totals_by_subscriber(engagement)), totals_by_send(
        engagement
    )
    subscriber_totals, send_totals = run_concurrently(
        spark, [partial(checkpoint, df) for df in totals]
    )
    report_args = (
        checkpoint(roll_up_subscribers(subscriber_totals, policy)),
        sends,
        send_totals,
        policy,
    )
    output = _output_folder(spark, output_dir, data_dir)
    headline, failures = run_concurrently(
        spark,
        [
            lambda: checkpoint(report.headline(*report_args)),
            lambda: publish(output, report.questions(subscriber_totals, *report_args)),
        ],
    )
    return Report(headline, failures)


def run_saved_questions(
    spark: SparkSession,
    sql_dir: str,
    data_dir: str,
    output_dir: str,
    preview_rows: int = PREVIEW_ROWS,
    policy: SunsetPolicy = DEFAULT_POLICY,
    parameters: Mapping[str, object] | None = None,
    seconds_each: float | None = None,
) -> Report:
    """Run a folder of SQL files on the email tables in name order and save a preview of each.

    Queries may use :as_of, :win_back_days, :suppress_days and any additional parameters. A query
    that times out is cancelled and reported as an error, and the remaining queries still run.
    """
    queries = load_queries_from_folder(spark, sql_dir)
    runner = create_sql_runner(spark, data_dir, policy, parameters)
    output = _output_folder(spark, output_dir, data_dir)
    return run_catalog(runner, queries, output, preview_rows, seconds_each)


def create_sql_runner(
    spark: SparkSession,
    data_dir: str,
    policy: SunsetPolicy = DEFAULT_POLICY,
    parameters: Mapping[str, object] | None = None,
) -> SqlDesk:
    """Create a query runner that exposes the email tables by name and the policy as parameters."""
    query_params = asdict(policy) | dict(parameters or {})
    return SqlDesk(
        spark, lambda session: read_tables(session, data_dir, TABLES), query_params
    )


def refresh_statuses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    policy: SunsetPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write ``subscribers`` with refreshed statuses, and write and return ``status_changes``."""
    tables = EmailTables(spark, data_dir)
    recent_opens = tables.opened_since(policy.suppress_cutoff)
    with cached(
        hygiene.refresh_status(tables.subscribers, recent_opens, policy)
    ) as refreshed:
        written = _output_folder(spark, output_dir, data_dir).write_tables(
            {
                "subscribers": refreshed.drop("previous_status"),
                "status_changes": hygiene.status_changes(refreshed),
            }
        )
    return written["status_changes"]


def run_sunset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    policy: SunsetPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write ``stages``, ``win_back_list`` and ``suppression_list``, and return ``stages``."""
    tables = EmailTables(spark, data_dir)
    output = _output_folder(spark, output_dir, data_dir)
    subscribers = with_last_open(
        tables.subscribers, tables.between("engagement", "open_datetime")
    )
    stages = output.write_table("stages", hygiene.sunset_stages(subscribers, policy))
    output.write_tables(
        {
            "win_back_list": stages.filter(col("stage") == WIN_BACK).drop("stage"),
            "suppression_list": stages.filter(col("stage") == SUPPRESS).drop("stage"),
        }
    )
    return stages


def rebuild_stage_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    policy: SunsetPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return ``stage_history``, each subscriber's date ranges in each sunset stage."""
    tables = EmailTables(spark, data_dir)
    opens = tables.between("engagement", "open_datetime", last=policy.as_of)
    history = stage_history(tables.subscribers, opens, policy)
    return _output_folder(spark, output_dir, data_dir).write_table(
        "stage_history", history
    )


def review_win_back(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    decision_date: date = PAST_DECISION.as_of,
    policy: SunsetPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return how many win-back candidates as of ``decision_date`` opened in time."""
    tables = EmailTables(spark, data_dir)
    past_policy = replace(policy, as_of=decision_date)
    response = win_back_response(tables.subscribers, tables.engagement, past_policy)
    return _output_folder(spark, output_dir, data_dir).write_table(
        "win_back_response", response
    )


def merge_updates(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Apply ``engagement_updates`` to a copy of ``engagement`` and return the merged table.

    Each run commits a full snapshot. ``read_merged`` returns the previous version until the commit
    completes, so an interrupted run never exposes a partially merged table.
    """
    tables = read_tables(spark, data_dir, ["engagement", "engagement_updates"])
    _merged_versions(spark, output_dir).append(apply_updates(*tables.values()))
    return read_merged(spark, output_dir)


def read_merged(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest version committed by ``merge_updates``."""
    versions = _merged_versions(spark, output_dir)
    return versions.read([versions.latest()]).drop(COMMIT_NO)


def score_opens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    split_date: date = DEFAULT_POLICY.win_back_cutoff,
) -> DataFrame:
    """Train on sends before ``split_date`` and return open probabilities for the remaining emails.

    Writes ``open_scores`` and ``model_quality``. The latter compares the model with a simple
    baseline on the held-out emails.
    """
    subscribers, sends, engagement = read_tables(spark, data_dir, TABLES).values()
    is_training = col("send_date") < split_date
    model = OpenModel.train(
        with_tenure(engagement, subscribers, sends.filter(is_training))
    )
    scored = model.score(engagement, subscribers, sends.filter(~is_training))

    columns = ("engagement_id", "send_id", "subscriber_id", "open_probability")
    output = _output_folder(spark, output_dir, data_dir)
    scores = output.write_table(
        "open_scores", scored.select(*columns, "baseline", "opened")
    )
    for row in output.write_table("model_quality", evaluate_scores(scores)).collect():
        log.info("%s on %d emails: AUC %s, mean squared error %s", *row)
    return scores.select(*columns)


def _merged_versions(spark: SparkSession, output_dir: str) -> CommitFolder:
    return CommitFolder(spark, f"{output_dir}/merged_engagement")


def _output_folder(spark: SparkSession, output_dir: str, data_dir: str) -> OutputFolder:
    return OutputFolder(
        spark, output_dir, [table_path(data_dir, name) for name in TABLES]
    )
