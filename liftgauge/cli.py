"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if some results of a report failed and 2 if the job could not
run. An audit exits with its grade instead: PASS 0, REVIEW 1, FAIL 3.
"""

import argparse
import logging
import sys
import traceback
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftgauge import catalog
from liftgauge.campaigns import jobs as campaigns
from liftgauge.channel import jobs as channel
from liftgauge.facilities import jobs as facilities
from liftgauge.mailing import jobs as mailing
from liftgauge.mailing.activity import SunsetPolicy
from liftgauge.mailing.store import compare_versions
from liftgauge.plans.report import Report
from liftgauge.quality import jobs as quality
from liftgauge.questions import jobs as questions
from liftgauge.runtime import STEP_ERRORS, describe_error
from liftgauge.session import build_session
from liftgauge.sources import inferred_dates, inferred_types, mixed_dates
from liftgauge.sources.versions import restore_version
from liftgauge.streaming import standard as streaming
from liftgauge.streaming.gate import keep_gating

EXIT_ERROR = 2


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("write it as NAME=VALUE")
    return name, value


# Each argument's dest matches the name of the job parameter it sets.
_ARGUMENTS = {
    "query": {
        "choices": list(catalog.queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "table": {"choices": list(streaming.LIVE_TABLES)},
    "export_csv": {"help": "the per-video export: a CSV file or a folder of them"},
    "register_csv": {"help": "the hospital register: a CSV file or a folder of them"},
    "campaign_csv": {"help": "the ad lines: a CSV file or a folder of them"},
    "csv_path": {"help": "a CSV file, or a folder of them"},
    "landing_dir": {"help": "a folder of CSV files, each with its own header"},
    "sql_dir": {"help": "a folder of .sql files with one query each"},
    "email_sql_dir": {"help": "a folder of .sql files on the email tables"},
    "channel_sql_dir": {"help": "a folder of .sql files on videos"},
    "name": {"help": "the table to load"},
    "column": {"help": "the column that holds the dates"},
    "file_name": {"help": "the name of an audited file"},
    "data_dir": {"help": "the folder that holds the input tables"},
    "output_dir": {"help": "where to write; results of an earlier run are replaced"},
    "store_dir": {
        "help": "the folder that keeps every published version of the tables"
    },
    "--change-date": {
        "type": date.fromisoformat,
        "help": "the first day of the After period",
    },
    "--date-format": {
        "help": "'infer', or a pattern besides yyyy-MM-dd, such as 'MMM d, yyyy'"
    },
    "--split-date": {
        "type": date.fromisoformat,
        "help": "train before this day, score from it",
    },
    "--as-of": {"type": date.fromisoformat, "help": "the analysis date"},
    "--decision-date": {
        "type": date.fromisoformat,
        "help": "when the win-back list was drawn",
    },
    "--win-back-days": {"type": int, "help": "quiet days before a win-back mailing"},
    "--suppress-days": {"type": int, "help": "quiet days before suppression"},
    "--preview-rows": {"type": int, "help": "rows to keep of each result"},
    "--buckets": {
        "type": int,
        "help": "buckets of subscribers; by default the shuffle partitions",
    },
    "--version": {
        "type": int,
        "required": True,
        "help": "the number of a published version",
    },
    "--parameter": {
        "dest": "parameters",
        "action": "append",
        "type": _parse_key_value,
        "help": "NAME=VALUE, a text for questions to use as :NAME; may be repeated",
    },
    "--time-limit": {
        "dest": "seconds_each",
        "type": float,
        "help": "seconds for each question",
    },
    "--key": {"help": "a column that should be unique"},
    "--rules": {"dest": "rules_path", "help": "a JSON file of min and max per column"},
    "--output-dir": {
        "help": "where to store the result; without it only the first rows are shown"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping"
    },
}
_EXPORT_ARGS = ("export_csv", "output_dir", "--change-date", "--date-format")
_THRESHOLD_ARGS = ("--win-back-days", "--suppress-days")
_POLICY_ARGS = ("--as-of", *_THRESHOLD_ARGS)
_QUESTION_ARGS = ("--preview-rows", "--parameter", "--time-limit")

JOBS: dict[str, tuple[Callable, Sequence[str]]] = {
    "import-videos": (channel.import_videos, _EXPORT_ARGS),
    "channel-report": (channel.run_report, _EXPORT_ARGS),
    "channel-questions": (
        channel.publish_saved_questions,
        ("sql_dir", "data_dir", "output_dir"),
    ),
    "load-email": (
        mailing.load_database,
        ("data_dir", "output_dir", *_POLICY_ARGS, "--buckets"),
    ),
    "publish-email": (mailing.publish_version, ("data_dir", "store_dir", "--buckets")),
    "update-email": (mailing.update_store, ("data_dir", "store_dir", *_POLICY_ARGS)),
    "email-versions": (compare_versions, ("store_dir",)),
    "restore-version": (restore_version, ("store_dir", "--version")),
    "email-report": (mailing.run_report, ("data_dir", "output_dir", *_POLICY_ARGS)),
    "email-questions": (
        mailing.run_saved_questions,
        ("sql_dir", "data_dir", "output_dir", *_POLICY_ARGS, *_QUESTION_ARGS),
    ),
    "answer-questions": (
        questions.answer_folders,
        ("email_sql_dir", "channel_sql_dir", "data_dir", "output_dir"),
    ),
    "refresh-status": (
        mailing.refresh_statuses,
        ("data_dir", "output_dir", *_POLICY_ARGS),
    ),
    "sunset": (mailing.run_sunset, ("data_dir", "output_dir", *_POLICY_ARGS)),
    "stage-history": (
        mailing.rebuild_stage_history,
        ("data_dir", "output_dir", *_POLICY_ARGS),
    ),
    "win-back": (
        mailing.review_win_back,
        ("data_dir", "output_dir", "--decision-date", *_THRESHOLD_ARGS),
    ),
    "merge-updates": (mailing.merge_updates, ("data_dir", "output_dir")),
    "score-opens": (mailing.score_opens, ("data_dir", "output_dir", "--split-date")),
    "prepare-facilities": (facilities.prepare, ("register_csv", "output_dir")),
    "facility-dashboard": (facilities.run_dashboard, ("data_dir", "output_dir")),
    "load-campaigns": (campaigns.load_folder, ("landing_dir", "output_dir")),
    "store-campaigns": (campaigns.store_by_month, ("data_dir", "store_dir")),
    "reload-months": (campaigns.reload_months, ("landing_dir", "store_dir")),
    "campaign-report": (
        campaigns.run_report,
        ("campaign_csv", "output_dir", "--date-format"),
    ),
    "audit": (quality.audit_csv, ("csv_path", "output_dir", "--key", "--rules")),
    "audit-folder": (
        quality.audit_folder,
        ("landing_dir", "output_dir", "--key", "--rules"),
    ),
    "show-report": (quality.show_reports, ("output_dir", "file_name")),
    "audit-join": (quality.audit_order_join, ("data_dir", "output_dir", "--key")),
    "load-csv": (inferred_types.load_csv, ("csv_path", "output_dir")),
    "infer-dated-files": (
        inferred_dates.load_folder,
        ("landing_dir", "column", "output_dir"),
    ),
    "infer-dated-table": (
        inferred_dates.load_stored,
        ("data_dir", "name", "column", "output_dir"),
    ),
    "load-dated-files": (
        mixed_dates.load_folder,
        ("landing_dir", "column", "output_dir"),
    ),
    "load-dated-table": (
        mixed_dates.load_stored,
        ("data_dir", "name", "column", "output_dir"),
    ),
    "stream-gate": (keep_gating, ("landing_dir", "output_dir", "--every")),
    "gate": (quality.gate_folder, ("landing_dir", "output_dir")),
    "quarantine-orders": (quality.quarantine_orders, ("data_dir", "output_dir")),
    "stream": (streaming.keep_current, ("table", "data_dir", "output_dir", "--every")),
    "query": (catalog.run_query, ("query", "data_dir", "--output-dir")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, print its result and return the exit code."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("liftgauge").setLevel(logging.INFO)
    try:
        job, options = parse(argv)
        return _print_result(
            job(SparkSession.getActiveSession() or build_session(), **options)
        )
    except STEP_ERRORS as error:
        print(f"error: {describe_error(error)}", file=sys.stderr)
    except Exception:
        # An uncaught exception would exit with 1, which callers would interpret as REVIEW.
        traceback.print_exc()
    return EXIT_ERROR


def parse(argv: Sequence[str] | None) -> tuple[Callable, dict]:
    """Parse the command line into a job function and its keyword arguments."""
    options = vars(_build_parser().parse_args(argv))
    policy_fields = [
        field.name for field in fields(SunsetPolicy) if field.name in options
    ]
    if policy_fields:
        options["policy"] = SunsetPolicy(
            **{name: options.pop(name) for name in policy_fields}
        )
    return options.pop("job"), options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="liftgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, arguments) in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__.partition("\n")[0].replace("``", ""),
            description=job.__doc__.replace("``", ""),
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _print_result(result: object) -> int:
    match result:
        case quality.AuditResult(grade=grade, message=message):
            print(f"{grade.name}: {message}")
            return grade.value
        case Report(headline=headline, failures=failures):
            headline.show(truncate=60)
            for name, error in failures.items():
                print(f"failed: {name}: {error}", file=sys.stderr)
            return result.exit_code
        case DataFrame():
            result.show(truncate=60)
        case str():
            print(result)
    return 0
