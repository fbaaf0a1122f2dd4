"""Tests for CLI argument passing and exit codes."""

import inspect

import pytest

from liftgauge import cli
from liftgauge.sources.tables import read_table
from tests.awkward import HEADER
from tests.helpers import rows, write_file

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", cli.JOBS)
def test_cli_arguments_match_job_signature(command):
    job, arguments = cli.JOBS[command]
    argv = [command]
    for argument in arguments:
        argv.append(
            {"query": "lift_summary", "table": "daily-roas"}.get(argument, argument)
        )
        if argument.startswith("--"):
            value = "2026-01-01" if argument.endswith(("date", "as-of")) else "5"
            argv.append("name=5" if argument == "--parameter" else value)
    parsed_job, options = cli.parse(argv)
    assert parsed_job is job
    inspect.signature(job).bind(None, **options)


@pytest.mark.parametrize(
    ("content", "code"),
    [("id,x\n1,a\n2,b\n", 0), ("id,x\n1,a\n1,b\n", 1), ("", 2), ("id,x\n1,\n2,\n", 3)],
)
def test_audit_exit_code_matches_verdict(tmp_path, content, code):
    csv_path = write_file(tmp_path / "in.csv", content)
    assert cli.main(["audit", csv_path, f"{tmp_path}/out", "--key", "id"]) == code


def test_failed_query_is_reported_and_exits_with_code_1(awkward_dir, tmp_path, capsys):
    write_file(tmp_path / "broken.sql", "SELECT nothing FROM sends")
    assert (
        cli.main(["email-questions", str(tmp_path), awkward_dir, f"{tmp_path}/out"])
        == 1
    )
    assert "failed: broken.sql" in capsys.readouterr().err


def test_missing_table_exits_with_code_2(tmp_path, capsys):
    assert cli.main(["email-report", str(tmp_path), f"{tmp_path}/out"]) == 2
    assert "subscribers is absent" in capsys.readouterr().err


def test_as_of_date_is_passed_to_sunset_job(spark, awkward_dir, tmp_path):
    assert (
        cli.main(["sunset", awkward_dir, str(tmp_path), "--as-of", "2040-01-01"]) == 0
    )
    stages_df = read_table(spark, str(tmp_path), "stages")
    assert rows(stages_df.select("stage").distinct()) == [("suppress",)]


def test_load_and_gate_commands_ingest_landing_directory(spark, tmp_path):
    write_file(
        tmp_path / "in" / "good.csv", f"{HEADER}\n2025-01-01,Email,VIP,1,2,3,4,5\n"
    )
    write_file(tmp_path / "in" / "bare.csv", "date\n")
    assert cli.main(["load-campaigns", f"{tmp_path}/in", str(tmp_path)]) == 0
    assert read_table(spark, str(tmp_path), "campaign_rows").count() == 1
    assert (
        "/bare.csv?"
        in read_table(spark, str(tmp_path), "rejected_files").first().file_id
    )
    assert cli.main(["gate", f"{tmp_path}/in", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/records").first().cells["channel"] == "Email"


def test_builtin_query_writes_result_to_output_dir(spark, awkward_dir, tmp_path):
    assert (
        cli.main(["query", "lift_summary", awkward_dir, "--output-dir", str(tmp_path)])
        == 0
    )
    assert read_table(spark, str(tmp_path), "lift_summary").count() == 1
