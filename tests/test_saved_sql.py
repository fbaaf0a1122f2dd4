"""Tests for running saved SQL queries and publishing results that expose only rates."""

import json
import time
from collections import Counter
from datetime import date
from functools import partial
from numbers import Number
from pathlib import Path

import pytest

from liftgauge.channel import queries as channel
from liftgauge.channel.privacy import publish_rates_only
from liftgauge.errors import InputError
from liftgauge.mailing import jobs
from liftgauge.mailing import queries as mailing
from liftgauge.mailing.activity import SunsetPolicy
from liftgauge.plans.report import Question, publish
from liftgauge.plans.saved_sql import SavedQuery, SqlDesk, run_catalog
from liftgauge.questions.jobs import answer_folders
from liftgauge.questions.queries import saved_question_answers
from liftgauge.runtime import PARTITIONS_SETTING, configured, get_checkpoint_dir
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table, read_tables
from tests.helpers import (
    data_dir,
    list_file_mtimes,
    get_physical_plan,
    row_traffic,
    rows,
    run_sql,
    store,
    write_file,
)


@pytest.mark.parametrize(
    ("text", "question"),
    [
        (
            "-- hi\n-- BUSINESS QUESTION:\n--  Who\n  -- left?\n--\n-- more\nSELECT 1",
            "Who left?",
        ),
        ("-- Business question\r\n-- Why?\r\n-- OWNER:\r\n-- desk", "Why?"),
        (
            "-- business question:\n-- These two:\n-- A AND B\nSELECT 1\n-- no",
            "These two: A AND B",
        ),
        ("-- BUSINESS QUESTION:\n\n-- too late", None),
        ("SELECT 1 -- business question:\n-- not a heading", None),
    ],
)
def test_question_is_parsed_from_header_comment(text, question):
    assert SavedQuery("q.sql", text).question == question


def test_runs_only_single_read_only_statements_on_registered_tables(
    spark, awkward_dir, tmp_path
):
    spark.range(3).createOrReplaceTempView("someone_elses")
    row_counts = {
        "-- note\nSELECT 'a;b' FROM sends; -- done": 13,
        "WITH few AS (SELECT * FROM sends WHERE send_id < 0) SELECT * FROM few": 0,
        "SELECT send_id, send_id, NULL, count(*) FROM sends GROUP BY 1": 13,
        "DROP VIEW sends": None,
        "SELECT 1; SELECT 2": None,
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/stolen' USING csv SELECT * FROM sends": None,
        f"SELECT * FROM parquet.`{awkward_dir}/sends.parquet`": None,
        "SELECT * FROM someone_elses": None,
        "SELECT if(engagement_id = 899, raise_error('last row'), 1) FROM engagement": None,
        "-- nothing here": None,
        "": None,
        "SELECT * FROM sends": 13,
        "SELECT * FROM VALUES (1),(2),(3)": 3,
        "SELECT d, (SELECT COUNT(*) FROM subscribers) FROM VALUES (90),(180) t(d)": 2,
    }
    for i, text in enumerate(row_counts):
        write_file(tmp_path / "sql" / f"{i:02}.sql", text)
    write_file(tmp_path / "sql" / "ideas.txt", "not a query")

    report = jobs.run_saved_questions(
        spark, f"{tmp_path}/sql", awkward_dir, f"{tmp_path}/out"
    )
    outcomes = report.headline.collect()
    assert [row.row_count for row in outcomes] == list(row_counts.values())
    assert all((row.status == "ok") == (row.error_message is None) for row in outcomes)
    assert report.exit_code == 1 and len(report.failures) == 8
    assert not (tmp_path / "stolen").exists()
    assert not spark.catalog.tableExists("sends")


def test_files_run_in_name_order_and_previews_preserve_row_order(
    spark, awkward_dir, tmp_path
):
    write_file(
        tmp_path / "9.sql", "SELECT engagement_id AS id FROM engagement ORDER BY 1 DESC"
    )
    write_file(tmp_path / "10.sql", "SELECT NULL AS id")
    report = jobs.run_saved_questions(
        spark, str(tmp_path), awkward_dir, str(tmp_path), 3
    )
    assert [row.file_path for row in report.headline.collect()] == ["10.sql", "9.sql"]
    previews = read_table(spark, str(tmp_path), "previews").orderBy(
        "file_path", "row_no"
    )
    assert [json.loads(row.row_json)["id"] for row in previews.collect()] == [
        None,
        899,
        898,
        897,
    ]
    assert report.exit_code == 0


def test_preview_does_not_checkpoint_or_sort_full_result(spark, tmp_path):
    write_file(tmp_path / "all.sql", "SELECT * FROM engagement ORDER BY open_datetime")
    mtimes_before = list_file_mtimes(Path(get_checkpoint_dir(spark)))
    with row_traffic(spark) as metrics:
        report = jobs.run_saved_questions(
            spark, str(tmp_path), data_dir(), str(tmp_path)
        )
    assert (
        report.headline.first().row_count
        == read_table(spark, data_dir(), "engagement").count()
    )
    assert (
        metrics["shuffled"] < 100
        and list_file_mtimes(Path(get_checkpoint_dir(spark))) == mtimes_before
    )


def test_highly_compressed_input_is_distributed_across_partitions(spark, tmp_path):
    emails = spark.range(6_000_000).selectExpr("id div 10000 AS send_id")
    emails.write.option("maxRecordsPerFile", 250_000).parquet(
        f"{tmp_path}/engagement.parquet"
    )
    low_parallelism_conf = {
        PARTITIONS_SETTING: "2",
        "spark.sql.files.minPartitionNum": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, low_parallelism_conf):
        settings = spark.conf.getAll
        runner = SqlDesk(
            spark, lambda session: read_tables(session, str(tmp_path), ["engagement"])
        )
        assert spark.conf.getAll == settings
    for source in ("engagement", "engagement JOIN range(700) ON send_id = id"):
        result = runner.result(
            SavedQuery("q.sql", f"SELECT spark_partition_id() task FROM {source}")
        )
        partition_sizes = [size for _, size in rows(result.groupBy("task").count())]
        assert sum(partition_sizes) == 6_000_000 and max(partition_sizes) <= 1_500_000


@pytest.mark.parametrize(
    "unsent",
    [
        "NOT EXISTS (SELECT 1 FROM emails e WHERE e.send_id = s.id)",
        "not exists ( -- any (\n select * from emails where (send_id = s.id) and ')' <> :who)",
        "id NOT IN (SELECT send_id FROM emails)",
    ],
)
def test_exists_and_in_subqueries_shuffle_only_distinct_keys(spark, unsent):
    def create_tables(session):
        return {
            "emails": session.range(0, 50_000, 1, 4).selectExpr("id % 3 AS send_id")
        }

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        runner = SqlDesk(spark, create_tables, {"who": "me"})
    result = runner.result(
        SavedQuery("q.sql", f"SELECT id FROM range(5) s WHERE {unsent};")
    )
    with row_traffic(spark) as metrics:
        assert sorted(rows(result)) == [(3,), (4,)]
    assert 0 < metrics["shuffled"] < 100


@pytest.mark.parametrize(
    "test",
    [
        "EXISTS (SELECT map(1, v) FROM e WHERE e.k <=> s.k)",
        "EXISTS (SELECT count(*) FROM e WHERE e.k = s.k)",
        "EXISTS (SELECT 1 FROM e WHERE e.k = s.k HAVING count(*) = 0)",
        "EXISTS (SELECT v FROM e WHERE e.k = s.k GROUP BY 1 HAVING count(*) > 1)",
        "EXISTS (SELECT 1 FROM e WHERE e.k = s.k ORDER BY v LIMIT 1 OFFSET 1)",
        "EXISTS (SELECT k FROM e WHERE k = 1 EXCEPT ALL SELECT 1)",
        "EXISTS (SELECT 1 FROM e WHERE e.k = s.k AND v IN (SELECT v FROM e WHERE k = 2))",
        "k NOT IN (SELECT k FROM e)",
        "k NOT IN (SELECT v FROM e WHERE e.k = s.k)",
        "0 IN (SELECT count(*) FROM e WHERE e.k = s.k)",
        "(k, k) IN (SELECT k, k FROM e)",
        r"length('it\'s IN (SELECT 1)') = 18",
    ],
)
def test_subquery_rewrite_preserves_exists_and_in_semantics(spark, test):
    text = f"""WITH s(k) AS (VALUES (1), (1), (2), (3), (NULL)),
                    e(k, v) AS (VALUES (1, 5), (1, 5), (1, NULL), (2, 7), (NULL, 7))
               SELECT k FROM s WHERE {test}"""
    result = SqlDesk(spark, lambda _: {}).result(SavedQuery("q.sql", text))
    assert Counter(rows(result)) == Counter(rows(spark.sql(text)))


def test_correlated_subquery_with_inequality_adds_no_extra_join(spark):
    text = """SELECT id FROM range(9) a
              WHERE EXISTS (SELECT 1 FROM range(9) b WHERE b.id % 3 = a.id % 3 AND b.id > a.id)"""
    result = SqlDesk(spark, lambda _: {}).result(SavedQuery("q.sql", text))
    assert len(rows(result)) == 6 and get_physical_plan(result).count("Join") == 1


def test_unreadable_table_fails_only_dependent_queries(spark, tmp_path):
    folder = store(tmp_path, {"sound": spark.range(3)})
    # Simulate a corrupt Parquet file.
    write_file(tmp_path / "sends.parquet", "not Parquet")
    runner = SqlDesk(
        spark, lambda session: read_tables(session, folder, ["sends", "sound"])
    )
    queries = [
        SavedQuery(f"{name}.sql", f"SELECT * FROM {name}")
        for name in ("sends", "sound")
    ]
    report = run_catalog(runner, queries, OutputFolder(spark, f"{tmp_path}/out"))
    assert rows(report.headline.select("status", "row_count")) == [
        ("error", None),
        ("ok", 3),
    ]


def test_parameters_are_bound_as_values(spark, awkward_dir, tmp_path):
    text = "SELECT date(:as_of, '-1 day') AS day, :suppress_days AS days, :who AS who, ':who' AS t"
    write_file(tmp_path / "1.sql", f"-- Who, as of :as_of?\n{text}")
    write_file(tmp_path / "2.sql", "SELECT :unknown")
    kwargs = {
        "policy": SunsetPolicy(date(2030, 1, 1)),
        "parameters": {"who": "x' OR 1 = 1 -- \\"},
    }
    report = jobs.run_saved_questions(
        spark, str(tmp_path), awkward_dir, str(tmp_path), **kwargs
    )
    assert list(report.failures) == ["2.sql"] and "unknown" in report.failures["2.sql"]
    assert json.loads(
        read_table(spark, str(tmp_path), "previews").first().row_json
    ) == {
        "day": "2029-12-31",
        "days": 180,
        "who": kwargs["parameters"]["who"],
        "t": ":who",
    }


def test_timed_out_query_is_cancelled_and_remaining_queries_run(
    spark, awkward_dir, tmp_path
):
    write_file(tmp_path / "1.sql", "SELECT max(hash(id)) FROM range(1000000000000000)")
    write_file(tmp_path / "2.sql", "SELECT * FROM sends")
    started, folder = time.monotonic(), str(tmp_path)
    report = jobs.run_saved_questions(
        spark, folder, awkward_dir, folder, seconds_each=5
    )
    assert rows(report.headline.select("status", "row_count")) == [
        ("error", None),
        ("ok", 13),
    ]
    assert (
        "time limit of 5 seconds" in report.failures["1.sql"]
        and time.monotonic() < started + 60
    )


def test_sqlite_date_functions_are_supported(spark):
    text = """SELECT strftime('%Y-%m', d.day), DATE('2026-06-01', '-90 day'),
                     date(day, '+1 months'), 'date(day, ''+1 day'')'
              FROM (SELECT DATE '2025-02-03' AS day) d"""
    result = SqlDesk(spark, lambda _: {}).result(SavedQuery("dates.sql", text))
    assert rows(result) == [
        ("2025-02", date(2026, 3, 3), date(2025, 3, 3), "date(day, '+1 day')")
    ]


def test_division_by_zero_returns_null_and_double_quotes_delimit_identifiers(spark):
    text = """-- it's a "comment
              SELECT "a b", 1 / t."n", "plain text", 'say "n"' AS "x""y"
              FROM (SELECT 7 AS "a b", 0 AS n) t"""
    result = SqlDesk(spark, lambda _: {}).result(SavedQuery("quotes.sql", text))
    assert rows(result) == [(7, None, "plain text", 'say "n"')]
    assert result.columns[-1] == 'x"y'


def test_rates_only_guard_returns_no_rows_without_queries(spark, empty_dir):
    assert channel.rates_only_guard(spark, empty_dir).collect() == []


def test_sample_result_counts_and_totals_match_duckdb(spark, tmp_path):
    tables = read_tables(spark, data_dir(), jobs.TABLES)
    folder = store(
        tmp_path, {**tables, "videos": channel.period_tag(spark, data_dir())}
    )
    sql_by_path = dict(rows(read_table(spark, data_dir(), "sql_files")))
    results = saved_question_answers(spark, data_dir()).collect()
    assert {row.file_path for row in results} == {
        path for path in sql_by_path if path.endswith(".sql")
    }
    assert {row.status for row in results} == {"published", "blocked", "error"}
    for row in results:
        assert (row.status == "error") == (row.error_message is not None)
        if row.status != "published":
            assert (row.column_no, row.row_count, row.filled_count) == (0, None, None)
            continue
        values = (
            run_sql(sql_by_path[row.file_path], folder)
            .column(row.column_no - 1)
            .to_pylist()
        )
        numbers = [float(value) for value in values if isinstance(value, Number)]
        assert (row.row_count, row.filled_count) == (
            len(values),
            len(values) - values.count(None),
        )
        assert row.value_total == (pytest.approx(sum(numbers)) if numbers else None)


def test_stale_results_are_cleared_when_query_fails_or_is_blocked(
    spark, awkward_dir, tmp_path
):
    def run_queries(email_sql, channel_sql):
        write_file(
            tmp_path / "email" / "q.sql",
            f"-- Business question\n-- Which?\n{email_sql}",
        )
        write_file(tmp_path / "channel" / "q.sql", channel_sql)
        folders = (
            f"{tmp_path}/email",
            f"{tmp_path}/channel",
            awkward_dir,
            f"{tmp_path}/out",
        )
        return answer_folders(spark, *folders).orderBy("file_path").collect()

    first_run = run_queries("SELECT * FROM sends", "SELECT DISTINCT period FROM videos")
    readers = [
        partial(read_table, spark, f"{tmp_path}/out", row.table_name)
        for row in first_run
    ]
    assert [read_result().count() for read_result in readers] == [2, 13]
    blocked, failed = run_queries(
        "SELECT nothing FROM sends", "SELECT views FROM videos"
    )
    assert (blocked.status, failed.status, failed.question) == (
        "blocked",
        "error",
        "Which?",
    )
    assert "nothing" in failed.error_message
    assert [read_result().count() for read_result in readers] == [0, 0]


def test_publish_clears_stale_result_of_failed_query(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    for column in ("id", "nothing"):
        failures = publish(
            output, [Question("ids", "Which?", partial(spark.range(3).select, column))]
        )
        assert read_table(spark, str(tmp_path), "ids").count() == (0 if failures else 3)
    assert list(failures) == ["ids"]


def test_folder_without_sql_files_raises_input_error(spark, awkward_dir, tmp_path):
    with pytest.raises(InputError, match="no .sql files"):
        jobs.run_saved_questions(spark, str(tmp_path), awkward_dir, str(tmp_path))


def test_sample_query_row_counts_match_duckdb(spark):
    sql_by_path = dict(rows(read_table(spark, data_dir(), "sql_files")))
    outcomes = mailing.query_catalog(spark, data_dir()).collect()
    assert {row.status for row in outcomes} == {"ok", "error"}
    for row in outcomes:
        if row.status == "ok":
            assert (
                row.row_count
                == run_sql(sql_by_path[row.file_path], data_dir()).num_rows
            )


def test_results_with_raw_counts_are_never_written(spark, awkward_dir, tmp_path):
    expected = {
        "SELECT max(views) AS Views, 1 AS IMPRESSIONS, 2 AS views FROM videos": (
            "blocked",
            "impressions,views",
            0,
        ),
        "SELECT period, period, NULL, avg(views) FROM videos GROUP BY 1": (
            "published",
            None,
            2,
        ),
        "SELECT likes FROM videos": ("error", None, 0),
        "SELECT views, raise_error(period) FROM videos": ("error", None, 0),
    }
    runner = SqlDesk(
        spark, lambda session: {"videos": channel.period_tag(session, awkward_dir)}
    )
    queries = [SavedQuery(f"../{i}.sql", text) for i, text in enumerate(expected)]
    decisions = publish_rates_only(runner, queries, OutputFolder(spark, str(tmp_path)))
    assert [row[1:4] for row in rows(decisions.orderBy("file_path"))] == list(
        expected.values()
    )
    assert len(list(tmp_path.glob("answers/*"))) == 1
