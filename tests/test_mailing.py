"""Tests for email behaviour the reference SQL does not cover: ordering, parameters, job outputs."""

from datetime import date, datetime

import pytest

from liftgauge.errors import InputError
from liftgauge.mailing import funnels, hygiene, jobs, queries, sql
from liftgauge.mailing.activity import SunsetPolicy, with_last_open
from liftgauge.mailing.updates import apply_updates
from liftgauge.runtime import STEP_ERRORS
from liftgauge.sources.tables import read_table, read_tables, create_small_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    failing,
    list_file_mtimes,
    rows,
    store,
    table,
)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.engagement_by_campaign, "open_rate_pct", True),
        (queries.engagement_by_source, "open_rate_pct", True),
        (queries.ctor_by_campaign, "ctor_pct", True),
        (queries.campaigns_below_avg_open_rate, "open_rate_pct", False),
        (queries.sources_above_avg_click_rate, "click_rate_pct", True),
        (queries.cumulative_subscribers, "signup_month", False),
        (queries.rank_campaigns_by_click_rate, "click_rate_rank", False),
        (queries.sunset_candidates_90d, "signup_date", False),
        (queries.sunset_by_source_180d, "sunset_candidates_180d", True),
        (queries.never_opened_by_source, "subscribers", True),
        (queries.list_health_by_source, "active_pct", True),
    ],
)
def test_query_results_are_sorted(spark, awkward_dir, query, column, descending):
    values = [row[column] for row in query(spark, awkward_dir).collect()]
    assert values == sorted(values, reverse=descending)


def test_ranks_use_rounded_rates_and_comparisons_use_exact_rates(spark):
    totals = [
        (1, 100_000, 30_001, 5_001),
        (2, 100_000, 30_000, 5_000),
        (3, 100_000, 29_999, 10),
    ]
    totals_df = create_small_df(
        spark, totals, "send_id int, emails_sent int, opens int, clicks int"
    )
    sends_df = create_small_df(
        spark, enumerate("abc", start=1), "send_id int, campaign_name string"
    )
    ranks_df = funnels.rank_campaigns_by_click_rate(totals_df, sends_df)
    assert [row.click_rate_rank for row in ranks_df.collect()] == [1, 1, 3]
    below_avg_df = funnels.campaigns_below_avg_open_rate(totals_df, sends_df)
    assert rows(below_avg_df) == [("c", 100_000, 29_999, 30.0, 30.0)]


def test_recency_compares_open_timestamp_to_start_of_cutoff_day(spark):
    policy = SunsetPolicy(date(2030, 1, 21), win_back_days=10, suppress_days=20)
    cases = [
        (1, 0, datetime(2030, 1, 11), None, "keep"),
        (1, 0, datetime(2030, 1, 10, 23, 59, 59), None, "win_back"),
        (0, 1, datetime(2030, 1, 1), None, "win_back"),
        (1, 0, datetime(2031, 1, 1), None, "keep"),
        (0, 0, datetime(2030, 1, 20), None, "suppress"),
        (1, 1, None, datetime(2030, 1, 20), "suppress"),
    ]
    engagement_df = table(
        spark, "engagement", [(n, 1, n, *case[:4]) for n, case in enumerate(cases)]
    )
    subscribers_df = table(
        spark, "subscribers", [(n, "e", policy.as_of, "s", "active") for n in range(7)]
    )
    stages_df = hygiene.sunset_stages(
        with_last_open(subscribers_df, engagement_df), policy
    ).orderBy("subscriber_id")
    assert [row.stage for row in stages_df.collect()] == [case[4] for case in cases] + [
        "suppress"
    ]


def test_sunset_policy_rejects_suppression_before_win_back():
    with pytest.raises(InputError):
        SunsetPolicy(win_back_days=200)


def test_load_changes_only_statuses_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        jobs.load_database(spark, awkward_dir, str(tmp_path))
    for name in jobs.TABLES:
        source_df, loaded_df = (
            read_table(spark, path, name) for path in (awkward_dir, str(tmp_path))
        )
        assert_same_rows(rows(loaded_df.drop("status")), rows(source_df.drop("status")))
    changes_df = jobs.refresh_statuses(spark, str(tmp_path), f"{tmp_path}/again")
    assert changes_df.filter("changed").isEmpty()
    refreshed_df = read_table(spark, f"{tmp_path}/again", "subscribers")
    assert_same_rows(
        rows(refreshed_df), rows(read_table(spark, str(tmp_path), "subscribers"))
    )


def test_load_rejects_duplicate_keys_and_null_values(spark, awkward_dir, tmp_path):
    tables = read_tables(spark, awkward_dir, jobs.TABLES)
    tables["sends"] = tables["sends"].union(tables["sends"].filter("send_id = 1"))
    tables["subscribers"] = tables["subscribers"].replace("", None, ["source"])
    with pytest.raises(
        InputError, match="sends.send_id primary_key.*subscribers.source not_null"
    ):
        jobs.load_database(spark, store(tmp_path, tables), f"{tmp_path}/out")
    assert list_file_mtimes(tmp_path / "out") == set()


def test_load_does_not_overwrite_its_input(spark, awkward_dir, tmp_path):
    input_dir = store(tmp_path, read_tables(spark, awkward_dir, jobs.TABLES))
    with pytest.raises(InputError, match="holds an input"):
        jobs.load_database(spark, input_dir, input_dir)


def test_report_publishes_fourteen_labelled_results(spark, awkward_dir, tmp_path):
    assert jobs.run_report(spark, awkward_dir, str(tmp_path)).exit_code == 0
    contents = read_table(spark, str(tmp_path), "contents").collect()
    assert len(contents) == 14
    for entry in contents:
        assert entry.question.endswith("?")
        result_df = read_table(spark, str(tmp_path), entry.name)
        assert_matches_sql(result_df, getattr(sql, entry.name.upper()), awkward_dir)


def test_report_continues_after_query_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(hygiene, "list_health_by_source", failing)
    report = jobs.run_report(spark, awkward_dir, str(tmp_path))
    assert (list(report.failures), report.exit_code) == (["list_health_by_source"], 1)
    assert read_table(spark, str(tmp_path), "subscriber_profile").count() == 25


def test_sunset_lists_contain_each_inactive_subscriber_exactly_once(
    spark, awkward_dir, tmp_path
):
    jobs.run_sunset(spark, awkward_dir, str(tmp_path))
    list_dfs = read_tables(
        spark, str(tmp_path), ["win_back_list", "suppression_list"]
    ).values()
    ids_per_list = [rows(df.select("subscriber_id")) for df in list_dfs]
    assert all(ids_per_list)
    inactive_df = queries.sunset_candidates_90d(spark, awkward_dir).select(
        "subscriber_id"
    )
    assert_same_rows(sum(ids_per_list, []), rows(inactive_df))


def test_merging_updates_is_idempotent(spark, awkward_dir, tmp_path):
    merged_df = jobs.merge_updates(spark, awkward_dir, str(tmp_path))
    remerged_df = apply_updates(
        merged_df, read_table(spark, awkward_dir, "engagement_updates")
    )
    assert_same_rows(
        rows(remerged_df.drop("merge_action")), rows(merged_df.drop("merge_action"))
    )


def test_failed_merge_preserves_previous_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    previous_rows = rows(jobs.merge_updates(spark, awkward_dir, str(tmp_path)))
    monkeypatch.setattr(
        jobs, "apply_updates", lambda *tables: failing(apply_updates(*tables))
    )
    with pytest.raises(STEP_ERRORS):
        jobs.merge_updates(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rows(jobs.read_merged(spark, str(tmp_path))), previous_rows)
