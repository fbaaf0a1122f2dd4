"""Test audience sampling, models and estimates against brute-force results and holdout data."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from liftgauge.mailing import jobs, queries, sql
from liftgauge.mailing.audience import audience_sample
from liftgauge.operators import joins
from liftgauge.runtime import configured
from liftgauge.sources.tables import read_table, read_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    rows,
    run_sql,
    store,
    table,
)


@contextmanager
def as_if_huge(spark):
    """Simulate large tables by disabling broadcast joins and lowering the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings):
        patch.setattr(joins, "BROADCAST_ROWS", 0)
        patch.setattr(joins, "HOT_ROWS", 30)
        yield


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir()


@pytest.mark.parametrize(("quota", "matching_quota"), [(10, 7), (500, 350)])
def test_each_stratum_samples_eligible_subscribers_up_to_quota(
    spark, folder, quota, matching_quota
):
    subscribers, sends = read_tables(spark, folder, ["subscribers", "sends"]).values()
    draws_by_stratum = defaultdict(dict)
    for row in audience_sample(subscribers, sends, quota).collect():
        draws_by_stratum[row.send_id, row.stratum][row.subscriber_id] = row.draw_no

    subscriber_rows = subscribers.collect()
    for send in sends.collect():
        eligible = {
            row.subscriber_id
            for row in subscriber_rows
            if row.signup_date <= send.send_date
        }
        in_segment = {
            row.subscriber_id for row in subscriber_rows if row.source == send.segment
        }
        matching_count = min(matching_quota, len(eligible & in_segment))
        strata = {"all": (eligible, quota)}
        if in_segment:
            strata = {
                "matching": (eligible & in_segment, matching_count),
                "other": (eligible - in_segment, quota - matching_count),
            }
        for stratum, (candidates, limit) in strata.items():
            draws = draws_by_stratum.pop((send.send_id, stratum), {})
            assert set(draws) <= candidates
            assert sorted(draws.values()) == list(
                range(1, min(limit, len(candidates)) + 1)
            )
    assert not draws_by_stratum


def test_sampling_is_uniform_within_each_stratum(spark):
    sources = ["Event"] * 10 + ["Organic"] * 5 + ["Kiosk"] * 25
    subscribers = [
        (n, "e", date(2025, 1, 1 + n % 3), sources[n], "active") for n in range(40)
    ]
    sends = [
        (n, 1, "c", date(2025, 2, 1), "Event" if n else "Organic") for n in range(3001)
    ]
    sample = audience_sample(
        table(spark, "subscribers", subscribers), table(spark, "sends", sends), 10
    )
    draw_counts = Counter(
        row.subscriber_id for row in sample.where("send_id > 0").collect()
    )
    for subscriber_id, source in enumerate(sources):
        p = 7 / 10 if source == "Event" else 3 / 30
        assert (
            abs(draw_counts[subscriber_id] - 3000 * p)
            < 4.5 * (3000 * p * (1 - p)) ** 0.5
        )


def test_sample_depends_on_seed_but_not_on_query_plan(spark, awkward_dir):
    subscribers, sends = read_tables(
        spark, awkward_dir, ["subscribers", "sends"]
    ).values()
    baseline = sorted(rows(audience_sample(subscribers, sends, 20)))
    with as_if_huge(spark):
        assert (
            sorted(rows(audience_sample(subscribers.repartition(5), sends, 20)))
            == baseline
        )
    assert sorted(rows(audience_sample(subscribers, sends, 20, seed=1))) != baseline


@pytest.mark.parametrize(
    "name",
    [
        "audience_adjusted_open_rate",
        "tenure_decay",
        "signup_cohort_engagement",
        "send_eligibility",
    ],
)
def test_results_match_reference_sql_without_broadcast(spark, awkward_dir, name):
    with as_if_huge(spark):
        result = getattr(queries, name)(spark, awkward_dir)
        assert_matches_sql(result, getattr(sql, name.upper()), awkward_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_open_model_outperforms_baseline_on_holdout_sends(spark, tmp_path, scale):
    scores = jobs.score_opens(spark, data_dir(scale), str(tmp_path)).toPandas()
    emails = run_sql(
        """SELECT engagement_id, subscriber_id, opened, send_date < DATE '2026-03-03' AS past
           FROM engagement JOIN sends USING (send_id) JOIN subscribers USING (subscriber_id)""",
        data_dir(scale),
    ).to_pandas()
    train = emails[emails.past]
    holdout = emails[~emails.past].merge(scores, validate="1:1")
    assert len(holdout) == len(scores) == (~emails.past).sum()

    history = train.groupby("subscriber_id").opened.agg(["sum", "count"])
    opens, count = history.reindex(holdout.subscriber_id, fill_value=0).to_numpy().T
    predictions = {
        "model": holdout.open_probability.to_numpy(),
        "baseline": (opens + 2 * train.opened.mean()) / (count + 2),
    }
    is_opened = holdout.opened.to_numpy() == 1
    metrics = {}
    for scorer, probs in predictions.items():
        concordance = np.sign(np.subtract.outer(probs[is_opened], probs[~is_opened]))
        metrics[scorer] = (
            (concordance.mean() + 1) / 2,
            np.mean((probs - is_opened) ** 2),
        )
    assert metrics["model"][0] > metrics["baseline"][0]
    assert metrics["model"][1] < metrics["baseline"][1]
    for row in read_table(spark, str(tmp_path), "model_quality").collect():
        assert (row.auc, row.mean_squared_error) == pytest.approx(
            metrics[row.scorer], abs=1e-5
        )


def test_status_and_holdout_labels_do_not_leak_into_scores(
    spark, awkward_dir, tmp_path
):
    tables = read_tables(spark, awkward_dir, jobs.TABLES)
    holdout_ids = [
        row.send_id
        for row in tables["sends"].where("send_date >= '2026-03-03'").collect()
    ]
    flipped = when(col("send_id").isin(holdout_ids), 1 - col("opened")).otherwise(
        col("opened")
    )
    tables["engagement"] = tables["engagement"].withColumn("opened", flipped)
    tables["subscribers"] = tables["subscribers"].withColumn("status", lit("active"))

    scores = sorted(rows(queries.open_propensity_model(spark, awkward_dir)))
    assert scores and all(0 <= row[-1] <= 1 for row in scores)
    assert (
        sorted(rows(queries.open_propensity_model(spark, store(tmp_path, tables))))
        == scores
    )


def test_scores_default_to_zero_without_training_data(spark, awkward_dir, tmp_path):
    scores = jobs.score_opens(
        spark, awkward_dir, str(tmp_path), split_date=date(2000, 1, 1)
    )
    assert {row.open_probability for row in scores.collect()} == {0.0}


def test_approx_reach_is_within_five_percent(spark, folder):
    emails = run_sql(
        """SELECT strftime(send_date, '%Y-%m') AS month, subscriber_id, opened
           FROM engagement JOIN sends USING (send_id)""",
        folder,
    ).to_pandas()
    estimates = queries.approx_monthly_reach(spark, folder).collect()
    assert_same_rows([row[:2] for row in estimates], Counter(emails.month).items())
    for row in estimates:
        month_emails = emails[emails.month == row.month]
        groups = (
            month_emails,
            month_emails[month_emails.opened == 1],
            emails[emails.month <= row.month],
        )
        exact = [group.subscriber_id.nunique() for group in groups]
        assert row[2:] == pytest.approx(exact, rel=0.05)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    opens = run_sql(
        """SELECT campaign_name,
                  date_diff('microsecond', send_date::TIMESTAMP, open_datetime) / 3.6e9 AS hours
           FROM engagement JOIN sends USING (send_id) WHERE opened = 1 AND hours >= 0""",
        folder,
    ).to_pandas()
    estimates = queries.approx_open_delay_percentiles(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in estimates], Counter(opens.campaign_name).items()
    )
    for row in estimates:
        hours = opens.hours[opens.campaign_name == row.campaign_name]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert (
                (hours < estimate).mean() - 0.005
                <= quantile
                <= (hours <= estimate).mean() + 0.005
            )
