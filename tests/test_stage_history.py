"""Test sunset stage intervals against a brute-force calculation per subscriber and day."""

import random
from datetime import date, datetime, time, timedelta
from itertools import groupby

import pytest

from liftgauge.mailing import hygiene
from liftgauge.mailing.activity import DEFAULT_POLICY, SunsetPolicy, with_last_open
from liftgauge.mailing.stage_history import stage_history, stages_on
from liftgauge.mailing.store import EmailTables
from tests.helpers import assert_same_rows, rows, table

TODAY = date(2024, 3, 12)


def expected_stage_intervals(signup, open_days, policy):
    def get_stage(day):
        recency = min(
            ((day - opened).days for opened in open_days if opened <= day),
            default=10**6,
        )
        if recency <= policy.win_back_days:
            return "keep"
        return "win_back" if recency <= policy.suppress_days else "suppress"

    previous_stage = None
    days = [
        signup + timedelta(offset) for offset in range((policy.as_of - signup).days + 1)
    ]
    for stage, stage_days in groupby(days, get_stage):
        stage_days = list(stage_days)
        yield stage_days[0], stage_days[-1], stage, previous_stage
        previous_stage = stage


@pytest.mark.parametrize("limits", [(2, 5), (3, 3), (0, 1)])
def test_stage_intervals_match_daily_stages(spark, limits):
    rng = random.Random(0)
    policy = SunsetPolicy(TODAY, *limits)
    days = [TODAY - timedelta(days_ago) for days_ago in range(-3, 25)]
    histories = [(rng.choice(days), rng.choices(days, k=key % 7)) for key in range(300)]
    subscribers = [
        (key, "e", signup, "s", "active") for key, (signup, _) in enumerate(histories)
    ]
    engaged_flags = [(1, 0), (0, 1)]
    emails = [
        (
            0,
            1,
            key,
            *flags,
            datetime.combine(day, rng.choice([time.min, time.max])),
            None,
        )
        for key, (_, opens) in enumerate([*histories, (None, days)])
        for day, flags in [
            *((day, rng.choice(engaged_flags)) for day in opens),
            (TODAY, (0, 0)),
        ]
    ]
    tables = table(spark, "subscribers", subscribers), table(
        spark, "engagement", emails
    )
    assert_same_rows(
        rows(stage_history(*tables, policy)),
        [
            (key, *interval)
            for key, history in enumerate(histories)
            for interval in expected_stage_intervals(*history, policy)
        ],
    )


def test_latest_stages_match_sunset_stages(spark, awkward_dir):
    tables = EmailTables(spark, awkward_dir)
    today = DEFAULT_POLICY.as_of
    past_engagement_df = tables.between("engagement", "open_datetime", last=today)
    expected_df = hygiene.sunset_stages(
        with_last_open(tables.subscribers, past_engagement_df)
    )
    actual_df = stages_on(stage_history(tables.subscribers, tables.engagement), today)
    assert_same_rows(
        *(rows(df.select("subscriber_id", "stage")) for df in (actual_df, expected_df))
    )
