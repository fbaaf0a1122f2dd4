"""Test query results against hand-calculated values on small tables."""

from datetime import date, datetime, timedelta

import pytest

from liftgauge.campaigns import queries as campaigns
from liftgauge.channel import queries as channel
from liftgauge.facilities.scorecards import category_mix
from liftgauge.mailing import queries as mailing
from liftgauge.sources.tables import create_small_df
from tests.helpers import assert_same_rows, rows, store, table


def write_tables(spark, path, **tables):
    return store(
        path, {name: table(spark, name, records) for name, records in tables.items()}
    )


def write_email_tables(spark, path, subscribers, send_dates, emails):
    """Write the subscribers, sends and engagement tables.

    Subscribers are (signup, source, status); emails are (send_id, subscriber_id, opened, clicked).
    """
    return write_tables(
        spark,
        path,
        subscribers=[
            (key, "a@example.com", *fields) for key, fields in enumerate(subscribers)
        ],
        sends=[
            (key, key, "News", day, "All List") for key, day in enumerate(send_dates)
        ],
        engagement=[
            (key, *email, datetime.fromordinal(send_dates[email[0]].toordinal()), None)
            for key, email in enumerate(emails)
        ],
    )


@pytest.fixture(scope="module")
def four_people(spark, tmp_path_factory):
    subscribers = [
        (date(2025, 8, 31), "Event", "active"),
        (date(2025, 8, 2), "Event", "active"),
        (date(2025, 8, 9), "Event", "inactive"),
        (date(2026, 3, 3), "Organic", "Active"),
    ]
    emails = [(0, 0, 1, 0), (0, 0, 1, 1), (0, 1, 0, 0), (0, 3, 0, 0)]
    emails += [(1, 0, 0, 0), (1, 1, 0, 0), (1, 3, 1, 1)]
    send_dates = [date(2025, 9, 4), date(2026, 3, 3)]
    return write_email_tables(
        spark, tmp_path_factory.mktemp("four"), subscribers, send_dates, emails
    )


def test_signup_cohorts(spark, four_people):
    assert_same_rows(
        rows(mailing.signup_cohort_engagement(spark, four_people)),
        [
            ("2025-08", 1, 3, 3, 2, 1, 50.0),
            ("2025-08", 7, 3, 2, 2, 0, 0.0),
            ("2026-03", 0, 1, 1, 1, 1, 100.0),
        ],
    )


def test_source_scorecard(spark, four_people):
    assert_same_rows(
        rows(mailing.source_quality_scorecard(spark, four_people)),
        [
            ("Event", 3, 75.0, 5, 40.0, 20.0, 0.0, 3, 2),
            ("Organic", 1, 25.0, 2, 50.0, 50.0, 100.0, 0, 1),
        ],
    )


def test_open_rate_after_suppression(spark, four_people):
    assert_same_rows(
        rows(mailing.open_rate_after_suppression(spark, four_people)),
        [("kept", 2, 1, 1, 50.0), ("suppressed", 1, 0, 0, 0.0), ("all", 3, 1, 1, 33.3)],
    )


def test_win_back_response_window_boundaries(spark, tmp_path):
    opens = [
        [-180, 0],
        [-180, 1],
        [-91, 89],
        [-91, 90],
        [-100],
        [-90, 0],
        [-181, 0],
        [-120, -1, 0],
    ]
    emails = [
        (day + 200, subscriber_id, 1, 0)
        for subscriber_id, days in enumerate(opens)
        for day in days
    ]
    send_dates = [date(2026, 3, 3) + timedelta(day) for day in range(-200, 100)]
    subscribers = [(date(2024, 1, 1), "Event", "active")] * len(opens)
    response_df = mailing.win_back_response(
        spark, write_email_tables(spark, tmp_path, subscribers, send_dates, emails)
    )
    assert_same_rows(
        rows(response_df), [("Event", 5, 2, 3, 40.0), (None, 5, 2, 3, 40.0)]
    )


def test_half_life_fit_recovers_exact_decay_curve(spark, tmp_path):
    # With a half-life of 60 days the decay factor is 3/4 after 60 days and 1/2 after 120.
    signup = date(2025, 1, 1)
    emails = [
        (send_id, 0, int(n < opens), 0)
        for send_id, opens in enumerate([6, 4])
        for n in range(10)
    ]
    send_dates = [signup + timedelta(60), signup + timedelta(120)]
    folder = write_email_tables(
        spark, tmp_path, [(signup, "Event", "active")], send_dates, emails
    )
    assert_same_rows(
        rows(mailing.tenure_half_life_fit(spark, folder)),
        [("Event", 20, 60, 0.8, 0.24)],
    )


def test_open_rate_is_adjusted_down_for_engaged_audience(spark, tmp_path):
    # Send 0 goes to both subscribers and send 1 only to the one who opens every email.
    engaged = unengaged = 1
    for _ in range(10):
        broad_rate = 1 / (engaged + unengaged)
        targeted_rate = 1 / engaged
        engaged = 3 / (broad_rate + targeted_rate + 1)
        unengaged = 1 / (broad_rate + 1)
    emails = [(0, 0, 1, 0), (0, 1, 0, 0), (1, 0, 1, 0)]
    folder = write_email_tables(spark, tmp_path, [], [date(2025, 1, 1)] * 2, emails)
    assert_same_rows(
        rows(mailing.audience_adjusted_open_rate(spark, folder)),
        [
            (0, 2, 0.5, broad_rate, (engaged + unengaged) / 2),
            (1, 1, 1.0, targeted_rate, engaged),
        ],
    )
    assert (broad_rate, targeted_rate) == pytest.approx((1 / 2, 3 / 4), abs=0.01)


def test_send_fatigue_uses_seven_day_lookback(spark, tmp_path):
    send_dates = [date(2026, 1, day) for day in (1, 1, 8, 16)]
    engaged_emails = [(0, 0, 1, 1), (1, 0, 1, 0), (2, 0, 0, 0), (3, 0, 1, 0)]
    other_emails = [(0, 1, 0, 0), (2, 1, 1, 0)]
    orphan_email = (-1, 1, 1, 1)
    subscribers = [(date(2025, 1, 1), "Organic", "active")] * 2
    folder = write_email_tables(
        spark,
        tmp_path,
        subscribers,
        send_dates,
        [*engaged_emails, *other_emails, orphan_email],
    )
    assert_same_rows(
        rows(mailing.send_fatigue(spark, folder)),
        [
            (0, 4, 3, 1, 3 / (3 * 0.75 + 0.5), 75.0, 25.0, 33.3),
            (1, 1, 1, 0, 1 / 0.5, 100.0, 0.0, 0.0),
            (2, 1, 0, 0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_sale_lag_starts_at_first_touch_after_previous_sale(spark, tmp_path):
    events = [(1, 0, "view", 9.0), (1, 20, "click", 9.0), (1, 24, "purchase", 10.0)]
    events += [(1, 30, "view", 9.0), (1, 55, "purchase", 5.0), (1, 60, "click", 9.0)]
    events += [
        (2, 0, "purchase", 7.0),
        (2, 1, "click", 9.0),
        (2, 400, "purchase", None),
    ]
    records = [
        (event_id, user_id, datetime(2026, 3, 7, 12) + timedelta(hours=hour), *event)
        for event_id, (user_id, hour, *event) in enumerate(events)
    ]
    schema = "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string, value double"
    folder = store(tmp_path, {"events": create_small_df(spark, records, schema)})
    expected = [("view", 2, 1, 1, 10.0, 0.5), ("click", 1, 30, 1, 0.0, 1.0)]
    expected += [("view", 2, days, 2, 15.0, 1.0) for days in (3, 7, 14, 30)]
    expected += [("click", 1, days, 0, 0.0, 0.0) for days in (1, 3, 7, 14)]
    assert_same_rows(rows(campaigns.sale_lag_by_channel(spark, folder)), expected)


def test_lift_year_over_year(spark, tmp_path):
    videos = [
        ("2024-11-01", 100, 2.0),
        ("2024-11-30", 300, 6.0),
        ("2025-11-15", 50, 7.5),
    ]
    videos += [
        ("2024-09-01", 10, 1.0),
        ("2025-09-01", 10, 9.0),
        ("2025-12-01", 10, 3.0),
    ]
    folder = write_tables(
        spark, tmp_path, video_export=[("v", *video, 1, 1.0, 1) for video in videos]
    )
    assert rows(channel.lift_year_over_year(spark, folder)) == [
        ("2025-11", 5.0, 7.5, 50.0)
    ]


def write_ad_tables(spark, path, lines):
    """Write the campaign_rows table from (channel, spend, impressions, revenue) tuples."""
    records = [
        (date(2025, 1, 1), line[0], "New", *line[1:3], 1, 1, line[3]) for line in lines
    ]
    return write_tables(spark, path, campaign_rows=records)


def test_channel_mix(spark, tmp_path):
    lines = [
        ("Email", 10.0, 100, 90.0),
        ("Email", 15.0, 100, 70.0),
        ("Display", 75.0, 1800, 40.0),
    ]
    assert_same_rows(
        rows(
            campaigns.channel_mix(
                spark, write_ad_tables(spark, tmp_path, [*lines, (None, 9.0, 9, 9.0)])
            )
        ),
        [("Display", 0.75, 0.9, 0.2, -35.0), ("Email", 0.25, 0.1, 0.8, 135.0)],
    )


def test_profitable_channel_is_cut_when_marginal_roas_is_below_one(spark, tmp_path):
    # Quadrupling spend doubles Social revenue and quadruples Email revenue.
    lines = [("Social", 1.0, 1, 3.0), ("Social", 4.0, 1, 6.0)]
    lines += [("Email", 1.0, 1, 1.5), ("Email", 4.0, 1, 6.0)]
    assert_same_rows(
        rows(
            campaigns.budget_moves(spark, write_ad_tables(spark, tmp_path, lines * 15))
        ),
        [
            ("Email", "New", 1.5, 1.0, 1.5, "raise"),
            ("Social", "New", 1.8, 0.5, 0.9, "cut"),
        ],
    )


def test_category_mix(spark):
    hospitals_df = create_small_df(
        spark,
        [("State", "Acute", "Yes")] * 2
        + [("State", "", "Yes"), ("state", None, "Yes")],
        "hospital_ownership string, hospital_type string, emergency_services string",
    )
    assert_same_rows(
        rows(category_mix(hospitals_df)),
        [
            ("hospital_ownership", "State", 3, 0.75),
            ("hospital_ownership", "state", 1, 0.25),
            ("hospital_type", "Acute", 2, 0.5),
            ("hospital_type", "", 1, 0.25),
            ("hospital_type", None, 1, 0.25),
            ("emergency_services", "Yes", 4, 1.0),
        ],
    )
