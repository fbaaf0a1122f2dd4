"""Tests for campaign summaries against manually calculated values, and for the report job."""

from datetime import date, datetime

import pytest

from liftgauge.campaigns import (
    attribution,
    jobs,
    kpis,
    queries,
    response,
    sql,
    summaries,
)
from liftgauge.errors import InputError, MissingColumnsError
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table, create_small_df
from tests.awkward import HEADER
from tests.helpers import assert_matches_sql, assert_same_rows, rows, table, write_file


def create_ad_lines_df(spark, records):
    """Create ad lines from (month, channel, spend, revenue), each with 100 clicks and 4 conversions."""
    return table(
        spark,
        "campaign_rows",
        [
            (date(2025, month, 9), channel, "New", spend, 1000, 100, 4, revenue)
            for month, channel, spend, revenue in records
        ],
    )


def test_kpis_are_ordered_and_ties_break_by_name(spark):
    records = [
        (1, "b", 0.3, 0.9),
        (1, "a", 0.1, 0.3),
        (1, "free", 0.0, 5.0),
        (1, None, 9.6, 13.8),
    ]
    kpi_rows = kpis.kpi_table(
        kpis.campaign_kpis(create_ad_lines_df(spark, records))
    ).collect()
    assert [row.position for row in kpi_rows] == list(range(1, 14))
    assert [row.text_value or row.value for row in kpi_rows] == [
        10.0,
        20.0,
        2.0,
        16,
        0.04,
        400,
        4000,
        0.1,
        0.625,
        1.25,
        "a",
        "a",
        "New",
    ]


def test_monthly_trend_compares_to_previous_month_with_data(spark):
    records = [
        (1, "a", 1.0, 200.0),
        (4, "a", 1.0, 150.0),
        (5, "a", 1.0, 0.0),
        (6, "a", 1.0, 9.0),
    ]
    trend = summaries.monthly_trend(create_ad_lines_df(spark, records)).collect()
    assert [row.mom_revenue_change for row in trend] == [None, -0.25, -1.0, None]


def test_zero_spend_channel_ranks_last(spark):
    ad_lines_df = create_ad_lines_df(
        spark, [(1, "free", 0.0, 9.0), (1, "poor", 2.0, 1.0), (1, "good", 1.0, 2.0)]
    )
    channels = summaries.channel_summary(ad_lines_df).collect()
    assert [row.channel for row in channels] == ["good", "poor", "free"]
    assert [
        row[:3] for row in rows(summaries.top_bottom_performers(ad_lines_df, 2))
    ] == [
        ("top", 1, "good"),
        ("top", 2, "poor"),
        ("bottom", 1, "poor"),
        ("bottom", 2, "free"),
    ]


def test_spend_response_fits_power_law_and_skips_constant_spend(spark):
    records = [(1, "law", float(spend), spend**0.5) for spend in range(1, 31)]
    records += [(1, "flat", 0.1, float(revenue)) for revenue in range(1, 31)]
    constant_fit, power_law_fit = (
        response.fit_spend_response(create_ad_lines_df(spark, records))
        .orderBy("channel")
        .collect()
    )
    assert constant_fit[2:] == (30, None, None, None)
    assert power_law_fit[2:] == pytest.approx((30, 0.5, 0, 1))


def test_report_writes_all_sections_in_full(spark, awkward_dir, tmp_path):
    landing = OutputFolder(spark, str(tmp_path))
    ad_lines_df = read_table(spark, awkward_dir, "campaign_rows")
    landing.write_csv("spring", ad_lines_df.select(*reversed(ad_lines_df.columns)))
    digest_df = jobs.run_report(spark, landing.csv_path("spring"), str(tmp_path))

    assert_matches_sql(digest_df, sql.REPORT_DIGEST, awkward_dir)
    sections = {
        "channels": sql.CHANNEL_SUMMARY,
        "segments": sql.SEGMENT_SUMMARY,
        "trend": sql.MONTHLY_TREND,
        "performers": sql.TOP_BOTTOM_PERFORMERS,
        "cover": sql.CAMPAIGN_KPIS,
    }
    for name, statement in sections.items():
        section_df = read_table(spark, str(tmp_path), name)
        section_df = section_df.drop("roas_band", "source_name", "row_count")
        assert_matches_sql(section_df, statement, awkward_dir)
    assert read_table(spark, str(tmp_path), "cover").first()[:2] == (
        "spring.csv",
        ad_lines_df.count(),
    )


def test_report_includes_kpis_for_empty_input(spark, empty_dir):
    assert dict(rows(queries.report_bundle(spark, empty_dir))) == {
        "kpis": 13,
        "channels": 0,
        "segments": 0,
        "trend": 0,
        "performers": 0,
        "cover": 1,
    }


def test_report_lists_all_missing_columns_before_writing(spark, tmp_path):
    csv_path = write_file(
        tmp_path / "in.csv", HEADER.replace("spend,", "").replace("date", "Date")
    )
    with pytest.raises(MissingColumnsError, match="date, spend"):
        jobs.run_report(spark, csv_path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_report_parses_mixed_date_formats_and_rejects_malformed_values(spark, tmp_path):
    body = "2025-01-05 00:00:00,Email,VIP,10,1,1,n/a,30\n2/5/2025,Email,VIP,1000,1,1,-,30\n"
    malformed_body = body.replace("1000", '"1,000.00"').replace("2/5", "2/30")
    with pytest.raises(InputError, match="1 in date, 1 in spend"):
        jobs.run_report(
            spark,
            write_file(tmp_path / "a.csv", f"{HEADER}\n{malformed_body}"),
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()
    report_df = jobs.run_report(
        spark, write_file(tmp_path / "b.csv", f"{HEADER}\n{body}"), f"{tmp_path}/out"
    )
    trend_df = report_df.filter("section = 'trend'").select("month", "roas")
    assert_same_rows(rows(trend_df), [("2025-01", 3.0), ("2025-02", 0.03)])


def test_attributes_revenue_to_touchpoints_before_each_purchase(spark):
    journey = [
        (1, 0, "ad", 99.0),
        (1, 5, "ad", None),
        (3, 0, "mail", None),
        (3, 0, "purchase", 50.0),
        (3, 0, "purchase", 40.0),
        (3, 1, "purchase", 7.0),
        (3, 2, "ad", None),
        (9, 0, "purchase", float("nan")),
        (9, 1, "late", None),
    ]
    events_df = create_small_df(
        spark,
        [
            (event_id, 1, datetime(2025, 1, day, 12, minute), *rest)
            for event_id, (day, minute, *rest) in enumerate(journey)
        ],
        "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string, value double",
    )
    assert_same_rows(
        rows(attribution.attribute_revenue_by_channel(events_df)),
        [
            ("ad", 2, 1, 90.0, 0.0, 60.0),
            ("mail", 1, 0, 0.0, 90.0, 30.0),
            (None, 1, 0, 7.0, 7.0, 7.0),
        ],
    )
