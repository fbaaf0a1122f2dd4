"""Tests for the before/after CTR analysis and its import and report jobs."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from liftgauge.channel import jobs, lift, queries, robustness, shifts, sql
from liftgauge.channel.privacy import RAW_COUNT_COLUMNS, require_rates_only
from liftgauge.channel.videos import CHANGE_DATE, tag_periods
from liftgauge.errors import MissingColumnsError
from liftgauge.plans.report import Question, publish
from liftgauge.runtime import STEP_ERRORS
from liftgauge.sources.outputs import OutputFolder
from liftgauge.plans.answers import leaked_columns
from liftgauge.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    failing,
    rows,
    table,
    write_file,
)

HEADER = "video_title,publish_date,impressions,ctr_percent,views,avg_percent_viewed,subscribers_gained"


def create_videos_df(spark, records):
    """Create a period-tagged videos DataFrame from (publish date, impressions, CTR) tuples."""
    export_rows = [
        ("v", str(day), impressions, ctr, 1, 1.0, 1)
        for day, impressions, ctr in records
    ]
    return tag_periods(table(spark, "video_export", export_rows))


def collect_valid_videos(videos_df):
    return [
        video
        for video in videos_df.collect()
        if (video.impressions or 0) > 0 and video.ctr_percent is not None
    ]


@pytest.fixture(params=["awkward", "sf0.001", "sf0.01"])
def videos(request, spark, awkward_dir):
    input_dir = awkward_dir if request.param == "awkward" else data_dir(request.param)
    return queries.period_tag(spark, input_dir)


def test_lift_uses_unrounded_rates_and_includes_impressions_with_null_ctr(spark):
    records = [("2025-09-30", 50_000, 3.922), ("2025-09-30", 12_000, None)]
    records += [("2025-10-01", 80_000, 6.0), ("2025-10-01", 5_000, 8.36)]
    totals_df = lift.tally(create_videos_df(spark, records))
    assert rows(lift.lift_summary(totals_df)) == [(3.16, 6.14, 94.1)]
    assert rows(lift.weighted_ctr_by_period(totals_df)) == [
        ("Before", 3.16),
        ("After", 6.14),
    ]


def test_lift_is_null_without_before_period(spark):
    totals_df = lift.tally(create_videos_df(spark, [("2025-11-01", 10, 2.0)]))
    assert rows(lift.lift_summary(totals_df)) == [(None, 2.0, None)]
    assert rows(lift.headline(totals_df)) == [("After", 1, 2.0, None, None)]


def test_no_month_exceeds_overall_ctr_when_ctr_is_constant(spark):
    records = [(date(2025, month, 1), 7 * month + 3, 3.3) for month in range(1, 13)] * 3
    assert (
        rows(
            lift.months_above_overall_ctr(lift.tally(create_videos_df(spark, records)))
        )
        == []
    )


@pytest.mark.parametrize(
    ("count", "kept"), [(99, 99), (100, 99), (101, 100), (200, 198)]
)
def test_outlier_threshold_is_exact_percentile(spark, count, kept):
    records = [("2025-01-01", 10**12 + i, 1.0) for i in range(count)]
    result_df = robustness.lift_without_outliers(
        create_videos_df(spark, [*records, ("", None, 1.0)])
    )
    assert [row.video_count for row in result_df.collect()] == [count + 1, kept + 1]


def test_change_points_match_exhaustive_search(videos):
    def compute_mean_and_cost(segment):
        weights, rates = np.array([video[1:] for video in segment]).T
        mean = np.average(rates, weights=weights)
        return mean, weights @ (rates - mean) ** 2

    dated_videos = [
        video for video in collect_valid_videos(videos) if video.publish_date
    ]
    segments = [
        sorted(
            (row.publish_date, row.impressions, row.ctr_percent) for row in dated_videos
        )
    ]
    expected = []
    for split_number in (1, 2, 3):
        candidates = []
        for segment in segments:
            cost = compute_mean_and_cost(segment)[1]
            for idx in range(1, len(segment)):
                if segment[idx][0] == segment[idx - 1][0]:
                    continue
                (ctr_before, left_cost), (ctr_after, right_cost) = map(
                    compute_mean_and_cost, (segment[:idx], segment[idx:])
                )
                candidates.append(
                    (
                        left_cost + right_cost - cost,
                        segment[idx][0],
                        ctr_before,
                        ctr_after,
                        segment,
                        idx,
                    )
                )
        _, day, ctr_before, ctr_after, segment, idx = min(candidates)
        segments.remove(segment)
        segments += [segment[:idx], segment[idx:]]
        expected.append((split_number, day, float(ctr_before), float(ctr_after)))
    assert_same_rows(rows(shifts.ctr_change_points(videos)), expected)


def test_change_points_break_ties_by_earliest_date_and_stop_when_no_splits_remain(
    spark,
):
    days = [date(2025, 1, day) for day in (1, 5, 9)]
    result_df = shifts.ctr_change_points(
        create_videos_df(spark, [(day, day.day * 7, 3.3) for day in days])
    )
    assert rows(result_df) == [(1, days[1], 3.3, 3.3), (2, days[2], 3.3, 3.3)]


def test_confounder_coefficients_match_weighted_least_squares(videos):
    dated_videos = [
        video for video in collect_valid_videos(videos) if video.publish_date
    ]
    monthly_counts = Counter(
        video.publish_date.replace(day=1) for video in dated_videos
    )
    design_matrix, rates = [], []
    for video in dated_videos:
        days = (video.publish_date - CHANGE_DATE).days
        scale = math.sqrt(video.impressions)
        volume_share = monthly_counts[video.publish_date.replace(day=1)] / len(
            dated_videos
        )
        design_matrix.append(np.array([1, days >= 0, days, volume_share]) * scale)
        rates.append(video.ctr_percent * scale)
    expected = np.linalg.lstsq(np.array(design_matrix), np.array(rates), rcond=None)[0]
    assert rows(shifts.lift_net_of_confounds(videos)) == [
        pytest.approx((len(dated_videos), *expected))
    ]


@pytest.mark.parametrize("months", [range(7, 13), [1, 1, 2, 3, 3, 3], []])
def test_confounder_coefficients_are_null_for_rank_deficient_design(spark, months):
    records = [
        (date(2025, month, day), 10, month / 3)
        for day, month in enumerate(months, start=1)
    ]
    result_df = shifts.lift_net_of_confounds(create_videos_df(spark, records))
    assert rows(result_df) == [(len(records), None, None, None, None)]


def assert_interval_matches_reference_bootstrap(videos_df):
    rng = np.random.default_rng(3)
    bootstrap_means = []
    observed_means = []
    records = collect_valid_videos(videos_df)
    for period in ("Before", "After"):
        period_rows = [row for row in records if row.period == period]
        pair_counts = Counter((row.impressions, row.ctr_percent) for row in period_rows)
        (weights, rates), counts = np.array(list(pair_counts)).T, np.array(
            list(pair_counts.values())
        )
        draws = rng.multinomial(counts.sum(), counts / counts.sum(), 10_000)
        bootstrap_means.append(draws @ (weights * rates) / (draws @ weights))
        observed_means.append(np.average(rates, weights=weights * counts))
    lifts = 100 * (bootstrap_means[1] / bootstrap_means[0] - 1)

    result = robustness.lift_bootstrap_interval(videos_df).first()
    assert result.video_count == len(records)
    assert result.lift_percent == pytest.approx(
        100 * (observed_means[1] / observed_means[0] - 1)
    )
    assert 0.005 < np.mean(lifts < result.lift_low) < 0.06
    assert 0.94 < np.mean(lifts < result.lift_high) < 0.995


def test_interval_matches_per_video_bootstrap(videos):
    assert_interval_matches_reference_bootstrap(videos)


def test_interval_matches_reference_when_one_third_of_videos_are_identical(spark):
    records = [("2025-11-01", 500, 20.0)] * 6000 + [
        (CHANGE_DATE - timedelta(i % 2), 400 + i % 211, 3 + i % 7 / 10)
        for i in range(12_000)
    ]
    assert_interval_matches_reference_bootstrap(create_videos_df(spark, records))


@pytest.mark.parametrize("size", [30, 100])
def test_opposing_outliers_widen_interval(spark, size):
    days = ("2025-01-01", "2025-11-01")
    records = [(day, 1000 + i, 5 + i % 10 / 10) for day in days for i in range(size)]
    assert_interval_matches_reference_bootstrap(create_videos_df(spark, records))
    records += [(days[1], 1_000_000, 2.0), (days[1], 1_000_136, 10.0)]
    assert_interval_matches_reference_bootstrap(create_videos_df(spark, records))


def test_interval_is_deterministic_across_partition_counts(spark, awkward_dir):
    videos_df = queries.period_tag(spark, awkward_dir)
    first_df, second_df = (
        robustness.lift_bootstrap_interval(videos_df.repartition(n)) for n in (1, 7)
    )
    assert rows(first_df) == rows(second_df)


@pytest.mark.parametrize(("early", "expected"), [(29, (69, 100.0)), (0, (40, None))])
def test_interval_is_null_below_minimum_sample_size(spark, early, expected):
    records = [("2025-01-01", 10, 1.0)] * early + [("2025-11-01", 10, 2.0)] * 40
    result_df = robustness.lift_bootstrap_interval(create_videos_df(spark, records))
    assert rows(result_df) == [(*expected, None, None)]


def test_import_quarantines_invalid_dates_and_is_idempotent(spark, tmp_path):
    body = (
        'None,2025-03-01 09:00,1,NaN,2,3,4\n"",,1,2,3,4,5\nbad,03/01/2025,1,2,3,4,5\n'
    )
    csv_path = write_file(tmp_path / "export.csv", f"{HEADER}\n{body}")
    for _ in range(2):
        result = jobs.import_videos(
            spark, csv_path, str(tmp_path), change_date=date(2025, 3, 1)
        )
    assert (result.loaded, result.before, result.after, result.rejected) == (2, 1, 1, 1)
    assert_same_rows(
        rows(result.videos),
        [
            ("None", date(2025, 3, 1), 1, None, 2, 3.0, 4, "After"),
            (None, None, 1, 2.0, 3, 4.0, 5, "Before"),
        ],
    )
    assert (
        read_table(spark, str(tmp_path), "rejected_videos").first().publish_date
        == "03/01/2025"
    )


def test_import_accepts_custom_date_format(spark, tmp_path):
    body = 'a,"Oct 3, 2025",1,2,3,4,5\nb,2025-01-01,1,2,3,4,5\nc,"Oct 32, 2025",1,2,3,4,5\n'
    body += 'd,"Oct 3, 2025 and later",1,2,3,4,5\n'
    csv_path = write_file(tmp_path / "export.csv", f"{HEADER}\n{body}")
    result = jobs.import_videos(
        spark, csv_path, str(tmp_path), date_format="MMM d, yyyy"
    )
    assert (result.before, result.after, result.rejected) == (1, 1, 2)


def test_import_lists_all_missing_columns_before_writing(spark, tmp_path):
    csv_path = write_file(tmp_path / "export.csv", HEADER.replace("views", "Views")[1:])
    with pytest.raises(MissingColumnsError, match="video_title, views"):
        jobs.import_videos(spark, csv_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_malformed_export_leaves_stored_videos_unchanged(spark, tmp_path):
    valid_path = write_file(tmp_path / "good.csv", f"{HEADER}\na,,1,2,3,4,5\n")
    malformed_path = write_file(tmp_path / "damaged.csv", f"{HEADER}\na,,1,2,3,4,5,6\n")
    jobs.import_videos(spark, valid_path, str(tmp_path))
    with pytest.raises(STEP_ERRORS):
        jobs.import_videos(spark, malformed_path, str(tmp_path))
    assert read_table(spark, str(tmp_path), "videos").count() == 1


def test_report_publishes_eleven_labelled_results_without_raw_counts(
    spark, awkward_dir, tmp_path
):
    landing = OutputFolder(spark, str(tmp_path))
    landing.write_csv("export", read_table(spark, awkward_dir, "video_export"))
    report = jobs.run_report(spark, landing.csv_path("export"), str(tmp_path))

    assert report.exit_code == 0
    assert_matches_sql(report.headline, sql.HEADLINE, awkward_dir)
    assert_matches_sql(
        read_table(spark, str(tmp_path), "videos"), sql.PERIOD_TAG, awkward_dir
    )
    contents = read_table(spark, f"{tmp_path}/report", "contents").collect()
    assert len(contents) == 11
    for entry in contents:
        result_df = read_table(spark, f"{tmp_path}/report", entry.name)
        assert entry.question.endswith("?") and not leaked_columns(
            result_df, RAW_COUNT_COLUMNS
        )
        assert_matches_sql(result_df, getattr(sql, entry.name.upper()), awkward_dir)


def test_publish_continues_after_query_or_privacy_check_failure(spark, tmp_path):
    questions = [
        Question("leaks", "?", lambda: spark.range(1).toDF("Views")),
        Question("fails", "?", lambda: failing(spark.range(1))),
        Question("fine", "?", lambda: spark.range(1).toDF("views_index")),
    ]
    failures = publish(
        OutputFolder(spark, str(tmp_path)), questions, check=require_rates_only
    )
    assert list(failures) == ["leaks", "fails"]
    assert not (tmp_path / "leaks.parquet").exists()
    contents_df = read_table(spark, str(tmp_path), "contents").orderBy("position")
    assert [entry.status for entry in contents_df.collect()] == ["error", "error", "ok"]
