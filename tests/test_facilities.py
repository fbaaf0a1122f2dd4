"""Tests for the facility register jobs and scorecard parameters."""

import pytest

from liftgauge.errors import MissingColumnsError
from liftgauge.facilities import jobs, queries, register, scorecards, sql
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import LINE_NO, read_table
from tests.awkward import BOM
from tests.helpers import assert_matches_sql, rows, write_file

HEADER = ",".join(
    name.replace("_", " ").title() for name in register.COLUMN_MAPPING
).replace("City Town", "City/Town")


def test_prepared_tables_and_dashboard_match_sql(spark, awkward_dir, tmp_path):
    landing = OutputFolder(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_dir, "facility_file").repartitionByRange(
        4, LINE_NO
    )
    landing.write_csv("register", lines_df.sortWithinPartitions(LINE_NO).drop(LINE_NO))
    for _ in range(2):
        jobs.prepare(spark, landing.csv_path("register"), str(tmp_path))

    hospitals_df, measures_df = jobs.read_prepared(spark, str(tmp_path)).values()
    assert (len(hospitals_df.columns), len(measures_df.columns)) == (14, 6)
    joined_df = register.join_measures(hospitals_df, measures_df)
    assert_matches_sql(joined_df, sql.FACILITY_CLEAN, awkward_dir)
    dashboard_df = jobs.run_dashboard(spark, str(tmp_path), str(tmp_path))
    assert_matches_sql(dashboard_df, sql.FACILITY_DASHBOARD, awkward_dir)


@pytest.mark.parametrize("mark", ["", BOM])
def test_prepare_normalises_human_readable_headers(spark, tmp_path, mark):
    body = (
        "007,First,,Town,NA,00501,,,,,,,4.0,1,2,3,4,5\n"
        " 007 ,Second,,,,,,,,,,,1\n"
        "Not Available,No id,,,,,,,,,,,5\n"
        "008, ,,,,,,,,,,,Not Available\n"
    )
    csv_path = write_file(tmp_path / "register.csv", f"{mark}{HEADER}\n{body}")
    summary = jobs.prepare(spark, csv_path, str(tmp_path))
    assert (summary.facilities, summary.rated, summary.top_rated) == (2, 1, 1)
    columns = (
        "facility_id",
        "facility_name",
        "city",
        "state",
        "zip_code",
        "is_top_rated",
    )
    hospitals_df = jobs.read_prepared(spark, str(tmp_path))["hospitals"]
    assert sorted(rows(hospitals_df.select(*columns))) == [
        ("007", "First", "Town", "NA", "00501", True),
        ("008", "", None, None, None, False),
    ]


def test_prepare_reports_all_missing_columns_before_writing(spark, tmp_path):
    csv_path = write_file(
        tmp_path / "in.csv", HEADER.replace("Address,", "").replace("State,", "")
    )
    with pytest.raises(MissingColumnsError, match="address, state"):
        jobs.prepare(spark, csv_path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_ranking_sorts_descending_and_supports_top_n(spark, awkward_dir):
    facilities_df = queries.facility_clean(spark, awkward_dir)
    ranking = rows(scorecards.rank_by_rating(facilities_df, by="facility_id"))
    means = [row[-1] for row in ranking if row[-1] is not None]
    assert [row[-1] for row in ranking[: len(means)]] == sorted(means, reverse=True)
    assert ranking[-1][-1] is None
    assert (
        rows(scorecards.rank_by_rating(facilities_df, by="facility_id", top=3))
        == ranking[:3]
    )


def test_slicer_with_no_matches_returns_zero_counts_and_null_means(spark, awkward_dir):
    facilities_df = queries.facility_clean(spark, awkward_dir)
    scorecard_df = scorecards.scorecard(facilities_df, slicers={"state": ["nowhere"]})
    assert rows(scorecard_df) == [(0, 0, None, None, None)]
