"""Tests for reloading months of the stored campaign history, using synthetic input files."""

import math
from collections import defaultdict

import pytest

from liftgauge.campaigns import history, jobs, queries
from liftgauge.errors import InputError
from liftgauge.runtime import STEP_ERRORS
from liftgauge.sources.landed_files import rejected_files
from liftgauge.sources.tables import read_table
from tests import by_hand
from tests.awkward import HEADER
from tests.helpers import assert_same_rows, data_dir, failing, rows, write_file


def aggregate_by_month(records):
    amounts_by_month = defaultdict(list)
    for day, _, _, spend, _, _, _, revenue in records:
        amounts = [0.0 if x is None or math.isnan(x) else x for x in (spend, revenue)]
        amounts_by_month[day and day.isoformat()[:7]].append(amounts)
    return {
        month: (len(group), *map(math.fsum, zip(*group, strict=True)))
        for month, group in amounts_by_month.items()
    }


@pytest.mark.parametrize("tables", ["sample", "awkward_dir", "empty_dir"])
def test_month_reload_actions_and_totals_match_reference(spark, request, tables):
    input_dir = data_dir() if tables == "sample" else request.getfixturevalue(tables)
    existing = aggregate_by_month(rows(read_table(spark, input_dir, "campaign_rows")))
    incoming = aggregate_by_month(
        line[1:]
        for file in read_table(spark, input_dir, "campaign_files").collect()
        for line in by_hand.parse_ad_lines(file.content) or ()
        if line[1]
    )
    expected = []
    for month, totals_after in (existing | incoming).items():
        action = (
            "kept"
            if month not in incoming
            else "replaced" if month in existing else "added"
        )
        count, _, revenue = existing.get(month, (0, 0.0, 0.0))
        expected.append((month, action, count, revenue, *totals_after))
    assert_same_rows(rows(queries.campaign_month_reload(spark, input_dir)), expected)


def test_failed_repeated_or_empty_reload_leaves_history_unchanged(
    spark, awkward_dir, tmp_path
):
    landing_dir = f"{tmp_path}/in"
    store_dir = f"{tmp_path}/store"
    write_file(
        tmp_path / "in" / "a.csv",
        f"{HEADER}\n2025-01-09,Email,VIP,1,2,3,4,5\nsoon,Email\n",
    )
    write_file(tmp_path / "in" / "b.csv", "date\n2025-06-01\n")
    with pytest.raises(InputError, match="has not been published"):
        jobs.reload_months(spark, landing_dir, store_dir)
    original = rows(jobs.store_by_month(spark, awkward_dir, store_dir))

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(STEP_ERRORS):
        monkeypatch.setattr(
            history, "rejected_files", lambda *args: failing(rejected_files(*args))
        )
        jobs.reload_months(spark, landing_dir, store_dir)
    assert_same_rows(rows(read_table(spark, store_dir, "campaign_rows")), original)

    jobs.reload_months(spark, landing_dir, store_dir)
    assert read_table(spark, store_dir, "undated_records").first().record_no == 2
    assert (
        "missing columns"
        in read_table(spark, store_dir, "rejected_files").first().reason
    )
    for input_dir in (landing_dir, str(tmp_path)):
        jobs.reload_months(spark, input_dir, store_dir)
        reloaded = aggregate_by_month(
            rows(read_table(spark, store_dir, "campaign_rows"))
        )
        assert reloaded == aggregate_by_month(original) | {"2025-01": (1, 1.0, 5.0)}
