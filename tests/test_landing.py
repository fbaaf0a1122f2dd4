"""Tests for landing directory ingestion on synthetic files, some deliberately malformed."""

import os
import re
import time
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, regexp_extract

from liftgauge.functions.dates import mixed_date
from liftgauge.quality import jobs, queries
from liftgauge.quality.gate import QualityGate
from liftgauge.runtime import STEP_ERRORS, get_checkpoint_dir
from liftgauge.sources import mixed_dates
from liftgauge.sources.commits import AppendOnlyTable
from liftgauge.sources.landed_files import list_deliveries
from liftgauge.sources.queries import mixed_date_load
from liftgauge.sources.tables import read_table, create_small_df
from liftgauge.streaming.gate import FolderQualityGate
from liftgauge.streaming.queries import stream_gate_load
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    data_dir,
    list_file_mtimes,
    rows,
    stopping_at,
    store,
    write_file,
)

GOOD, BAD = "a,b\n1,x\n2,y\n", "a,b\n1,\n2,\n"
AMOUNTS = ("spend", "impressions", "clicks", "conversions", "revenue")


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir()


def land_file(tmp_path, name, content):
    os.replace(
        write_file(tmp_path / "in" / "upload.part", content), tmp_path / "in" / name
    )


def collect_verdicts_by_name(ledger_df):
    file_name = regexp_extract("file_id", r"([^/]*)\?size", 1)
    return sorted(rows(ledger_df.select(file_name, "verdict", "rows_loaded")))


def test_gate_records_verdict_per_file_version_and_is_idempotent(spark, tmp_path):
    names = ["UP.CSV", "_u.csv", "odd [1] {a,b} 5%+é.csv"]
    for name, content in {
        **dict.fromkeys(names, GOOD),
        "empty.csv": "",
        "again.csv": BAD,
    }.items():
        land_file(tmp_path, name, content)
    jobs.gate_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    land_file(tmp_path, "again.csv", GOOD)
    expected = [(name, "PASS", 2) for name in [*names, "again.csv"]]
    expected += [("again.csv", "FAIL", 0), ("empty.csv", "ERROR", 0)]
    for _ in range(2):
        ledger_df = jobs.gate_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        assert collect_verdicts_by_name(ledger_df) == sorted(expected)


def test_file_replaced_after_listing_is_loaded_once(spark, tmp_path):
    land_file(tmp_path, "a.csv", GOOD)
    stale_listing = list_deliveries(spark, f"{tmp_path}/in")
    land_file(tmp_path, "a.csv", GOOD + "3,z\n")
    jobs.gate_files(stale_listing, f"{tmp_path}/out")
    ledger_df = jobs.gate_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_verdicts_by_name(ledger_df) == [
        ("a.csv", "ERROR", 0),
        ("a.csv", "PASS", 3),
    ]


def test_streaming_gate_recovers_from_failure_and_ingests_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream_gate = FolderQualityGate(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert stream_gate.catch_up().isEmpty()
    land_file(tmp_path, "a b.csv", GOOD)
    with stopping_at("verdicts"), pytest.raises(StreamingQueryException):
        stream_gate.catch_up()
    assert collect_verdicts_by_name(stream_gate.catch_up()) == [("a b.csv", "PASS", 2)]

    query = stream_gate.follow("1 second", sweep_seconds=3)
    deadline = time.monotonic() + 120
    try:
        for name, content in (("new.csv", GOOD), ("a b.csv", BAD), ("empty.csv", "")):
            land_file(tmp_path, name, content)
        while stream_gate.gate.verdicts().count() < 4 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_verdicts_by_name(stream_gate.catch_up()) == [
        ("a b.csv", "FAIL", 0),
        ("a b.csv", "PASS", 2),
        ("empty.csv", "ERROR", 0),
        ("new.csv", "PASS", 2),
    ]


def test_idle_streaming_gate_leaves_checkpoint_dir_unchanged(spark, tmp_path):
    land_file(tmp_path, "a.csv", GOOD)
    stream_gate = FolderQualityGate(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    stream_gate.catch_up()
    initial_mtimes = list_file_mtimes(Path(get_checkpoint_dir(spark)))
    query = stream_gate.follow("1 second", sweep_seconds=2)
    deadline = time.monotonic() + 60
    try:
        while len(query.recentProgress) < 4 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert (
        len(query.recentProgress) >= 4
        and list_file_mtimes(Path(get_checkpoint_dir(spark))) == initial_mtimes
    )


def get_input_folders(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_append_only_table_compaction_preserves_rows_and_limits_directories_read(
    spark, tmp_path
):
    log_table = AppendOnlyTable(spark, f"{tmp_path}/log", fold_every=3)
    assert log_table.latest() == -1
    for commit_id in range(7):
        log_table.append(
            create_small_df(spark, [("same",)] * (commit_id % 3), "note string")
        )
        expected = [
            ("same", commit)
            for commit in range(commit_id + 1)
            for _ in range(commit % 3)
        ]
        assert (log_table.latest(), sorted(rows(log_table.read()))) == (
            commit_id,
            expected,
        )
        assert len(get_input_folders(log_table.read())) <= 3


def test_gate_skips_processed_files_after_interrupted_compaction(spark, tmp_path):
    gate = QualityGate(spark, str(tmp_path), fold_every=2)
    schema = "file_id bigint, content string"
    files = [(1, GOOD), (2, BAD), (3, GOOD)]
    gate.load(create_small_df(spark, files[:1], schema))
    with stopping_at("verdicts_folded"), pytest.raises(STEP_ERRORS):
        gate.load(create_small_df(spark, files[:2], schema))
    assert sorted(rows(gate.verdicts().select("file_id"))) == [(1,), (2,)]
    for _ in range(2):
        gate.load(create_small_df(spark, files, schema))
    assert len(get_input_folders(gate.verdicts())) == 1
    assert sorted(rows(gate.ledger().select("file_id", "verdict", "rows_loaded"))) == [
        (1, "PASS", 2),
        (2, "FAIL", 0),
        (3, "PASS", 2),
    ]


def test_streaming_gate_verdicts_match_reference(spark, folder):
    files = read_table(spark, folder, "campaign_files").collect()
    expected = [(row.file_id, *by_hand.gate_decision(row.content)) for row in files]
    assert_same_rows(rows(stream_gate_load(spark, folder)), expected)


def expected_findings(content):
    header, records = by_hand.parse_csv(content) or (None, None)
    if not records:
        return [
            ("no_rows", None, 0, "FAIL") if header else ("unreadable", None, 0, "ERROR")
        ]

    def evaluate_check(check, column, count, review_pct=0, fail_pct=101):
        percent = 100 * count / len(records)
        severity = "FAIL" if percent >= fail_pct else "REVIEW"
        return [(check, column, count, severity)] * (
            count > 0 and percent >= review_pct
        )

    findings = evaluate_check(
        "duplicate_rows", None, len(records) - len(set(map(tuple, records))), 0, 10
    )
    findings += [
        ("absent_column", name, 1, "REVIEW") for name in AMOUNTS if name not in header
    ]
    for name, cells in zip(header, zip(*records, strict=True), strict=True):
        non_blank = [cell for cell in cells if cell and cell.strip()]
        text_count = sum(not by_hand.looks_numeric(cell) for cell in non_blank)
        negative_count = sum((by_hand.plain_number(cell) or 0) < 0 for cell in cells)
        findings += evaluate_check(
            "missing", name, sum(map(by_hand.is_missing, cells)), 5, 50
        )
        findings += evaluate_check(
            "stray_text", name, text_count * (5 * text_count <= len(non_blank))
        )
        findings += evaluate_check(
            "out_of_range", name, negative_count * (name in AMOUNTS), 0, 10
        )
    return findings or [("none", None, 0, "PASS")]


def test_per_file_audit_findings_match_reference(spark, folder):
    expected = []
    for file in read_table(spark, folder, "campaign_files").collect():
        findings = expected_findings(file.content)
        verdict = max(
            (finding[-1] for finding in findings),
            key=["PASS", "REVIEW", "FAIL", "ERROR"].index,
        )
        expected += [
            (file.file_id, *finding, verdict, f"{file.file_name}-{file.file_id}")
            for finding in findings
        ]
    assert_same_rows(rows(queries.audit_folder_reports(spark, folder)), expected)


def test_audit_reports_include_examples_and_are_upserted_per_file(spark, tmp_path):
    prices = (
        [f"word|{row}" for row in range(7)]
        + [str(-9 + row) for row in range(8)]
        + ["1"] * 45
    )
    body = "".join(f"k{row % 30},{price},{row}\n" for row, price in enumerate(prices))
    land_file(tmp_path, "a.csv", f"id,price,n\n{body}")
    write_file(tmp_path / "other" / "a.csv", "price\n1\n")
    rules_path = write_file(tmp_path / "rules.json", '{"price": {"min": 0}}')
    output_dir = f"{tmp_path}/out"

    jobs.audit_folder(spark, f"{tmp_path}/in", output_dir, "id", rules_path)
    report = jobs.show_reports(spark, output_dir, "a.csv")
    assert (
        report.index("**FAIL**") < report.index("**REVIEW**") < report.index("Rows: 60")
    )
    assert "Key id: repeated" in report and "| price | 0 | 0.0 |" in report
    assert report.count(": 2 rows") == 25
    assert re.findall(r"record (\d+): word\\\|", report) == list("12345")
    assert re.findall(r"record \d+: -(\d)", report) == list("98765")

    jobs.audit_folder(spark, f"{tmp_path}/other", output_dir, rules_path=rules_path)
    land_file(tmp_path, "a.csv", 'id\n"')
    jobs.audit_folder(spark, f"{tmp_path}/in", output_dir)
    reports = dict(
        rows(jobs.file_reports(spark, output_dir).read().select("verdict", "page"))
    )
    assert reports.keys() == {"PASS", "ERROR"} and "broken quoting" in reports["ERROR"]


def test_mixed_date_parses_supported_formats_and_nulls_invalid_values(spark):
    jan_5_variants = [
        "2025-01-05",
        "2025-1-5",
        "2025/01/5",
        "1/5/2025",
        "20250105",
        "\xa02025-01-05\n",
        "2025-01-05 0:00",
        "20250105T23:59:99+14:00\nanything",
    ]
    unparseable = [
        None,
        "",
        "2025-01/05",
        "2025-02-29",
        "13/1/2025",
        "0000-01-01",
        "25-1-5",
        "2025015",
        "2025-01",
        "2025-01-05 24:00",
        "2025-01-05 9:5",
        "2025-01-05T",
        "2025-01-05 x",
        "２025-01-05",
        "12025-01-05",
    ]
    expected = dict.fromkeys(jan_5_variants, date(2025, 1, 5)) | dict.fromkeys(
        unparseable
    )
    expected |= {
        "0001-1-1": date.min,
        "1582-10-10": date(1582, 10, 10),
        "2/29/2024": date(2024, 2, 29),
    }
    df = create_small_df(spark, [(text,) for text in expected], "text string")
    assert dict(rows(df.select("text", mixed_date(col("text"))))) == expected


def date_outcome(cell):
    if by_hand.is_missing(cell) or cell in by_hand.STR_NA_VALUES:
        return "missing", None
    year = r"(?P<year>\d{4})"
    month = r"(?P<month>\d\d?)"
    day = r"(?P<day>\d\d?)"
    patterns = [
        f"{year}-{month}-{day}",
        f"{year}/{month}/{day}",
        f"{month}/{day}/{year}",
    ]
    for pattern in [*patterns, rf"(?=\d{{8}}){year}{month}{day}"]:
        match = re.fullmatch(
            rf"{pattern}(?:[ T](\d\d?):(\d\d).*)?", cell.strip(), re.ASCII | re.DOTALL
        )
        if match and int(match[4] or 0) < 24 and int(match[5] or 0) < 60:
            try:
                return "parsed", date(
                    **{part: int(n) for part, n in match.groupdict().items()}
                )
            except ValueError:
                break
    return "unreadable", None


def test_mixed_date_load_matches_reference(spark, folder):
    inputs = {
        (name, None): [row[column] for row in read_table(spark, folder, name).collect()]
        for name, column in (
            ("customer_export", "signup_date"),
            ("video_export", "publish_date"),
        )
    }
    for file in read_table(spark, folder, "campaign_files").collect():
        header, records = by_hand.parse_csv(file.content) or ([], [])
        if "date" in header:
            inputs["campaign_files", file.file_id] = [
                row[header.index("date")] for row in records
            ]
    expected = []
    for source_key, cells in inputs.items():
        counts = Counter(map(date_outcome, cells))
        is_loaded = ("unreadable", None) not in counts
        expected += [
            (*source_key, *outcome, count, is_loaded)
            for outcome, count in counts.items()
        ]
    assert_same_rows(rows(mixed_date_load(spark, folder)), expected)


def test_rejected_files_load_no_records_and_are_reported(spark, tmp_path):
    files = {
        "a": "day,n\n1/2/2025,1\n-,2\n",
        "b": "day\n20250101\nsoon\n",
        "c": GOOD,
        "d": '"',
    }
    for name, content in files.items():
        land_file(tmp_path, f"{name}.csv", content)
    mixed_dates.load_folder(spark, f"{tmp_path}/in", "day", str(tmp_path))
    loaded_df = read_table(spark, str(tmp_path), "records").orderBy("record_no")
    assert rows(loaded_df.select("day", "cells")) == [
        (date(2025, 1, 2), {"n": "1"}),
        (None, {"n": "2"}),
    ]
    rejected_df = read_table(spark, str(tmp_path), "records_refused")
    assert rows(rejected_df.orderBy("file_id").drop("file_id")) == [
        ("unreadable dates", "day", 1),
        ("missing columns: day", None, None),
        ("broken quoting", None, None),
    ]


def test_rejected_table_overwrites_previous_load(spark, tmp_path):
    for run, (cell, count) in enumerate([("2025/1/2", 2), ("soon", 0)]):
        source_dir = store(
            tmp_path / str(run),
            {"t": create_small_df(spark, [("",), (cell,)], "day string")},
        )
        mixed_dates.load_stored(spark, source_dir, "t", "day", str(tmp_path))
        loaded_df = read_table(spark, str(tmp_path), "t")
        assert (loaded_df.dtypes, loaded_df.count()) == ([("day", "date")], count)
