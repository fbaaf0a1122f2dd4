"""Tests for audit severity thresholds, the CSV audit job and the quality gate."""

import pytest

from liftgauge.operators.cleaning import null_tokens
from liftgauge.quality import checks, gate, jobs, queries, sql
from liftgauge.quality.audit import FINDING_COLUMNS, audit, audit_tables
from liftgauge.quality.grading import Grade, Thresholds
from liftgauge.quality.rules import Bounds
from liftgauge.runtime import STEP_ERRORS
from liftgauge.sources.tables import read_table, create_small_df
from tests import by_hand
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    rows,
    stopping_at,
    write_file,
)


def create_amounts_df(spark, value, count):
    """Create 100 distinct rows with amount ``value`` in the first ``count`` and 5 in the rest."""
    records = [(f"r{row}", value if row < count else "5") for row in range(100)]
    return create_small_df(spark, records, "id string, amount string")


def graded(findings_df):
    return [(row.check_name, row.severity) for row in findings_df.collect()]


def test_thresholds_are_inclusive(spark):
    # One column per case: (test value, occurrences in 100 rows, expected finding).
    cases = [
        (None, 4, None),
        (None, 5, ("missing", "REVIEW")),
        (" ", 49, ("missing", "REVIEW")),
        (" ", 50, ("missing", "FAIL")),
        ("tbd", 20, ("stray_text", "REVIEW")),
        ("tbd", 21, None),
        ("10", 50, None),
        ("$11", 50, None),
        ("11", 9, ("out_of_range", "REVIEW")),
        ("11", 10, ("out_of_range", "FAIL")),
    ]
    columns = [f"case_{number}" for number in range(len(cases))]
    records = [
        (f"r{row}", *(value if row < count else "5" for value, count, _ in cases))
        for row in range(100)
    ]
    df = create_small_df(
        spark, records, ", ".join(f"{name} string" for name in ["id", *columns])
    )
    findings_df = audit(df, "id", dict.fromkeys(columns, Bounds(high=10)))
    assert_same_rows(
        rows(findings_df.select("column_name", "check_name", "severity")),
        [
            (name, *case[2])
            for name, case in zip(columns, cases, strict=True)
            if case[2]
        ],
    )


@pytest.mark.parametrize(("copies", "severity"), [(9, "REVIEW"), (10, "FAIL")])
def test_duplicate_rows_fail_at_ten_percent_but_duplicate_keys_only_need_review(
    spark, copies, severity
):
    ids_df = create_small_df(
        spark, [(f"r{max(row, copies)}",) for row in range(100)], "id string"
    )
    assert graded(audit(ids_df, "id")) == [
        ("duplicate_rows", severity),
        ("duplicate_key", "REVIEW"),
    ]


def test_ignores_missing_key_column_but_flags_rule_on_missing_column(spark):
    df = create_amounts_df(spark, "5", 0)
    rules = {"Amount": Bounds(), "amount": Bounds()}
    assert graded(audit(df, "ID", rules)) == [("absent_column", "REVIEW")]
    assert graded(audit(df.limit(0), "id", rules)) == [("no_rows", "FAIL")]


def test_thresholds_are_configurable(spark):
    strict = Thresholds(missing_review=0.01, missing_fail=0.02)
    assert graded(audit(create_amounts_df(spark, None, 2), thresholds=strict)) == [
        ("missing", "FAIL")
    ]


def test_dash_is_missing_and_stray_text_but_null_token_is_only_missing(spark):
    dash_findings_df, token_findings_df = (
        audit(null_tokens(create_amounts_df(spark, value, 5))) for value in ("-", "N/A")
    )
    assert graded(dash_findings_df) == [("missing", "REVIEW"), ("stray_text", "REVIEW")]
    assert graded(token_findings_df) == [("missing", "REVIEW")]


def test_wide_and_nested_tables_can_be_audited(spark):
    column_exprs = [
        f"string(id * {number}) AS `c.{number}`" for number in range(1, 121)
    ]
    tables = {
        "wide": spark.range(20).selectExpr(*column_exprs),
        "nested": spark.range(20).selectExpr(
            "id div 2", "array(1)", "map('k', id = 0)"
        ),
    }
    summary_df = audit_tables(tables).select("table_name", "duplicate_rows", "verdict")
    assert_same_rows(rows(summary_df), [("wide", 0, "PASS"), ("nested", 9, "FAIL")])


def test_percent_missing_rounds_half_to_even(spark):
    records = [
        (None if row < 1 else "x", None if row < 3 else "x") for row in range(400)
    ]
    df = create_small_df(spark, records, "a string, b string")
    null_rates_df = checks.compute_null_rates(checks.profile_columns(df))
    assert [row.pct_missing for row in null_rates_df.collect()] == [0.2, 0.8]


def test_export_findings_and_verdicts_match_reference_sql(spark, awkward_dir):
    findings_df = queries.audit_findings(spark, awkward_dir)
    verdicts = {
        row.table_name: row
        for row in queries.audit_verdict(spark, awkward_dir).collect()
    }
    statements = {
        "customer_export": sql.CUSTOMER_FINDINGS,
        "order_export": sql.ORDER_FINDINGS,
    }
    for name, statement in statements.items():
        table_findings_df = findings_df.filter(findings_df.table_name == name)
        assert_matches_sql(
            table_findings_df.select(*FINDING_COLUMNS), statement, awkward_dir
        )
        findings, summary = table_findings_df.collect(), verdicts[name]
        severities = ["FAIL"] * summary.fail_findings + [
            "REVIEW"
        ] * summary.review_findings
        assert [row.severity for row in findings] == severities
        assert (summary.verdict, summary.first_reason) == (
            severities[0],
            findings[0].reason,
        )


def test_csv_audit_reports_reasons_keys_and_examples(spark, tmp_path):
    prices = [f"word|{9 - row}" for row in range(7)] + [
        str(-9 + row) for row in range(8)
    ]
    prices += ["1"] * 45
    body = "".join(f"k{row % 30},{price},{row}\n" for row, price in enumerate(prices))
    csv_path = write_file(tmp_path / "in.csv", f"order.id,price,Price\n{body}")
    rules_path = write_file(tmp_path / "rules.json", '{"price": {"min": 0}, "tax": {}}')

    result = jobs.audit_csv(spark, csv_path, str(tmp_path), "order.id", rules_path)
    assert result.grade == 3
    assert graded(result.findings) == [
        ("out_of_range", "FAIL"),
        ("duplicate_key", "REVIEW"),
        ("stray_text", "REVIEW"),
        ("absent_column", "REVIEW"),
    ]
    report = (tmp_path / "audit-in.csv.md").read_text()
    assert (
        report.index("**FAIL**")
        < report.index("**REVIEW**")
        < report.index("## Overview")
    )
    assert report.count(" | 2 |\n") == 25
    assert [f"word\\|{number}" in report for number in (9, 5, 4)] == [True, True, False]
    assert [f"| {number} |" in report for number in (-9, -5, -4)] == [True, True, False]


@pytest.mark.parametrize(
    ("content", "grade"), [("a,b\n1,x\n", Grade.PASS), ("a,b\n", Grade.FAIL)]
)
def test_csv_audit_key_and_rules_are_optional(spark, tmp_path, content, grade):
    csv_path = write_file(tmp_path / "in.csv", content)
    assert jobs.audit_csv(spark, csv_path, str(tmp_path)).grade == grade


# These inputs are intentionally missing or malformed.
@pytest.mark.parametrize(
    ("content", "rules"),
    [
        (None, "{}"),
        ("a\n1,2\n", "{}"),
        ('"a"b\n', "{}"),
        ("a\n1\n", "{"),
        ("a\n1\n", None),
    ],
)
def test_unreadable_input_or_rules_return_error_grade(spark, tmp_path, content, rules):
    for name, text in (("in.csv", content), ("rules.json", rules)):
        if text is not None:
            write_file(tmp_path / name, text)
    result = jobs.audit_csv(
        spark,
        f"{tmp_path}/in.csv",
        f"{tmp_path}/out",
        rules_path=f"{tmp_path}/rules.json",
    )
    assert result.grade == 2 and result.message
    (report_path,) = (tmp_path / "out").glob("audit-*")
    assert "**ERROR**" in report_path.read_text()


def test_audits_share_output_dir_and_error_overwrites_previous_pass(spark, tmp_path):
    output_dir = tmp_path / "out"
    # The last file is intentionally malformed.
    for name, content in (
        ("a.csv", "x\n1\n"),
        ("_b.csv", "x\n1\n"),
        ("a.csv", 'x\n5"\n7"\n'),
    ):
        jobs.audit_csv(spark, write_file(tmp_path / name, content), str(output_dir))
    assert "PASS" in (output_dir / "audit-_b.csv.md").read_text()
    assert "PASS" not in (output_dir / "audit-a.csv.md").read_text()
    assert read_table(spark, str(output_dir), "audit-a.csv").isEmpty()


def expected_ledger(files_df):
    return [
        (row.file_id, *by_hand.gate_decision(row.content)) for row in files_df.collect()
    ]


def test_gate_decisions_match_reference_for_sample_files(spark):
    expected = expected_ledger(read_table(spark, data_dir(), "campaign_files"))
    assert_same_rows(rows(queries.audit_gate_load(spark, data_dir())), expected)


def test_gate_load_is_idempotent_across_reruns_and_failures(
    spark, awkward_dir, tmp_path
):
    files_df = read_table(spark, awkward_dir, "campaign_files")
    jobs.gate_files(files_df.filter("file_id < 5"), str(tmp_path))
    for file_id_limit, table_name in ((10, "records"), (20, "verdicts")):
        with stopping_at(table_name), pytest.raises(STEP_ERRORS):
            jobs.gate_files(
                files_df.filter(f"file_id < {file_id_limit}"), str(tmp_path)
            )

    expected = expected_ledger(files_df)
    assert {row[1] for row in expected} == {grade.name for grade in Grade}
    for _ in range(2):
        assert_same_rows(rows(jobs.gate_files(files_df, str(tmp_path))), expected)
    quarantined = gate.QualityGate(spark, str(tmp_path)).held().collect()
    assert sorted(row.file_id for row in quarantined) == sorted(
        row[0] for row in expected if row[2] > 1
    )
    assert all(row.reasons for row in quarantined)
