"""Tests for rule files, quarantine, duplicate clustering and approximate column profiling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from liftgauge.quality import jobs, queries
from liftgauge.quality.clusters import find_duplicate_clusters
from liftgauge.quality.first_look import approx_column_profile
from liftgauge.quality.rules import rules_from_json
from liftgauge.sources.tables import LINE_NO, read_table, read_tables, create_small_df
from tests import by_hand
from tests.helpers import assert_same_rows, data_dir, rows, store, table


def test_rule_files_require_strict_json_with_expected_schema(spark):
    invalid = [
        '{"a": {}} x',
        "{'a': {}}",
        '{"a": null}',
        '{"a": "{}"}',
        '{"a": {"min": true}}',
        '{"a": {"min": NaN}}',
        '{"a": {}, "b": []}',
        "null",
        "",
        '[{"a": {}}]',
        "[" * 100_000,
    ]
    duplicate_keys = '{"a": 5, "a": {"min": "x", "min": 2, "MAX": 1}}'
    files = table(
        spark, "rule_files", [(text[:40], text) for text in [*invalid, duplicate_keys]]
    )
    assert_same_rows(
        rows(rules_from_json(files)),
        [(text[:40], None, "invalid", None, None) for text in invalid]
        + [(duplicate_keys[:40], "a", "ok", 2.0, None)],
    )


def test_quarantine_writes_each_order_unchanged_to_exactly_one_output(
    spark, awkward_dir, tmp_path
):
    orders = read_table(spark, awkward_dir, "order_export")
    jobs.quarantine_orders(spark, awkward_dir, str(tmp_path))
    accepted, quarantined = read_tables(
        spark, str(tmp_path), ["accepted", "quarantine"]
    ).values()
    assert not accepted.isEmpty() and quarantined.filter("reasons IS NULL").isEmpty()
    assert_same_rows(rows(accepted) + rows(quarantined.drop("reasons")), rows(orders))


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_duplicate_clusters_match_reference_connected_components(
    spark, awkward_dir, source
):
    folder = awkward_dir if source == "awkward" else data_dir()
    customers = read_table(spark, folder, "customer_export")
    first_line_by_key, edges = {}, []
    for row in customers.collect():
        edges.append((row.line_no, row.line_no))
        for column in ("customer_id", "email"):
            if not by_hand.is_missing(row[column]):
                match_key = (column, row[column].strip().lower())
                edges.append(
                    (row.line_no, first_line_by_key.setdefault(match_key, row.line_no))
                )
    cluster_by_line = by_hand.components(edges)
    sizes = Counter(cluster_by_line.values())
    assert_same_rows(
        rows(find_duplicate_clusters(customers, ("customer_id", "email"), LINE_NO)),
        [(line, cluster, sizes[cluster]) for line, cluster in cluster_by_line.items()],
    )


def test_duplicate_clusters_handle_long_chain_and_star_graphs(spark, tmp_path):
    chain = [
        (line, f"id{line // 2}", f"{(line + 1) // 2}@x.test") for line in range(400)
    ]
    star = [(line, f"id{line}", "shared@x.test") for line in range(1000, 4000)]
    records = [
        (line, key, None, email, None, None, None) for line, key, email in chain + star
    ]
    folder = store(
        tmp_path, {"customer_export": table(spark, "customer_export", records)}
    )
    clusters = Counter(
        row[1:] for row in rows(queries.customer_duplicate_clusters(spark, folder))
    )
    assert clusters == {(0, 400): 400, (1000, 3000): 3000}


def test_duplicate_clusters_do_not_match_values_across_columns(spark):
    records = [
        (1, "x", None, "-", None, None, None),
        (2, "-", None, "x", None, None, None),
    ]
    customers = table(spark, "customer_export", records)
    clusters = find_duplicate_clusters(customers, ("customer_id", "email"), LINE_NO)
    assert_same_rows(rows(clusters), [(1, 1, 1), (2, 2, 1)])


def test_approx_column_profile_is_within_error_bounds(spark):
    id_col = col("id")
    df = spark.range(0, 60_000, numPartitions=6).select(
        id_col.cast("string").alias("unique"),
        when(id_col % 50 == 0, "")
        .when(id_col % 2 == 0, id_col.cast("string"))
        .alias("sparse"),
        floor(sqrt(id_col)).cast("string").alias("graded"),
        lit("").alias("only_empty"),
        lit(None).cast("string").alias("nothing"),
    )
    columns = df.toArrow().to_pydict()
    profile = approx_column_profile(df).collect()
    assert sorted(row.column_name for row in profile) == sorted(columns)
    for row in profile:
        counts = Counter(
            value for value in columns[row.column_name] if value is not None
        )
        tolerance = counts.total() / 100
        assert row.value_count == counts.total()
        assert row.distinct_estimate == pytest.approx(len(counts), rel=0.05)
        assert row.top_value in counts if counts else row.top_value is None
        assert counts[row.top_value] >= max(counts.values(), default=0) - tolerance
        assert abs(row.top_count_estimate - counts[row.top_value]) <= tolerance


def test_join_audit_reports_keys_with_zero_or_multiple_matches(spark, tmp_path):
    records = [
        ("a", "$1,000", "2"),
        ("a", "$1,000", "2"),
        ("b", "5", "1"),
        ("A", "7", "1"),
    ]
    records += [("n/a", "3", "1"), (None, "inf", "1")]
    orders = create_small_df(
        spark, records, "buyer string, price string, quantity string"
    )
    customers = create_small_df(
        spark, [(key,) for key in ("a", "a", "a", "b", "n/a")], "buyer string"
    )
    for _ in range(2):
        summary = jobs.audit_join(orders, customers, "buyer", str(tmp_path))
    assert sorted(rows(summary)) == [
        (0, 1, 3, 0, 10.0, 0.0, 0.0),
        (1, 1, 1, 1, 5.0, 0.0, 5.0),
        (3, 1, 2, 6, 2e3, 2e3, 12e3),
    ]
    assert_same_rows(
        rows(read_table(spark, str(tmp_path), "ids_to_fix")),
        [("a", 3, 2, 2e3, 2e3), ("A", 0, 1, 7.0, 0.0), (None, 0, 2, 3.0, 0.0)],
    )
