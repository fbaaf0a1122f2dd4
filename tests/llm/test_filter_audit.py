"""Tests for the filter audit, checked against applying every filter permutation in Python."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import concat_ws, length, lit

from liftgauge.llm import queries, sql
from liftgauge.llm.filter_audit import (
    audit_filters,
    find_failing_ids,
    predicate_filter,
    exact_duplicate_filter,
    standard_filters,
)
from liftgauge.sources.tables import create_small_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    get_physical_plan,
    row_traffic,
    rows,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, with_extra_columns, prose

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def different(count, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def failed_filters(doc_id, text, records):
    def rank(key):
        return float("inf") if key is None else key

    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed_by_filter = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            (other or "") == text and rank(key) < rank(doc_id)
            for key, other, _ in records
        ),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def brute_force(records, labels):
    ids_by_label = [
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    ]
    results = [
        (key, lang or "", failed_filters(key, text, records))
        for key, text, lang in records
    ]
    steps, shapley = [], Counter()
    for group in {group for _, group, _ in results}:
        group_rows = [
            (key, failures)
            for key, row_group, failures in results
            if row_group == group
        ]
        for order in permutations("ABCDE"):
            remaining, already_removed = group_rows, []
            for step, name in enumerate(order, start=1):
                removed = [row for row in remaining if name in row[1]]
                remaining = [row for row in remaining if name not in row[1]]
                redundant = sum(name in failures for _, failures in already_removed)
                unique = sum(failures == {name} for _, failures in group_rows)
                losses = [
                    sum(key in keys for key, _ in removed) for keys in ids_by_label
                ]
                counts = (len(remaining), len(removed), redundant, unique, *losses)
                steps.append(((group, "".join(order), step, *counts), name))
                shapley[group, name] += len(removed)
                already_removed += removed
    return [(*row, shapley[row[0], name], name) for row, name in steps]


def test_all_filter_permutations_match_brute_force_on_edge_cases(spark):
    texts = [
        different(99),
        different(100),
        different(80) + " w0" * 20,
        different(80) + " w0" * 21,
    ]
    texts += [
        "A" + "😀" * 9,
        "A" + "😀" * 8,
        different(200, "W"),
        different(150) + " a|b",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "X# " * 300,
        prose(1, 60_000),
        different(120, "v\N{NO-BREAK SPACE}"),
    ]
    langs = ["en", "de", None, ""]
    records = [(key, text, langs[key % 7 % 4]) for key, text in enumerate(texts * 2)]
    records += [records[1], records[1], (1, "same id", "en"), (None, texts[1], "en")]
    records += [(None, different(130), "fr")] * 2
    labels = [(key, key % 2, int(key % 3 == 0)) for key in range(30)]
    labels += [(2, 1, None), (3, 0, 0), (None, 1, 1), (999, 1, 1), (31, None, None)]

    docs = with_extra_columns(
        create_small_df(spark, records, DOCUMENT_SCHEMA),
        "part",
        "rank",
        "value_0",
        "good_lost",
    )
    labels_df = create_small_df(spark, labels, LABEL_SCHEMA)
    result = audit_filters(docs.repartition(3), standard_filters(), labels_df)
    assert_same_rows(rows(result), brute_force(records, labels))
    assert (
        get_physical_plan(result).count("LeftAnti")
        == get_physical_plan(result).count("LeftSemi")
        == 5
    )


def test_supports_custom_filters_grouping_and_losses(spark):
    docs = create_small_df(
        spark, [(1, "a", "x"), (2, "a", "x"), (3, None, "y")], DOCUMENT_SCHEMA
    )
    filters = {"s": predicate_filter(length("text") < 2), "c": exact_duplicate_filter()}
    docs_with_ids, failing_ids = find_failing_ids(docs, filters)
    assert rows(docs_with_ids.join(failing_ids["c"], "id").select("doc_id")) == [(2,)]
    result = audit_filters(
        docs, filters, create_small_df(spark, [], LABEL_SCHEMA), part="text", losses={}
    )
    assert sorted(rows(result.filter("part = 'a'").drop("part"))) == [
        ("cs", 1, 1, 1, 0, 0, 1, "c"),
        ("cs", 2, 0, 1, 1, 1, 3, "s"),
        ("sc", 1, 0, 2, 0, 1, 3, "s"),
        ("sc", 2, 0, 0, 1, 0, 1, "c"),
    ]


def test_shuffle_size_does_not_scale_with_filter_subsets(spark):
    docs = spark.range(20_000).toDF("doc_id").withColumn("lang", lit("en"))
    docs = docs.withColumn("text", concat_ws(" ", lit(different(100)), "doc_id"))
    with row_traffic(spark) as metrics:
        result = audit_filters(
            docs, standard_filters(), create_small_df(spark, [], LABEL_SCHEMA)
        ).collect()
    assert {row.kept for row in result} == {20_000}
    assert metrics["shuffled"] < 8 * 20_000


def test_handles_empty_input_and_rejects_multi_letter_filter_names(spark):
    docs = create_small_df(spark, [], DOCUMENT_SCHEMA)
    labels = create_small_df(spark, [], LABEL_SCHEMA)
    assert audit_filters(docs, standard_filters(), labels).collect() == []
    with pytest.raises(ValueError, match="single letter"):
        audit_filters(docs, {"copies": exact_duplicate_filter()}, labels)


def test_query_matches_reference_sql(spark):
    result = queries.filter_interactions(spark, data_dir())
    assert_matches_sql(result, sql.FILTER_INTERACTIONS, data_dir())
