"""Tests for patience alignment and the license scanner built on it."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from liftgauge.llm import queries
from liftgauge.llm.license_templates import TEMPLATES
from liftgauge.llm.licenses import scan_licenses
from liftgauge.llm.patience import align
from liftgauge.sources.tables import read_table
from tests.helpers import data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_extra_columns,
    documents,
    apply_random_edits,
    create_docs_df,
    prose,
)

MIT = TEMPLATES["MIT"][0]


def collect_licenses(spark, texts, **options):
    scanned = collect_by_id(scan_licenses(documents(spark, texts), **options))
    return [scanned[doc_id].licenses for doc_id in range(len(texts))]


def names(notices):
    return [[notice.license for notice in doc_notices] for doc_notices in notices]


@given(st.permutations(range(8)))
def test_unique_words_align_as_their_longest_increasing_subsequence(order):
    increasing_subsequences = (
        seq
        for size in range(9)
        for seq in combinations(order, size)
        if [*seq] == sorted(seq)
    )
    assert len(align(order, range(8))) == max(map(len, increasing_subsequences))


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_pairs_equal_words_in_order_and_covers_identical_text(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert align(text, text) == [(i, i) for i in range(len(text))]


def test_aligns_repeated_words_between_anchors():
    assert align("xaYbaZa", "aYaZa") == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4)]


def test_each_template_matches_only_its_own_license(spark):
    cases = [
        (name, template)
        for name, templates in TEMPLATES.items()
        for template in templates
    ]
    notices = collect_licenses(
        spark,
        [f"{prose(i)}\n{text}\n{prose(-i - 99)}" for i, (_, text) in enumerate(cases)],
    )
    assert names(notices) == [[name] for name, _ in cases]
    assert min(doc_notices[0].coverage for doc_notices in notices) == 1


def test_edits_reduce_coverage_but_comment_markers_do_not(spark):
    texts = [
        MIT.upper().replace("\n", "\n * "),
        apply_random_edits(MIT, 9, 1),
        MIT[: len(MIT) // 2],
    ]
    (commented,), (edited,), truncated = collect_licenses(spark, texts)
    assert commented.coverage == 1 > edited.coverage >= 0.85
    assert truncated == []


def test_ignores_reordered_or_scattered_words_and_unknown_versions(spark):
    texts = [
        " ".join(MIT.split()[::-1]),
        f"All {prose(1)} rights {prose(2)} reserved",
        "CC BY-NC 3.0",
    ]
    assert collect_licenses(spark, texts) == [[], [], []]


def test_notice_is_not_misclassified_as_similar_license(spark):
    notice = (
        "This is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU {} License as published by the Free Software Foundation; either version {} of the "
        "License."
    )
    expected = {
        notice.format("Library General Public", "2"): ["LGPL-2.0"],
        notice.format("General Public", "1"): ["GPL-1.0"],
        notice.format("Free Documentation", "1.3"): ["GFDL-1.3"],
        notice.format("Imaginary General Public", "3"): [],
        notice.format("General Public", "7"): [],
        "Apache License 2.0": ["Apache-2.0"],
        "Apache License, Version 1.0": [],
    }
    assert names(collect_licenses(spark, list(expected))) == list(expected.values())
    assert collect_licenses(spark, ["Apache License 2.0"], min_coverage=0.9) == [[]]


def test_match_spans_full_license_text(spark):
    full_text = TEMPLATES["MIT"][1].strip()
    assert collect_licenses(spark, [full_text]) == [[("MIT", 1, 0, len(full_text) - 1)]]


def test_reports_code_point_offsets_for_multiple_notices_in_long_text(spark):
    text = f"😀 Straße. MIT licence. {prose(3, 150_000)} All rights reserved."
    notices, repeated_notices = collect_licenses(spark, [text, MIT * 40])
    assert [text[n.start : n.end] for n in notices] == [
        "All rights reserved",
        "MIT licence",
    ]
    assert names([repeated_notices]) == [["MIT"] * 40]


def test_handles_edge_cases_custom_templates_and_empty_input(spark):
    assert collect_licenses(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert collect_licenses(spark, []) == []
    assert collect_licenses(spark, ["MIT License"], templates={}) == [[]]
    docs = with_extra_columns(
        create_docs_df(spark, [(None, "Do as you like.")] * 2), "licenses"
    )
    scanned = scan_licenses(docs, {"Own": ["do as you like", ""]}).collect()
    assert [(row.key, *row.licenses) for row in scanned] == [
        ("mine", ("Own", 1, 0, 14))
    ] * 2
    with pytest.raises(ValueError, match="min_coverage"):
        scan_licenses(docs, min_coverage=0)


def test_query_matches_keyword_search(spark):
    keywords = {
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "general public",
        "LicenseRef-all-rights-reserved": "rights reserved",
        "MIT": "mit license",
    }
    scanned = collect_by_id(queries.license_notices(spark, data_dir()))
    for doc_id, row in collect_by_id(
        read_table(spark, data_dir(), "documents")
    ).items():
        expected = [
            name for name, keyword in keywords.items() if keyword in row.text.lower()
        ]
        assert scanned[doc_id].licenses == ",".join(expected)
