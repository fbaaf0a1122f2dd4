"""Tests for benchmark leak detection, checked against brute-force substring edit distance."""

import re

import numpy as np
import pytest

from liftgauge.llm import decontamination, queries
from liftgauge.llm.cgk import SizeClass
from liftgauge.llm.decontamination import BLOCK_BYTES, EDIT_SHARE, RECALL, find_leaks
from liftgauge.llm.item_index import WordBitsetFilter
from liftgauge.llm.words import caseless_words
from liftgauge.sources.tables import read_table, create_small_df
from tests.helpers import data_dir, executed_plans, store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_extra_columns,
    documents,
    apply_random_edits,
    create_docs_df,
    prose,
)

BENCHMARK_ITEMS = [
    prose(1000 + size, size) for size in (5, 9, 14, 20, 27, 33, 48, 60, 130)
]


def benchmark(spark, records):
    return create_small_df(spark, records, "item_id bigint, text string")


def words(text):
    return re.findall(r"[^\W_]+", text.casefold())


def min_substring_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(prev[j] + (item_word != text_word), prev[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def test_finds_exact_matches_at_any_offset_ignoring_case_and_punctuation(spark):
    cases = [
        (item_id, offset)
        for item_id in range(len(BENCHMARK_ITEMS))
        for offset in range(34)
    ]
    texts = [
        f"{prose(offset, offset)} {BENCHMARK_ITEMS[item_id].upper().replace(' ', ', ')}"
        for item_id, offset in cases
    ]
    leaks = collect_by_id(
        find_leaks(
            documents(spark, texts), benchmark(spark, enumerate(BENCHMARK_ITEMS))
        )
    )
    for doc_id, (item_id, _) in enumerate(cases):
        (leak,) = leaks[doc_id].leaks
        assert (leak.item_id, leak.edits) == (item_id, 0)
        assert words(texts[doc_id][leak.start : leak.end]) == words(
            BENCHMARK_ITEMS[item_id]
        )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100])
def test_fuzzy_matching_meets_recall_target_without_false_positives(spark, block_bytes):
    cases = []
    for seed in range(900):
        item_id = seed % len(BENCHMARK_ITEMS)
        max_edits = int(EDIT_SHARE * len(words(BENCHMARK_ITEMS[item_id])))
        edited = apply_random_edits(
            BENCHMARK_ITEMS[item_id], max_edits + 3 * (seed % 4 == 0), seed
        )
        cases.append(
            (
                item_id,
                max_edits,
                f"{prose(seed, seed % 23)} {edited} {prose(-seed - 9, seed % 7)}",
            )
        )
    docs = documents(spark, [text for _, _, text in cases])
    leaks = collect_by_id(
        find_leaks(
            docs, benchmark(spark, enumerate(BENCHMARK_ITEMS)), block_bytes=block_bytes
        )
    )
    detected = []
    for doc_id, (item_id, max_edits, text) in enumerate(cases):
        distance = min_substring_edit_distance(
            words(BENCHMARK_ITEMS[item_id]), words(text)
        )
        matches = [(leak.item_id, leak.edits) for leak in leaks[doc_id].leaks]
        assert matches in ([], [(item_id, distance)] * (distance <= max_edits))
        detected += [bool(matches)] * (distance <= max_edits)
    assert 600 < len(detected) < len(cases)
    assert np.mean(detected) >= RECALL


def test_matches_short_items_exactly_and_unspaced_scripts_by_character(spark):
    unspaced = "".join(chr(0x4E00 + 37 * i) for i in range(55))
    items = [
        "Who painted Guernica? Picasso",
        "Guernica",
        "painted Guernica",
        unspaced,
        "คำถาม",
    ]
    texts = [
        f"{prose(1)} who painted GUERNICA: Picasso.",
        "Who drew Guernica? Picasso",
        "Guernicas",
        unspaced,
        f"の{unspaced[:20]}の{unspaced[22:]}abc",
        "นี่คือคำถามแรก",
    ]
    leaks = collect_by_id(
        find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    )
    assert [
        [leak[:2] for leak in leaks[doc_id].leaks] for doc_id in range(len(texts))
    ] == [
        [(0, 0), (0, 1), (0, 2)],
        [(0, 1)],
        [],
        [(0, 3)],
        [(2, 3)],
        [(0, 4)],
    ]
    assert leaks[4].leaks[0][2:] == (1, 55)


@pytest.mark.parametrize("item", BENCHMARK_ITEMS)
def test_bitset_filter_lower_bounds_edit_distance_and_prunes_unrelated_text(item):
    size, pruned = len(words(item)), []
    for seed in range(30):
        edits = seed % (size // 3 + 1)
        edited = apply_random_edits(item, edits, seed)
        text = caseless_words(
            [f"{prose(seed, seed)} {edited} {prose(seed + 50, 8 * size)}"]
        )
        bitset = WordBitsetFilter(text, caseless_words([item]), size)
        match_bound, unrelated_bound = bitset.missing(
            np.zeros(2, int), np.array([seed, seed + 6 * size]), edits
        )
        assert match_bound <= min_substring_edit_distance(words(item), words(edited))
        pruned.append(unrelated_bound > EDIT_SHARE * size)
    assert np.mean(pruned) > 0.8


def test_higher_recall_requires_more_walks():
    walks_needed = SizeClass(20).walks_needed
    assert 1 == walks_needed(0, 1) < walks_needed(0.2, 0.9) < walks_needed(0.2, 0.999)


@pytest.mark.parametrize("shipped_blocks", [0, 2, decontamination.SHIPPED_BLOCKS])
def test_finds_all_leaks_when_benchmark_is_split_into_blocks(spark, shipped_blocks):
    docs = documents(
        spark, [" ".join(BENCHMARK_ITEMS), f"{prose(1, 150_000)} {BENCHMARK_ITEMS[3]}"]
    )
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    leaks = collect_by_id(
        find_leaks(docs, items, block_bytes=900, shipped_blocks=shipped_blocks)
    )
    assert [leak.item_id for leak in leaks[0].leaks] == list(
        range(len(BENCHMARK_ITEMS))
    )
    assert [leak.item_id for leak in leaks[1].leaks] == [3]


def test_multiple_blocks_scan_documents_once_without_shuffle(
    spark, tmp_path, monkeypatch
):
    items = [prose(7000 + i, 3 + i % 50) for i in range(300)]
    texts = [f"{prose(i, 30)} {item} {prose(-i, 5)}" for i, item in enumerate(items)]
    docs = read_table(
        spark, store(tmp_path, {"corpus": documents(spark, texts)}), "corpus"
    )
    expected = collect_by_id(find_leaks(docs, benchmark(spark, enumerate(items))))
    monkeypatch.setattr(decontamination, "_KEYS_AT_ONCE", 20_000)
    with executed_plans(spark) as plans:
        actual = collect_by_id(
            find_leaks(docs, benchmark(spark, enumerate(items)), block_bytes=2_000)
        )
    (scan_plan,) = (plan for plan in plans if "doc_id" in plan)
    assert scan_plan.count("ReadSchema") == 1 and "Exchange" not in scan_plan
    assert all(
        (0, doc_id) in [leak[:2] for leak in row.leaks]
        for doc_id, row in actual.items()
    )
    assert actual == expected


def test_finds_repetitive_item_after_long_run_of_zeros(spark):
    item = "0 " * 20 + "which number comes next in this row of numbers"
    texts = ["0 " * 500_000 + item + " 0" * 500, "0 " * 500_000]
    leaks = collect_by_id(
        find_leaks(documents(spark, texts), benchmark(spark, [(7, item)]))
    )
    assert leaks[0].leaks == [(0, 7, 1_000_000, 1_000_000 + len(item))]
    assert leaks[1].leaks == []


def test_reports_first_occurrence_of_repeated_item(spark):
    prefix = prose(1, 300) + " "
    texts = [(prefix + BENCHMARK_ITEMS[3] + " ") * 40] * 2
    docs = documents(spark, texts).coalesce(1)
    for row in find_leaks(docs, benchmark(spark, enumerate(BENCHMARK_ITEMS))).collect():
        assert [(leak.item_id, leak.start) for leak in row.leaks] == [(3, len(prefix))]


def test_distinguishes_items_with_shared_prompt(spark):
    prompt = prose(77, 22)
    items = [f"{prompt} {prose(5000 + i, 22)}" for i in range(1500)]
    texts = [f"{prose(i, i % 13)} {items[i]}" for i in range(60)]
    docs = documents(spark, [*texts, f"{prompt} {prose(3)}"]).coalesce(1)
    leaks = collect_by_id(find_leaks(docs, benchmark(spark, enumerate(items))))
    matched_ids = [
        [leak.item_id for leak in leaks[doc_id].leaks] for doc_id in range(61)
    ]
    assert matched_ids == [*([i] for i in range(60)), []]


def test_matches_do_not_span_documents(spark):
    halves = (
        BENCHMARK_ITEMS[3][: len(BENCHMARK_ITEMS[3]) // 2],
        BENCHMARK_ITEMS[3][len(BENCHMARK_ITEMS[3]) // 2 :],
    )
    docs = documents(spark, halves).coalesce(1).orderBy("doc_id")
    assert (
        find_leaks(docs, benchmark(spark, enumerate(BENCHMARK_ITEMS)))
        .filter("size(leaks) > 0")
        .isEmpty()
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = "Die Straße ist groß und weiß"
    items = benchmark(spark, [(None, item), (None, item), (1, None), (2, ""), (3, "x")])
    docs = create_docs_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, f"ß {item.upper()}")] * 2]
    )
    result = find_leaks(with_extra_columns(docs, "leaks", "item_id"), items).collect()
    flagged = [(row.doc_id, *row.leaks) for row in result if row.leaks]
    assert sorted(flagged, key=str) == [
        (3, (0, 3, 0, 1)),
        *[(None, (0, None, 2, 33))] * 2,
    ]
    assert [row.item_id for row in result] == ["mine"] * (len(EDGE_CASE_TEXTS) + 2)
    assert find_leaks(docs, benchmark(spark, [])).filter("size(leaks) != 0").isEmpty()
    assert find_leaks(documents(spark, []), items).collect() == []
    with pytest.raises(ValueError, match="edit_share"):
        find_leaks(docs, items, edit_share=0.5)


def test_blocks_handle_edge_case_items_and_special_characters_in_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        decontamination, "new_run_folder", lambda *_: f"{tmp_path}/a b 5%"
    )
    items = [
        (None, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[1]),
        (1, None),
        (2, "?! ..."),
        (3, "x"),
        (3, BENCHMARK_ITEMS[2]),
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, " ".join(BENCHMARK_ITEMS)])
    actual = collect_by_id(find_leaks(docs, benchmark(spark, items), block_bytes=20))
    assert actual == collect_by_id(find_leaks(docs, benchmark(spark, items)))
    assert [leak.item_id for leak in actual[len(EDGE_CASE_TEXTS)].leaks] == [None, 3]
    no_words_result = find_leaks(docs, benchmark(spark, items[2:4]), block_bytes=2)
    assert no_words_result.filter("size(leaks) != 0").isEmpty()


def test_query_flags_exactly_the_contaminated_documents(spark):
    items = [
        " ".join(words(row.text))
        for row in read_table(spark, data_dir(), "benchmark").collect()
    ]
    docs = {
        row.doc_id: " ".join(words(row.text))
        for row in read_table(spark, data_dir(), "documents").collect()
    }
    expected = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    flagged = collect_by_id(
        queries.benchmark_leaks(spark, data_dir()).filter("contaminated")
    )
    assert expected and expected == {
        doc_id for doc_id, row in flagged.items() if row.edits == 0
    }
    for doc_id, row in flagged.items():
        item, text = items[row.item_id].split(), docs[doc_id].split()
        assert min_substring_edit_distance(item, text) == row.edits
