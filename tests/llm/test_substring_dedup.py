"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import repeat

from liftgauge.llm import queries, substring_dedup
from liftgauge.llm.substring_dedup import remove_repeated_passages
from liftgauge.llm.suffixes import longest_previous_factors
from liftgauge.runtime import stored
from liftgauge.sources.tables import read_table
from tests.helpers import data_dir, row_traffic, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_extra_columns,
    documents,
    apply_random_edits,
    create_docs_df,
    prose,
)


def brute_force(records, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(records):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


def outcome(df):
    return {
        doc_id: (list(map(tuple, row.removed)), row.kept)
        for doc_id, row in collect_by_id(df).items()
    }


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40), st.integers(1, 4)
)
def test_longest_previous_factors_match_brute_force(values, min_length):
    data = bytes(values)
    starts = np.arange(len(values))
    lpf_lengths = [
        max(
            (len(os.path.commonprefix([data[i:], data[j:]])) for j in range(i)),
            default=0,
        )
        for i in starts
    ]
    actual = longest_previous_factors([data], np.zeros_like(starts), starts, min_length)
    assert actual.tolist() == [
        length if length >= min_length else 0 for length in lpf_lengths
    ]


def test_keeps_first_occurrence_and_matches_under_100_bytes(spark):
    passage = prose(1)[:100]
    result = outcome(
        remove_repeated_passages(
            documents(
                spark,
                [
                    f"<{passage}>",
                    f"[{passage}]",
                    f"({passage[:99]})",
                    passage[:60],
                    passage[60:],
                ],
            )
        )
    )
    assert result[1] == ([(1, 101)], b"[]")
    assert [result[doc_id][0] for doc_id in (0, 2, 3, 4)] == [[]] * 4


@pytest.mark.parametrize("crowded_segments", [2, substring_dedup.CROWDED_SEGMENTS])
def test_duplicates_overlaps_and_edge_cases_match_brute_force(spark, crowded_segments):
    shared, base = prose(2, 60), prose(3, 300)
    texts = [
        f"{prose(seed, 30)} {shared} {prose(-seed - 99, 9)}" for seed in range(10, 400)
    ]
    texts += (
        [base] * 40
        + [apply_random_edits(base, 4, seed) for seed in range(20)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        "a" * 100,
        "a" * 101,
        "ab" * 51,
        "xyz" * 20_000,
        "\0" * 250,
        prose(4, 40_000) * 2,
    ]
    random.Random(0).shuffle(texts)
    result = remove_repeated_passages(
        documents(spark, texts), crowded_segments=crowded_segments
    )
    assert outcome(result) == brute_force(enumerate(texts), 100)


@pytest.mark.parametrize("size", [1, 12])
def test_dense_random_repeats_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(90))) for _ in range(80)]
    result = remove_repeated_passages(documents(spark, texts), min_bytes=size)
    assert outcome(result) == brute_force(enumerate(texts), size)


def test_texts_split_into_many_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_BLOCK_BYTES", 170)
    texts = [prose(6, 300), apply_random_edits(prose(6, 300), 5, 0)]
    texts += ["seven, " * 300 + prose(7) + "seven, " * 20]
    texts += [prose(6, 300)[:size] for size in (269, 270, 271)]
    result = remove_repeated_passages(documents(spark, texts))
    assert outcome(result) == brute_force(enumerate(texts), 100)


def test_large_periodic_texts_shuffle_less_than_one_row_per_ten_bytes(spark):
    size = 12_000_000
    patterns_df = documents(spark, ["  ", "ab"])
    docs = stored(patterns_df.withColumn("text", repeat("text", size // 2)), "circles")
    with row_traffic(spark) as metrics:
        result = outcome(remove_repeated_passages(docs).drop("text"))
    assert result == {0: ([(1, size)], b" "), 1: ([(2, size)], b"ab")}
    assert metrics["shuffled"] < 2 * size / 10


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = prose(5)
    docs = create_docs_df(spark, [(None, text), (7, text), (7, text), (9, text)])
    result = remove_repeated_passages(
        with_extra_columns(docs, "kept", "start", "_found")
    ).collect()
    assert sorted((row.doc_id or 0, row.kept) for row in result) == [
        (0, b""),
        (7, text.encode()),
        (7, text.encode()),
        (9, b""),
    ]
    assert {(row.start, row._found, row._id, row["a.b"]) for row in result} == {
        ("mine",) * 4
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.001")
    records = rows(read_table(spark, input_dir, "documents").select("doc_id", "text"))
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force(records, 100).items():
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert sorted(rows(queries.repeated_passages(spark, input_dir))) == expected
