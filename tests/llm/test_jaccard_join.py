"""Tests for near-duplicate grouping, checked against all-pairs comparison of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from liftgauge.llm import jaccard_join, queries
from liftgauge.llm.arrays import mix64
from liftgauge.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from liftgauge.llm.parity import Similarity
from liftgauge.sources.tables import read_table, create_small_df
from tests import by_hand
from tests.helpers import data_dir, row_traffic, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    apply_random_edits,
    create_docs_df,
    prose,
)


def brute_force(records, width, percent):
    sets = {}
    for doc_id, text in records:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = by_hand.components(
        [
            (a, b)
            for a, b in combinations(sets, 2)
            if sets[a]
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        ]
    )
    return sorted(
        (doc_id, len(sets[doc_id]), groups.get(doc_id, doc_id)) for doc_id in sets
    )


def outcome(result):
    return sorted(rows(result.select("doc_id", "n_shingles", "component_id")))


@given(
    st.integers(1, 400),
    st.sampled_from([30, 80, 85, 100]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_threshold_meet_minimum_cell_key_overlap(shared, percent, split, seed):
    similarity = Similarity(percent)
    differences = shared * (100 - percent) // percent
    tokens = np.random.default_rng(seed).integers(
        2**64, size=shared + differences, dtype=np.uint64
    )
    left_only = round(split * differences)
    left, right = (
        {
            band: (slack, set(keys.tolist()))
            for band, slack, keys in similarity.cell_keys(side)
        }
        for side in (tokens[: shared + left_only], tokens[left_only:])
    )
    assert any(
        len(left[band][1] & right[band][1]) > max(left[band][0], right[band][0])
        for band in left.keys() & right.keys()
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(103)]
    texts = [" ".join(words), " ".join(words[:88]).upper(), " ".join(words[16:])]
    result = find_near_duplicate_groups(documents(spark, texts), 4, 85)
    assert sorted(rows(result)) == [(0, 100, 0, 2), (1, 85, 0, 2), (2, 84, 2, 1)]


@pytest.mark.parametrize(("width", "percent", "lane_sets"), [(4, 85, 5), (5, 80, 256)])
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, width, percent, lane_sets
):
    texts = [
        apply_random_edits(prose(1, 150), 1 + seed % 5, seed) for seed in range(90)
    ]
    texts += [
        apply_random_edits(prose(size, size), seed % 3, seed)
        for size in range(4, 70)
        for seed in (1, 3)
    ]
    texts += [f"{prose(2, 40)} {prose(seed, seed % 9)}" for seed in range(100, 140)]
    texts += [prose(3, 200)] * 60
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 2, seed))
    texts += [
        prose(4, 30_000),
        apply_random_edits(prose(4, 30_000), 300, 0),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["a b c", "A\tB\nC", "a b b c", "É", "é"]
    random.Random(0).shuffle(texts)
    result = find_near_duplicate_groups(
        documents(spark, texts), width, percent, lane_sets
    )
    assert outcome(result) == brute_force(enumerate(texts), width, percent)


def test_finds_edges_across_buckets_when_centre_is_isolated(spark):
    # Windows of 37 integers meet the similarity threshold at an offset of 3, but not 4.
    offsets = [500, *range(0, 60, 3), 61, 64, 68, 100]
    tokens = [
        np.sort(mix64(np.arange(i, i + 37, dtype=np.uint64))).tobytes() for i in offsets
    ]
    members = create_small_df(
        spark,
        [(1, node, 37, node == 0, 300_000) for node in range(len(offsets))],
        "area bigint, node bigint, n_shingles bigint, is_centre boolean, weight bigint",
    )
    sets = create_small_df(spark, enumerate(tokens), "node bigint, tokens binary")
    components = dict(
        rows(jaccard_join._find_components(members, sets, Similarity(85)))
    )
    assert components == dict.fromkeys(range(1, 21), 1) | {21: 21, 22: 21}


def test_shuffle_size_scales_linearly_for_templated_documents(spark):
    shuffle_counts = []
    for count in (300, 600):
        texts = [f"{prose(7, 200)} {prose(1000 + seed, 20)}" for seed in range(count)]
        texts += [apply_random_edits(texts[seed], 3, seed) for seed in range(3)]
        with row_traffic(spark) as metrics:
            result = outcome(
                find_near_duplicate_groups(documents(spark, texts), 4, 85, lane_sets=8)
            )
        assert result == brute_force(enumerate(texts), 4, 85)
        shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] < 2.3 * shuffle_counts[0]


def test_keeps_one_row_per_group_with_duplicates_nulls_and_column_collisions(spark):
    text, other = prose(5), prose(6)
    records = [
        (7, text),
        (7, text),
        (None, text),
        (9, apply_random_edits(text, 1, 0)),
        (None, other),
    ]
    docs = with_extra_columns(
        create_docs_df(spark, [*records, (1, None), (2, None)]), "node", "_place"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(rows(deduplicated.select("doc_id", "text")), key=str) == [
        (1, None),
        (2, None),
        (7, text),
        (None, other),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    records = rows(read_table(spark, folder, "documents").select("doc_id", "text"))
    assert outcome(queries.near_duplicates(spark, folder)) == brute_force(
        records, 4, 85
    )
