"""Test spelling groups against brute-force pairwise comparison. The misspellings are synthetic."""

import os
import random
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftgauge.llm import queries, spelling, sql
from liftgauge.llm.letter_tree import LetterTree
from liftgauge.llm.spelling import group_spellings, extract_words
from liftgauge.sources.tables import create_small_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    row_traffic,
    rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    create_docs_df,
)


def occurrences(spark, counts):
    records = [(word,) for word in Counter(counts).elements()]
    return create_small_df(spark, records, "word string").repartition(3)


def is_one_edit_apart(left, right):
    short, long = sorted((left, right), key=len)
    prefix_len = len(os.path.commonprefix([short, long]))
    return (
        left != right
        and short[prefix_len + (len(short) == len(long)) :] == long[prefix_len + 1 :]
    )


def brute_force(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    ]


def sorted_words(length, alphabet):
    word = st.text(alphabet, min_size=length, max_size=length).map(sorted).map("".join)
    return st.lists(word, min_size=1, max_size=40, unique=True)


@settings(deadline=None)
@given(sorted_words(4, "abcde"), sorted_words(4, "abcdef") | sorted_words(5, "abcdef"))
def test_range_search_finds_exactly_the_vectors_one_swap_away(points, query_words):
    expected = []
    for index, word in enumerate(map(Counter, query_words)):
        for point in map(Counter, points):
            if (word - point).total() == 1:
                added_code_point = [*map(ord, point - word), -1][0]
                expected.append([index, *map(ord, word - point), added_code_point])
    actual = LetterTree.of(points, leaf_size=2).swaps(
        query_words, more=5 - len(query_words[0])
    )
    assert sorted(actual.T.tolist()) == sorted(expected)


def test_covering_tree_assigns_each_vector_to_one_leaf_and_prunes_most_leaves():
    rng = random.Random(0)
    words = sorted(
        {"".join(sorted(rng.choices("abcdefghijklmnop", k=9))) for _ in range(9_000)}
    )
    tree = LetterTree.of(words[::2], leaf_size=4, covering=True)
    assert sorted(tree.leaves_near(words, 0, 0)[0]) == list(range(len(words)))
    assert (
        tree.leaves_near(words, 1, 1).shape[1]
        < 0.05 * len(words) * (tree.children == 0).sum()
    )


@pytest.mark.parametrize("cell_letters", [30, spelling.CELL_LETTERS])
def test_dense_vocabulary_matches_brute_force_across_cell_sizes(spark, cell_letters):
    rng = random.Random(1)
    cjk_chars = [chr(code_point) for code_point in range(0x4E00, 0x4F00)]
    words = {"".join(rng.choices("ab\0é😀", k=rng.randint(1, 6))) for _ in range(1_200)}
    for _ in range(80):
        word = "".join(rng.choices(cjk_chars, k=5))
        words |= {
            word,
            word[1:],
            word[:2] + rng.choice(cjk_chars) + word[3:],
            word[::-1],
        }
    counts = {
        word: rng.choice([1] * 20 + [2, 2, 10, 10, 20, 100]) for word in sorted(words)
    }
    result = group_spellings(
        occurrences(spark, counts), 1, 1, cell_letters=cell_letters
    )
    assert_same_rows(rows(result), brute_force(counts))


def test_resolves_chains_and_ties_and_applies_min_length_and_count(spark):
    counts = {
        "abcdefghij": 2_000,
        "abcdefghi": 200,
        "abcdefgh": 20,
        "abcdefg": 2,
        "abcdef": 900,
    }
    counts |= {"spelling": 29, "speling": 3, "spellnig": 2, "spellin": 1}
    counts |= {"tiedwørd": 20, "tiedword": 20, "tiedwrd": 2, None: 5, "": 5}
    result = {
        row[0]: row[1:] for row in rows(group_spellings(occurrences(spark, counts)))
    }
    assert result.keys() == counts.keys() - {"abcdef", "spellin", None, ""}
    assert result["abcdefg"] == ("abcdefgh", "abcdefghij", 2, 1, 20)
    assert result["speling"] == (None, "speling", 3, 1, None)
    assert result["spellnig"] == (None, "spellnig", 2, 0, None)
    assert result["tiedwrd"] == ("tiedword", "tiedword", 2, 2, 20)


def test_very_long_words_are_compared_without_truncation(spark):
    stem = "ab" * 30_000
    counts = {
        stem: 20,
        stem[1:]: 2,
        stem[:777] + "c" + stem[778:]: 2,
        stem[::-1]: 2,
        "a" * 9: 2,
    }
    assert_same_rows(
        rows(group_spellings(occurrences(spark, counts))), brute_force(counts)
    )


def test_many_anagrams_do_not_cause_quadratic_shuffle(spark):
    words = [
        "".join(letters) for last in "gh" for letters in permutations(f"abcdef{last}")
    ]
    with row_traffic(spark) as metrics:
        result = group_spellings(occurrences(spark, dict.fromkeys(words, 2))).collect()
    assert [row.n_near for row in result] == [1] * len(words)
    assert metrics["shuffled"] < 20 * len(words)


def test_extracts_words_from_edge_case_and_duplicate_rows(spark):
    text = "ÉCOLIÈRE, Écolière1×÷abcde_short ŁODZIANKA"
    docs = create_docs_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text)]
    )
    words = with_extra_columns(
        extract_words(with_extra_columns(docs, "word")), "n", "letters", "form"
    )
    expected = dict.fromkeys(["ÉcoliÈre", "Écolière", "×÷abcde", "odzianka"], 2)
    assert_same_rows(rows(group_spellings(words)), brute_force(expected))


def test_empty_input_returns_no_rows_and_min_ratio_allowing_cycles_is_rejected(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(occurrences(spark, {}), min_ratio=1)


def test_query_matches_sql(spark):
    result = queries.spelling_variants(spark, data_dir())
    assert_matches_sql(result, sql.SPELLING_VARIANTS, data_dir())
