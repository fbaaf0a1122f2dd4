"""Tests for text normalisation, term matching and lexicon learning, using synthetic toxic text."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from liftgauge.llm import queries
from liftgauge.llm.examples import in_fold
from liftgauge.llm.folding import normalise_texts
from liftgauge.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from liftgauge.sources.tables import read_table, read_tables, create_small_df
from tests.helpers import data_dir, rows, store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_extra_columns,
    documents,
    create_docs_df,
    prose,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "trash": 0.5, "stupid*": 0.8, "shut up": 0.4, "scum+": 0.9}
)
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, id!ot and @idiot", ["idiot"] * 3),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
            ["idiot"],
        ),
        ("ｉｄｉｏｔ id\N{ZERO WIDTH SPACE}iot", ["idiot"] * 2),
        ("$tup1dest... shut\n up", ["stupid*", "shut up"]),
        ("idiotic antidiot 10107 scum", []),
        ("scumbag", ["scum+"]),
        ("an idiot-proof trash can", []),
        ("trash can trash", ["trash"]),
        ("take out the trash, idiot", ["idiot"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    assert LEXICON.find(*normalise_texts([text])) == terms


@given(st.lists(st.sampled_from(["ab", "abc", "b", "c", "cab"]), max_size=25))
def test_automaton_matches_reference_regex(words):
    text = " ".join(words)
    expected = re.findall(r"\bab\b(?! c\b)|\bcab\b", text)
    assert Lexicon({"ab": 1, "cab": 1}, exceptions=["ab c"]).find(text) == expected


@given(st.lists(st.text(max_size=20), min_size=1, max_size=5))
def test_batch_normalisation_matches_per_text_normalisation(texts):
    assert normalise_texts(texts) == [normalise_texts([text])[0] for text in texts]


def test_score_increases_with_weight_and_decreases_with_length(spark):
    texts = [
        "idiot idiot",
        "idiot",
        "trash",
        f"{prose(1, 200_000)} idiot",
        prose(2),
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_by_id(
        score_toxicity(with_extra_columns(documents(spark, texts), "toxicity"), LEXICON)
    )
    scores = [scored[doc_id].toxicity for doc_id in range(len(texts))]
    assert 1 >= scores[0] > scores[1] > scores[2] > scores[3] > scores[4] > 0
    assert set(scores[4:]) == {scores[4]}
    assert (scored[3].toxic_terms, scored[3].label) == (["idiot"], "mine")


def test_learns_toxic_terms_and_ignores_cooccurring_words(spark):
    toxic_terms = ["grak", "vorp", "zlug"]
    texts = [
        prose(seed) + f" {toxic_terms[seed % 3]}" * (seed < 30) for seed in range(200)
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(200)] + [
        (0, 1),
        (50, None),
        (None, 1),
    ]
    docs_df = create_docs_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "grak"), (300, None)]
    )
    lexicon = learn_lexicon(
        with_extra_columns(docs_df, "toxic"),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )
    assert sorted(
        term for term, weight in lexicon.weights.items() if weight > 0.9
    ) == normalise_texts(toxic_terms)
    assert sum(lexicon.weights.values()) < len(toxic_terms) + 1
    obfuscated_score, clean_score = lexicon.read(
        [f"{prose(900)} V0rp".encode(), b"hello"]
    )["toxicity"]
    assert obfuscated_score > 0.7 > 0.1 > clean_score


def test_learns_all_terms_in_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    toxic_terms = ["".join(rng.choices("bcdfgjkmpqvxz", k=11)) for _ in range(1_500)]
    texts = [f"hello {word}" for word in toxic_terms * 6] + ["hello"] * 10_000
    labels = [(doc_id, int(text != "hello")) for doc_id, text in enumerate(texts)]
    lexicon = learn_lexicon(
        documents(spark, texts), create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert [word for word in toxic_terms if not lexicon.find(word)] == []


def test_score_defaults_to_half_without_training_data(spark):
    lexicon = learn_lexicon(
        documents(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), lexicon).collect() == []
    assert lexicon.read([b"idiot"])["toxicity"].tolist() == [0.5]
    assert Lexicon({}, exceptions=()).find("idiot") == []


def test_query_meets_recall_and_precision_on_held_out_documents(spark):
    scored_df = queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out")
    labels_df = read_table(spark, data_dir("sf0.1"), "labels")
    outcomes = rows(scored_df.join(labels_df, "doc_id").select("toxic", "predicted"))
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.88
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95


def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path):
    docs_df, labels_df = read_tables(
        spark, data_dir(), ["documents", "labels"]
    ).values()
    flipped_label = when(in_fold(1, 3), 1 - col("toxic")).otherwise(col("toxic"))
    modified_tables = {
        "documents": docs_df.select("doc_id", "text"),
        "labels": labels_df.withColumn("toxic", flipped_label),
    }
    before_df, after_df = (
        queries.toxicity_scores(spark, path)
        for path in (data_dir(), store(tmp_path, modified_tables))
    )
    assert sorted(rows(before_df)) == sorted(rows(after_df))
