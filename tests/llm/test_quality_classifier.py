"""Test boosted trees against per-sample traversal and check their accuracy on held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from liftgauge.llm import queries
from liftgauge.llm.boosting import GradientBoostingTrainer
from liftgauge.llm.examples import in_fold, sample_labelled_examples
from liftgauge.llm.quality_classifier import fit_quality_model, score_quality
from liftgauge.llm.text_statistics import STATISTICS, text_statistics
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

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_predict(forest, sample):
    margin = forest.base
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + math.exp(-margin))


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    samples[:, 3] = 7
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.5)).astype(int)
    forest = GradientBoostingTrainer().fit(samples[:2000], labels[:2000])
    probs = forest.predict(samples[2000:])
    assert np.mean((probs > 0.5) == labels[2000:]) > 0.97
    assert probs[:50] == pytest.approx(
        [reference_predict(forest, sample) for sample in samples[2000:2050]]
    )


def test_statistics_match_expected_values_and_are_batch_independent():
    texts = ["Go go go go.\nGo go go go.\n#1", "", "a", "b c"]
    stats = text_statistics(texts)
    stats_by_name = dict(zip(STATISTICS, stats[0], strict=True))
    expected = {
        "space": 8 / 28,
        "upper": 2 / 28,
        "digit": 1 / 28,
        "symbol": 1 / 28,
        "word_length": 20 / 9,
        "distinct_words": 4 / 9,
        "top_word": 4 / 9,
        "repeated_pairs": 3 / 8,
        "repeated_triples": 2 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)
    assert not stats[1].any()
    assert (stats == np.vstack([text_statistics([text]) for text in texts])).all()


def test_scoring_handles_edge_cases_and_uses_full_text(spark):
    def make_spam(seed, n_words=120):
        return prose(seed, n_words).upper().replace(" ", "!! ")

    texts = [make_spam(seed) if seed % 3 == 0 else prose(seed) for seed in range(90)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] + [
        (1, 1),
        (2, None),
        (None, 0),
    ]
    train_df = with_extra_columns(
        create_docs_df(spark, [*enumerate(texts), (0, texts[0]), (None, None)]),
        "quality",
    )
    model = fit_quality_model(train_df, create_small_df(spark, labels, LABEL_SCHEMA))
    unseen = [
        prose(500),
        f"{prose(501, 2000)} {make_spam(502, 150_000)}",
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_by_id(
        score_quality(
            with_extra_columns(documents(spark, unseen), "quality_score"), model
        )
    )
    assert scored[0].quality_score > 0.9 > 0.1 > scored[1].quality_score
    assert all(
        0 <= row.quality_score <= 1 and row.label == "mine" for row in scored.values()
    )
    assert scored[2].quality_score == scored[3].quality_score


def test_sample_is_bounded_and_order_independent(spark):
    docs = documents(spark, map(str, range(100)))
    labels = docs.select("doc_id", lit(1).alias("quality"))
    sample, reordered_sample = (
        sorted(rows(sample_labelled_examples(df, labels, "quality", max_examples=10)))
        for df in (docs, docs.union(docs).orderBy(desc("doc_id")))
    )
    assert len(sample) == 10 and sample == reordered_sample


def test_empty_training_set_predicts_one_half(spark):
    model = fit_quality_model(
        documents(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert model.predict(text_statistics(["", prose(1)])).tolist() == [0.5, 0.5]


def test_query_has_high_per_class_recall_on_held_out_documents(spark):
    scored = queries.quality_scores(spark, data_dir("sf0.1")).filter("held_out")
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    predictions = rows(scored.join(labels, "doc_id").select("quality", "predicted"))
    for label in (0, 1):
        is_correct = [
            predicted == label for quality, predicted in predictions if quality == label
        ]
        assert np.mean(is_correct) > 0.95


def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path):
    docs, labels = read_tables(spark, data_dir(), ["documents", "labels"]).values()
    flipped = when(in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    modified_tables = {
        "documents": docs.select("doc_id", "text"),
        "labels": labels.withColumn("quality", flipped),
    }
    before, after = (
        queries.quality_scores(spark, path)
        for path in (data_dir(), store(tmp_path, modified_tables))
    )
    assert sorted(rows(before)) == sorted(rows(after))
