"""Test text counts against SQL and expected values, and robust covariance on known distributions."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from liftgauge.llm import queries, sql
from liftgauge.llm.quality_rules import OUTLIER_PROBABILITY, apply_quality_rules
from liftgauge.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
)
from liftgauge.llm.text_counts import text_counts
from liftgauge.sources.tables import read_table, create_small_df
from tests.helpers import assert_matches_sql, data_dir, executed_plans, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_extra_columns,
    documents,
    prose,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"


def squared_mahalanobis_distances(vectors, centre, covariance):
    return np.sum(
        (vectors - centre) @ np.linalg.inv(covariance) * (vectors - centre), axis=1
    )


def reference_estimate(vectors):
    """Estimate one source's centre and covariance by sort-based C-steps with pseudo-observations."""
    n_rows, n_features = vectors.shape
    prior_std = np.array([1, 0.05, 0.1, 0.05, 0, 0, 0])
    min_std = np.array([0, 0, 0, 0, 0.03, 0.05, 0.12])
    q1, median, q3 = np.quantile(vectors, [0.25, 0.5, 0.75], axis=0)
    variances = (n_rows * ((q3 - q1) / 1.349) ** 2 + 20 * prior_std**2) / (n_rows + 20)
    offsets = np.diag(np.sqrt(n_features * variances))
    pseudo_points = median + np.vstack([offsets, -offsets])
    prior_weight = 20 + n_rows / 100
    estimate = median, np.diag(variances + min_std**2)
    for support, consistency in [(0.5, 1.65), *[(0.75, 1.32)] * 9, (0.975, 1.04)]:
        distances = squared_mahalanobis_distances(vectors, *estimate)
        n_support = round(min(support, 0.75) * (n_rows + prior_weight) - prior_weight)
        n_support = (
            max(n_support, np.sum(distances <= 16.01)) if support > 0.75 else n_support
        )
        points = np.vstack([pseudo_points, vectors[np.argsort(distances)[:n_support]]])
        weights = [prior_weight / len(pseudo_points)] * len(pseudo_points) + [
            1
        ] * n_support
        covariance = consistency * np.cov(points.T, aweights=weights, bias=True)
        estimate = np.average(points, 0, weights), covariance + np.diag(min_std**2)
    return estimate


def test_text_counts_match_expected_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, 0, 0),
        " \t\n\n \n \n": (0, 0, 0, 0, 0, 0, 0),
        "a b c": (3, 3, 0, 0, 0, 0, 3),
        "a a a a": (4, 4, 0, 0, 4, 0, 1),
        "a b c x a b c A b c": (10, 10, 0, 0, 6, 1, 5),
        "ab c d a bc d": (6, 8, 0, 0, 0, 0, 5),
        "😀\xa0É\x0b#*$%&|<>@": (2, 12, 8, 0, 0, 1, 2),
        "x\nx\r\nx\n\nx \nx": (5, 5, 0, 2, 5, 0, 1),
        "one two " * 100_000 + "end": (200_001, 600_003, 0, 0, 200_000, 0, 3),
    }
    counts = collect_by_id(
        documents(spark, cases).select("doc_id", text_counts(col("text")).alias("n"))
    )
    assert [tuple(counts[doc_id].n) for doc_id in range(len(cases))] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("chance", "degrees", "value"), [(0.95, 1, 3.8415), (0.975, 6, 14.4494)]
)
def test_chi_square_quantiles_match_tabulated_values(chance, degrees, value):
    assert chi_square_quantile(chance, degrees) == pytest.approx(value, abs=1e-4)


def test_mcd_is_robust_to_20_percent_correlation_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2400)
    outliers = rng.normal([1.5, -1.5], 0.1, (600, 2))
    groups = {
        0: np.vstack([inliers, outliers]),
        1: inliers * 3 + 50,
        2: np.ones((40, 2)),
        3: inliers[:5],
    }
    records = [
        (key, list(row), i)
        for key, vectors in groups.items()
        for i, row in enumerate(vectors)
    ]
    df = create_small_df(
        spark, records, "group bigint, vector array<double>, spread bigint"
    )
    df = df.withColumn("family", col("group"))
    estimates = minimum_covariance_determinant(df, [1, 1], [0.01, 0.01])

    fitted = {row.group: row for row in estimates.table.collect()}
    assert sorted(fitted) == [0, 1, 2, 3]
    for key, scale, shift in ((0, 1, 0), (1, 3, 50)):
        fitted_covariance = np.linalg.inv(np.reshape(fitted[key].precision, (2, 2)))
        assert fitted[key].centre == pytest.approx([shift, shift], abs=0.1 * scale)
        assert fitted_covariance == pytest.approx(covariance * scale**2, rel=0.15)
        assert fitted[key].log_det == pytest.approx(
            np.linalg.slogdet(fitted_covariance)[1]
        )
    outliers_df = estimates.with_distance(df).where(
        col("distance") > chi_square_quantile(1 - 1e-6, 2)
    )
    assert sorted(rows(outliers_df.select("group", "spread"))) == [
        (0, i) for i in range(2400, 3000)
    ]


def test_outliers_are_detected_per_source_with_language_fallback(spark):
    def make_tabular_text(seed):
        return prose(seed).replace(" ", "||| ")

    texts = [(prose(seed, 60 + 3 * seed), "en", "news") for seed in range(150)]
    texts += [(make_tabular_text(seed), "en", None) for seed in range(35)]
    texts += [(make_tabular_text(1), "en", "news"), (prose(2).upper(), "en", "tiny")]
    texts += [(prose(3), "en", "tiny"), (make_tabular_text(4), None, "en")]
    texts += [
        (text, "en", "news")
        for text in [*EDGE_CASE_TEXTS, prose(5, 49), prose(6, 40) * 2]
    ]
    records = [(doc_id, *fields) for doc_id, fields in enumerate(texts)]
    docs = create_small_df(spark, [*records, records[0], (None, *texts[0])], SCHEMA)
    result = apply_quality_rules(
        with_extra_columns(docs, "n_words", "kept", "group", "vector")
    ).collect()
    assert len(result) == len(records) + 2
    outliers = [row.doc_id for row in result if not row.kept and not row.base_failed]
    assert sorted(outliers) == [185, 186]
    assert sorted(row.doc_id for row in result if row.base_failed) == list(
        range(189, len(texts))
    )
    assert all((row.distance is None) == row.base_failed for row in result)


def test_rejects_small_vocabulary_for_text_length_and_matches_reference(spark):
    def make_repetitive_text(length, pool_size):
        rng = random.Random(0)
        words = prose(9, length).split()
        return " ".join(
            words[:pool_size] + rng.choices(words[:pool_size], k=length - pool_size)
        )

    texts = [prose(seed, int(60 * 1.009**seed)) for seed in range(500)]
    texts += [make_repetitive_text(60, 27), prose(1, 300).upper()]
    docs = create_small_df(
        spark, [(key, text, "en", "web") for key, text in enumerate(texts)], SCHEMA
    )
    result = apply_quality_rules(docs).orderBy("doc_id").toPandas()

    ratios = [result[name] / result.word_chars for name in ("n_capitals", "n_symbols")]
    ratios += [
        result[name] / result.n_words for name in ("n_dup_lines", "n_repeat_words")
    ]
    per_word = [
        result[name] / result.n_words for name in ("word_chars", "n_distinct_words")
    ]
    vectors = np.vstack(
        [np.log([result.n_words, *per_word]), np.arcsin(np.sqrt(ratios))]
    ).T
    centre, covariance = reference_estimate(vectors)
    distances = squared_mahalanobis_distances(vectors, centre, covariance)
    threshold = chi_square_quantile(1 - OUTLIER_PROBABILITY, 7)
    assert (
        result.kept.tolist()
        == (distances <= threshold).tolist()
        == [True] * 500 + [False] * 2
    )
    assert result.distance.tolist() == pytest.approx(np.sqrt(distances), rel=0.1)
    assert (
        squared_mahalanobis_distances(vectors, centre, np.diag(np.diag(covariance)))[
            500
        ]
        < threshold
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_small_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_sql_and_labels_without_python_udfs(spark):
    with executed_plans(spark) as plans:
        result = queries.quality_outliers(spark, data_dir())
        assert_matches_sql(result.drop("kept", "distance"), sql.TEXT_COUNTS, data_dir())
    assert len(plans) > 3
    assert not any(
        node in plan for plan in plans for node in ("Python", "InArrow", "InPandas")
    )
    labelled = result.where(~col("base_failed")).join(
        read_table(spark, data_dir(), "labels"), "doc_id"
    )
    assert np.mean([row.kept == row.quality for row in labelled.collect()]) > 0.97
