"""Quality rules that flag short or repetitive documents, and outliers by language and source.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    least,
    lit,
    log,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from liftgauge.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
)
from liftgauge.llm.text_counts import text_counts
from liftgauge.runtime import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Expected rejection rate for normally distributed features. Kept tiny as real tails are heavier.
OUTLIER_PROBABILITY = 1e-9


def _share(numerator: str, denominator: str) -> Column:
    """Return the proportion with a variance-stabilizing arcsine square root transform applied."""
    return asin(sqrt(least(col(numerator) / col(denominator), lit(1.0))))


def _statistics() -> list[tuple[Column, float, float]]:
    """Return each transformed feature with its prior and minimum standard deviations.

    Most documents have no symbols or repetition, so the last three features can have zero variance.
    Without a minimum standard deviation, a single symbol would make a document an outlier.
    """
    return [
        (log("n_words"), 1.0, 0.001),
        (log(col("word_chars") / col("n_words")), 0.05, 0.001),
        (log(col("n_distinct_words") / col("n_words")), 0.1, 0.001),
        (_share("n_capitals", "word_chars"), 0.05, 0.001),
        (_share("n_symbols", "word_chars"), 0.0, 0.03),
        (_share("n_dup_lines", "n_words"), 0.0, 0.05),
        (_share("n_repeat_words", "n_words"), 0.0, 0.12),
    ]


def apply_quality_rules(
    docs: DataFrame, outlier_probability: float = OUTLIER_PROBABILITY
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts``, ``base_failed``, ``kept`` and ``distance`` per row.

    A document fails the base rules if it has fewer than 50 words or more than half of its words are
    in repeated windows. Null and empty texts also fail. The remaining documents are used to fit a
    robust mean and covariance per ``lang`` and ``source``, and those with an extreme Mahalanobis
    ``distance`` are rejected. Smaller sources are shrunk more toward the language-level estimate.

    Null ``lang`` and ``source`` values are valid grouping keys. Duplicate rows and documents each
    get a result but count once in the fit. Other columns are ignored, and empty input produces
    empty output.
    """
    docs_with_counts = docs.select(
        "doc_id", "lang", "source", text_counts(col("text")).alias("counts")
    )
    counts = stored(docs_with_counts, "counts").select("*", "counts.*")
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    features, *stddevs = zip(*_statistics(), strict=True)
    features_df = counts.withColumns(
        {
            "base_failed": base_failed,
            "vector": when(~base_failed, array(*features)),
            "spread": col("doc_id"),
            "group": xxhash64(to_json(struct("lang", "source"))),
            "family": xxhash64(to_json(struct("lang"))),
        }
    )
    training_df = (
        features_df.filter(~base_failed).select("family", "group", "vector").distinct()
    )
    training_df = stored(
        training_df.withColumn("spread", xxhash64("vector")), "vectors"
    )
    features_df = minimum_covariance_determinant(training_df, *stddevs).with_distance(
        features_df, "left"
    )
    squared_distance = col("distance")
    is_outlier = squared_distance > chi_square_quantile(
        1 - outlier_probability, len(features)
    )
    return features_df.select(
        "doc_id",
        "counts.*",
        "base_failed",
        (~base_failed & ~coalesce(is_outlier, lit(False))).alias("kept"),
        sqrt(squared_distance).alias("distance"),
    )
