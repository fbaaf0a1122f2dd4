"""Predefined queries over a data directory with ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    get,
    length,
    sha2,
    size,
    transform,
)

from liftgauge.llm import (
    decontamination,
    filter_audit,
    jaccard_join,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    spelling,
    substring_dedup,
    token_counts,
    toxicity,
)
from liftgauge.llm.batches import spread, text_bytes
from liftgauge.llm.examples import in_fold
from liftgauge.llm.tokens import load_tokenizer
from liftgauge.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity using a lexicon trained with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    lexicon = toxicity.learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select(
        *_prediction_columns("toxicity", held_out, toxicity.MIN_SCORE), "toxic_terms"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license (null if none) and all detected licenses."""
    best_match = get("licenses", 0)
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            best_match[name].alias(name)
            for name in ("license", "coverage", "start", "end")
        ),
        size("licenses").cast("bigint").alias("n_notices"),
        array_join(array_sort(array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and closest match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    closest_match = get("leaks", 0)
    return decontamination.find_leaks(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        *(
            closest_match[name].alias(name)
            for name in ("item_id", "edits", "start", "end")
        ),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and its base rule and per-source outlier results."""
    return quality_rules.apply_quality_rules(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with rule match counts and digest."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.fit_randomness_model(secret_scan.labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using boosted trees trained with a fifth of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_quality_model(docs, labels)
    scored = quality_classifier.score_quality(docs, model)
    return scored.select(
        *_prediction_columns("quality_score", held_out, quality_classifier.MIN_SCORE)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 1,024-token sequences and its token ID checksum."""
    chunks = packing.pack(
        _read_documents(spark, data_dir), load_tokenizer(spark), window=1024, end_id=0
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes; return per-document removal counts and output digest."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=100
    )
    n_bytes = length(text_bytes()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = _read_documents(spark, data_dir)
    return jaccard_join.find_near_duplicate_groups(
        docs, shingle_words=4, min_percent=85
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-language removals by each of the five standard filters in all 120 orderings."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs, filter_audit.standard_filters(), labels)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counter = token_counts.load_counter(spark)
    lengths = token_counts.count_tokens(
        _read_documents(spark, data_dir), counter, limit=512
    )
    return lengths.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring long word to the much more frequent word it misspells, if any."""
    return spelling.group_spellings(
        spelling.extract_words(_read_documents(spark, data_dir))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _prediction_columns(
    score_col: str, held_out: Column, min_score: float
) -> list[Column]:
    predicted = (col(score_col) >= min_score).cast("int")
    return [
        col("doc_id"),
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        predicted.alias("predicted"),
    ]
