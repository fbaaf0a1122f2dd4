"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage takes the SparkSession, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last return their input columns.

Null text is treated as an empty string. The classifier scores it normally; if it passes the filter,
it matches nothing and is packed as a single EOS token. Duplicate rows are removed in the second
stage, nulls in other columns pass through, and empty input produces empty output. No stage
truncates text, regardless of length. When near duplicates share an id, a hash of the text breaks
the tie. Input columns are preserved even if an operator outputs a column with the same name.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from liftgauge.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality_classifier,
    secret_scan,
)
from liftgauge.llm.batches import filter_by_annotation, spread, unique_column_name
from liftgauge.llm.examples import in_fold
from liftgauge.llm.tokens import load_tokenizer
from liftgauge.runtime import stored
from liftgauge.session import build_session
from liftgauge.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on labelled data and drop documents scoring below ``MIN_SCORE``."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    model = quality_classifier.fit_quality_model(docs, train_labels)
    meets_threshold = col("quality_score") >= quality_classifier.MIN_SCORE
    return filter_by_annotation(
        docs, lambda df: quality_classifier.score_quality(df, model), meets_threshold
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    has_no_leaks = size("leaks") == 0
    return filter_by_annotation(
        docs, lambda df: decontamination.find_leaks(df, benchmark), has_no_leaks
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, keeping all rows. Update ``n_chars``, if present, where the length changed."""
    model = secret_scan.fit_randomness_model(secret_scan.labelled_samples(docs))
    if "n_chars" not in docs.columns:
        return secret_scan.mask_secrets(docs, model)
    original_length_col = unique_column_name(docs, "_length")
    text_length = length("text").cast("bigint")
    masked_docs = secret_scan.mask_secrets(
        docs.withColumn(original_length_col, text_length), model
    )
    n_chars = when(text_length != col(original_length_col), text_length).otherwise(
        col("n_chars")
    )
    return masked_docs.withColumn("n_chars", n_chars).drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1,024-token sequence."""
    return packing.pack(docs, load_tokenizer(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, spread(docs), sf_dir), name, release_shuffles=True)
    return docs


if __name__ == "__main__":
    data_folder, output = sys.argv[1:]
    packing.assemble(run(build_session(), data_folder)).write.parquet(output)
