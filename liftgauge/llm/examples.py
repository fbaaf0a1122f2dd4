"""Deterministic, size-limited document sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from liftgauge.llm.batches import text_bytes
from liftgauge.operators.totals import first_per_group

MAX_EXAMPLES = 20_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``num_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_labelled_examples(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` documents labelled 0 or 1, as ``doc_id``, ``text``, ``label``.

    Null labels are ignored, and conflicting labels for a document resolve to 1.
    """
    valid_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return sample_texts(docs, valid_labels_df, max_examples)


def sample_texts(docs: DataFrame, ids_df: DataFrame, sample_size: int) -> DataFrame:
    """Take the ``sample_size`` rows with the lowest ``doc_id`` hash and join one text to each."""
    sampled_ids_df = (
        ids_df.filter(col("doc_id").isNotNull())
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    texts_df = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    return first_per_group(texts_df, "place", 1, by=["doc_id"], order=["text"]).drop(
        "place"
    )
