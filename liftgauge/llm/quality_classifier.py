"""Document quality scoring with gradient-boosted trees trained on text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftgauge.llm.batches import (
    Columns,
    decode_texts,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
)
from liftgauge.llm.boosting import GradientBoostingTrainer, TreeEnsemble
from liftgauge.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from liftgauge.llm.text_statistics import STATISTICS, text_statistics

MIN_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    trainer: GradientBoostingTrainer = GradientBoostingTrainer(),
    max_examples: int = MAX_EXAMPLES,
) -> TreeEnsemble:
    """Train a tree ensemble on up to ``max_examples`` labelled documents, sampled by ID hash.

    ``labels`` must contain ``doc_id`` and ``label_col``, where 1 means high quality and nulls are
    ignored. Features are computed on the executors, so the text is never collected to the driver.
    With no training examples, the model always predicts 0.5.
    """

    def extract_features(texts: list[bytes]) -> Columns:
        return {"values": list(text_statistics(decode_texts(texts)))}

    features = apply_text_udf(extract_features, "values array<double>", col("text"))[
        "values"
    ]
    examples = sample_labelled_examples(docs, labels, label_col, max_examples)
    table = (
        examples.select("doc_id", "label", features.alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return trainer.fit(feature_matrix, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``quality_score``, the predicted probability of high quality based only on the text.

    Rows are scored independently without a shuffle, so duplicates are preserved and empty input
    produces empty output. Null and empty texts are scored as an all-zero feature vector.
    """

    def score_batch(texts: list[bytes]) -> Columns:
        return {"quality_score": model.predict(text_statistics(decode_texts(texts)))}

    return with_struct_fields(
        docs, apply_text_udf(score_batch, "quality_score double", text_bytes())
    )
