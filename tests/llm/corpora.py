"""Synthetic test corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from liftgauge.sources.tables import create_small_df

SCHEMA = "doc_id bigint, text string"
SYLLABLES = "an ble ea ed en er es ha he in ing ly nd nt on or ou re sh st th ti tion wh".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "\x00\x00",
    "é" * 150,
    "😀 漢字 ß İ",
    "\n\n",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    parts = []
    for position in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.25 else word
        starts_sentence = position % 11 == 0
        ends_sentence = position % 11 == 10
        separator = "\n" if ends_sentence and rng.random() < 0.3 else " "
        parts.append(
            (word.capitalize() if starts_sentence else word)
            + "." * ends_sentence
            + separator
        )
    return "".join(parts).strip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"z{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, records, SCHEMA).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    default_names = (
        "id",
        "digest",
        "key",
        "lane",
        "label",
        "_id",
        "_fields",
        "count",
        "a.b",
    )
    return docs.withColumns({name: lit("mine") for name in (*default_names, *names)})


def collect_by_id(result: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in result.collect()}
