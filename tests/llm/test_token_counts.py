"""Tests for token counting against the tokenizers library and a reference BPE implementation."""

import os
import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftgauge.llm import queries, token_counts
from liftgauge.llm.pair_merging import Merges
from liftgauge.llm.token_counts import count_tokens, load_counter
from liftgauge.llm.tokens import DEFAULT_FILE
from liftgauge.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir, get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    create_docs_df,
    prose,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
    "'",
    "'",
    "s",
    "t",
    "re",
    "ll",
    "S",
    "d",
    "the",
    "é",
    "漢",
    "1",
    "²",
    "!",
    "--",
    "😀",
    "́",
    "<|endoftext|>",
    "<|",
    "\0",
]


@pytest.fixture(scope="module")
def counter(spark):
    return load_counter(spark)


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )

    def count(texts):
        non_null_texts = [text or "" for text in texts]
        return list(
            map(len, tokenizer.encode_batch(non_null_texts, add_special_tokens=False))
        )

    return count


def get_token_counts(counter, texts):
    return counter.read([text.encode() for text in texts])["n_tokens"].tolist()


def reference_bpe_count(data, merges):
    symbols = [bytes([value]) for value in data]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:], strict=False))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return len(symbols)


@pytest.mark.parametrize("seed", range(25))
def test_vectorized_merges_match_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 4:
            merges.append((left, right))
            tokens.append(left + right)
    sequences = [
        b"".join(
            rng.choice(tokens) * rng.choice([1, 1, 2, 15]) for _ in range(num_parts)
        )
        for num_parts in rng.choices(range(1, 12), k=30)
    ]
    data = np.frombuffer(b"".join(sequences), np.uint8)
    lengths = np.array([*map(len, sequences)])
    expected = [reference_bpe_count(sequence, merges) for sequence in sequences]
    assert Merges.of(merges).count_symbols(data, lengths).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8)
)
def test_counts_match_library_for_whitespace_apostrophes_and_special_tokens(
    counter, by_library, texts
):
    assert get_token_counts(counter, texts) == by_library(texts)


def test_counts_match_library_across_unicode_range(counter, by_library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 61),
    ]
    texts = [f"a{char}'s {char}1 {char}{char}." for char in map(chr, code_points)]
    assert get_token_counts(counter, texts) == by_library(texts)


def test_counts_match_library_for_texts_exceeding_chunk_size(
    counter, by_library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNK_BYTES", 5_000)
    letters_only = "".join(filter(str.isalpha, prose(1, 20_000)))
    texts = [
        prose(2, 30_000),
        letters_only,
        " " * 99_999 + "x",
        "ab" * 90_001,
        "x" + "=" * 70_001,
    ]
    assert get_token_counts(counter, texts) == by_library(texts)


def test_handles_edge_cases_duplicates_and_column_collisions(
    spark, counter, by_library
):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "a" + " a" * 511, "a" + " a" * 512]),
        *[(None, "it's")] * 2,
    ]
    result_df = count_tokens(
        with_extra_columns(create_docs_df(spark, records), "n_tokens", "over_limit"),
        counter,
    )
    counts = by_library([text for _, text in records])
    expected = [
        (doc_id, len((text or "").encode()), count, count > 512, "mine")
        for (doc_id, text), count in zip(records, counts, strict=True)
    ]
    assert {512, 513} < set(counts)
    columns = ("doc_id", "n_bytes", "n_tokens", "over_limit", "_fields")
    assert_same_rows(rows(result_df.select(*columns)), expected)
    assert count_tokens(documents(spark, []), counter).collect() == []
    assert counter.read([b"a\xffb"])["n_tokens"].tolist() == by_library(["a�b"])


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_counter(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    with pytest.raises(ValueError, match="earlier ones"):
        Merges.of([(b"ab", b"c"), (b"a", b"b")])


def test_document_lengths_query_matches_library(spark, counter, by_library):
    docs_df = read_table(spark, data_dir(), "documents")
    ids, texts = zip(*rows(docs_df.select("doc_id", "text")), strict=True)
    result_df = queries.document_lengths(spark, data_dir()).select("doc_id", "n_tokens")
    assert dict(rows(result_df)) == dict(zip(ids, by_library(texts), strict=True))
    assert "Exchange" not in get_physical_plan(count_tokens(docs_df, counter))
