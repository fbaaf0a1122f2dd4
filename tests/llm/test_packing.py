"""Test token IDs against the tokenizers library, and packing plans and pieces against the input."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftgauge.llm import queries
from liftgauge.llm.packing import assemble, pack
from liftgauge.llm.packing_plan import find_exact_fills, plan_layouts, solve_repeats
from liftgauge.llm.tokens import DEFAULT_FILE, ByteTokenizer, load_tokenizer
from liftgauge.operators import joins
from liftgauge.sources.tables import read_table
from tests.helpers import data_dir, rows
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
    "\xa0",
    "\u2003",
    "\u3000",
    "\x1c",
    "the",
    "é",
    "漢",
    "7",
    "'s",
    "!",
]
HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 40, 10**9]), min_size=1, max_size=32
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="module")
def ids_of():
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def get_validated_sequence_lengths(pieces, window):
    """Return sequence lengths, asserting that IDs and offsets are contiguous and sequences fit."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


def unpack_ids(pieces):
    ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids[piece.doc_id]) and len(piece.ids) == 4 * piece.length
        )
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(ids[piece.doc_id]) for piece in pieces)
    return ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, ids_of, texts):
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


@pytest.mark.parametrize(
    "length", [1023, 1024, 1025, 1026, 1027, 2049, 2050, 1_100_001]
)
def test_encodes_long_whitespace_runs(tokenizer, ids_of, length):
    for text in ("a" + "\n" * length, "\n" * length + "a"):
        assert tokenizer.encode([text.encode()])[0].tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.from_json(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


@given(HISTOGRAMS)
def test_least_squares_fit_satisfies_optimality_conditions(counts):
    histogram = np.array([0, *counts])
    combinations = find_exact_fills(histogram)
    packing_matrix = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(
        axis=1
    )
    repeats = solve_repeats(combinations, histogram)
    neg_grad = packing_matrix @ (counts - repeats @ packing_matrix)
    assert (combinations.sum(axis=1) == len(counts)).all()
    assert (
        (repeats >= 0).all()
        and (neg_grad < 0.51).all()
        and (neg_grad[repeats > 0] > -0.01).all()
    )


@given(HISTOGRAMS)
def test_plan_places_every_piece_once_within_window(counts):
    placed_counts = np.zeros(len(counts) + 1, np.int64)
    for lengths, repeats in plan_layouts(np.array([0, *counts])):
        assert sum(lengths) <= len(counts) and repeats > 0
        np.add.at(placed_counts, list(lengths), repeats)
    assert placed_counts.tolist() == [0, *counts]


def test_least_squares_finds_exact_packing_missed_by_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_layouts(histogram) == [((4, 3, 3), 600)]


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_packing_round_trips_documents(
    spark, monkeypatch, tokenizer, ids_of, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts = (
        [prose(seed, 7 * seed) for seed in range(120)]
        + [prose(0, 330)] * 200
        + EDGE_CASE_TEXTS
    )
    texts += [" a" * 1022, " a" * 1023, " a" * 1024, prose(1, 60_000)]
    pieces = pack(
        with_extra_columns(documents(spark, texts), "length", "rank"), tokenizer
    ).collect()
    assert unpack_ids(pieces) == {
        doc_id: [*ids_of(text), 0] for doc_id, text in enumerate(texts)
    }
    assert np.mean(get_validated_sequence_lengths(pieces, 1024)) > 0.99 * 1024


def test_short_documents_can_stay_unsplit_and_sequences_are_padded(spark, tokenizer):
    docs = create_docs_df(spark, [(1, " a" * 9), (1, " a" * 9), (None, " a" * 7)])
    pieces = pack(docs, tokenizer, window=12, end_id=5, max_padding=1)
    assert sorted(get_validated_sequence_lengths(pieces.collect(), 12)) == [8, 10, 10]
    sequences = assemble(pieces, window=12, pad_id=200).collect()
    assert sorted(
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids) for row in sequences
    ) == [
        ([257] * 7 + [5], [None]),
        *[([257] * 9 + [5, 200, 200], [1])] * 2,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack(documents(spark, []), tokenizer).collect() == []


def test_query_packs_every_token_with_little_padding(spark, ids_of):
    texts = rows(read_table(spark, data_dir(), "documents").select("doc_id", "text"))
    ids = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    pieces = queries.packed_pieces(spark, data_dir()).orderBy("start").collect()
    offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : offsets[piece.doc_id]]
        )
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert np.mean(get_validated_sequence_lengths(pieces, 1024)) > 0.995 * 1024
