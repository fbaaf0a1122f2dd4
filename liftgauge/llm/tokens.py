"""Byte-level BPE tokenization that encodes each distinct word once per batch."""

import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from liftgauge.errors import InputError
from liftgauge.llm.arrays import lengths_to_offsets
from liftgauge.sources import storage

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern. Long whitespace runs are matched in blocks because the regex
# engine pushes a backtracking entry for every step and fails at one million entries.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{1024}(?=\s\s))*\s+(?!\S)|\s+"
)
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The vocabulary represents unprintable bytes as code points starting at U+0100.
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


@dataclass(frozen=True)
class ByteTokenizer:
    """Tokenizer that produces the same IDs as the ``tokenizers`` library in a tenth of the time.

    Special tokens in the text are encoded as their own IDs, and no special tokens are added.
    """

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_json(cls, definition: str) -> "ByteTokenizer":
        """Build a tokenizer from ``tokenizers`` JSON, which must describe plain byte-level BPE."""
        config = json.loads(definition)
        require_byte_level(config)
        model = config["model"]
        merge_ids = [
            model["vocab"].get("".join(pair).replace(" ", ""))
            for pair in model["merges"]
        ]
        if None in merge_ids or merge_ids != sorted(merge_ids):
            raise ValueError(
                "the tokenizer must be plain byte-level BPE with ids in merge order"
            )
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        ranks = {
            token_bytes(token): rank
            for token, rank in model["vocab"].items()
            if token not in special
        }
        return cls(ranks, special)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text, replacing malformed bytes with U+FFFD.

        Tokens never cross the boundary before a word's leading space, so texts are split there.
        BPE runs only on the distinct words and on each text's prefix before its first split.
        """
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        values = np.frombuffer(data, np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (values[:-1] == ord(" ")) & self._starts_word[values[1:]]
        is_split[text_offsets - 1] = False
        prefix_mask = ~is_split[text_offsets[:-1]] & (np.diff(text_offsets) > 0)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        first_splits = splits.searchsorted(text_offsets)

        is_word = np.ones(len(splits) - 1, bool)
        is_word[first_splits[:-1][prefix_mask]] = False
        buffers = [
            pa.array(is_word).buffers()[1],
            pa.py_buffer(splits),
            pa.py_buffer(data),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(is_word), buffers
        ).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary.to_pylist()).take(
            words.indices
        )
        body_ids = np.split(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[first_splits[1:]],
        )
        return [
            np.concatenate(
                [self._merge(data[splits[first] : splits[first + has_prefix]]), ids]
            )
            for first, has_prefix, ids in zip(
                first_splits.tolist(), prefix_mask.tolist(), body_ids, strict=False
            )
        ]

    def _encode_words(self, words: list[bytes]) -> pa.LargeListArray:
        ids = self._merge(b"".join(words))
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        word_offsets = token_offsets.searchsorted(
            lengths_to_offsets(list(map(len, words)))
        )
        return pa.LargeListArray.from_arrays(word_offsets, ids)

    def _merge(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(text.decode(), allowed_special="all")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self.ranks | {
            text.encode(): rank for text, rank in self.special.items()
        }
        byte_lengths = np.zeros(max(vocab.values()) + 1, np.int32)
        byte_lengths[list(vocab.values())] = list(map(len, vocab))
        return byte_lengths

    @cached_property
    def _starts_word(self) -> np.ndarray:
        is_start = np.ones(256, bool)
        is_start[
            [*_WHITESPACE_LEAD_BYTES, *(text.encode()[0] for text in self.special)]
        ] = False
        return is_start


def load_tokenizer(spark: SparkSession, path: str | None = None) -> ByteTokenizer:
    """Load a tokenizer via ``read_definition``. It is sent to executors in the task closure."""
    return ByteTokenizer.from_json(read_definition(spark, path))


def read_definition(spark: SparkSession, path: str | None = None) -> str:
    """Read tokenizer JSON from any path accessible to Spark.

    Defaults to ``DEFAULT_FILE`` in the local directory set by the TOKENIZER_DIR environment
    variable.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("give the path of a tokenizer, or set TOKENIZER_DIR")
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_FILE}"
    return storage.read_text(spark, path)


def require_byte_level(config: dict) -> None:
    """Raise unless the config uses ByteLevel splitting with no normaliser or prefix space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError("the tokenizer must be plain byte-level BPE")


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
