"""Count byte-level BPE tokens without materialising token IDs.

Each task pre-tokenizes a batch of texts with vectorised operations, applies the BPE merges to the
distinct pre-tokens (see ``pair_merging``), and sums the symbol counts. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length
from tokenizers.pre_tokenizers import ByteLevel

from liftgauge.llm.arrays import lengths_to_offsets
from liftgauge.llm.batches import (
    Columns,
    iter_chunk_slices,
    decode_texts,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
)
from liftgauge.llm.pair_merging import Merges
from liftgauge.llm.tokens import read_definition, require_byte_level, token_bytes
from liftgauge.llm.words import CharacterTable, Joined

CONTEXT_LIMIT = 512
# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_CHUNK_BYTES = 1 << 21
_LETTER, _NUMBER, _OTHER, _SPACE, _END = range(5)
# Whitespace never follows non-whitespace within a pre-token, so long texts can be split there.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


@dataclass(frozen=True)
class TokenCounter:
    """Token counter whose results match the ``tokenizers`` library.

    Each ``special`` token in the text counts as one token, and no special tokens are added.
    """

    merges: Merges
    special: re.Pattern

    @classmethod
    def from_json(cls, definition: str) -> "TokenCounter":
        """Build a counter from ``tokenizers`` JSON, which must describe plain byte-level BPE."""
        config = json.loads(definition)
        require_byte_level(config)
        raw_merges = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = Merges.of(
            [(token_bytes(left), token_bytes(right)) for left, right in pairs]
        )
        special = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        return cls(
            merges, re.compile("|".join(map(re.escape, reversed(special))) or "(?!)")
        )

    def read(self, texts: list[bytes]) -> Columns:
        """Return ``n_tokens`` for each UTF-8 text, replacing malformed bytes with U+FFFD."""
        counts = np.zeros(len(texts), np.int64)
        text_indices = []
        chunks = []
        for text_index, text in enumerate(decode_texts(texts)):
            segments = self.special.split(text)
            counts[text_index] = len(segments) - 1
            chunks += (chunk for segment in segments for chunk in _chunk_text(segment))
            text_indices += [text_index] * (len(chunks) - len(text_indices))
        for batch_slice in iter_chunk_slices(
            pa.array(chunks, pa.large_string()), _CHUNK_BYTES
        ):
            np.add.at(
                counts, text_indices[batch_slice], self._count(chunks[batch_slice])
            )
        return {"n_tokens": counts}

    def _count(self, texts: list[str]) -> np.ndarray:
        joined = Joined.of_characters(texts)
        data = "\n".join([*texts, ""]).encode()
        starts = pre_token_starts(joined)
        character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
        byte_offsets = np.append(character_starts[starts], len(data))
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()

        lengths = pc.binary_length(encoded.dictionary).to_numpy()
        distinct_bytes = np.frombuffer(
            encoded.dictionary.buffers()[2], np.uint8, lengths.sum()
        )
        token_offsets = lengths_to_offsets(
            self.merges.count_symbols(distinct_bytes, lengths)[
                encoded.indices.to_numpy()
            ]
        )
        # Subtract one token for the newline appended to each text.
        return np.diff(token_offsets[starts.searchsorted(joined.offsets)]) - 1


def load_counter(spark: SparkSession, path: str | None = None) -> TokenCounter:
    """Load a counter from tokenizer JSON. See ``tokens.read_definition`` for the default path."""
    return TokenCounter.from_json(read_definition(spark, path))


def count_tokens(
    docs: DataFrame, counter: TokenCounter, limit: int = CONTEXT_LIMIT
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (whether ``n_tokens`` exceeds ``limit``).

    Null and empty texts have zero tokens, and texts are never truncated. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output.
    Existing columns with these three names are overwritten; all others are preserved.
    """
    sized_df = docs.withColumn("n_bytes", length(text_bytes()).cast("bigint"))
    counts = apply_text_udf(counter.read, "n_tokens bigint", text_bytes(), _CHUNK_BYTES)
    return with_struct_fields(sized_df, counts).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def pre_token_starts(texts: Joined) -> np.ndarray:
    """Return the start offset of each pre-token, the unit within which BPE merges apply.

    A pre-token is a run of letters, numbers or other symbols with an optional leading space, a run
    of the remaining whitespace, or one of the ``CONTRACTIONS``.
    """
    code_points = texts.values
    char_classes = _KINDS[texts.values].astype(np.uint8)
    char_classes[texts.offsets[1:] - 1] = _END
    is_start = (char_classes != np.roll(char_classes, 1)) | (char_classes == _END)
    is_last_space = (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_CUT.search(text, start + _CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _classify_character(character: str) -> int:
    """Classify a character via the pre-tokenizer, since categories vary by Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


_KINDS = CharacterTable(_classify_character)
