"""Vectorised word splitting and hashing for batches of text."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from liftgauge.llm.arrays import mix64, lengths_to_offsets, find_true_runs

_UNKNOWN = np.uint32(0xFFFFFFFF)
# Code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer,
# Kana and the Han ideographs.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)


@dataclass(frozen=True)
class Joined:
    """Newline-terminated texts concatenated into one integer array.

    Text ``i`` starts at ``offsets[i]``; the last offset is the total length.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> "Joined":
        """Concatenate texts into an array of bytes."""
        values = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        return cls(values, lengths_to_offsets([len(text) + 1 for text in texts]))

    @classmethod
    def of_characters(cls, texts: Sequence[str]) -> "Joined":
        """Concatenate texts into an array of code points."""
        values = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return cls(values, lengths_to_offsets([len(text) + 1 for text in texts]))


@dataclass(frozen=True)
class Words:
    """Word hashes and spans for concatenated texts. Text ``i`` starts at word ``offsets[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Joined, word_mask: np.ndarray, singletons: np.ndarray = ()
    ) -> "Words":
        """Extract runs of ``word_mask`` as words. Each index in ``singletons`` is its own word."""
        starts, ends = find_true_runs(word_mask)
        if len(singletons):
            splits = np.union1d(singletons, singletons + 1)
            splits = splits[word_mask[splits - 1] & word_mask[splits]]
            starts = np.union1d(starts, splits)
            ends = np.union1d(ends, splits)
        word_offsets = lengths_to_offsets(ends - starts)
        positions = np.arange(word_offsets[-1]) - np.repeat(
            word_offsets[:-1], ends - starts
        )
        # Hash each word by summing independent hashes of its (position, character) pairs.
        char_hashes = mix64((positions << 32).view(np.uint64) | texts.values[word_mask])
        hashes = mix64(np.add.reduceat(char_hashes, word_offsets[:-1]))
        return cls(hashes, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class CharacterTable:
    """Vectorised lookup table that lazily caches a character-to-integer function."""

    def __init__(self, mapper: Callable[[str], int]):
        self._rule = mapper
        self._known = None

    def __reduce__(self):
        return type(self), (self._rule,)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        if self._known is None:
            self._known = np.full(sys.maxunicode + 1, _UNKNOWN)
        values = self._known.take(code_points)
        uncached = np.unique(code_points[values == _UNKNOWN])
        if not len(uncached):
            return values
        self._known[uncached] = [
            self._rule(chr(code_point)) for code_point in uncached.tolist()
        ]
        return self._known.take(code_points)


def is_not_space(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points other than space and U+0009 to U+000D."""
    return (values != 32) & ((values < 9) | (values > 13))


def caseless_words(texts: Sequence[str]) -> Words:
    """Extract case-folded alphanumeric words, with spans as code point offsets within each text.

    In scripts written without spaces, each character is treated as a word.
    """
    joined = Joined.of_characters(texts)
    values = _CASELESS[joined.values]
    # The uppercase form of ß is SS, so it is hashed as two letters.
    sharp_s_indices = np.flatnonzero(joined.values == ord("ß"))
    values = np.insert(values, sharp_s_indices, ord("s"))
    offsets = joined.offsets + sharp_s_indices.searchsorted(joined.offsets)
    candidates = np.flatnonzero(values >= _UNSPACED_BLOCKS[0][0])
    words = Words.of(
        Joined(values, offsets),
        values > 0,
        candidates[_IS_UNSPACED[values[candidates]] > 0],
    )
    inserted = sharp_s_indices + np.arange(len(sharp_s_indices))
    text_starts = joined.offsets[words.owners]
    starts, ends = (
        pos - inserted.searchsorted(pos) - text_starts
        for pos in (words.starts, words.ends)
    )
    return replace(words, starts=starts, ends=ends)


_CASELESS = CharacterTable(
    lambda char: ord(char.casefold()[0]) if char.isalnum() else 0
)
_IS_UNSPACED = CharacterTable(
    lambda char: any(first <= ord(char) <= last for first, last in _UNSPACED_BLOCKS)
)
