"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding.

The embedding is a random walk: each step emits the word at a pointer, and a random bit derived
from that word and the step decides whether the pointer advances. Similar sequences misaligned by
an edit soon realign, so a small edit distance becomes a small Hamming distance (Chakraborty,
Goldenberg and Koucky, 2016). Each key hashes a few sampled positions, and several walks with
several keys each make false negatives unlikely (Zhang and Zhang, "EmbedJoin", 2017).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from liftgauge.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    window_hashes,
)

_KEYS_PER_WALK = 4
_SAMPLES_PER_KEY = 3
_TRIALS = 1_000
_MAX_WALKS = 200

# For each window: an LSH key and the position of one of the words sampled for it.
Sample = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Word windows: sequence indices (``owners``) and inclusive bounds (``firsts``, ``lasts``)."""

    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def parts(self, num_walks: int, max_keys: int) -> Iterator["Windows"]:
        """Yield batches of windows producing at most ``max_keys`` keys over ``num_walks`` walks."""
        batch_size = max(1, max_keys // (num_walks * _KEYS_PER_WALK))
        for start in range(0, len(self.owners), batch_size):
            yield Windows(
                *(field[start : start + batch_size] for field in vars(self).values())
            )


@dataclass(frozen=True)
class SizeClass:
    """LSH scheme for items with at least ``shortest`` and fewer than ``2 * shortest`` words.

    Texts are windowed every ``stride`` words and items at every word. Windows are short enough
    that every exact match contains a complete one, so exact matches are always found.
    """

    shortest: int

    @property
    def stride(self) -> int:
        return max(1, self.shortest // 4)

    @property
    def width(self) -> int:
        return self.shortest - self.stride + 1

    def windows(self, offsets: np.ndarray, lengths: np.ndarray, stride: int) -> Windows:
        """Build sliding windows over each sequence. A short, non-empty sequence gets one window."""
        window_counts = np.maximum(
            (lengths - self.width) // stride + 1, np.minimum(lengths, 1)
        )
        seq_ids = np.repeat(np.arange(len(lengths)), window_counts)
        starts = offsets[seq_ids] + stride * ranges(
            np.zeros_like(window_counts), window_counts
        )
        return Windows(
            seq_ids, starts, starts + np.minimum(self.width, lengths)[seq_ids] - 1
        )

    def unrepeated(self, words: np.ndarray, windows: Windows) -> Windows:
        """Deduplicate windows within each text by content and context, keeping the first.

        A duplicate could only match a later occurrence of the same span. Highly repetitive text,
        such as a table of zeros, therefore produces few windows regardless of its length.
        """
        stride_hashes = windows.owners.astype(np.uint64)
        for step in range(self.stride):
            stride_hashes = mix64(stride_hashes) + words.take(
                windows.firsts + step, mode="clip"
            )
        # Including insertions, a match extends under ``4 * shortest`` words from a window's start.
        radius = 4 * self.shortest // self.stride + 2
        context_hashes = window_hashes(stride_hashes, 2 * radius + 1)
        interior = np.flatnonzero(
            windows.owners[: -2 * radius] == windows.owners[2 * radius :]
        )
        duplicates = radius + np.delete(
            interior, np.unique(context_hashes[interior], return_index=True)[1]
        )
        return Windows(
            *(np.delete(field, duplicates) for field in vars(windows).values())
        )

    def samples(
        self, words: np.ndarray, windows: Windows, num_walks: int
    ) -> Iterator[Sample]:
        """Yield the output of ``keys`` for each of ``num_walks`` random walks."""
        for walk in range(num_walks):
            yield from self.keys(words, windows, walk)

    def keys(self, words: np.ndarray, windows: Windows, walk: int) -> Iterator[Sample]:
        """Embed all windows at once and yield their LSH keys, each with a sampled word position."""
        rng = np.random.default_rng([self.shortest, walk])
        # The pointer advances every two steps on average, so space samples to hit different words.
        spacing = max(1, min(4, self.width // 2))
        sample_range = max(1, 2 * self.width - spacing * _SAMPLES_PER_KEY)
        sampled_steps = np.sort(
            rng.integers(sample_range, size=(_KEYS_PER_WALK, _SAMPLES_PER_KEY))
        )
        sampled_steps += spacing * np.arange(_SAMPLES_PER_KEY)

        pointers = windows.firsts.copy()
        positions_by_step = dict.fromkeys(sampled_steps.ravel().tolist())
        for step in range(sampled_steps.max() + 1):
            if step % 64 == 0:
                random_bits = mix64(words ^ rng.integers(2**64, dtype=np.uint64))
            if step % 8 == 0:
                # One byte per word covers eight steps and stays in CPU cache.
                random_bytes = random_bits.view(np.uint8)[step % 64 // 8 :: 8].copy()
            if step in positions_by_step:
                positions_by_step[step] = np.minimum(pointers, windows.lasts)
            pointers += (random_bytes.take(pointers, mode="clip") & 1 << step % 8) != 0
        for steps in sampled_steps.tolist():
            keys = rng.integers(2**64, dtype=np.uint64)
            for step in steps:
                keys = (words.take(positions_by_step[step]) + keys) * GOLDEN_GAMMA
            yield keys, positions_by_step[steps[_SAMPLES_PER_KEY // 2]]

    def walks_needed(self, edit_share: float, recall: float) -> int:
        """Estimate the walks needed to reach ``recall``, using maximally edited synthetic items."""
        rng = np.random.default_rng(self.shortest)
        items = rng.integers(2**64, size=(_TRIALS, self.shortest), dtype=np.uint64)
        num_edits = min(
            math.ceil(edit_share * self.shortest), int(edit_share * 2 * self.shortest)
        )
        copies = [self._edited_copy(item.tolist(), num_edits, rng) for item in items]
        copy_lengths = np.array([len(copy) for copy in copies])
        words = np.array([word for copy in copies for word in copy], np.uint64)
        copy_windows = self.windows(
            lengths_to_offsets(copy_lengths)[:-1], copy_lengths, self.stride
        )
        item_lengths = np.full(_TRIALS, self.shortest)
        item_windows = self.windows(
            lengths_to_offsets(item_lengths)[:-1], item_lengths, stride=1
        )
        found = np.zeros(_TRIALS, bool)
        for walk in range(_MAX_WALKS):
            key_iters = self.keys(words, copy_windows, walk), self.keys(
                items.ravel(), item_windows, walk
            )
            for (copy_keys, _), (item_keys, _) in zip(*key_iters, strict=True):
                found[copy_windows.owners[np.isin(copy_keys, item_keys)]] = True
            if found.mean() >= recall:
                return walk + 1
        raise ValueError(
            f"a recall of {recall} is out of reach with {edit_share:.0%} of edits"
        )

    def _edited_copy(
        self, item: list[int], num_edits: int, rng: np.random.Generator
    ) -> list[int]:
        noise = rng.integers(2**63, size=num_edits + 2 * self.stride).tolist()
        for _ in range(num_edits):
            pos = rng.integers(len(item))
            new_word = noise.pop()
            item[pos : pos + 1] = ([new_word], [new_word, item[pos]], [])[
                rng.integers(3)
            ]
        prefix_length = rng.integers(self.stride)
        return noise[:prefix_length] + item + noise[prefix_length:]


class ExactSizeClass(SizeClass):
    """Exact matching for items too short to allow an edit. The only key is the window's hash."""

    def keys(self, words: np.ndarray, windows: Windows, walk: int) -> Iterator[Sample]:
        keys = np.full(len(windows.firsts), self.shortest, np.uint64)
        for step in range(self.width):
            keys = mix64(
                keys + words.take(np.minimum(windows.firsts + step, windows.lasts))
            )
        yield keys, windows.firsts

    def walks_needed(self, edit_share: float, recall: float) -> int:
        return 1


def allowed_edits(lengths: np.ndarray | int, edit_share: float) -> np.ndarray:
    """Return the maximum word-level edit distance allowed for each item length."""
    return np.floor(edit_share * lengths + 1e-9).astype(np.int64)


def assign_size_classes(
    lengths: Iterable[int], edit_share: float
) -> dict[int, SizeClass]:
    """Map each non-zero word count to its size class, in ascending order."""
    class_by_length, size_class = {}, None
    for length in sorted(set(lengths) - {0}):
        class_type = SizeClass if allowed_edits(length, edit_share) else ExactSizeClass
        if type(size_class) is not class_type or length >= 2 * size_class.shortest:
            size_class = class_type(length)
        class_by_length[length] = size_class
    return class_by_length
