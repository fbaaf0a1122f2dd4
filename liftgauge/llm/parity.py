"""Shingle sets, parity sketches and exact Jaccard matching within a bounded batch of sets.

A parity sketch XORs each token of a set into a cell selected by the token's hash. Tokens shared by
two sets cancel out, and every other token changes a single cell. The Hamming distance between two
sketches is therefore a lower bound on the size of the sets' symmetric difference.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from liftgauge.llm.arrays import GOLDEN_GAMMA, distinct, window_hashes
from liftgauge.llm.words import Joined, Words, is_not_space

_MAX_SET_SIZE = 2**31
_BITS_PER_TOKEN = 8


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words produces a single shingle.
    """
    joined = Joined.of_bytes([text.lower() for text in texts])
    words = Words.of(joined, is_not_space(joined.values))
    shingles = window_hashes(words.hashes, shingle_size)
    return [
        (
            distinct(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else window_hashes(words.hashes[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold: sets match if their intersection is at least ``percent`` of the union."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    @cached_property
    def band_limits(self) -> list[int]:
        """The maximum set size in each band. Matching sets fall in the same or adjacent bands."""
        limits = [1]
        while limits[-1] < _MAX_SET_SIZE:
            limits.append(
                max(limits[-1] * 3 // 2, limits[-1] * 100 // self.percent) + 1
            )
        return limits

    def cell_keys(self, tokens: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(band, spare, keys)`` for each candidate band, with one blocking key per cell.

        A band's sketches have more cells than the maximum symmetric difference of matching sets. By
        the pigeonhole principle, a set shares more than ``spare`` keys with every set it matches.
        """
        min_match_size = -(-len(tokens) * self.percent // 100)
        for band in {
            bisect_left(self.band_limits, n) for n in (min_match_size, len(tokens))
        }:
            max_size = self.band_limits[band]
            num_cells = -(-self._most_differences(max_size) * 5 // 4) + 1
            # Each 64-bit cell has a distinct seed, so its value can be used directly as a key.
            cells = (
                np.arange(band << 40, (band << 40) + num_cells, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            np.bitwise_xor.at(cells, _bucket_tokens(tokens, num_cells), tokens)
            yield band, num_cells - self._most_differences(
                min(len(tokens), max_size)
            ) - 1, cells

    def merge_groups(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        group_ids: np.ndarray,
        block_ids: np.ndarray,
    ) -> np.ndarray:
        """Merge groups that contain matching sets under the lowest ID and return each set's group.

        If ``block_ids`` has two distinct values, only cross-block pairs are compared. Sketches with
        one-bit cells filter out most pairs before exact verification, and pairs that are already
        connected are skipped. ``sets`` may all be symmetric differences against a common reference
        set, provided ``sizes`` holds the original set sizes.
        """
        sketches = _bit_sketches(sets, _BITS_PER_TOKEN * max(map(len, sets)) + 1)
        group_ids = group_ids.copy()
        left_indices = np.flatnonzero(block_ids == block_ids.min())
        right_indices = np.flatnonzero(block_ids != block_ids.min())
        for i in left_indices.tolist():
            candidates = right_indices if len(right_indices) else left_indices[i + 1 :]
            candidates = candidates[group_ids[candidates] != group_ids[i]]
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                1, dtype=np.int64
            )
            for j in candidates[
                self.allows(distances, sizes[candidates] + sizes[i])
            ].tolist():
                if group_ids[j] == group_ids[i]:
                    continue
                num_differences = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
                if self.allows(num_differences, sizes[i] + sizes[j]):
                    min_id, max_id = sorted((group_ids[i], group_ids[j]))
                    group_ids[group_ids == max_id] = min_id
        return group_ids

    def allows(self, num_differences, total_size):
        """Return whether two sets match, given their symmetric difference size and summed sizes."""
        return num_differences * (100 + self.percent) <= total_size * (
            100 - self.percent
        )

    def _most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent


def _bucket_tokens(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    return (tokens % np.uint64(num_buckets)).view(np.int64)


def _bit_sketches(sets: Sequence[np.ndarray], min_bits: int) -> np.ndarray:
    num_bits = -(-min_bits // 64) * 64
    parities = (
        np.bincount(_bucket_tokens(tokens, num_bits), minlength=num_bits) & 1
        for tokens in sets
    )
    return np.array([np.packbits(parity) for parity in parities]).view(np.uint64)
