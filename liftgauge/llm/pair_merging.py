"""Vectorised byte-pair encoding (BPE) merges over sequences concatenated into one array."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from liftgauge.llm.arrays import lengths_to_offsets, ranges, run_start_mask

_BYTES = 256


@dataclass(frozen=True)
class Merges:
    """A tokenizer's BPE merge table. The merge with rank ``r`` produces symbol ``256 + r``.

    ``pairs`` is sorted and ends with a sentinel, ``ranks`` holds the corresponding merge ranks, and
    ``reach`` is the maximum token length in bytes.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    reach: int

    @classmethod
    def of(cls, merges: Sequence[tuple[bytes, bytes]]) -> "Merges":
        """Build the table from (left, right) token pairs, in the order they were learned."""
        vocabulary = {bytes([value]): value for value in range(_BYTES)}
        pairs = []
        for left, right in merges:
            if (
                left not in vocabulary
                or right not in vocabulary
                or left + right in vocabulary
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            pairs.append(vocabulary[left] << 32 | vocabulary[right])
            vocabulary[left + right] = len(vocabulary)
        pairs = np.array([*pairs, np.iinfo(np.int64).max])
        ranks = np.argsort(pairs).astype(np.int32)
        return cls(pairs[ranks], ranks, max(map(len, vocabulary)))

    @property
    def never(self) -> int:
        """The sentinel rank for pairs that have no merge rule."""
        return len(self.pairs) - 1

    def count_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the symbols in each byte sequence after merging. All ``lengths`` must be positive.

        Each iteration merges all occurrences of the lowest-ranked pair in every sequence. Sequences
        with no remaining merges are dropped from the working arrays.
        """
        counts = np.zeros(len(lengths), np.int64)
        active_ids = np.arange(len(lengths))
        symbols = data.astype(np.int32)
        byte_pair_ranks = self._rank(*np.divmod(np.arange(_BYTES * _BYTES), _BYTES))
        # ranks[i] is the rank of the pair starting at position i.
        ranks = byte_pair_ranks[symbols * _BYTES + np.roll(symbols, -1)]
        while len(active_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self.never
            positions = self._due(ranks, offsets)
            merge_counts = np.diff(positions.searchsorted(offsets))
            counts[active_ids] = lengths - merge_counts

            symbols[positions] = _BYTES + ranks[positions]
            is_new = np.zeros(len(symbols), bool)
            keep_mask = np.repeat(merge_counts > 0, lengths)
            is_new[positions], keep_mask[positions + 1] = True, False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            new_positions = np.flatnonzero(is_new[keep_mask])
            for pair_starts in (new_positions - 1, new_positions):
                ranks[pair_starts] = self._rank(
                    symbols[pair_starts], symbols.take(pair_starts + 1, mode="clip")
                )
            active_ids = active_ids[merge_counts > 0]
            lengths = counts[active_ids]
        return counts

    def _rank(self, left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
        pair_keys = left_symbols.astype(np.int64) << 32 | right_symbols
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.never
        )

    def _due(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the next merge positions, resolving overlaps (as in ``aaaa``) left to right."""
        positions = np.flatnonzero(
            (ranks == self._lowest(ranks, offsets)) & (ranks < self.never)
        )
        is_run_start = run_start_mask(positions - np.arange(len(positions)))
        run_starts = positions[is_run_start][np.cumsum(is_run_start) - 1]
        # Defer a run whose actual start is not yet eligible, as another merge may consume it.
        return positions[
            ((positions - run_starts) % 2 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]

    def _lowest(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum rank in each position's sequence, or in nearby blocks if it is long.

        A pair's symbol can only be consumed by a token built from a lower-ranked pair within
        ``reach``. Distant blocks can therefore merge independently, so the number of iterations
        does not grow with sequence length.
        """
        block_counts = -(-np.diff(offsets) // self.reach)
        block_offsets = self.reach * ranges(np.zeros_like(block_counts), block_counts)
        block_starts = np.repeat(offsets[:-1], block_counts) + block_offsets
        block_mins = np.minimum.reduceat(ranks, block_starts)
        min_ranks = block_mins.copy()
        later_blocks = np.flatnonzero(block_offsets)
        min_ranks[later_blocks] = np.minimum(
            min_ranks[later_blocks], block_mins[later_blocks - 1]
        )
        min_ranks[later_blocks - 1] = np.minimum(
            min_ranks[later_blocks - 1], block_mins[later_blocks]
        )
        return np.repeat(min_ranks, np.diff(block_starts, append=len(ranks)))
