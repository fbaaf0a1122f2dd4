"""Vectorised construction and search of k-d trees over letter-count vectors.

Vectors are unary-encoded: one bit for "has an a", one for "has a second a", and so on. The L1
distance between two vectors then equals the Hamming distance between their encodings. A bounding
box is a pair of vectors holding the minimum and maximum counts, and splitting on a bit is
equivalent to splitting on one letter's count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from liftgauge.llm.arrays import distinct, lengths_to_offsets, ranges, run_start_mask

# Maximum number of 64-bit cells compared in a single search step.
_FRONTIER_CELLS = 1 << 16


@dataclass(frozen=True)
class Letters:
    """The concatenated code points of a batch of words, with the word index of each code point."""

    points: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "Letters":
        """Flatten words into code points, preserving their order."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        return cls(
            code_points,
            np.repeat(np.arange(len(words)), lengths),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def units(self) -> np.ndarray:
        """Pack each code point with its occurrence index in its word. Requires sorted letters."""
        positions = np.arange(len(self.points))
        run_starts = np.maximum.accumulate(
            positions * run_start_mask(self.owners, self.points)
        )
        return self.points << 32 | (positions - run_starts)


@dataclass(frozen=True)
class CountSpace:
    """An encoding where bit ``i`` represents ``units[i]``. Vectors are columns of 64-bit cells."""

    units: np.ndarray

    def vectors(self, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with sorted letters. Return the vectors and a mask of unmapped letters."""
        units = letters.units()
        bit_indices = self.units.searchsorted(units)
        is_known = self.units.take(bit_indices, mode="clip") == units
        cells, shifts = np.divmod(bit_indices[is_known], 64)
        vectors = np.zeros((len(self.units) // 64 + 1, len(letters)), np.uint64)
        np.add.at(
            vectors,
            (cells, letters.owners[is_known]),
            np.uint64(1) << shifts.astype(np.uint64),
        )
        return vectors, ~is_known

    def letter(self, vectors: np.ndarray) -> np.ndarray:
        """Return the code point for each vector's single set bit, or -1 if no bit is set."""
        cells = (vectors != 0).argmax(axis=0)
        bit_indices = 64 * cells + np.bitwise_count(vectors.max(axis=0) - np.uint64(1))
        return np.where(
            vectors.any(axis=0), self.units.take(bit_indices, mode="clip") >> 32, -1
        )


@dataclass(frozen=True)
class LetterTree:
    """An array-backed k-d tree with a bounding box per node. The root is node 0.

    Leaf ``i`` holds ``sizes[i]`` columns of ``points``, starting at ``firsts[i]``. Internal node
    ``i`` has two children, ``children[i]`` and ``children[i] + 1``.
    """

    space: CountSpace
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    children: np.ndarray

    @classmethod
    def of(
        cls, words: Sequence[str], leaf_size: int, *, covering: bool = False
    ) -> "LetterTree":
        """Build the tree level by level, choosing the most balanced split for each node.

        Words must be distinct and have sorted letters. Bounding boxes fit their points tightly by
        default. With ``covering`` they extend to the split boundaries instead, so every possible
        vector falls in exactly one leaf.
        """
        letters = Letters.of(words)
        space = CountSpace(distinct(letters.units()))
        points = space.vectors(letters)[0]
        starts = np.array([0])
        sizes = np.array([len(words)])
        lows = np.zeros((len(points), 1), np.uint64)
        highs, levels, num_nodes = ~lows, [], 0
        while len(sizes):
            if not covering:
                node_points = points[:, ranges(starts, sizes)]
                offsets = lengths_to_offsets(sizes)[:-1]
                lows = np.bitwise_and.reduceat(node_points, offsets, axis=1)
                highs = np.bitwise_or.reduceat(node_points, offsets, axis=1)
            needs_split = sizes > leaf_size
            num_nodes = num_nodes + len(sizes)
            children = np.where(
                needs_split, num_nodes + 2 * np.cumsum(needs_split) - 2, 0
            )
            levels.append((lows, highs, starts, sizes, children))

            starts = starts[needs_split]
            sizes = sizes[needs_split]
            lows = lows[:, needs_split]
            highs = highs[:, needs_split]
            split_masks, right_sizes = _split_nodes(points, starts, sizes)
            starts = _interleave(starts, starts + sizes - right_sizes)
            sizes = _interleave(sizes - right_sizes, right_sizes)
            lows = _interleave(lows, lows | split_masks)
            highs = _interleave(highs & ~split_masks, highs)
        return cls(
            space, points, *(np.hstack(field) for field in zip(*levels, strict=True))
        )

    def leaves_near(self, words: Sequence[str], fewer: int, more: int) -> np.ndarray:
        """Find the leaves reachable by removing up to ``fewer`` letters and adding up to ``more``.

        Requires a covering tree. Returns two rows: word indices and leaf indices.
        """
        vectors = self.space.vectors(Letters.of(words))[0]
        return np.hstack(list(self._descend(vectors, np.full(len(words), fewer), more)))

    def swaps(self, words: Sequence[str], more: int) -> np.ndarray:
        """Find the points reached by removing one letter from a word and adding ``more`` (0 or 1).

        Returns three rows: word indices, removed code points and added code points (-1 if none).
        """
        letters = Letters.of(words)
        vectors, is_unknown = self.space.vectors(letters)
        # A letter that appears in no indexed point must be the one removed.
        max_removals = 1 - np.bincount(letters.owners[is_unknown], minlength=len(words))
        unknown_letters = np.full(len(words), -1)
        unknown_letters[letters.owners[is_unknown]] = letters.points[is_unknown]

        results = []
        for query_ids, leaves in self._descend(vectors, max_removals, more):
            candidates = ranges(self.firsts[leaves], self.sizes[leaves])
            query_ids = np.repeat(query_ids, self.sizes[leaves])
            # All points have the same letter total, so the number removed fixes the number added.
            removed = vectors.take(query_ids, axis=1) & ~self.points.take(
                candidates, axis=1
            )
            matches = np.flatnonzero(_popcount(removed) == max_removals[query_ids])
            query_ids, added = (
                query_ids[matches],
                self.points[:, candidates[matches]] & ~vectors[:, query_ids[matches]],
            )
            removed = np.maximum(
                self.space.letter(removed[:, matches]), unknown_letters[query_ids]
            )
            results.append([query_ids, removed, self.space.letter(added)])
        return np.hstack(results)

    def _descend(
        self, vectors: np.ndarray, max_removals: np.ndarray, more: int
    ) -> Iterator[np.ndarray]:
        """Traverse the tree, yielding bounded batches of query indices and reachable leaves."""
        batch_size = max(1, _FRONTIER_CELLS // len(vectors))
        stack = [(np.arange(len(max_removals)), np.zeros(len(max_removals), np.int64))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > batch_size:
                stack.append((query_ids[batch_size:], nodes[batch_size:]))
                query_ids = query_ids[:batch_size]
                nodes = nodes[:batch_size]
            queries = vectors.take(query_ids, axis=1)
            in_range = (
                _popcount(queries & ~self.highs.take(nodes, axis=1))
                <= max_removals[query_ids]
            )
            in_range &= _popcount(self.lows.take(nodes, axis=1) & ~queries) <= more
            children = self.children[nodes]
            leaf_hits, internal_hits = (
                np.flatnonzero(in_range & mask)
                for mask in (children == 0, children > 0)
            )
            yield np.array([query_ids[leaf_hits], nodes[leaf_hits]])
            if len(internal_hits):
                children = children[internal_hits]
                stack.append(
                    (
                        np.repeat(query_ids[internal_hits], 2),
                        _interleave(children, children + 1),
                    )
                )


def _split_nodes(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Partition each node's points in place on the bit that splits them most evenly.

    Returns each node's split mask and the number of its points with that bit set.
    """
    positions = ranges(starts, sizes)
    nodes = np.arange(len(sizes))
    node_points = points[:, positions]
    node_ids = np.repeat(nodes, sizes)
    split_masks = np.zeros((len(points), len(sizes)), np.uint64)
    right_sizes = np.zeros(len(sizes), np.int64)
    for cell_idx, cell in enumerate(node_points):
        bits = np.unpackbits(
            cell.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        counts = np.add.reduceat(bits, lengths_to_offsets(sizes)[:-1], dtype=np.int32)
        best_bits = np.abs(2 * counts - sizes[:, None]).argmin(axis=1)
        is_better = np.abs(2 * counts[nodes, best_bits] - sizes) < np.abs(
            2 * right_sizes - sizes
        )
        split_masks[:, is_better] = 0
        split_masks[cell_idx, is_better] = np.uint64(1) << best_bits[is_better].astype(
            np.uint64
        )
        right_sizes[is_better] = counts[nodes, best_bits][is_better]
    has_bit = (node_points & split_masks[:, node_ids]).any(axis=0)
    points[:, positions] = node_points[
        :, np.argsort(2 * node_ids + has_bit, kind="stable")
    ]
    return split_masks, right_sizes


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([left, right], axis=-1).reshape(*left.shape[:-1], -1)


def _popcount(vectors: np.ndarray) -> np.ndarray:
    return np.bitwise_count(vectors).sum(axis=0, dtype=np.int32)
