"""Index a block of similar-length benchmark items by the hash keys of their CGK embeddings."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from liftgauge.llm.arrays import (
    argsort_unique,
    mix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from liftgauge.llm.batches import decode_texts
from liftgauge.llm.cgk import Sample, SizeClass, Windows, allowed_edits
from liftgauge.llm.words import Words, caseless_words

# An index is serialised as a single row, with one binary column per array.
_ARRAY_DTYPES = {
    "hashes": "<u8",
    "starts": "<i8",
    "ends": "<i8",
    "offsets": "<i8",
    "allowed_edits": "<i8",
    "keys": "<u8",
    "places": "<i4",
}
INDEX_ROW_SCHEMA = "shortest bigint, item_ids array<bigint>, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)

_MAX_CELLS = 1 << 20
# Edit counts are scaled by this so that the low bits can hold the alignment's start offset.
_EDIT_COST = 1 << 32


class WordBitsetFilter:
    """Candidate prefilter using bitsets of the hashed words in each item and text segment.

    A bit set for an item but for no nearby segment implies a deletion or substitution. Counting
    those bits gives a lower bound on edit distance at a much lower cost than aligning the words.
    """

    def __init__(self, texts: Words, items: Words, shortest: int):
        self._stretch = 8 * math.ceil(shortest / 8)
        self._lengths = items.counts
        self._items = self._of(items.hashes, items.owners)
        self._stretches = self._of(
            texts.hashes, np.arange(len(texts.hashes)) // self._stretch
        )

    def missing(self, items: np.ndarray, starts: np.ndarray, reach: int) -> np.ndarray:
        """Return edit distance lower bounds for matches within ``reach`` words of each candidate."""
        first_segments, last_segments = (
            np.clip(position // self._stretch, 0, len(self._stretches) - 1)
            for position in (starts - reach, starts + self._lengths[items] + reach)
        )
        missing_bits = self._items[items]
        for step in range((last_segments - first_segments).max(initial=0) + 1):
            missing_bits &= ~self._stretches.take(
                np.minimum(first_segments + step, last_segments), axis=0
            )
        return np.bitwise_count(missing_bits).sum(axis=1, dtype=np.int64)

    def _of(self, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Build one bitset per group, sized at eight bits per word in a segment."""
        bits = np.zeros((groups[-1] + 1, 8 * self._stretch), bool)
        bits[groups, (hashes % bits.shape[1]).view(np.int64)] = True
        return np.packbits(bits, axis=1).view(np.uint64)


@dataclass(frozen=True)
class ItemIndex:
    """Index over the items of one size class.

    ``keys`` is sorted, and ``places`` holds the word position at which each key was sampled.
    """

    item_ids: list[int | None]
    items: Words
    allowed_edits: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        item_ids: Sequence[int | None],
        texts: Sequence[bytes],
        size_class: SizeClass,
        n_walks: int,
        max_edit_ratio: float,
    ) -> "ItemIndex":
        """Build an index by embedding the window at each word with ``n_walks`` random walks."""
        items = caseless_words(decode_texts(texts))
        windows = size_class.windows(items.offsets[:-1], items.counts, stride=1)
        samples = size_class.samples(items.hashes, windows, n_walks)
        keys, positions = map(np.concatenate, zip(*samples, strict=True))
        order = np.argsort(keys)
        max_edits = allowed_edits(items.counts, max_edit_ratio)
        return cls(
            list(item_ids),
            items,
            max_edits,
            keys[order],
            positions[order].astype(np.int32),
        )

    @classmethod
    def from_file(cls, path: str) -> "ItemIndex":
        """Load an index from a single-row Parquet file with ``INDEX_ROW_SCHEMA``."""
        with pq.ParquetFile(path, memory_map=True) as file:
            row = file.read(use_threads=False)
        *word_arrays, max_edits, keys, positions = (
            np.require(np.frombuffer(row[name][0].as_buffer(), dtype), requirements="A")
            for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(
            row["item_ids"][0].as_py(), Words(*word_arrays), max_edits, keys, positions
        )

    def as_row(self, size_class: SizeClass) -> pa.Table:
        """Serialise this index to a single-row table with ``INDEX_ROW_SCHEMA``."""
        arrays = vars(self) | vars(self.items)
        columns = {
            name: [arrays[name].astype(dtype).tobytes()]
            for name, dtype in _ARRAY_DTYPES.items()
        }
        item_ids = pa.array([self.item_ids], pa.list_(pa.int64()))
        return pa.table(
            {"shortest": [size_class.shortest], "item_ids": item_ids, **columns}
        )

    def copies(
        self,
        words: Words,
        size_class: SizeClass,
        windows: Windows,
        samples: Iterable[Sample],
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text, item, edits, first word, last word) for matches found from these windows."""
        prefilter = WordBitsetFilter(words, self.items, size_class.shortest)
        for batch in self._candidates(self._collisions(windows, samples), size_class):
            _, items, starts = batch.T
            max_edits = self.allowed_edits[items]
            min_edits = prefilter.missing(
                items, starts, reach=int(max_edits.max(initial=0)) + 1
            )
            yield from self._verified(words, *batch[min_edits <= max_edits].T)

    @cached_property
    def _sieve(self) -> tuple[int, np.ndarray]:
        """The shift and bitmap for a key-prefix check, much faster than a binary search."""
        prefix_bits = len(self.keys).bit_length() + 4
        bitmap = np.zeros(1 << prefix_bits, bool)
        bitmap[self.keys >> (64 - prefix_bits)] = True
        return 64 - prefix_bits, bitmap

    def _collisions(self, windows: Windows, samples: Iterable[Sample]) -> np.ndarray:
        """Return (text, sample position, bucket start) rows for sampled keys found in the index."""
        (shift, bitmap), collisions = self._sieve, []
        for keys, positions in samples:
            prefix_hits = np.flatnonzero(bitmap.take((keys >> shift).view(np.int64)))
            buckets = self.keys.searchsorted(keys[prefix_hits])
            is_match = self.keys.take(buckets, mode="clip") == keys[prefix_hits]
            hits = prefix_hits[is_match]
            collisions.append(
                np.column_stack(
                    [windows.owners[hits], positions[hits], buckets[is_match]]
                )
            )
        return np.concatenate(collisions)

    def _candidates(
        self, collisions: np.ndarray, size_class: SizeClass
    ) -> Iterator[np.ndarray]:
        """Yield size-bounded batches of (text, item, estimated start position) candidates.

        Items that share a passage, such as a prompt, produce many equivalent buckets. Collisions
        that align the same items at the same positions are deduplicated before expansion.
        """
        texts, positions, buckets = collisions.T
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        counts, items, item_positions = self._entries(unique_buckets)
        bucket_offsets = lengths_to_offsets(counts)[:-1]
        min_positions = np.minimum.reduceat(item_positions, bucket_offsets)
        entries = (items << 32) + item_positions - np.repeat(min_positions, counts)
        fingerprints = np.add.reduceat(mix64(entries.view(np.uint64)), bucket_offsets)
        unique_hits = argsort_unique(
            texts, positions - min_positions[inverse], fingerprints[inverse]
        )

        batch_ids = (
            lengths_to_offsets(counts[inverse[unique_hits]])[:-1]
            * size_class.shortest
            // _MAX_CELLS
        )
        for batch in np.split(
            unique_hits, np.flatnonzero(run_start_mask(batch_ids))[1:]
        ):
            counts, items, item_positions = self._entries(buckets[batch])
            hits = np.repeat(batch, counts)
            starts = positions[hits] - (item_positions - self.items.offsets[items])
            candidates = np.column_stack([texts[hits], items, starts])
            yield candidates[argsort_unique(*candidates.T)]

    def _entries(
        self, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket sizes and the concatenated item indices and positions they contain."""
        counts = self.keys.searchsorted(self.keys[buckets], side="right") - buckets
        positions = self.places[ranges(buckets, counts)]
        return (
            counts,
            self.items.offsets.searchsorted(positions, side="right") - 1,
            positions,
        )

    def _verified(
        self, words: Words, texts: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text, item, edits, first word, last word) for candidates within their edit limit.

        Computes the banded edit distance to any substring near each start position, vectorised
        across candidates and advancing one item word at a time. Most are pruned after a few words.
        """
        reach = int(self.allowed_edits[items].max(initial=0)) + 1
        band = np.arange(2 * reach + 1)
        costs = np.tile(band, (len(items), 1))
        starts, word_index = starts - reach, 0
        while len(items):
            positions = starts[:, None] + word_index + band
            min_pos = words.offsets[texts]
            max_pos = words.offsets[texts + 1] - 1
            item_hashes = self.items.hashes[self.items.offsets[items] + word_index]
            is_mismatch = (
                words.hashes.take(positions, mode="clip") != item_hashes[:, None]
            )
            is_mismatch |= (positions < min_pos[:, None]) | (
                positions > max_pos[:, None]
            )
            next_costs = costs + is_mismatch * _EDIT_COST
            next_costs[:, :-1] = np.minimum(
                next_costs[:, :-1], costs[:, 1:] + _EDIT_COST
            )
            costs = (
                np.minimum.accumulate(next_costs - band * _EDIT_COST, axis=1)
                + band * _EDIT_COST
            )
            edits, start_offsets = np.divmod(costs.min(axis=1), _EDIT_COST)
            within_limit = edits <= self.allowed_edits[items]
            is_last_word = (
                self.items.offsets[items] + word_index + 1
                == self.items.offsets[items + 1]
            )
            if (is_match := within_limit & is_last_word).any():
                first = np.clip(starts + start_offsets, min_pos, max_pos)
                last = np.clip(
                    starts + word_index + costs.argmin(axis=1), min_pos, max_pos
                )
                yield from np.column_stack([texts, items, edits, first, last])[
                    is_match
                ].tolist()
            active = within_limit & ~is_last_word
            texts = texts[active]
            items = items[active]
            starts = starts[active]
            costs = costs[active]
            word_index += 1
