"""Exact substring deduplication using suffix arrays and longest previous factors.

A corpus-wide suffix array would shuffle many times the corpus size. However, only suffixes with the
same first ``min_bytes`` need to be sorted together, and those share an *anchor* (minimizer): the
short substring of that window with the lowest hash. Adjacent windows usually share an anchor and
are shuffled as one *segment*. Long texts are split into blocks to bound the segments per row.

1. Shuffle the anchor hashes and discard segments whose anchor occurs only once.
2. Extract the remaining segments and partition them by anchor. Segments are deduplicated within
   each batch first, so a passage can appear in any number of documents.
3. Each task sorts the suffixes of its segments and finds each suffix's longest earlier match from
   the previous and next smaller positions in that order.
4. Join the matched ranges back to their documents and remove them.

Hashes are only used to route segments. Every removal is verified by comparing the actual bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    overlay,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from liftgauge.functions.binding import let
from liftgauge.llm.arrays import (
    byte_window_hashes,
    argsort_unique,
    ranges,
    run_start_mask,
    window_minima,
)
from liftgauge.llm.batches import (
    Columns,
    iter_chunk_slices,
    document_key,
    map_batches,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from liftgauge.llm.repeats import find_duplicate_keys
from liftgauge.llm.suffixes import longest_previous_factors
from liftgauge.llm.words import Joined
from liftgauge.operators.joins import join_counted
from liftgauge.runtime import stored

MIN_BYTES = 100
# Skew threshold: an anchor with more distinct segments than this is partitioned by window instead.
CROWDED_SEGMENTS = 5_000

_BLOCK_BYTES = 1 << 18
_CUT_BYTES = 1 << 23
_SEGMENTS_PER_SORT = 512
_BLOCK = ("id", "digest", "origin")
_POSITION = ("id", "digest", "start")
_SEGMENT = (
    "key bigint, id bigint, digest bigint, start bigint, end bigint, bytes binary"
)
_RANGE = "id bigint, digest bigint, start bigint, end bigint"

# Boilerplate makes poor anchors, so deprioritize substrings seen this often in a corpus sample.
_COMMON_SIGHTINGS = 3
_PROBE_TEXTS = 1_000
_PROBE_BYTES_PER_END = 1_000
_SLOT_BITS = 21


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_segments: int = CROWDED_SEGMENTS,
) -> DataFrame:
    """Add ``removed`` (maximal duplicate byte ranges) and ``kept`` (the remaining text).

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either
    under a smaller ``doc_id`` or in the same text. Matches are evaluated on the original input and
    may overlap, but never span documents. ``kept`` is binary because a range can split a character.

    Null, empty and short texts have nothing removed. Rows with the same id and text are treated as
    one document and get the same result. Other id ties are broken by a hash of the text, and null
    ids sort last. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    join_keys = [unique_column_name(docs, "_id"), unique_column_name(docs, "_digest")]
    ranges_col = unique_column_name(docs, "_found")
    keyed_docs = docs.withColumns(dict(zip(join_keys, document_key(), strict=True)))
    texts = keyed_docs.select(*join_keys, text_bytes()).toDF("id", "digest", "text")

    segments = stored(
        _find_candidate_segments(texts, min_bytes), "segments", release_shuffles=True
    )
    unresolved = segments.filter(col("bytes").isNotNull())
    partitioned = _split_skewed_segments(
        unresolved, min_bytes, crowded_segments
    ).repartition("key")
    matches = map_batches(
        partitioned.sortWithinPartitions("key", *_POSITION),
        partial(_find_repeated_ranges, min_bytes),
        _RANGE,
    )
    removals = (
        matches.union(segments.filter(col("bytes").isNull()).select(*_POSITION, "end"))
        .groupBy("id", "digest", floor(col("start") / _BLOCK_BYTES))
        .agg(_merge_ranges().alias("ranges"))
        .select("id", "digest", inline("ranges"))
        .groupBy("id", "digest")
        .agg(_merge_ranges())
        .toDF(*join_keys, ranges_col)
    )
    removals = stored(removals, "cuts", release_shuffles=True)
    removed = coalesce(col(ranges_col), array())
    result = struct(
        removed.alias("removed"), _remove_ranges(text_bytes(), removed).alias("kept")
    )
    return with_struct_fields(
        keyed_docs.join(removals.hint("merge"), join_keys, "left"), result
    ).drop(*join_keys, ranges_col)


@dataclass(frozen=True)
class _Anchors:
    """Selects the anchor of each window. ``common`` affects load balance but never the result."""

    min_bytes: int
    common: np.ndarray

    @property
    def width(self) -> int:
        return max(1, self.min_bytes // 3)

    def hashes(self, texts: Joined) -> np.ndarray:
        return byte_window_hashes(texts.values, self.width)

    def avoiding_boilerplate(self, texts: DataFrame) -> "_Anchors":
        """Learn common substrings from both ends of sampled texts, where boilerplate is likely."""
        middle_length = greatest(length("text") - 2 * _PROBE_BYTES_PER_END, lit(0))
        head_and_tail = overlay(
            "text", lit(b""), _PROBE_BYTES_PER_END + 1, middle_length
        )
        sample = texts.select(head_and_tail).limit(_PROBE_TEXTS).collect()
        hashes = self.hashes(Joined.of_bytes([row[0] for row in sample]))
        hashes, counts = np.unique(hashes, return_counts=True)
        return _Anchors(
            self.min_bytes, _hash_slots(hashes[counts >= _COMMON_SIGHTINGS])
        )

    def list_all(self, batch: pa.RecordBatch) -> Columns:
        """Return one row per segment. ``place`` packs its start offset and window count."""
        texts = batch["text"]
        parts = [
            self._segments(texts[chunk].to_pylist(), chunk.start)
            for chunk in iter_chunk_slices(texts)
        ]
        rows, keys, packed_spans = map(np.concatenate, zip(*parts, strict=True))
        doc_keys = {name: batch[name].take(rows) for name in ("id", "digest")}
        packed_spans += batch["origin"].to_numpy()[rows] * self.min_bytes
        return {"key": keys.view(np.int64), "place": packed_spans, **doc_keys}

    @cached_property
    def _is_common(self) -> np.ndarray:
        mask = np.zeros(1 << _SLOT_BITS, bool)
        mask[self.common] = True
        return mask

    def _segments(self, texts: Sequence[bytes], first_row: int) -> tuple:
        joined = Joined.of_bytes(texts)
        hashes = self.hashes(joined)
        # Bit layout, high to low: common flag (1), hash (31), position (32) so ties go leftmost.
        ranks = (hashes >> 33 << 32) | np.arange(len(hashes), dtype=np.uint64)
        ranks[self._is_common.take(_hash_slots(hashes))] |= np.uint64(1 << 63)
        window_counts = np.maximum(np.diff(joined.offsets) - self.min_bytes, 0)
        starts = ranges(joined.offsets[:-1], window_counts)
        anchors = window_minima(ranks, self.min_bytes - self.width + 1)[starts].astype(
            np.uint32
        )
        first_windows = np.flatnonzero(run_start_mask(anchors))
        rows = np.searchsorted(joined.offsets, starts[first_windows], side="right") - 1
        # In periodic text, the anchor advances with each repetition but keeps the same hash.
        # Merge all repetitions except the first, so the anchor is still detected as a duplicate.
        is_boundary = run_start_mask(rows, hashes[anchors[first_windows]])
        is_boundary |= np.roll(is_boundary, 1)
        first_windows = first_windows[is_boundary]
        rows = rows[is_boundary]
        n_splits = -(-np.diff(first_windows, append=len(starts)) // self.min_bytes)
        first_windows = np.repeat(first_windows, n_splits) + self.min_bytes * ranges(
            np.zeros_like(n_splits), n_splits
        )
        rows = np.repeat(rows, n_splits)
        sizes = np.diff(first_windows, append=len(starts))
        packed_spans = (
            (starts[first_windows] - joined.offsets[rows]) * self.min_bytes + sizes - 1
        )
        return first_row + rows, hashes[anchors[first_windows]], packed_spans


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << _SLOT_BITS) - 1)).view(np.int64)


def _find_candidate_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return segments with a repeated anchor. ``bytes`` is null for later copies within a batch."""
    anchors = _Anchors(min_bytes, np.empty(0, np.int64)).avoiding_boilerplate(texts)
    schema = "key bigint, id bigint, digest bigint, place bigint"
    segment_refs = collect_set(struct("key", "place")).alias("marks")
    blocks = _split_into_blocks(texts, min_bytes)
    block_offset = floor(col("place") / (min_bytes * _BLOCK_BYTES)) * _BLOCK_BYTES
    candidates = find_duplicate_keys(blocks, anchors.list_all, schema).withColumn(
        "origin", block_offset
    )
    candidates = stored(
        candidates.groupBy(*_BLOCK).agg(segment_refs), "suspects", release_shuffles=True
    )
    candidate_blocks = blocks.join(candidates.hint("merge"), list(_BLOCK))
    return map_batches(
        candidate_blocks, partial(_extract_segments, min_bytes), _SEGMENT
    )


def _split_into_blocks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping blocks at offset ``origin``. Each window fits in exactly one."""
    last_window = greatest(length("text") - min_bytes, lit(0)).cast("bigint")
    offsets = sequence(lit(0).cast("bigint"), last_window, lit(_BLOCK_BYTES))

    def split_text(text: Column) -> Column:
        size = lit(_BLOCK_BYTES + min_bytes - 1)
        return transform(
            offsets, lambda start: struct(start, substr(text, start + 1, size))
        )

    return texts.select(
        "id", "digest", inline(let(col("text"), split_text)).alias("origin", "text")
    )


def _extract_segments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in (
        source[chunk]
        for source in batches
        for chunk in iter_chunk_slices(source["text"], _CUT_BYTES)
    ):
        texts = batch["text"].to_pylist()
        rows = pc.list_parent_indices(batch["marks"]).to_numpy()
        keys, packed_spans = (
            field.to_numpy() for field in batch["marks"].flatten().flatten()
        )
        starts = packed_spans // min_bytes
        ends = starts + packed_spans % min_bytes + min_bytes
        relative_bounds = np.array([starts, ends]) - batch["origin"].to_numpy()[rows]
        spans = zip(rows.tolist(), *relative_bounds.tolist(), strict=True)
        content = pa.array(
            [texts[row][start:end] for row, start, end in spans], pa.binary()
        )
        content_codes = content.dictionary_encode().indices.to_numpy()
        ids = batch["id"].to_numpy()[rows]
        digests = batch["digest"].to_numpy()[rows]
        order = argsort_unique(content_codes, ids, digests, starts)
        yield {
            "key": keys[order],
            "id": ids[order],
            "digest": digests[order],
            "start": starts[order],
            "end": ends[order],
            "bytes": content.take(
                pa.array(order, mask=~run_start_mask(content_codes[order]))
            ),
        }


def _split_skewed_segments(
    segments: DataFrame, min_bytes: int, limit: int
) -> DataFrame:
    """Split segments of skewed anchors into single windows, keyed by a hash of the full window."""
    cardinality = segments.groupBy("key").agg(
        count_distinct(xxhash64("bytes")).alias("variety")
    )
    hot_keys = stored(
        cardinality.filter(col("variety") > limit), "crowded", release_shuffles=True
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return segments
    is_unskewed = col("variety").isNull()
    width = when(is_unskewed, length("bytes")).otherwise(min_bytes)
    window = substr("bytes", col("shift") + 1, width)
    return (
        join_counted(
            segments, hot_keys, n_hot_keys, ["key"], spread_by="digest", how="left"
        )
        .withColumn("shift", explode(sequence(lit(0), length("bytes") - width)))
        .select(
            when(is_unskewed, col("key")).otherwise(xxhash64(window)).alias("key"),
            "id",
            "digest",
            (col("start") + col("shift")).alias("start"),
            (col("start") + col("shift") + width).alias("end"),
            window.alias("bytes"),
        )
    )


def _find_repeated_ranges(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the repeated ranges in segments, which must be sorted by key and position.

    When a key continues into the next chunk, only its non-duplicate segments are carried
    over, so memory scales with the number of distinct segments rather than the number of copies.
    """
    carryover = None
    for batch in batches:
        carryover = batch[:0] if carryover is None else carryover
        while len(batch):
            size = max(_SEGMENTS_PER_SORT, len(carryover))
            chunk, batch = pa.concat_batches([carryover, batch[:size]]), batch[size:]
            last_key = chunk["key"][-1].as_py()
            chunk = chunk.take(
                argsort_unique(*(chunk[name].to_numpy() for name in _POSITION))
            )
            # The first suffix often matches in full, which avoids sorting the segment's others.
            for max_suffixes in (1, min_bytes):
                matches, is_unresolved = _match_run(chunk, min_bytes, max_suffixes)
                chunk = chunk.filter(is_unresolved)
                yield matches
            carryover = chunk.filter(chunk["key"].to_numpy() == last_key)


def _match_run(
    chunk: pa.RecordBatch, min_bytes: int, max_suffixes: int
) -> tuple[Columns, np.ndarray]:
    """Match up to ``max_suffixes`` suffixes per segment. Segments must be sorted by position.

    Returns the repeated ranges and a mask of the segments not covered by a single earlier match.
    """
    segments = chunk["bytes"].to_pylist()
    sizes = np.array([len(segment) for segment in segments])
    counts = np.minimum(sizes - min_bytes + 1, max_suffixes)
    segment_idx = np.repeat(np.arange(len(chunk)), counts)
    offsets = ranges(np.zeros_like(counts), counts)
    factors = longest_previous_factors(segments, segment_idx, offsets, min_bytes)
    match_idx = np.flatnonzero(factors)
    # A segment has at most min_bytes windows, so its matches overlap and form one range.
    group_starts = np.flatnonzero(run_start_mask(segment_idx[match_idx]))
    matched_segments = chunk.take(segment_idx[match_idx[group_starts]])
    segment_starts = matched_segments["start"].to_numpy()
    matches = {
        "id": matched_segments["id"],
        "digest": matched_segments["digest"],
        "start": segment_starts + offsets[match_idx[group_starts]],
        "end": segment_starts
        + np.maximum.reduceat((offsets + factors)[match_idx], group_starts),
    }
    return matches, factors[offsets == 0] < sizes


def _merge_ranges() -> Column:
    """Aggregate ranges into their union. Starts and ends can be sorted independently for this."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        array(*(sort_array(collect_list(name)) for name in ("start", "end"))), merge
    )


def _remove_ranges(text: Column, removed: Column) -> Column:
    def concat_remaining(full_text: Column) -> Column:
        remaining = zip_with(
            array_prepend(removed["end"], lit(0).cast("bigint")),
            array_append(removed["start"], length(full_text).cast("bigint")),
            lambda start, end: substr(full_text, start + 1, end - start).cast("string"),
        )
        return array_join(remaining, "").cast("binary")

    return let(text, concat_remaining)
