"""Suffix arrays and longest previous factors (LPF) for a bounded chunk of text segments."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    segments: Sequence[bytes],
    segment_idx: np.ndarray,
    offsets: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier suffix.

    Suffix ``i`` is ``segments[segment_idx[i]][offsets[i]:]``, and suffixes must be ordered by
    corpus position. Lengths below ``min_length`` are returned as 0.

    The best match is the nearest earlier suffix on either side in the suffix array
    (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
    """
    order, lcp = suffix_array(segments, segment_idx, offsets)
    prev_lcp = _lcp_with_previous_smaller(order, np.append(0, lcp), min_length)
    next_lcp = _lcp_with_previous_smaller(
        order[::-1], np.append(0, lcp[::-1]), min_length
    )
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(prev_lcp, next_lcp[::-1])
    return factors


def suffix_array(
    segments: Sequence[bytes], segment_idx: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix indices in lexicographic order and the LCP length of each adjacent pair."""
    sizes = np.array([len(segment) for segment in segments])
    width = (int(sizes.max()) // 8 + 1) * 8
    lengths = sizes[segment_idx] - offsets
    padded = np.array(segments, f"S{2 * width}").view(np.uint8)
    rows = sliding_window_view(padded, width)[2 * width * segment_idx + offsets]
    # Most pairs differ within eight bytes. Length breaks ties between padding and real zero bytes.
    sort_keys = pa.record_batch(
        {
            "head": rows.view(">u8")[:, 0].astype(np.uint64),
            "whole": pa.Array.from_buffers(
                pa.binary(width), len(rows), [None, pa.py_buffer(rows)]
            ),
            "length": lengths,
        }
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
    )
    order = order.to_numpy().astype(np.int64)
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return order, np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping, stopping for a suffix once its LCP falls below ``min_length``.
    """
    previous = np.arange(len(positions)) - 1
    active = np.arange(len(positions))
    while len(active):
        previous_is_larger = positions[previous[active]] > positions[active]
        active = active[previous_is_larger & (lcp[active] >= min_length)]
        predecessors = previous[active]
        lcp[active] = np.minimum(lcp[active], lcp[predecessors])
        previous[active] = previous[predecessors]
    return np.where(lcp >= min_length, lcp, 0)
