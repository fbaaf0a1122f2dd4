"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are anchors. Their longest increasing subsequence
    is kept, then the process repeats on each gap between anchors, where more words are unique.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_start, template_start), (text_end, template_end) = (
            left_anchor,
            right_anchor,
        ) = gaps.pop()
        candidates = _find_anchors(
            text[text_start + 1 : text_end], template[template_start + 1 : template_end]
        )
        anchors = [
            (text_start + 1 + i, template_start + 1 + j)
            for i, j in longest_increasing(candidates)
        ]
        if anchors:
            pairs += anchors
            gaps += pairwise([left_anchor, *anchors, right_anchor])
    return sorted(pairs)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest increasing subsequence by second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        chains[pile_idx : pile_idx + 1] = [
            (pair, chains[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs for the words that occur exactly once in each sequence.

    If there are none, as in a duplicated notice, fall back to the first occurrences of the least
    frequent shared words.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    pair_counts = {
        word: text_counts[word] * template_counts[word]
        for word in text_counts
        if word in template_counts
    }
    min_count = min(pair_counts.values(), default=0)
    return [
        (text.index(word), template.index(word))
        for word in pair_counts
        if pair_counts[word] == min_count
    ]
