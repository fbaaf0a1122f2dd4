"""Detect licence texts and notices using patience alignment against templates.

Matching ignores case, punctuation and comment markers. Alignment runs only on spans with a high
density of template words, and only if they could reach the required coverage.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from liftgauge.llm.arrays import distinct
from liftgauge.llm.batches import (
    Columns,
    decode_texts,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
)
from liftgauge.llm.license_templates import TEMPLATES
from liftgauge.llm.patience import align
from liftgauge.llm.words import caseless_words

MIN_COVERAGE = 0.8

# Allow runs of unmatched words, such as a name or address, up to a quarter of the template length.
_WORDS_PER_UNMATCHED_WORD = 4
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``licenses`` column with each match's ``license``, ``coverage``, ``start`` and ``end``.

    ``templates`` maps each licence to its template texts. Coverage is the fraction of a template's
    words that align. Phrases in square brackets, such as the name and version, distinguish similar
    licences and must align in full, with no inserted words. Offsets are in code points, and ``end``
    is exclusive. Overlapping matches are resolved by highest score (aligned words minus missing
    words), then earliest start, then licence name. Matches are returned in that order.

    Rows are scanned independently, without a shuffle, so duplicate rows are preserved and an empty
    input returns no rows. Null and empty texts have no matches.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scanner = _Scanner(templates, min_coverage)
    return with_struct_fields(
        docs_df,
        apply_text_udf(scanner.read, f"licenses {_MATCHES_SCHEMA}", text_bytes()),
    )


class _Template(NamedTuple):
    license: str
    words: list[int]
    needed: int
    phrases: list[range]

    def has_phrases(self, alignment: Mapping[int, int]) -> bool:
        """Return whether every required phrase is matched in full and contiguously.

        ``alignment`` maps word positions in the template to word positions in the text.
        """
        shifts = {
            template_pos: text_pos - template_pos
            for template_pos, text_pos in alignment.items()
        }
        return all(
            template_pos in shifts and shifts[template_pos] == shifts.get(phrase[0])
            for phrase in self.phrases
            for template_pos in phrase
        )


class _Match(NamedTuple):
    lead: int
    license: str
    coverage: float
    first: int
    last: int


class _Scanner:
    """A licence scanner that encodes its templates as word IDs in a shared vocabulary."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_coverage: float):
        entries = [
            (name, text) for name, variants in templates.items() for text in variants
        ]
        words = caseless_words([text for _, text in entries])
        self.british, self.american = caseless_words(["licence license"]).hashes
        hashes = self._respelled(words.hashes)
        self.vocabulary = distinct(np.append(hashes, np.uint64(2**64 - 1)))
        word_ids = self.vocabulary.searchsorted(hashes)
        self.counts = np.zeros((len(self.vocabulary), len(entries)), np.float32)
        np.add.at(self.counts, (word_ids, words.owners), 1)
        self.templates = []
        for (name, text), template_words in zip(
            entries, np.split(word_ids, words.offsets[1:]), strict=False
        ):
            bounds = caseless_words(re.split(r"[\[\]]", text)).offsets.tolist()
            min_words = max(math.ceil(min_coverage * len(template_words)), 1)
            phrases = list(map(range, bounds[1::2], bounds[2::2]))
            self.templates.append(
                _Template(name, template_words.tolist(), min_words, phrases)
            )

    def read(self, texts: list[bytes]) -> Columns:
        words = caseless_words(decode_texts(texts))
        hashes = self._respelled(words.hashes)
        word_ids = self.vocabulary.searchsorted(hashes)
        word_ids[self.vocabulary[word_ids] != hashes] = len(self.vocabulary) - 1
        has_word = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        has_word[words.owners, word_ids] = 1
        is_candidate = has_word @ self.counts >= [
            template.needed for template in self.templates
        ]

        matches = [[] for _ in texts]
        for text_idx, template_idx in np.argwhere(is_candidate).tolist():
            start, end = words.offsets[text_idx : text_idx + 2]
            positions = start + np.flatnonzero(
                self.counts[word_ids[start:end], template_idx]
            )
            matches[text_idx] += _find_matches(
                self.templates[template_idx], word_ids, positions
            )
        return {
            "licenses": [
                [
                    (
                        match.license,
                        match.coverage,
                        words.starts[match.first],
                        words.ends[match.last],
                    )
                    for match in _select_non_overlapping(text_matches)
                ]
                for text_matches in matches
            ]
        }

    def _respelled(self, hashes: np.ndarray) -> np.ndarray:
        return np.where(hashes == self.british, self.american, hashes)


def _find_matches(
    template: _Template, word_ids: np.ndarray, positions: np.ndarray
) -> Iterator[_Match]:
    """Yield matches by aligning each dense span of template words, then its unaligned ends."""
    template_length = len(template.words)
    breaks = np.flatnonzero(
        np.diff(positions) > 1 + template_length // _WORDS_PER_UNMATCHED_WORD
    )
    spans = np.split(positions, breaks + 1)
    while spans:
        span = spans.pop()
        if len(span) < template.needed:
            continue
        # Limit lookahead to a few template lengths so runtime stays linear on repeated notices.
        window = span[: 4 * template_length]
        pairs = align(word_ids[window].tolist(), template.words)
        if len(pairs) >= template.needed:
            first, last = pairs[0][0], pairs[-1][0]
            if template.has_phrases(
                {template_pos: window[window_pos] for window_pos, template_pos in pairs}
            ):
                score = 2 * len(pairs) - template_length
                yield _Match(
                    score,
                    template.license,
                    len(pairs) / template_length,
                    window[first],
                    window[last],
                )
            spans += [span[:first], span[last + 1 :]]
        elif len(span) > len(window):
            spans.append(span[2 * template_length :])


def _select_non_overlapping(matches: list[_Match]) -> Iterator[_Match]:
    covered_positions = set()
    for match in sorted(
        matches, key=lambda match: (-match.lead, match.first, match.license)
    ):
        positions = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield match
