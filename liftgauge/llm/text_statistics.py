"""Language-agnostic character, word, line and repetition statistics for whole texts."""

import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from liftgauge.llm.arrays import distinct, run_start_mask, window_hashes
from liftgauge.llm.words import CharacterTable, Joined, Words

_CHAR_CLASSES = (
    "space",
    "lower",
    "upper",
    "digit",
    "stop",
    "pause",
    "exclamation",
    "symbol",
)
_WORD_STATISTICS = ("distinct_words", "top_word", "repeated_pairs", "repeated_triples")
_LINE_STATISTICS = ("log_line_length", "repeated_lines", "finished_lines")
STATISTICS = (
    *_CHAR_CLASSES,
    "log_words",
    "word_length",
    "word_length_spread",
    "short_words",
    *_WORD_STATISTICS,
    *_LINE_STATISTICS,
)

_PUNCTUATION = {"stop": ".。", "pause": ",;:'\"()-、，", "exclamation": "!?"}
_SENTENCE_ENDS = (".", "!", "?", '"', "。")
_SHORT_WORD = 3


def text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text. All but lengths are ratios; empty text gives 0s."""
    joined = Joined.of_characters(texts)
    char_classes = _CHAR_CLASS_TABLE[joined.values]
    words = Words.of(joined, char_classes != _CHAR_CLASSES.index("space"))

    sizes = np.diff(joined.offsets)
    bins = np.repeat(np.arange(len(texts)) * len(_CHAR_CLASSES), sizes) + char_classes
    class_counts = np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )
    class_counts[:, _CHAR_CLASSES.index("space")] -= 1

    lengths = words.ends - words.starts
    text_idx = words.owners
    mean, mean_square, short_word_ratio = (
        np.bincount(text_idx, values, len(texts)) / np.maximum(words.counts, 1)
        for values in (lengths, lengths**2, lengths <= _SHORT_WORD)
    )
    bigrams = window_hashes(words.hashes, 2)
    trigrams = window_hashes(words.hashes, 3)
    repetition_stats = [
        (
            *_vocabulary_statistics(words.hashes[start:end]),
            _duplicate_ratio(bigrams[start : max(start, end - 1)]),
            _duplicate_ratio(trigrams[start : max(start, end - 2)]),
        )
        for start, end in pairwise(words.offsets.tolist())
    ]
    return np.column_stack(
        [
            class_counts / np.maximum(sizes - 1, 1)[:, None],
            np.log1p(words.counts),
            mean,
            np.sqrt(np.maximum(mean_square - mean**2, 0)),
            short_word_ratio,
            repetition_stats,
            [_line_statistics(text) for text in texts],
        ]
    )


def _vocabulary_statistics(hashes: np.ndarray) -> tuple[float, float]:
    if not len(hashes):
        return 0.0, 0.0
    group_starts = np.flatnonzero(run_start_mask(np.sort(hashes)))
    return len(group_starts) / len(hashes), np.diff(
        group_starts, append=len(hashes)
    ).max() / len(hashes)


def _duplicate_ratio(hashes: np.ndarray) -> float:
    return 1 - len(distinct(hashes)) / len(hashes) if len(hashes) else 0.0


def _line_statistics(text: str) -> tuple[float, float, float]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    if not lines:
        return 0.0, 0.0, 0.0
    n_punctuated = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
    return (
        np.log(len(text) / len(lines)),
        1 - len(set(lines)) / len(lines),
        n_punctuated / len(lines),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        char_class = "space"
    elif category[0] in "LM":
        char_class = "upper" if character.isupper() else "lower"
    elif category[0] == "N":
        char_class = "digit"
    else:
        char_class = next(
            (name for name, chars in _PUNCTUATION.items() if character in chars),
            "symbol",
        )
    return _CHAR_CLASSES.index(char_class)


_CHAR_CLASS_TABLE = CharacterTable(_classify_character)
