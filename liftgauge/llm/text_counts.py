"""Exact counts of words, symbols and repetition in a text, as one column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from liftgauge.functions.binding import let

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_MASK = (1 << 31) - 1


def text_counts(text: Column) -> Column:
    """Return a struct of bigint counts, all 0 for null or empty text.

    The fields are ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words),
    ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words in any trigram that occurs more than once),
    ``n_capitals`` (uppercase letters) and ``n_distinct_words``.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_distinct_words": size(array_distinct(words)),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0), build_counts)


def _repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, prefiltering cheaply by hash before comparing the text."""

    def trigram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return xxhash64(*trigram_at(start)).bitwiseAND(~_POSITION_MASK) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _filter_duplicates(
        transform(starts, pack_hash_and_start), lambda x: x.bitwiseAND(~_POSITION_MASK)
    )
    duplicates = _filter_duplicates(
        transform(candidates, unpack_trigram), lambda x: x["words"]
    )
    positions = transform(
        duplicates["start"], lambda i: sequence(i, i + _WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(positions)))
    return when(size(words) > _WINDOW_WORDS, count).otherwise(0)


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep values with a duplicate ``key``. Sorting the values must also order them by key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
