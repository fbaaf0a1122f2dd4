"""Group misspelled words under the frequent words they are variants of.

One edit changes a word's letter counts by an L1 distance of at most two: one letter is removed,
and another may be added. Words at edit distance 1 are therefore found in three steps.

1. Index the distinct count vectors of each length in a k-d tree (see ``letter_tree``). Its top
   levels partition the vectors into cells. Each vector is also replicated as a query ("visitor") to
   the cells of the same or next shorter length whose bounding boxes are within range.
2. Each task builds and searches the lower levels for its cells. For each vector, this gives the
   few letter swaps (substitutions or deletions) that produce another vector.
3. Verify letter order by applying each swap to each word and looking up the result. Anagrams
   share a single point in the tree and are never compared pairwise, however many there are.
"""

import string
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    overlay,
    pmod,
    regexp_extract_all,
    stack,
    struct,
    translate,
    when,
    xxhash64,
)

from liftgauge.llm.arrays import mix64, ranges, run_start_mask
from liftgauge.llm.batches import (
    Columns,
    decode_texts,
    map_batches,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
)
from liftgauge.llm.letter_tree import Letters, LetterTree
from liftgauge.operators.joins import skew_join
from liftgauge.operators.totals import union_all
from liftgauge.runtime import checkpoint, shuffle_partitions, stored

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
# Target total number of letters across the vectors in one cell.
CELL_LETTERS = 200_000

# Approximate cap on the letters sampled to build the top levels. As with range partition
# bounds, the sample affects load balance but never the result.
_SAMPLE_LETTERS = 5_000_000
_SAMPLE_LETTERS_PER_CELL = 1_000
_LEAF_SIZE = 4
_WORDS_PER_SEARCH = 10_000


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A to Z are lowercased. Null and empty texts produce no rows.
    """
    tokens = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.length("word") == octet_length("word")
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", when(is_ascii, lower("word")).otherwise(lowercased)
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    cell_letters: int = CELL_LETTERS,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences.
    ``n`` is its frequency, and ``n_near`` counts the other such words at edit distance 1 (one code
    point inserted, deleted or substituted). ``form`` is the most frequent of those neighbours, with
    ties broken by code-point order, and ``form_n`` is its frequency. Both are null unless that
    frequency is at least ``min_ratio`` times ``n``. ``root`` is the end of the chain of forms, or
    the word itself if it has no form.

    Null and empty words are ignored, words are never truncated, and duplicate rows each count as
    an occurrence. Other columns are ignored, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or forms could lead round in a circle"
        )
    word_counts = (
        occurrences.select(make_valid_utf8("word").alias("word"))
        .filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
        .withColumn("id", monotonically_increasing_id())
    )
    features = apply_text_udf(
        _word_features, "letters string, fingerprint bigint", text_bytes("word")
    )
    words = stored(
        with_struct_fields(word_counts, features), "words", release_shuffles=True
    )

    candidate = when(
        col("near").isNotNull(), struct((-col("near_n")).alias("rarity"), "near")
    )
    has_form = -col("best.rarity") >= min_ratio * col("n")
    forms = (
        union_all([words.select("word", "n"), _find_similar_words(words, cell_letters)])
        .groupBy("word", "n")
        .agg(count("near").alias("n_near"), F.min(candidate).alias("best"))
        .withColumn("form", when(has_form, col("best.near")))
        .withColumn("form_n", when(has_form, -col("best.rarity")))
    )
    forms = stored(forms.drop("best"), "forms", release_shuffles=True)
    root = coalesce("root", "form", "word").alias("root")
    return forms.join(
        _resolve_transitive_roots(forms).hint("merge"), "word", "left"
    ).select("word", "form", root, "n", "n_near", "form_n")


def _find_similar_words(words: DataFrame, cell_letters: int) -> DataFrame:
    """Return ``(word, n, near, near_n)`` for each pair at edit distance 1, in both directions."""
    vectors = stored(
        words.select("letters").distinct(), "vectors", release_shuffles=True
    )
    assignments = map_batches(
        vectors,
        partial(_assign_cells, _build_partition_trees(vectors, cell_letters)),
        "cell bigint, is_visitor boolean, letters string",
    )
    cells = assignments.repartition(shuffle_partitions(words.sparkSession), "cell")
    swaps = map_batches(
        cells.sortWithinPartitions("cell", "is_visitor", F.length("letters")),
        _search_cells,
        "letters string, lost array<int>, gained array<int>",
    )
    candidates = skew_join(
        words, swaps.hint("merge"), ["letters"], spread_by="id", how="inner"
    )
    swap_fingerprints = map_batches(
        candidates.select("id", "word", "lost", "gained"),
        _generate_swap_fingerprints,
        "id bigint, place int, fingerprint bigint",
    )
    lookup = words.select(
        "fingerprint", col("word").alias("near"), col("n").alias("near_n")
    )
    # Fingerprints can collide, so verify that the words match everywhere except at the swap.
    pos = col("place") + 1
    n_added = F.length("near") - F.length("word") + 1
    is_match = overlay("word", lit(""), pos, 1) == overlay(
        "near", lit(""), pos, n_added
    )
    pair_cols = ("word", "n", "near", "near_n")
    return (
        swap_fingerprints.join(lookup.hint("merge"), "fingerprint")
        .join(words.select("id", "word", "n").hint("merge"), "id")
        .filter(n_added.between(0, 1) & is_match)
        .select(
            stack(lit(2), *pair_cols, *pair_cols[2:], *pair_cols[:2]).alias(*pair_cols)
        )
    )


def _resolve_transitive_roots(forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` whose form has a form of its own.

    Roots propagate from form to word, so rows per join key are bounded by a word's neighbour count.
    Frequency drops by a factor of at least ``min_ratio`` per level, so few iterations are needed.
    """
    edges = forms.filter(col("form").isNotNull()).select("word", "form")
    non_roots = edges.select(col("word").alias("root"))
    levels = []
    frontier = edges.toDF("form", "root").join(non_roots, "root", "left_anti")
    while not levels or not levels[-1].isEmpty():
        levels.append(checkpoint(edges.join(frontier, "form").select("word", "root")))
        frontier = levels[-1].toDF("form", "root")
    return union_all(levels)


def _build_partition_trees(
    vectors: DataFrame, cell_letters: int
) -> dict[int, LetterTree]:
    """Build a tree per word length, with cells as leaves. An unsampled length is a single cell."""
    total_letters = vectors.agg(F.sum(F.length("letters"))).first()[0] or 1
    fraction = min(
        1, _SAMPLE_LETTERS_PER_CELL / cell_letters, _SAMPLE_LETTERS / total_letters
    )
    is_sampled = pmod(xxhash64("letters"), lit(1 << 40)) < fraction * (1 << 40)
    sample = sorted(
        (row.letters for row in vectors.filter(is_sampled).collect()), key=len
    )
    return {
        length: LetterTree.of(
            list(group), max(1, int(fraction * cell_letters / length)), covering=True
        )
        for length, group in groupby(sample, len)
    }


def _assign_cells(
    tops: Mapping[int, LetterTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def find_cells(
        words: list[str], length: int, max_removed: int, max_added: int
    ) -> tuple[np.ndarray, ...]:
        if length not in tops:
            return np.arange(len(words)), np.full(len(words), length << 32)
        query_idx, leaves = tops[length].leaves_near(words, max_removed, max_added)
        return query_idx, length << 32 | leaves

    for batch in batches:
        for length, group in groupby(
            sorted(batch["letters"].to_pylist(), key=len), len
        ):
            words = list(group)
            member_idx, cells = find_cells(words, length, 0, 0)
            primary_cells = cells[np.argsort(member_idx)]
            # Substitutions are symmetric, so only replicate a vector to cells with a higher id.
            substitution_idx, substitution_cells = find_cells(words, length, 1, 1)
            is_higher = substitution_cells > primary_cells[substitution_idx]
            deletion_idx, deletion_cells = find_cells(words, length - 1, 1, 0)
            output_idx = np.concatenate(
                [member_idx, substitution_idx[is_higher], deletion_idx]
            )
            yield {
                "cell": np.concatenate(
                    [cells, substitution_cells[is_higher], deletion_cells]
                ),
                "is_visitor": np.arange(len(output_idx)) >= len(words),
                "letters": pa.array(words).take(output_idx),
            }


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Find letter swaps within each cell.

    A cell's members must arrive first, to build its tree. Visitors are streamed as queries only.
    """
    for cell, runs in groupby(_group_consecutive_rows(batches), itemgetter(0)):
        tree = None
        for is_visitor, chunks in groupby(runs, itemgetter(1)):
            chunks = map(itemgetter(2), chunks)
            if not is_visitor:
                members = [word for chunk in chunks for word in chunk]
                tree = LetterTree.of(members, _LEAF_SIZE)
                starts = range(0, len(members), _WORDS_PER_SEARCH)
                chunks = (
                    members[start : start + _WORDS_PER_SEARCH] for start in starts
                )
            for words in chunks if tree else ():
                swaps = tree.swaps(words, more=int(len(words[0]) == cell >> 32))
                # Each pair of members is found in both directions, so keep only one.
                yield _group_swaps_by_word(
                    words, swaps if is_visitor else swaps[:, swaps[1] < swaps[2]]
                )


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, list[str]]]:
    """Yield runs of consecutive rows with the same ``cell``, ``is_visitor`` and word length."""
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_visitor = batch["is_visitor"].to_numpy(zero_copy_only=False)
        lengths = pc.utf8_length(batch["letters"]).to_numpy()
        starts = np.flatnonzero(run_start_mask(cells, is_visitor, lengths)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield cells[start], is_visitor[start], batch["letters"][
                start:end
            ].to_pylist()


def _group_swaps_by_word(words: list[str], swaps: np.ndarray) -> Columns:
    word_idx, removed, added = swaps[:, np.argsort(swaps[0])].astype(np.int32)
    group_starts = np.flatnonzero(run_start_mask(word_idx))
    offsets = np.append(group_starts, len(word_idx))
    return {
        "letters": pa.array(words).take(word_idx[group_starts]),
        "lost": pa.ListArray.from_arrays(offsets, removed),
        "gained": pa.ListArray.from_arrays(offsets, added),
    }


def _generate_swap_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's fingerprint after each swap, at every position of the removed letter."""
    for batch in batches:
        words = Letters.of(batch["word"].to_pylist())
        letter_keys = words.owners << 32 | words.points
        order = np.argsort(letter_keys)
        rows = pc.list_parent_indices(batch["lost"]).to_numpy()
        search_keys = rows << 32 | batch["lost"].flatten().to_numpy()
        match_starts, ends = (
            letter_keys[order].searchsorted(search_keys, side)
            for side in ("left", "right")
        )
        edit_idx = order[ranges(match_starts, ends - match_starts)]
        added = np.repeat(batch["gained"].flatten().to_numpy(), ends - match_starts)
        # Deduplicate deletions: removing any letter in a run of equal letters gives the same word.
        is_distinct = (added >= 0) | run_start_mask(letter_keys)[edit_idx]
        edit_idx = edit_idx[is_distinct]
        added = added[is_distinct]

        word_idx = words.owners[edit_idx]
        starts = words.offsets[word_idx]
        ends = words.offsets[word_idx + 1]
        sums = _fingerprint_prefix_sums(words)
        shifted_sums = _fingerprint_prefix_sums(words, shift=-1)
        substituted = (
            _positional_hash(added, edit_idx - starts) + sums[ends] - sums[edit_idx + 1]
        )
        suffix_sums = np.where(
            added >= 0, substituted, shifted_sums[ends] - shifted_sums[edit_idx + 1]
        )
        fingerprints = sums[edit_idx] - sums[starts] + suffix_sums
        yield {
            "id": batch["id"].take(word_idx),
            "place": edit_idx - starts,
            "fingerprint": fingerprints,
        }


def _word_features(texts: list[bytes]) -> Columns:
    """Return each word's sorted ``letters`` (encoding its count vector) and its ``fingerprint``."""
    words = decode_texts(texts)
    letters = Letters.of(words)
    return {
        "letters": ["".join(sorted(word)) for word in words],
        "fingerprint": np.diff(_fingerprint_prefix_sums(letters)[letters.offsets]),
    }


def _fingerprint_prefix_sums(words: Letters, shift: int = 0) -> np.ndarray:
    """Return prefix sums of the positional letter hashes.

    A fingerprint is the sum of a word's hashes, so an edited word's can be derived from these.
    """
    positions = np.arange(len(words.points)) - words.offsets[words.owners] + shift
    return np.append(0, np.cumsum(_positional_hash(words.points, positions)))


def _positional_hash(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return mix64((positions << 32 | code_points).view(np.uint64)).view(np.int64)
