"""Audit how document filters interact by counting what each removes under every filter ordering.

A single scan computes the metrics, and the ids that fail each filter are materialised as separate
tables. Everything else is a join on id: a semi-join selects the documents that fail a filter, and
anti-joins exclude those already removed by earlier filters.

The documents that survive a set of filters do not depend on filter order, so five filters need only
32 subsets to cover all 600 steps. Subsets are exploded after the shuffle, so each document is
shuffled once, plus once per filter that it fails.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    inline,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    size,
    struct,
    unhex,
    zeroifnull,
)

from liftgauge.functions.text import column_named
from liftgauge.llm.batches import document_key, text_bytes
from liftgauge.operators.joins import skew_join
from liftgauge.operators.totals import union_all
from liftgauge.runtime import run_concurrently, stored

# Seven filters have 5,040 orderings, which gives 35,280 result rows per part.
MAX_FILTERS = 7
# Maps each loss column to a label column. It counts the removed documents whose label is 1.
LOSS_LABELS = {"good_lost": "quality", "toxic_lost": "toxic"}

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, bit: int, before: int>>"
# Filter sets are bitmasks. Used as the failed filter, the empty mask matches every document.
_ANY = 0


@dataclass(frozen=True)
class DocumentFilter:
    """A per-document metric (``measure``) and a function that selects the ``failing`` documents.

    ``failing`` takes and returns rows of ``id``, ``rank`` (the ``doc_id`` sort key) and ``value``.
    """

    measure: Column
    failing: Callable[[DataFrame], DataFrame]


def predicate_filter(condition: Column) -> DocumentFilter:
    """Build a filter that fails documents where ``condition`` is true. A null condition passes."""
    return DocumentFilter(condition, lambda metrics: metrics.filter("value"))


def exact_duplicate_filter() -> DocumentFilter:
    """Build a filter that fails exact duplicates of any lower ``doc_id``, whether kept or not."""

    def find_duplicates(metrics: DataFrame) -> DataFrame:
        # Including rank in the join key spreads duplicates of one text across tasks, avoiding skew.
        min_ranks = metrics.groupBy("value").agg(F.min("rank").alias("rank"))
        return metrics.join(min_ranks.hint("merge"), ["value", "rank"], "left_anti")

    return DocumentFilter(unhex(sha2(text_bytes(), 256)), find_duplicates)


def standard_filters() -> dict[str, DocumentFilter]:
    """Return the standard filters, keyed by letter.

    A: too short. B: repetitive. C: excessive upper case. D: markup symbols. E: exact duplicate.
    """
    text = text_bytes().cast("string")
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    n_words, n_distinct, n_capitals, n_characters = (
        count.cast("bigint")
        for count in (
            size(words),
            size(array_distinct(words)),
            regexp_count(text, lit("[A-Z]")),
            length(text),
        )
    )
    return {
        "A": predicate_filter(n_words < 100),
        "B": predicate_filter(100 * n_distinct < 80 * n_words),
        "C": predicate_filter(100 * n_capitals > 10 * n_characters),
        "D": predicate_filter(text.rlike("[#$%&*|]")),
        "E": exact_duplicate_filter(),
    }


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, DocumentFilter],
    labels: DataFrame,
    part: str = "lang",
    losses: Mapping[str, str] = LOSS_LABELS,
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    Filters have single-letter names and are applied left to right. ``kept`` counts the documents
    remaining after the step and ``removed`` those dropped by it. ``redundant`` counts those that
    fail the step's ``filter`` but were removed earlier, and ``unique_fails`` those that fail only
    that filter. The ``losses`` columns count removed documents by their ``labels``. ``shapley`` is
    the filter's ``removed`` summed over all orderings; divide by the number of orderings to get its
    Shapley value.

    Null texts and parts are treated as empty strings, and texts are never truncated. Duplicate rows
    are counted separately, but neither is treated as a later copy of the other. Null ids sort last.
    A document has a label if any row of ``labels`` sets it. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"give 1 to {MAX_FILTERS} filters, each named by a single letter"
        )
    documents, failing_ids = find_failing_ids(docs, filters, part)
    counts = _count_survivors(
        _with_labels(documents, labels, losses), failing_ids, list(losses)
    )
    return _expand_filter_steps(counts, "".join(filters), list(losses))


def find_failing_ids(
    docs: DataFrame, filters: Mapping[str, DocumentFilter], part: str = "lang"
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Assign each row a surrogate ``id`` and materialise the ids that fail each filter.

    Returns a DataFrame of ``id``, ``doc_id`` and ``part``, and the failing ids by filter name.
    """
    metrics = docs.select(
        col("doc_id"),
        document_key()[0].alias("rank"),
        coalesce(column_named(part).cast("string"), lit("")).alias("part"),
        *(
            rule.measure.alias(f"value_{index}")
            for index, rule in enumerate(filters.values())
        ),
    )
    metrics = stored(
        metrics.withColumn("id", monotonically_increasing_id()), "measured"
    )

    def store_failures(index: int, rule: DocumentFilter) -> DataFrame:
        values = metrics.select("id", "rank", col(f"value_{index}").alias("value"))
        return stored(rule.failing(values).select("id"), "failing")

    writes = [partial(store_failures, *args) for args in enumerate(filters.values())]
    failing_ids = dict(
        zip(filters, run_concurrently(docs.sparkSession, writes), strict=True)
    )
    return metrics.select("id", "doc_id", "part"), failing_ids


def _with_labels(
    documents: DataFrame, labels: DataFrame, losses: Mapping[str, str]
) -> DataFrame:
    if not losses:
        return documents.drop("doc_id")
    flags = [
        bool_or(column_named(label) == 1).alias(loss) for loss, label in losses.items()
    ]
    doc_labels = labels.groupBy("doc_id").agg(*flags).hint("merge")
    return skew_join(documents, doc_labels, ["doc_id"], spread_by="id").drop("doc_id")


def _count_survivors(
    documents: DataFrame, failing_ids: Mapping[str, DataFrame], losses: Sequence[str]
) -> DataFrame:
    """Count, per part, the documents that fail filter ``bit`` but pass all filters in ``before``."""
    ids_by_bit = {
        1 << i: ids.toDF("failed").hint("merge")
        for i, ids in enumerate(failing_ids.values())
    }
    id_matches = col("id") == col("failed")
    before = col("before")
    candidates = [documents.withColumn("bit", lit(_ANY))] + [
        documents.join(ids, id_matches, "left_semi").withColumn("bit", lit(bit))
        for bit, ids in ids_by_bit.items()
    ]
    survivors = (
        union_all(candidates)
        .repartition("id")
        .withColumn("before", explode(sequence(lit(0), lit(sum(ids_by_bit)))))
        .filter(before.bitwiseAND(col("bit")) == 0)
    )
    for bit, ids in ids_by_bit.items():
        survivors = survivors.join(
            ids, id_matches & (before.bitwiseAND(bit) != 0), "left_anti"
        )
    return survivors.groupBy("part", "bit", "before").agg(
        F.count("*").alias("documents"),
        *(count_if(loss).alias(loss) for loss in losses),
    )


def _expand_filter_steps(
    counts: DataFrame, filter_names: str, losses: Sequence[str]
) -> DataFrame:
    """Expand survivor counts into one row per part, ordering and step.

    Each part's counts are collected into a map whose size is bounded by the number of filters.
    """
    bits = {name: 1 << index for index, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": index + 1,
            "filter": name,
            "bit": bits[name],
            "before": sum(map(bits.get, order[:index])),
        }
        for order in permutations(filter_names)
        for index, name in enumerate(order)
    ]
    bit, before = col("bit"), col("before")

    def pack_key(failed: Column | int, passed: Column | int) -> Column:
        return shiftleft(lit(failed), len(filter_names)) + passed

    def get_count(
        failed: Column | int, passed: Column | int, metric: str = "documents"
    ) -> Column:
        return zeroifnull(col("tallies")[pack_key(failed, passed)][metric])

    entry = struct(pack_key(bit, before), struct("documents", *losses))
    return (
        counts.groupBy("part")
        .agg(map_from_entries(collect_list(entry)).alias("tallies"))
        .select("*", inline(from_json(lit(json.dumps(steps)), _STEPS_SCHEMA)))
        .select(
            "part",
            "filter_order",
            "step",
            get_count(_ANY, before + bit).alias("kept"),
            get_count(bit, before).alias("removed"),
            (get_count(bit, 0) - get_count(bit, before)).alias("redundant"),
            get_count(bit, sum(bits.values()) - bit).alias("unique_fails"),
            *(get_count(bit, before, loss).alias(loss) for loss in losses),
            F.sum(get_count(bit, before))
            .over(Window.partitionBy("part", "bit"))
            .alias("shapley"),
            "filter",
        )
    )
