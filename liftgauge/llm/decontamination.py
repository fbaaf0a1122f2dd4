"""Detect benchmark contamination: exact and fuzzy matches of benchmark items in documents.

The benchmark is indexed in blocks of bounded size by the LSH keys of its CGK embeddings (see
``cgk`` and ``item_index``). Each task embeds the item-sized windows of its texts once, probes each
block with their keys, and verifies every candidate by computing the exact edit distance.

Common words cause many false-positive collisions per text and block. The index blocks are therefore
distributed to the executors, which discard false positives locally, so the search needs no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sha2,
    sort_array,
    when,
    xxhash64,
)

from liftgauge.functions.text import column_named
from liftgauge.llm.batches import (
    Columns,
    decode_texts,
    apply_text_udf,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from liftgauge.llm.cgk import SizeClass, assign_size_classes
from liftgauge.llm.item_index import INDEX_ROW_SCHEMA, ItemIndex
from liftgauge.llm.words import Words, caseless_words
from liftgauge.operators.joins import join_dimension
from liftgauge.operators.totals import union_all
from liftgauge.runtime import new_run_folder, stored

EDIT_SHARE = 0.2
RECALL = 0.98
# The index takes about 30 MB per megabyte of items.
BLOCK_BYTES = 1 << 21
# Covers 256 MB of items in one scan, using about 8 GB of disk per executor.
SHIPPED_BLOCKS = 128

_CHUNK_BYTES = 1 << 20
# Index files are reloaded for every chunk of texts, so use larger chunks to amortise the cost.
_SHIPPED_CHUNK_BYTES = 1 << 22
_KEYS_AT_ONCE = 1 << 22
_LEAKS = "leaks array<struct<edits: int, item_id: bigint, start: bigint, end: bigint>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
    shipped_blocks: int = SHIPPED_BLOCKS,
) -> DataFrame:
    """Add ``leaks``: the ``edits``, ``item_id``, ``start`` and ``end`` of each item's best match.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match has a word-level edit distance of at
    most ``edit_share`` times the item's word count, ignoring case and punctuation. There are no
    false positives, and exact matches are always found. Matches at the maximum edit distance are
    found with probability ``recall``, and closer ones with higher probability. Leaks are sorted by
    ``edits`` and then ``item_id``. Offsets are in code points, and ``end`` is exclusive.

    Every item with at least one word is searched for, using exact matching if it is too short to
    allow an edit, so remove trivial items such as "yes" from the benchmark first. In scripts
    without spaces, each character counts as a word.

    One scan of the documents covers up to ``shipped_blocks * block_bytes`` bytes of items, which
    bounds the index's disk usage per executor. Each additional block requires another scan.

    Null and empty texts have no leaks, and benchmark items are deduplicated. Duplicate documents
    each get a result, and empty input produces no rows.
    """
    if not 0 <= edit_share < 0.5:
        raise ValueError("edit_share must be at least 0 and below 0.5")
    items_df = benchmark.select(
        col("item_id").cast("bigint"), text_bytes().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / block_bytes
    )
    block = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    main_scan_blocks = max(1, min(num_blocks, shipped_blocks))

    def search_block(block_id: int) -> Column:
        block_df = items_df.filter(block == block_id)
        return _leaks_column(
            _build_local_indexes(block_df, edit_share, recall), _CHUNK_BYTES
        )

    if main_scan_blocks == 1:
        leaks = search_block(0)
    else:
        class_indexes = _build_distributed_indexes(
            items_df.filter(block < main_scan_blocks), edit_share, recall, block_bytes
        )
        leaks = _leaks_column(class_indexes, _SHIPPED_CHUNK_BYTES)

    join_key = unique_column_name(docs, "_text")
    extra_leaks_col = unique_column_name(docs, "_earlier")
    keyed_df = docs.withColumn(join_key, sha2(text_bytes(), 256))
    extra_scans = (
        keyed_df.select(join_key, explode(search_block(block_id)))
        for block_id in range(main_scan_blocks, num_blocks)
    )
    if scan_results := [stored(matches_df, "leaks") for matches_df in extra_scans]:
        matches_df = (
            union_all(scan_results)
            .groupBy(join_key)
            .agg(collect_set("col").alias(extra_leaks_col))
        )
        keyed_df = join_dimension(
            keyed_df, matches_df, join_key, spread_by="doc_id", how="left"
        )
        leaks = concat(leaks, coalesce(extra_leaks_col, array()))
    passthrough_cols = map(column_named, docs.drop("leaks").columns)
    return keyed_df.select(*passthrough_cols, sort_array(leaks).alias("leaks"))


@dataclass(frozen=True)
class _SizeClassIndex:
    """Index blocks for one size class, each an in-memory index or a ``SparkFiles`` file name."""

    size: SizeClass
    walks: int
    blocks: Sequence[ItemIndex | str]

    def leaks(self, words: Words) -> Iterator[tuple[int, tuple, tuple]]:
        """Yield the text index, a unique item key and the leak record for each match."""
        size_class = self.size
        windows = size_class.windows(
            words.offsets[:-1], words.counts, size_class.stride
        )
        for batch in size_class.unrepeated(words.hashes, windows).parts(
            self.walks, _KEYS_AT_ONCE
        ):
            samples = size_class.samples(words.hashes, batch, self.walks)
            samples = list(samples) if len(self.blocks) > 1 else samples
            for block_id, index in enumerate(map(_load_index, self.blocks)):
                for text_idx, item_idx, edits, first, last in index.copies(
                    words, size_class, batch, samples
                ):
                    leak = (
                        edits,
                        index.item_ids[item_idx],
                        words.starts[first],
                        words.ends[last],
                    )
                    yield text_idx, (size_class.shortest, block_id, item_idx), leak


def _load_index(block: ItemIndex | str) -> ItemIndex:
    return (
        ItemIndex.from_file(SparkFiles.get(block)) if isinstance(block, str) else block
    )


def _leaks_column(shelves: Sequence[_SizeClassIndex], chunk_bytes: int) -> Column:
    return apply_text_udf(
        partial(_find_closest_matches, shelves), _LEAKS, text_bytes(), chunk_bytes
    )["leaks"]


def _find_closest_matches(
    shelves: Sequence[_SizeClassIndex], texts: list[bytes]
) -> Columns:
    words = caseless_words(decode_texts(texts))
    leaks = [{} for _ in texts]
    for class_index in shelves:
        for text_idx, item_key, leak in class_index.leaks(words):
            leaks[text_idx][item_key] = min(leak, leaks[text_idx].get(item_key, leak))
    return {"leaks": [list(leaks_by_item.values()) for leaks_by_item in leaks]}


def _count_words(texts: list[bytes]) -> Columns:
    return {"words": caseless_words(decode_texts(texts)).counts.tolist()}


def _build_local_indexes(
    items_df: DataFrame, edit_share: float, recall: float
) -> list[_SizeClassIndex]:
    """Index one block of items on the driver. It is small enough to send in the task closure."""
    rows = items_df.collect()
    rows_by_class = defaultdict(list)
    lengths = _count_words([row.text for row in rows])["words"]
    class_by_length = assign_size_classes(lengths, edit_share)
    for row, length in zip(rows, lengths, strict=True):
        if length:
            rows_by_class[class_by_length[length]].append(row)
    class_indexes = []
    for size_class, class_rows in rows_by_class.items():
        num_walks = size_class.walks_needed(edit_share, recall)
        index = ItemIndex.of(
            *zip(*class_rows, strict=True), size_class, num_walks, edit_share
        )
        class_indexes.append(_SizeClassIndex(size_class, num_walks, [index]))
    return class_indexes


def _build_distributed_indexes(
    items_df: DataFrame, edit_share: float, recall: float, block_bytes: int
) -> list[_SizeClassIndex]:
    """Index blocks on the executors using shared size classes, and distribute them as files."""
    word_counts = apply_text_udf(_count_words, "words bigint", col("text"))
    items_df = stored(with_struct_fields(items_df, word_counts), "items").filter(
        col("words") > 0
    )
    bytes_by_length = dict(
        items_df.groupBy("words").agg(F.sum(F.length("text"))).collect()
    )
    bytes_by_class = Counter()
    for length, size_class in assign_size_classes(bytes_by_length, edit_share).items():
        bytes_by_class[size_class] += bytes_by_length[length]
    if not bytes_by_class:
        return []

    index_params = {}
    shortest = lit(None)
    block = lit(None)
    for size_class, total_bytes in bytes_by_class.items():
        index_params[size_class.shortest] = size_class, size_class.walks_needed(
            edit_share, recall
        )
        is_long_enough = col("words") >= size_class.shortest
        hash_bucket = pmod(
            F.hash("item_id", "text"), lit(math.ceil(total_bytes / block_bytes))
        )
        shortest = when(is_long_enough, size_class.shortest).otherwise(shortest)
        block = when(is_long_enough, hash_bucket).otherwise(block)

    def build_index(group: pa.Table) -> pa.Table:
        size_class, num_walks = index_params[group["shortest"][0].as_py()]
        item_ids = group["item_id"].to_pylist()
        texts = group["text"].to_pylist()
        return ItemIndex.of(item_ids, texts, size_class, num_walks, edit_share).as_row(
            size_class
        )

    grouped = items_df.withColumns({"shortest": shortest, "block": block}).groupBy(
        "shortest", "block"
    )
    files_by_class = _distribute_index_files(
        grouped.applyInArrow(build_index, INDEX_ROW_SCHEMA)
    )
    return [
        _SizeClassIndex(size_class, num_walks, files_by_class[size_class.shortest])
        for size_class, num_walks in index_params.values()
    ]


def _distribute_index_files(indexes_df: DataFrame) -> dict[int, list[str]]:
    """Write each index to a file and distribute it to all executors, including ones added later.

    Returns the file names, keyed by each size class's minimum word count.
    """
    spark = indexes_df.sparkSession
    files_by_class = defaultdict(list)
    folder = new_run_folder(spark, "indexes")
    indexes_df.write.option("maxRecordsPerFile", 1).parquet(folder, compression="none")
    for shortest, metadata in (
        spark.read.parquet(folder).select("shortest", "_metadata").collect()
    ):
        spark.sparkContext.addFile(metadata.file_path)
        files_by_class[shortest].append(metadata.file_name)
    return files_by_class
