"""Pack tokenised documents into fixed-length training sequences.

Each document is split into pieces: full windows plus a remainder. Only the histogram of piece
lengths is collected to the driver for planning (see ``packing_plan``). Each piece's sequence is
then computed from its rank among pieces of the same length. Ranks are assigned per partition and
offset by cumulative partition counts, so a skewed length shared by a third of all pieces never has
to be shuffled to one partition or sorted.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from liftgauge.llm.batches import Columns, iter_chunk_slices, map_batches, text_bytes
from liftgauge.llm.packing_plan import Layout, plan_layouts
from liftgauge.llm.tokens import ByteTokenizer
from liftgauge.operators.joins import broadcast_if_small
from liftgauge.runtime import stored
from liftgauge.sources.tables import create_small_df

WINDOW = 1024
MAX_PADDING = 0.02

_ID_BYTES = 4
# Large chunks let the tokenizer amortise its work across repeated words.
_CHUNK_BYTES = 1 << 22


def pack(
    docs_df: DataFrame,
    tokenizer: ByteTokenizer,
    window: int = WINDOW,
    end_id: int = 0,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return one row per document piece, assigned to a sequence of at most ``window`` tokens.

    A document is encoded as its token IDs followed by ``end_id``, so a null or empty text is one
    token. Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed
    little-endian 32-bit integers). ``sequence_id`` starts at 0, and the pieces in each sequence are
    contiguous from ``offset`` 0.

    If a planned sequence's padding fraction would exceed ``max_padding``, its pieces are instead
    concatenated and split at window boundaries. Pass 1 to disable this fallback.

    Every input row is packed, even with a null or duplicate ID; other columns are ignored. The
    placement of equal-length pieces depends on input order. An empty input returns no rows.
    """
    spark = docs_df.sparkSession
    pieces_df = map_batches(
        docs_df.select(col("doc_id").cast("bigint"), text_bytes().alias("text")),
        partial(_tokenize_and_split, tokenizer, window, end_id),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
        "task int, rank bigint",
    )
    pieces_df = stored(pieces_df, "pieces")
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    counts_df = (
        pieces_df.groupBy("task", "length").count().withColumn("earlier", rank_offset)
    )
    counts_df = stored(counts_df, "tallies")

    histogram = np.zeros(window + 1, np.int64)
    num_count_rows = 0
    histogram_df = counts_df.groupBy("length").agg(F.sum("count"), F.count("*"))
    for length, count, num_partitions in histogram_df.collect():
        histogram[length] = count
        num_count_rows += num_partitions
    accepted_layouts = [
        layout
        for layout in plan_layouts(histogram)
        if sum(layout.lengths) >= (1 - max_padding) * window
    ]
    return (
        pieces_df.join(
            broadcast_if_small(counts_df, num_count_rows), ["task", "length"]
        )
        .withColumn("rank", col("rank") + col("earlier"))
        .join(
            broadcast(_build_slot_assignments(spark, accepted_layouts, histogram)),
            "length",
        )
        .select("doc_id", "doc_tokens", inline(_piece_placements(window)))
        .select(
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
        )
    )


def assemble(pieces_df: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """Aggregate ``pack`` output into ``ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``.

    Sequences are padded to ``window`` unless their length is a power of two, since those can be
    batched with other sequences of the same length without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    num_tokens = col("tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(window - num_tokens).cast("int")
    )
    pad_token = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = concat(col("parts.ids"), array_repeat(pad_token, pad_length)).cast(
        "array<string>"
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            array_join(padded_ids, "").cast("binary").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    tokenizer: ByteTokenizer,
    window: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    length_counts = Counter()
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        rows = []
        encoded = tokenizer.encode(chunk["text"].to_pylist())
        for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), encoded, strict=True):
            token_bytes = token_ids.astype("<u4").tobytes() + end_bytes
            num_tokens = len(token_ids) + 1
            for start in range(0, num_tokens, window):
                length = min(window, num_tokens - start)
                piece = token_bytes[start * _ID_BYTES : (start + length) * _ID_BYTES]
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        piece,
                        partition_id,
                        length_counts[length],
                    )
                )
                length_counts[length] += 1
        column_names = "doc_id", "start", "length", "doc_tokens", "ids", "task", "rank"
        yield dict(zip(column_names, zip(*rows, strict=True), strict=True))


def _build_slot_assignments(
    spark: SparkSession, layouts: Sequence[Layout], histogram: np.ndarray
) -> DataFrame:
    """Build a lookup table with one row per length, mapping rank ranges to slots (``seats``).

    A piece without a slot starts at token ``origin + rank * length`` of the concatenated sequences.
    """
    slots = defaultdict(list)
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in layouts:
        for slot_idx, length in enumerate(lengths):
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats
            slots[length].append(
                (
                    assigned_counts[length],
                    sequence_id - first_rank,
                    sum(lengths[:slot_idx]),
                )
            )
        sequence_id += repeats
    rows = []
    position = sequence_id * (len(histogram) - 1)
    for length in np.flatnonzero(histogram).tolist():
        rows.append(
            (length, slots[length], position - assigned_counts[length] * length)
        )
        position += (int(histogram[length]) - assigned_counts[length]) * length
    slot_schema = "struct<below_rank: bigint, shift: bigint, offset: bigint>"
    return create_small_df(
        spark, rows, f"length bigint, seats array<{slot_schema}>, origin bigint"
    )


def _piece_placements(window: int) -> Column:
    """Return a piece's placements, splitting it if it has no slot and crosses a window boundary."""
    rank, length = col("rank"), col("length")
    slot = get(F.filter("seats", lambda slot: rank < slot["below_rank"]), 0)
    position = coalesce(
        (rank + slot["shift"]) * window + slot["offset"], col("origin") + rank * length
    )
    head_length = least(length, window - position % window)

    def build_placement(piece_offset: Column, num_tokens: Column) -> Column:
        return struct(
            (col("start") + piece_offset).alias("start"),
            num_tokens.alias("length"),
            substr("ids", piece_offset * _ID_BYTES + 1, num_tokens * _ID_BYTES).alias(
                "ids"
            ),
            call_function("div", position + piece_offset, lit(window)).alias(
                "sequence_id"
            ),
            ((position + piece_offset) % window).alias("offset"),
        )

    single_placement = array(build_placement(lit(0), length))
    split_placements = array(
        build_placement(lit(0), head_length),
        build_placement(head_length, length - head_length),
    )
    return when(head_length == length, single_placement).otherwise(split_placements)
