"""Group near duplicates using an exact Jaccard similarity join on parity sketches.

1. Documents are deduplicated by shingle set, so each distinct set goes through the join once.
2. Each set is sketched per size band, and the sketch cells are equi-joined: similar sets match on
   several cells (see ``parity``). Each set's most frequent cells are dropped to exclude boilerplate.
3. Each cell key picks its most representative set as a centre, and keys with the same centre form a
   candidate *block* (``area``). A set is therefore shuffled only a few times, however many cells
   it shares.
4. Blocks are split into *buckets* (``lane``) of bounded size. Within a bucket, pairs are filtered
   by Hamming distance and verified on the full sets, and only spanning forest edges are returned.
5. If a block has several buckets and is still not connected, the sets outside its largest component
   are compared against every bucket, which makes the result exact. For this step each set is
   shuffled as its symmetric difference from the centre, which preserves all distances.
   Pages generated from one template would all need this step, but two sets that each have enough
   unique shingles cannot match, so pairs of these *isolated* sets are skipped.

Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from liftgauge.llm.batches import (
    Columns,
    iter_chunk_slices,
    document_key,
    map_batches,
    apply_text_udf,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from liftgauge.llm.parity import Similarity, shingle_sets
from liftgauge.llm.repeats import find_duplicate_keys
from liftgauge.operators.components import connected_components
from liftgauge.operators.joins import broadcast_if_small, join_counted, skew_join
from liftgauge.operators.totals import first_per_group
from liftgauge.runtime import stored

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
SETS_PER_BUCKET = 256
_SHINGLES_PER_BUCKET = 1_000_000

# If the sets outside the largest component fit in this many buckets, comparing them directly is
# cheaper than searching for isolated sets.
_SMALL_BUCKET_COUNT = 2
_SINGLETON_MARKER = -1

_DOCUMENT_KEYS = ["id", "digest"]
_SHINGLE_SET_KEYS = ["set_id", "set_check"]
_materialise = partial(stored, release_shuffles=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    lane_sets: int = SETS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    ``component_id`` is the smallest id in the connected component. Null texts and texts without
    words have no shingles and match nothing. Rows with null or duplicate ids are matched on text
    like any other, and a component with only null ids has a null ``component_id``. Empty input
    returns no rows. ``lane_sets`` limits the work per task and does not affect the result.
    """
    grouped = _assign_components(
        docs, shingle_words, Similarity(min_percent), lane_sets
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``.

    Rows with the same id and text are deduplicated. Other ties on id are broken by text hash.
    """
    key_cols = [unique_column_name(docs, "_id"), unique_column_name(docs, "_digest")]
    rank_col = unique_column_name(docs, "_place")
    representatives = (
        _assign_components(
            docs, shingle_words, Similarity(min_percent), SETS_PER_BUCKET
        )
        .filter(
            (col("id") == col("leader.id")) & (col("digest") == col("leader.digest"))
        )
        .select(*_DOCUMENT_KEYS)
    )
    keyed = docs.withColumns(dict(zip(key_cols, document_key(), strict=True)))
    deduplicated = first_per_group(keyed, rank_col, 1, by=key_cols, order=key_cols)
    return deduplicated.join(
        representatives.toDF(*key_cols), key_cols, "left_semi"
    ).drop(*key_cols, rank_col)


def _assign_components(
    docs: DataFrame, width: int, similarity: Similarity, lane_sets: int
) -> DataFrame:
    """Label each row with its component's first document (``leader``) and ``component_size``."""
    texts = docs.select(*document_key(), "doc_id", text_bytes()).toDF(
        *_DOCUMENT_KEYS, "doc_id", "text"
    )
    fingerprint = apply_text_udf(
        partial(_fingerprint_shingle_sets, width),
        "set_id bigint, set_check bigint, n_shingles bigint",
        texts.text,
    )
    profiles = _materialise(
        with_struct_fields(texts, fingerprint).drop("text"), "profiles"
    )
    doc_key = struct(*_DOCUMENT_KEYS, "doc_id")
    distinct_sets = _materialise(
        profiles.filter(col("n_shingles") > 0)
        .groupBy(*_SHINGLE_SET_KEYS, "n_shingles")
        .agg(F.min(doc_key).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        "classes",
    )
    members = _build_candidate_blocks(
        _select_candidate_cells(texts, width, similarity), distinct_sets, lane_sets
    )
    components = _find_components(
        members, _load_shingle_sets(members, distinct_sets, texts, width), similarity
    )

    labelled = _materialise(
        distinct_sets.join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node")),
        "labelled",
    )
    n_labelled = labelled.count()
    representatives = labelled.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("component_size")
    )
    assignments = join_counted(
        labelled, representatives, n_labelled, ["component"], spread_by="node"
    )
    assignments = assignments.select(*_SHINGLE_SET_KEYS, "leader", "component_size")
    return join_counted(
        profiles, assignments, n_labelled, _SHINGLE_SET_KEYS, spread_by="id", how="left"
    ).withColumns(
        {
            "leader": coalesce("leader", doc_key),
            "component_size": nvl("component_size", lit(1)),
        }
    )


def _fingerprint_shingle_sets(width: int, texts: list[bytes]) -> Columns:
    sets = shingle_sets(texts, width)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    return {
        "set_id": digests[::2],
        "set_check": digests[1::2],
        "n_shingles": list(map(len, sets)),
    }


def _sketch_batch(width: int, similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Return one row per sketch cell for each distinct shingle set in a batch."""
    seen, metadata, cells = set(), [], []
    for chunk in iter_chunk_slices(batch["text"]):
        for tokens in shingle_sets(batch["text"][chunk].to_pylist(), width):
            digest = xxhash.xxh3_128_digest(tokens)
            if len(tokens) and digest not in seen:
                seen.add(digest)
                for band, n_droppable, keys in similarity.cell_keys(tokens):
                    metadata.append(
                        (np.frombuffer(digest, np.int64)[0], band, n_droppable)
                    )
                    cells.append(keys)
    metadata = (
        np.array(metadata, np.int64)
        .reshape(-1, 3)
        .T.repeat(list(map(len, cells)), axis=1)
    )
    keys = np.concatenate([np.empty(0, np.uint64), *cells]).view(np.int64)
    return dict(zip(("key", "set_id", "band", "spare"), (keys, *metadata), strict=True))


def _select_candidate_cells(
    texts: DataFrame, width: int, similarity: Similarity
) -> DataFrame:
    """Prefix-filter each set's shared cells by dropping its ``spare`` most frequent ones.

    All sets use the same cell ordering, so two matching sets both keep their rarest common cell.
    ``typical`` scores how representative a set is, as the sum of its shared cells' frequencies.
    """
    schema = "key bigint, set_id bigint, band int, spare int"
    cells = find_duplicate_keys(
        texts, partial(_sketch_batch, width, similarity), schema
    )
    shared_cells = _materialise(cells.distinct(), "shared-cells")
    key_counts = (
        shared_cells.groupBy("key")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    sketch_window = Window.partitionBy("set_id", "band", "spare")
    return _materialise(
        skew_join(shared_cells, key_counts, ["key"], spread_by="set_id", how="inner")
        .withColumn(
            "place", row_number().over(sketch_window.orderBy(desc("holders"), "key"))
        )
        .withColumn("typical", F.sum("holders").over(sketch_window))
        .filter(col("place") > col("spare"))
        .select("key", "set_id", "band", "typical"),
        "candidate-cells",
    )


def _build_candidate_blocks(
    cells: DataFrame, distinct_sets: DataFrame, lane_sets: int
) -> DataFrame:
    """Return one row per block (``area``) and set, with the bucket capacity it uses (``weight``)."""
    centre = F.max(struct("typical", "set_id"))["set_id"].alias("centre")
    centres = (
        cells.groupBy("key")
        .agg(centre, count("*").alias("holders"))
        .filter("holders > 1")
    )
    weight = greatest("n_shingles", lit(_SHINGLES_PER_BUCKET // lane_sets))
    return _materialise(
        skew_join(cells, centres, ["key"], spread_by="set_id", how="inner")
        .select("centre", "band", "set_id")
        .distinct()
        .join(distinct_sets, "set_id")
        .select(
            xxhash64("centre", "band").alias("area"),
            "node",
            "n_shingles",
            (col("set_id") == col("centre")).alias("is_centre"),
            weight.alias("weight"),
        ),
        "neighbourhoods",
    )


def _load_shingle_sets(
    members: DataFrame, distinct_sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Recompute the shingles of each set in a candidate block from its first document."""
    doc_keys = distinct_sets.join(members, "node", "left_semi").select(
        "first.id", "first.digest", "node"
    )
    member_texts = texts.join(
        broadcast_if_small(doc_keys, members.count()), _DOCUMENT_KEYS
    )
    tokens = apply_text_udf(
        lambda texts: {
            "tokens": [tokens.tobytes() for tokens in shingle_sets(texts, width)]
        },
        "tokens binary",
        col("text"),
    )
    deduplicated = first_per_group(
        member_texts, "place", 1, by=["node"], order=["node"]
    )
    return _materialise(
        deduplicated.select("node", tokens["tokens"].alias("tokens")), "sets"
    )


def _find_components(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a match."""
    n_members = members.count()
    bucket_counts = members.groupBy("area").agg(
        _bucket_count(F.sum("weight")).alias("lanes")
    )
    with_counts = join_counted(
        members, bucket_counts, n_members, ["area"], spread_by="node"
    )
    hash_bucket = array(pmod(xxhash64("node"), col("lanes")))
    all_buckets = sequence(lit(0), col("lanes") - 1)
    bucket = explode(when(col("is_centre"), all_buckets).otherwise(hash_bucket))
    edges = _materialise(
        with_counts.join(sets.hint("merge"), "node")
        .withColumn("lane", bucket)
        .groupBy("area", "lane")
        .applyInArrow(
            lambda table: _link_within_bucket(similarity, table),
            "area bigint, a bigint, b bigint, n_shingles bigint, weight bigint, tokens binary",
        ),
        "linked",
    )
    components = connected_components(edges)

    split_blocks = edges.filter(col("tokens").isNotNull()).withColumnRenamed(
        "a", "node"
    )
    if split_blocks.isEmpty():
        return components
    grouped = split_blocks.join(components, "node", "left").withColumn(
        "group", nvl("component", "node")
    )
    cross_bucket_edges = (
        _assign_bucket_pairs(
            _materialise(grouped, "split-neighbourhoods"), n_members, similarity
        )
        .withColumn("pair", sort_array(array("lane", "other_lane")))
        .groupBy("area", "pair")
        .applyInArrow(
            lambda table: _link_bucket_pair(similarity, table), "a bigint, b bigint"
        )
    )
    return connected_components(cross_bucket_edges.union(components))


def _assign_bucket_pairs(
    members: DataFrame, n_members: int, similarity: Similarity
) -> DataFrame:
    """Assign bucket pairs that compare sets outside a block's main group with it and each other.

    The main group (``main_camp``) needs no internal comparisons. It is either the largest component
    or the isolated sets, whichever has the greater total weight.
    """
    members = members.withColumn("camps", array("group"))
    large_blocks = (
        _plan_block_buckets(members)
        .filter(col("stray_lanes") > _SMALL_BUCKET_COUNT)
        .select("area")
    )
    if not large_blocks.isEmpty():
        large_block_members = join_counted(
            members, large_blocks, n_members, ["area"], spread_by="node"
        )
        isolated = _materialise(
            _find_isolated_sets(large_block_members, similarity).withColumn(
                "camp", lit(_SINGLETON_MARKER)
            ),
            "loners",
        )
        groups = array_compact(array("group", "camp"))
        members = members.join(isolated, ["area", "node"], "left").withColumn(
            "camps", groups
        )
    bucket_plans = _plan_block_buckets(members).filter("stray_lanes > 0")
    in_main = array_contains("camps", col("main_camp"))
    node_hash = xxhash64("node")
    n_residual = col("stray_lanes")
    n_main = col("main_lanes")
    bucket = when(in_main, n_residual + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_residual)
    )
    other_buckets = sequence(
        lit(0), when(in_main, n_residual).otherwise(n_residual + n_main) - 1
    )
    return join_counted(
        members, bucket_plans, n_members, ["area"], spread_by="node"
    ).select(
        *("area", "group", "n_shingles", "tokens"),
        bucket.alias("lane"),
        explode(other_buckets).alias("other_lane"),
    )


def _plan_block_buckets(members: DataFrame) -> DataFrame:
    """Return each block's main group and the bucket counts for it and for the remaining sets."""
    largest = F.max(struct("weight", "camp"))
    total_weight = F.sum(when(col("camp") != _SINGLETON_MARKER, col("weight")))
    return (
        members.withColumn("camp", explode("camps"))
        .groupBy("area", "camp")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("area")
        .agg(
            largest["camp"].alias("main_camp"),
            _bucket_count(largest["weight"]).alias("main_lanes"),
            _bucket_count(total_weight - largest["weight"]).alias("stray_lanes"),
        )
    )


def _find_isolated_sets(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Find sets whose unique differences within a block exceed their share of the distance limit.

    The limit for a match is proportional to the two set sizes, so no two isolated sets can match.
    """

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = _unpack_tokens(batch)
            row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
            key_columns = {
                name: batch[name].take(row_indices) for name in ("area", "node")
            }
            yield key_columns | {"token": np.concatenate(sets).view(np.int64)}

    schema = "area bigint, node bigint, token bigint"
    unique_counts = (
        map_batches(members.select("area", "node", "tokens"), explode_tokens, schema)
        .groupBy("area", "token")
        .agg(count("*").alias("holders"), F.max("node").alias("node"))
        .filter("holders = 1")
        .groupBy("area", "node")
        .count()
    )
    exceeds_limit = ~similarity.allows(col("count"), col("n_shingles"))
    return (
        unique_counts.join(members, ["area", "node"])
        .filter(exceeds_limit)
        .select("area", "node")
    )


def _bucket_count(weight: Column) -> Column:
    return ceil(weight / _SHINGLES_PER_BUCKET)


def _link_within_bucket(similarity: Similarity, table: pa.Table) -> pa.Table:
    """Link each node ``a`` to ``b``, the smallest node of its component within this bucket.

    For multi-bucket blocks, ``tokens`` holds the node's symmetric difference from the centre,
    emitted once per node.
    """
    sets = _unpack_tokens(table)
    nodes, sizes, bucket, n_buckets, is_centre = (
        table[name].to_numpy()
        for name in ("node", "n_shingles", "lane", "lanes", "is_centre")
    )
    centre = sets[np.lexsort((nodes, ~is_centre))[0]]
    emit_mask = (n_buckets > 1) & (~is_centre | (bucket == 0))
    differences = [
        (
            np.setxor1d(tokens, centre, assume_unique=True).tobytes()
            if should_emit
            else None
        )
        for tokens, should_emit in zip(sets, emit_mask, strict=True)
    ]
    return pa.table(
        {
            **{name: table[name] for name in ("area", "n_shingles", "weight")},
            "a": nodes,
            "b": similarity.merge_groups(sets, sizes, nodes, bucket),
            "tokens": pa.array(differences, pa.binary()),
        }
    )


def _link_bucket_pair(similarity: Similarity, table: pa.Table) -> pa.Table:
    """Return edges (``a``, ``b``) between groups connected by sets in this pair of buckets."""
    sizes, groups, bucket = (
        table[name].to_numpy() for name in ("n_shingles", "group", "lane")
    )
    merged = similarity.merge_groups(_unpack_tokens(table), sizes, groups, bucket)
    return pa.table({"a": groups[groups != merged], "b": merged[groups != merged]})


def _unpack_tokens(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in table["tokens"].to_pylist()]
