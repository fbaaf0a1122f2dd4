"""Tests for the generic DataFrame operators."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from liftgauge.errors import MissingColumnsError
from liftgauge.operators import (
    cleaning,
    copies,
    joins,
    membership,
    merge,
    sampling,
    totals,
)
from liftgauge.operators.components import connected_components
from liftgauge.runtime import configured
from liftgauge.sources.tables import create_small_df
from tests import by_hand
from tests.awkward import NAN
from tests.helpers import assert_same_rows, rows


def test_require_columns_is_case_sensitive_and_reports_all_missing(spark):
    with pytest.raises(MissingColumnsError, match="b, c") as exc_info:
        cleaning.require_columns(
            create_small_df(spark, [], "a int, B int"), ["a", "b", "c"]
        )
    assert exc_info.value.missing == ["b", "c"]


def test_rename_and_trim_skip_missing_columns(spark):
    raw = create_small_df(
        spark, [(" x ", "y", "z")], "`City/Town` string, `No.` string, spare string"
    )
    renamed = cleaning.select_rename(
        raw, {"No.": "number", "Gone": "gone", "City/Town": "city"}
    )
    assert renamed.columns == ["number", "city"]
    assert rows(cleaning.trim_text(renamed, ["city", "gone"])) == [("y", "x")]


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_preserves_entire_row_including_nulls(spark, partitions):
    records = [
        (9, "a", "late", 1),
        (2, "a", None, 2),
        (5, "b", "only", None),
        (7, "a", "mid", 3),
    ]
    df = create_small_df(spark, records, "line int, id string, note string, size int")
    deduplicated = cleaning.keep_first(df.repartition(partitions), "id", "line")
    assert_same_rows(rows(deduplicated), [records[1], records[2]])


def test_prefix_sum_accumulates_across_blocks(spark):
    rng = random.Random(1)
    records = [
        (rng.choice("ab"), rng.randrange(6), row, rng.randrange(9)) for row in range(80)
    ]
    df = create_small_df(spark, records, "team string, block int, row int, amount int")
    result = totals.with_prefix_sum(
        df, "before", col("amount"), by=["team"], blocks=["block"], within=["row"]
    )
    expected = [
        (
            *record,
            sum(
                other[3]
                for other in records
                if other[0] == record[0] and other < record
            ),
        )
        for record in records
    ]
    assert_same_rows(rows(result), expected)


def test_tied_scores_share_a_rank_and_leave_a_gap(spark):
    scores = create_small_df(spark, [(5.0,), (9.0,), (9.0,), (1.0,)], "score double")
    ranked = totals.with_rank(scores, "rank", "score")
    assert_same_rows(rows(ranked), [(9.0, 1), (9.0, 1), (5.0, 3), (1.0, 4)])


def test_duplicate_count_excludes_first_occurrence_and_is_null_and_nan_safe(spark):
    long_text = "x" * 500
    records = (
        [(None, NAN)] * 3
        + [("", NAN)]
        + [(long_text + suffix, 1.0) for suffix in "aab"]
    )
    df = create_small_df(spark, records, "a string, b double")
    assert rows(copies.count_duplicate_rows(df)) == [(7, 3)]


@pytest.mark.parametrize("sieve_words", [1, joins.BROADCAST_ROWS])
def test_hash_collisions_are_not_counted_as_duplicates(spark, sieve_words):
    # Spark's hash skips nulls, so the first two rows collide.
    records = [(1, "x", None), (1, None, "x"), *[(None, "y", "y")] * 3]
    records += [(i // 2, "z", "z") for i in range(4, 204)] + [(999, "z", "z")]
    df = create_small_df(spark, records, "id int, a string, b string")
    assert rows(copies.count_duplicate_rows_and_keys(df, "id", sieve_words)) == [
        (102, 101)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_date_range_join_matches_nested_loop_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    days = [date(2024, 12, 15) + timedelta(9 * step) for step in range(12)]
    signups = create_small_df(
        spark, [(day,) for day in [*days[3:], None]], "joined date"
    )
    events = create_small_df(spark, [(day,) for day in [*days[:9], None]], "held date")
    assert_same_rows(
        rows(joins.join_on_or_before(signups, "joined", events, "held")),
        [
            (signup, event)
            for signup in days[3:]
            for event in days[:9]
            if signup <= event
        ],
    )


@pytest.mark.parametrize(
    ("hot_key", "nulls_match"), [(7, False), (None, False), (None, True)]
)
def test_skew_join_distributes_hot_key_and_matches_left_join(
    spark, hot_key, nulls_match
):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    facts = spark.range(60_000).withColumn("key", join_key)
    labels = {None: "nothing", **{i: str(i) for i in range(7, 60_000, 2)}}
    lookup = create_small_df(spark, labels.items(), "key int, label string")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, shuffle_join_conf):
        joined = joins.skew_join(
            facts, lookup, ["key"], spread_by="id", nulls_match=nulls_match
        )
        result = joined.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in result) == list(range(60_000))
    labels[None] = "nothing" if nulls_match else None
    assert all(row.label == labels.get(row.key) for row in result)
    assert max(Counter(row.task for row in result).values()) < 60_000 / 5


def test_skew_join_distributes_many_hot_keys_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 150)
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 2_000)
    join_key = when(col("id") < 360_000, col("id") % 900).otherwise(col("id"))
    facts = spark.range(450_000).withColumn("key", join_key)
    lookup = spark.range(450_000).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, shuffle_join_conf):
        joined = joins.skew_join(facts, lookup, ["key"], spread_by="id")
        result = joined.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert sorted(result.id) == list(range(450_000))
    assert (result.label == -result.key).all()
    partitions_per_key = result.groupby("key").task.nunique()
    assert partitions_per_key[partitions_per_key > 1].index.tolist() == list(range(900))


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_upsert_overwrites_values_even_with_nulls(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    target = create_small_df(
        spark, [(1, "old"), (2, "same"), (3, None)], "id int, note string"
    )
    updates = create_small_df(
        spark, [(1, None), (2, "same"), (4, None)], "id int, note string"
    )
    assert_same_rows(
        rows(merge.upsert(target, updates, ["id"])),
        [
            (1, None, "updated"),
            (2, "same", "updated"),
            (3, None, "kept"),
            (4, None, "inserted"),
        ],
    )


@pytest.mark.parametrize("most_blocks", [1, 8, membership.MOST_BLOCKS])
def test_split_by_keys_is_exact_for_any_bloom_filter_size(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(membership, "MOST_BLOCKS", most_blocks)
    records = [(i % 2_500 or None, "ab"[i % 2], i) for i in range(5_000)]
    key_rows = [(i or None, "a") for i in range(0, 3_000, 3)]
    df = create_small_df(spark, records, "id int, kind string, place int")
    keys = create_small_df(spark, key_rows, "id bigint, kind string")
    matched, unmatched = membership.split_by_keys(df, keys, len(key_rows))
    expected = {row for row in records if row[0] is not None and row[:2] in key_rows}
    assert_same_rows(rows(matched), expected)
    assert_same_rows(rows(unmatched), set(records) - expected)


def test_default_size_bloom_filter_has_low_false_positive_rate(spark):
    num_blocks = 32_000 * membership.BITS_PER_KEY // 512
    candidates, _ = membership.split_by_bloom_filter(
        spark.range(1_032_000), spark.range(32_000), num_blocks
    )
    assert 32_000 <= candidates.count() < 32_000 + 2_000


@pytest.mark.parametrize(("size", "count"), [(5, 5), (12, 3), (40, 3)])
def test_sample_distinct_ints_is_uniform_at_every_position(spark, size, count):
    trials = 8000
    sample_col = sampling.sample_distinct_ints(
        lit(size).cast("bigint"), lit(count), "id"
    )
    samples = [row[0] for row in spark.range(trials).select(sample_col).collect()]
    assert all(len(set(sample)) == len(sample) == count for sample in samples)
    for position_values in zip(*samples, strict=True):
        frequencies = Counter(position_values)
        assert set(frequencies) == set(range(size))
        expected = trials / size
        assert all(
            abs(freq - expected) < 5 * expected**0.5 for freq in frequencies.values()
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 300)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(node, node + 1) for node in range(2000, 2200)]
    edges += [(5000, leaf) for leaf in range(4900, 4999)] * 2
    edges += [tuple(rng.sample(range(-120, 0), 2)) for _ in range(70)]
    result = connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(rows(result), by_hand.components(edges).items())


def test_connected_components_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    edges = [(5, 3), (3, 9), (9, 1), (7, 8), (8, 7), (4, 4), (6, None)]
    result = connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(rows(result), [(1, 1), (3, 1), (5, 1), (9, 1), (7, 7), (8, 7)])
