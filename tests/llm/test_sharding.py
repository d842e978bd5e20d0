"""Tests that shards are balanced by byte size and rebalancing keeps data movement low."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from stockframe.llm.sharding import Sharding, SlotMapStore
from tests.llm.samples import create_df, with_conflicting_columns

SHARDING = Sharding(size="bytes", key="key", group="text")
SCHEMA = "key long, text string, bytes long"


def get_shard_sizes(df, slot_map) -> list[int]:
    return sorted(
        row[1]
        for row in SHARDING.assign(df, slot_map).groupBy("shard").sum("bytes").collect()
    )


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(0)
    return create_df(
        spark,
        [(key, f"text {key % 9_000}", rng.randint(1, 2_000)) for key in range(20_000)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def first_map(records):
    return SHARDING.plan(records, 8)


def test_shards_are_balanced_and_duplicate_texts_are_colocated(records, first_map):
    sizes = get_shard_sizes(records, first_map)
    assert len(sizes) == 8 and sizes[-1] < 1.001 * sizes[0]
    assert (
        SHARDING.assign(records, first_map).select("text", "shard").distinct().count()
        == 9_000
    )
    assert SHARDING.plan(records.repartition(7), 8) == first_map


@pytest.mark.parametrize("shards", [7, 9])
def test_resharding_data_movement_is_near_minimal(records, first_map, shards):
    second_map = SHARDING.rebalance(records, first_map, shards)
    sizes = get_shard_sizes(records, second_map)
    moves = second_map.moves_from(first_map)
    moved_bytes = (
        SHARDING.assign(records, first_map)
        .where(F.col("virtual_slot").isin(*moves))
        .agg(F.sum("bytes"))
        .first()[0]
    )
    assert (
        second_map.version == 2
        and len(sizes) == shards
        and sizes[-1] < 1.005 * sizes[0]
    )
    assert moved_bytes < 1.05 * sum(sizes) / max(8, shards)


def test_rebalance_is_noop_for_unchanged_data_and_fixes_skew_after_growth(
    spark, records, first_map
):
    assert SHARDING.rebalance(records, first_map).moves_from(first_map) == {}
    skewed_df = records.union(
        create_df(spark, [(-n, f"large {n}", 900_000) for n in range(1, 4)], SCHEMA)
    )
    before = get_shard_sizes(skewed_df, first_map)
    after = get_shard_sizes(skewed_df, SHARDING.rebalance(skewed_df, first_map))
    assert before[-1] > 1.2 * before[0] and after[-1] < 1.005 * after[0]


@pytest.mark.parametrize("text", ["copied", None])
def test_splits_only_groups_larger_than_a_shard(records, text):
    skewed_df = records.withColumn(
        "text", F.when(F.col("key") % 3 == 0, text).otherwise(F.col("text"))
    )
    slot_map = SHARDING.plan(skewed_df, 8)
    sizes = get_shard_sizes(skewed_df, slot_map)
    split_groups_df = (
        SHARDING.assign(skewed_df, slot_map)
        .groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .where("n > 1")
    )
    assert sizes[-1] < 1.005 * sizes[0] and split_groups_df.collect() == [(text, 8)]


def test_slot_and_shard_assignments_match_reference(records, first_map):
    sizes = [0] * 8
    for row in SHARDING.assign(records, first_map).collect():
        slot = xxhash.xxh64_intdigest(row.text.encode(), seed=42) % len(
            first_map.owners
        )
        assert (row.virtual_slot, row.shard) == (slot, first_map.owners[slot])
        sizes[row.shard] += row.bytes
    assert max(sizes) - min(sizes) <= 0.002 * sum(sizes) / 8


def test_reported_moves_are_exact_when_group_grows_beyond_shard_size(
    spark, records, first_map
):
    skewed_df = records.union(
        create_df(spark, [(-key, "copied", 5_000) for key in range(1, 1_001)], SCHEMA)
    )
    initial_rows = SHARDING.assign(skewed_df, first_map).collect()

    def get_assignments(slot_map) -> dict[int, int]:
        return dict(
            SHARDING.assign(skewed_df, slot_map).select("key", "shard").collect()
        )

    unsplit_map, split_map = (
        SHARDING.rebalance(skewed_df, first_map, split_heavy=split)
        for split in (False, True)
    )
    moves = unsplit_map.moves_from(first_map)
    assert {
        row.key: moves.get(row.virtual_slot, [row.shard])[-1] for row in initial_rows
    } == get_assignments(unsplit_map)
    with pytest.raises(ValueError, match="different slots"):
        split_map.moves_from(first_map)
    moved_rows = SHARDING.moved(skewed_df, first_map, split_map).collect()
    assert {row.key: row.shard for row in initial_rows + moved_rows} == get_assignments(
        split_map
    )
    assert len({row.shard for row in moved_rows if row.key < 0}) == 7


def test_writes_edge_case_rows_and_plans_empty_input_round_robin(spark, output_dir):
    edge_cases = [
        (None, None, None),
        (1, "a", -5),
        (2, "b", 10**12),
        (3, "", 1),
        (3, "", 1),
    ]
    df = with_conflicting_columns(
        create_df(spark, edge_cases, SCHEMA), "shard", "slot", "hash"
    )
    SHARDING.write(df, SHARDING.plan(df, 3), output_dir)
    stored_df = spark.read.parquet(output_dir)
    assert sorted(
        map(tuple, stored_df.select("key", "text", "bytes").collect()), key=repr
    ) == sorted(edge_cases, key=repr)
    assert stored_df.where("key = 3").select("shard").distinct().count() == 1
    assert SHARDING.plan(df.limit(0), 3, slots=7).owners == [0, 1, 2, 0, 1, 2, 0]
    with pytest.raises(ValueError, match="cannot be dealt"):
        SHARDING.plan(df, 9, slots=8)


def test_store_loads_each_version_and_rejects_overwrite(
    spark, records, first_map, output_dir
):
    store = SlotMapStore(spark, output_dir)
    second_map = SHARDING.rebalance(records, first_map, 9)
    assert store.load() is None
    store.save(first_map)
    store.save(second_map)
    assert (store.load(), store.load(1), store.load(3)) == (second_map, first_map, None)
    with pytest.raises(FileExistsError):
        store.save(first_map)
