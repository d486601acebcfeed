"""Tests for sharding by consistent hashing with bounded loads."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from flatwise.llm import sharding
from flatwise.llm.sharding import assign_shards, shard_in_order, write_shards
from tests.llm.corpora import random_prose, table

N_ROWS, N_SHARDS = 5003, 8


def assert_balanced(rows, n_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    counts = [len(slots[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@pytest.fixture(scope="module")
def keys(spark):
    return (
        spark.range(N_ROWS)
        .toDF("doc_id")
        .withColumn("at", sharding._ring_position("doc_id"))
    )


@pytest.fixture(scope="module")
def placed(keys):
    return assign_shards(keys, N_SHARDS).collect()


def test_shards_are_balanced_and_slots_are_contiguous(placed):
    assert_balanced(placed, N_SHARDS)
    assert sorted(row.doc_id for row in placed) == list(range(N_ROWS))


def test_assignments_match_reference_clockwise_ring_walk(spark, placed):
    ring = sorted(sharding._build_hash_ring(spark, N_SHARDS, 256).collect())
    points = [node.point for node in ring]
    owners = [node.shard for node in ring] * 2
    capacity = {shard: len(range(shard, N_ROWS, N_SHARDS)) for shard in range(N_SHARDS)}
    pending = sorted(
        (bisect_left(points, r.at) % len(ring), r.at, r.doc_id) for r in placed
    )
    expected = {}
    while pending:
        available_shards = {shard for shard in capacity if capacity[shard]}
        for start_node, _, doc_id in pending:
            shard = next(
                owner for owner in owners[start_node:] if owner in available_shards
            )
            if capacity[shard]:
                capacity[shard] -= 1
                expected[doc_id] = shard
        pending = [key for key in pending if key[-1] not in expected]
    assert {row.doc_id: row.shard for row in placed} == expected


def test_adding_shard_moves_few_keys_between_existing_shards(keys, placed):
    old_shards = {row.doc_id: row.shard for row in placed}
    resharded = assign_shards(keys.repartition(5), N_SHARDS + 1).collect()
    assert_balanced(resharded, N_SHARDS + 1)
    assert (
        sum(row.shard not in (old_shards[row.doc_id], N_SHARDS) for row in resharded)
        < 0.06 * N_ROWS
    )


def test_null_duplicate_and_hot_keys_are_assigned_and_written(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "HOT_KEY_ROWS", 20)
    rows = [(7, "hot", "old")] * 90 + [
        (None, None, None),
        (1, "", ""),
        (1, random_prose(50_000, 1), ""),
    ]
    sharded = assign_shards(
        table(spark, rows, "doc_id long, text string, shard string"), 3
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced(written, 3)
    assert Counter(row[:2] for row in written) == Counter(row[:2] for row in rows)
    assert [row.slot for row in written if row.shard == 0] == list(range(31))


def test_slots_preserve_row_order_and_duplicate_keys_are_sharded_independently(spark):
    df = spark.range(12_000, numPartitions=12).selectExpr(
        "id AS place", "id div 2 AS doc_id"
    )
    sharded = sorted(shard_in_order(df, N_SHARDS).collect())
    assert_balanced(sharded, N_SHARDS)
    for shard in range(N_SHARDS):
        assert [row.slot for row in sharded if row.shard == shard] == list(range(1500))
    n_colocated = sum(a.shard == b.shard for a, b in zip(sharded[::2], sharded[1::2]))
    assert n_colocated == pytest.approx(6000 / N_SHARDS, rel=0.2)


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, n_rows):
    docs = table(spark, [(n, "text") for n in range(n_rows)])
    sharded = assign_shards(docs, 3, virtual_nodes=1).collect()
    assert len(sharded) == n_rows
    assert_balanced(sharded, 3)
