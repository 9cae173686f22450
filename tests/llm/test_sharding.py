"""Tests for consistent hashing guarantees: balanced shards, clockwise overflow and limited reassignment."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from orderloom.llm.sharding import (
    assign_shards,
    ring_points,
    ring_position,
    write_shards,
)
from tests.llm.plain import reference_ring_assignment
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support.rows import values

ROW_COUNT = 6001


def keys(session):
    return session.range(ROW_COUNT, numPartitions=3).toDF("doc_id")


def assert_balanced_and_contiguous(assigned, num_rows, num_shards):
    slots = defaultdict(list)
    for shard, slot in values(assigned, "shard", "slot"):
        slots[shard].append(slot)
    assert sum(map(len, slots.values())) == num_rows and set(slots) <= set(
        range(num_shards)
    )
    assert all(
        slots[shard]
        in (list(range(num_rows // num_shards + extra)) for extra in (0, 1))
        for shard in range(num_shards)
    )


def test_shard_sizes_differ_by_at_most_one_regardless_of_partitioning(spark, scattered):
    assigned = assign_shards(keys(scattered), 12)
    assert_balanced_and_contiguous(assigned, ROW_COUNT, 12)
    assert values(assigned) == values(assign_shards(keys(spark).repartition(2), 12))
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "NestedLoop")
        if node in get_executed_plan(assigned)
    ]


def test_clockwise_overflow_skips_only_full_shards(scattered):
    ring = ring_points(scattered, 10, 4)
    capacity = math.ceil(1.1 * ROW_COUNT / 10)
    assigned = assign_shards(keys(scattered), 10, slack=0.1, virtual_nodes=4)
    rows = values(
        assigned.select(ring_position("doc_id").alias("position"), "shard", "hops")
    )
    loads = Counter(shard for _, shard, _ in rows)

    assert max(loads.values()) == capacity and any(hops for *_, hops in rows)
    for position, shard, hops in rows:
        start_index = bisect_right(ring, position, key=lambda point: point[0])
        *skipped_shards, final_shard = (
            ring[(start_index + hop) % len(ring)][1] for hop in range(hops + 1)
        )
        assert final_shard == shard and all(
            loads[skipped] == capacity for skipped in skipped_shards
        )


def test_shard_assignment_matches_reference(scattered):
    positions = values(
        keys(scattered).select(ring_position("doc_id").alias("position"), "doc_id")
    )
    expected = reference_ring_assignment(ring_points(scattered, 7, 8), positions, 7)
    assert values(assign_shards(keys(scattered), 7, virtual_nodes=8)) == [
        (key, *expected[key]) for key in range(ROW_COUNT)
    ]


@pytest.mark.parametrize("slack, most_moved", [(0, 0.13), (0.25, 0.06)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        values(assign_shards(keys(spark), n, slack=slack), "doc_id", "shard")
        for n in (20, 21)
    )
    assert len(set(before) - set(after)) < most_moved * ROW_COUNT


def test_edge_case_rows_and_hot_key_are_distributed_evenly(scattered):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((7, f"copy {n}") for n in range(60)),
        *[(None, None)] * 20,
        (1, "x" * 10**6),
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "position", "rank", "_block", "Shard"], "clash"
    )
    docs = documents(scattered, rows, **conflicting_columns)
    assigned = assign_shards(docs, 9)
    assert_balanced_and_contiguous(assigned, len(rows), 9)
    assert values(assigned.drop("shard", "slot", "hops")) == values(docs.drop("shard"))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assert_balanced_and_contiguous(
        assign_shards(keys(spark).limit(count), 40), count, 40
    )


def test_shards_are_written_in_slot_order(scattered, tmp_path):
    write_shards(assign_shards(keys(scattered), 2), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(ROW_COUNT // 2))


def test_ring_too_large_to_broadcast_raises(spark):
    with pytest.raises(ValueError):
        assign_shards(keys(spark), 10**6)
