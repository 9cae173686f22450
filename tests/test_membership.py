"""Tests for the Bloom filter and the joins that use it to avoid shuffling large or wide tables."""

import pytest

from orderloom.operators import joins, membership
from orderloom.operators.joins import (
    bloom_anti_join,
    bloom_join,
    join_many_to_one,
    filter_by_batch_keys,
)
from orderloom.operators.membership import BloomFilter, false_positive_rate
from orderloom.session import checkpoint_to_parquet
from tests.support.event_log import recording
from tests.support.rows import values


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(300_000).selectExpr("if(id = 0, NULL, id) AS key", "id")
    keys_df = probe_df.filter("id % 30 = 0").selectExpr("int(key) AS key")
    bloom_filter = BloomFilter(keys_df, ["key"], probe_df)
    candidate_ids = values(bloom_filter.passing(probe_df), "id")
    assert (
        set(range(0, 300_000, 30)) <= set(candidate_ids) and len(candidate_ids) < 10_100
    )
    assert bloom_filter.failing(probe_df).count() == 300_000 - len(candidate_ids)
    assert (
        values(bloom_filter.marking(probe_df, "passes").filter("passes"), "id")
        == candidate_ids
    )


@pytest.mark.parametrize("bits_per_key", [8, 16])
def test_false_positive_rate_matches_estimate(spark, monkeypatch, bits_per_key):
    monkeypatch.setattr(membership, "BITS_PER_KEY", bits_per_key)
    non_members_df = spark.range(1_000_000)
    false_positives = (
        BloomFilter(spark.range(-50_000, 0), ["id"], non_members_df)
        .passing(non_members_df)
        .count()
    )
    assert false_positives == pytest.approx(
        1_000_000 * false_positive_rate(bits_per_key), rel=0.2
    )


def test_filter_size_is_capped_and_empty_filter_matches_nothing(spark, monkeypatch):
    monkeypatch.setattr(membership, "MAX_FILTER_BYTES", 640)
    df = spark.range(5000)
    assert BloomFilter(df, ["id"], df).blocks == 10
    assert BloomFilter(df.limit(0), ["id"], df).passing(df).isEmpty()


@pytest.mark.parametrize(
    "bits_per_key", [24, 3], ids=["sound filter", "overfull filter"]
)
def test_bloom_joins_match_regular_joins(scattered, monkeypatch, bits_per_key):
    monkeypatch.setattr(membership, "BITS_PER_KEY", bits_per_key)
    keys = ["a", "b"]
    left_df = scattered.range(3000).selectExpr(
        "nullif(id % 1000, 0) AS a", "nullif(string(id % 2), '0') AS b", "id"
    )
    right_df = checkpoint_to_parquet(
        left_df.filter("id < 1000 AND id % 7 = 0").selectExpr(
            "a", "b", "-id AS partner"
        )
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert values(bloom_join(left_df, right_df, keys, how)) == values(
            join_many_to_one(left_df, right_df, keys, how)
        )
    assert values(bloom_anti_join(left_df, right_df.union(right_df), keys)) == values(
        join_many_to_one(left_df, right_df, keys, "left_anti")
    )


def test_bloom_joins_avoid_shuffling_wide_rows(static, tmp_path):
    payload_expr = "array_join(transform(sequence(1, 64), n -> sha2(concat(id, '/', n), 256)), '') AS text"
    wide_df = checkpoint_to_parquet(static.range(4000).selectExpr("id", payload_expr))
    keys_df = checkpoint_to_parquet(wide_df.filter("id % 20 = 0").select("id"))
    text_bytes = 4000 * 64 * 64
    with recording(static, tmp_path / "join") as join_log:
        checkpoint_to_parquet(
            bloom_join(wide_df, keys_df.selectExpr("id", "1 AS flag"), "id", "left")
        )
    with recording(static, tmp_path / "drop") as anti_join_log:
        checkpoint_to_parquet(bloom_anti_join(wide_df, keys_df, "id"))
    assert (
        join_log.bytes_shuffled < 0.06 * text_bytes
        and anti_join_log.bytes_shuffled < 0.005 * text_bytes
    )


def test_shuffle_size_for_large_sparse_batch_does_not_grow_with_history(
    static, tmp_path
):
    shuffle_counts = []
    for size in (100_000, 1_000_000):
        history_df = checkpoint_to_parquet(static.range(size))
        batch_df = static.range(0, size, size // 5000)
        with recording(static, tmp_path / str(size)) as log:
            assert filter_by_batch_keys(history_df, batch_df, "id").count() == 5000
        shuffle_counts.append(log.rows_shuffled)
    assert shuffle_counts[1] < 1.05 * shuffle_counts[0] < 50_000


def test_false_positives_stay_low_when_history_is_much_larger_than_batch(
    static, tmp_path
):
    shuffle_counts = []
    for size in (10_000, 10_000_000):
        history_df = checkpoint_to_parquet(static.range(size))
        batch_df = static.range(0, size, size // 200)
        matched_df = filter_by_batch_keys(history_df, batch_df, "id")
        with recording(static, tmp_path / str(size)) as log:
            assert len(matched_df.collect()) == 200
        shuffle_counts.append(log.rows_shuffled)
    assert shuffle_counts[1] < 1.05 * shuffle_counts[0]
