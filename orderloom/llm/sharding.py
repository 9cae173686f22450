"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many virtual nodes on a hash ring. A key maps to the first node clockwise from its hash. If that
shard is full, the key overflows clockwise to the next with spare capacity. No shard exceeds its capacity, and
changing the number of shards moves few rows.

Rows are not assigned one at a time. They are ranked by ring position and counted per arc; overflow is resolved
on those counts, whose number depends only on the ring size; and each row then looks up its shard by rank. All
row-level work uses native Spark operators.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.ordered import count_preceding, with_running_aggregates

VIRTUAL_NODES = 256
# The entire ring is held on the driver and broadcast.
MAX_RING_POINTS = 2**20

_RING_LENGTH = 2**62


class _RankRange(NamedTuple):
    """A range of consecutively ranked rows pending assignment at one virtual node."""

    point: int
    first_rank: int
    rows: int


def ring_position(*columns: Column | str) -> Column:
    """Hash the columns to a position on the ring."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def ring_points(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return each virtual node's ``(position, shard)`` in ring order. A shard's nodes do not depend on other shards."""
    nodes = spark.range(num_shards * virtual_nodes).selectExpr(
        f"id DIV {virtual_nodes} AS shard", "id"
    )
    points = nodes.select(ring_position("shard", F.col("id") % virtual_nodes), "shard")
    return sorted(map(tuple, points.collect()))


def _join_ranges(
    df: DataFrame, column: str, ranges: Sequence[tuple[int, ...]], *value_names: str
) -> DataFrame:
    """Range-join ``column`` to ``(start, stop, *values)`` tuples, adding the values as ``value_names`` columns.

    One equal-width bin per range turns this into a hash join with about two candidate ranges per row.
    """
    bin_size = max(stop for _, stop, *_ in ranges) // len(ranges) + 1
    ranges_df = df.sparkSession.range(1).select(
        F.explode(F.from_json(F.lit(json.dumps(ranges)), "array<array<long>>")).alias(
            "range"
        )
    )
    binned_ranges = ranges_df.selectExpr(
        *(
            f"range[{i}] AS {name}"
            for i, name in enumerate(["start", "stop", *value_names])
        ),
        f"explode(sequence(range[0] DIV {bin_size}L, range[1] DIV {bin_size}L)) AS cell",
    )
    in_range = F.expr(
        f"{column} DIV {bin_size}L = cell AND start <= {column} AND {column} < stop"
    )
    return df.join(F.broadcast(binned_ranges), in_range).drop("start", "stop", "cell")


def _count_rows_per_arc(df: DataFrame, ring: Sequence[tuple[int, int]]) -> list[int]:
    """Count the rows on the arc ending at each virtual node. The last entry counts the rows after the final node."""
    positions = [position for position, _ in ring]
    arcs = [
        (start, stop, arc)
        for arc, (start, stop) in enumerate(
            zip([0, *positions], [*positions, _RING_LENGTH])
        )
    ]
    counts = dict(
        _join_ranges(df.select("position"), "position", arcs, "arc")
        .groupBy("arc")
        .count()
        .collect()
    )
    return [counts.get(arc, 0) for arc in range(len(arcs))]


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _settle(
    arc_counts: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[tuple[int, ...]]:
    """Assign rank ranges to shards, returning ``(start, stop, shard, rank_to_slot, hops)`` tuples.

    ``rank_to_slot`` is the offset from a row's rank to its slot, and ``hops`` is the number of full nodes skipped.
    All rows try their own node before any tries the next, so no row is displaced by another's overflow.
    """
    pending, rank = [], 0
    for arc, num_rows in enumerate(arc_counts):
        pending.append(_RankRange(arc % len(node_shards), rank, num_rows))
        rank += num_rows
    loads = [0] * len(capacities)
    assignments = []
    hops = 0
    while pending:
        overflow = []
        for node, first_rank, num_rows in pending:
            shard = node_shards[node]
            num_assigned = min(num_rows, capacities[shard] - loads[shard])
            if num_assigned:
                assignments.append(
                    (
                        first_rank,
                        first_rank + num_assigned,
                        shard,
                        loads[shard] - first_rank,
                        hops,
                    )
                )
                loads[shard] += num_assigned
            if num_assigned < num_rows:
                overflow.append(
                    _RankRange(
                        (node + 1) % len(node_shards),
                        first_rank + num_assigned,
                        num_rows - num_assigned,
                    )
                )
        pending, hops = overflow, hops + 1
    return assignments


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    *,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, a zero-based ``slot`` within the shard, and ``hops``, the number of full nodes the row skipped.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. Without slack, counts differ by at
    most one; with it, fewer rows overflow and fewer move when shards are added.

    Null keys are hashed like any other. Rows with the same key get separate slots, ordered deterministically by
    content, and overflow normally, so a hot key cannot skew the shards. All input columns are kept, except those
    that share a name with an added column. They are all shuffled, so drop unneeded columns first.
    Empty input returns an empty DataFrame.
    """
    if (
        num_shards < 1
        or slack < 0
        or not 0 < num_shards * virtual_nodes <= MAX_RING_POINTS
    ):
        raise ValueError(
            f"A ring needs from 1 to {MAX_RING_POINTS} points, and slack cannot be negative"
        )
    ring = ring_points(df.sparkSession, num_shards, virtual_nodes)
    hashed = df.select(F.struct("*").alias("row"), ring_position(key).alias("position"))
    hashed = hashed.withColumn("content", F.xxhash64(F.col("row").cast("string")))
    ranked = with_running_aggregates(
        hashed, order=["position", "content"], rank=count_preceding()
    )

    arc_counts = _count_rows_per_arc(ranked, ring)
    assignments = _settle(
        arc_counts,
        [shard for _, shard in ring],
        _shard_capacities(sum(arc_counts), num_shards, slack),
    )
    assigned = _join_ranges(
        ranked, "rank", assignments or [(0,) * 5], "shard", "rank_to_slot", "hops"
    )
    added_cols = {
        "shard": "CAST(shard AS int)",
        "slot": "rank + rank_to_slot",
        "hops": "CAST(hops AS int)",
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_cols
    ]
    return assigned.select(
        *passthrough_cols,
        *(F.expr(expr).alias(name) for name, expr in added_cols.items()),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows as Parquet partitioned by shard, with files and rows in slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
