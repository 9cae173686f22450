"""Running aggregates and lag-style lookups that avoid sending a whole group or table to one task.

Spark processes each window partition in a single task. Here the rows are first range-partitioned
into blocks of roughly equal size, so a large group spans many blocks. Windows run within each block.
A group's partial aggregate at the end of one block is then carried into the next through a
carry-over table with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_many_to_one
from orderloom.operators.parallelism import task_count
from orderloom.session import checkpoint

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value``. ``merge`` combines an earlier partial result with a later one."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column | str, Column | str], Column]


def total_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def count_preceding() -> RunningAggregate:
    """Count the preceding rows."""
    return total_before(F.lit(1))


def last_preceding(value: Column | str) -> RunningAggregate:
    """Take the last non-null value among the preceding rows."""
    return RunningAggregate(
        value, partial(F.last, ignorenulls=True), lambda acc, x: F.coalesce(x, acc)
    )


def min_preceding(value: Column | str) -> RunningAggregate:
    """Take the minimum non-null value among the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def range_partition(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` and store each row's partition id in ``BLOCK_COLUMN``.

    Partition boundaries are sampled, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def with_running_aggregates(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[str],
    then_by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per keyword, aggregated over the strictly preceding rows of the same ``by`` group.

    ``order`` is ascending and must be unique within a group. Without ``by``, all rows form one group. The ``order``
    values are sampled to compute block boundaries, so wide columns that only break ties belong in ``then_by``.
    """
    partitioned_df = range_partition(df, *by, *order)
    order = [*order, *then_by]
    block_window = Window.partitionBy(BLOCK_COLUMN, *by).orderBy(*order)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_aggregates = {
        name: agg.aggregate(agg.value).over(preceding_window)
        for name, agg in aggregates.items()
    }
    is_last = F.isnull(F.lead(BLOCK_COLUMN).over(block_window))
    # The window's default hash partitioning would give some tasks several blocks and others none.
    balanced_df = partitioned_df.repartitionById(task_count(df), BLOCK_COLUMN)
    blocks = checkpoint(
        balanced_df.withColumns({**block_aggregates, "_is_last": is_last})
    )

    # Only a block's last group can continue into the next block, so there is one carry-over row per block.
    end_state = F.struct(
        *by,
        *(agg.merge(name, agg.value).alias(name) for name, agg in aggregates.items()),
    )
    block_ends = (
        blocks.filter("_is_last")
        .groupBy(BLOCK_COLUMN)
        .agg(F.max_by(end_state, F.struct(*by, *order)).alias("end"))
    )
    cumulative_window = Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    carry_overs = block_ends.select(BLOCK_COLUMN, "end.*").select(
        F.lead(BLOCK_COLUMN).over(Window.orderBy(BLOCK_COLUMN)).alias(BLOCK_COLUMN),
        *by,
        *(
            agg.aggregate(name).over(cumulative_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return (
        join_many_to_one(blocks, F.broadcast(carry_overs), [BLOCK_COLUMN, *by], "left")
        .withColumns(
            {
                name: agg.merge(f"_carried_{name}", name)
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns, *aggregates)
    )
