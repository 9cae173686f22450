"""Deterministic surrogate ids that need no sequence or row sort and are stable across task retries.

An id is a floor plus the row's offset, which is derived from its position, such as its index in a feed.
Positions are grouped into blocks of 2**32. Gaps within a block are preserved and gaps between blocks
are skipped, so an outlier position consumes one id rather than the whole range before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_many_to_one
from orderloom.operators.ordered import with_running_aggregates, total_before

MAX_ID = 2**63 - 1
# Maximum number of blocks inlined in the query plan. Above this, a lookup table join gives the same offsets.
MAX_LISTED_BLOCKS = 1000

# Block 0 is centred on position 0.
_BLOCK_EXPR = "shiftright(shiftright(CAST(`{}` AS long), 31) + 1, 1)"
# Positive ids are aggregated into 2**12 equal-width buckets.
_PART_BITS = 51


@dataclass(frozen=True)
class Positions:
    """A position ``column`` that is unique per row, and the ``span`` of its offsets.

    ``with_origin`` adds the ``lowest`` position and starting ``offset`` of each row's block.
    """

    column: str
    span: int
    with_origin: Callable[[DataFrame], DataFrame]

    @classmethod
    def measure(cls, rows: DataFrame, column: str) -> Positions:
        """Compute offsets for the blocks that ``rows`` occupy, so ids can be assigned to any subset of the rows."""
        block_expr = _BLOCK_EXPR.format(column)
        blocks = rows.groupBy(F.expr(block_expr).alias("_id_block")).agg(
            F.min(column).alias("lowest"),
            (F.max(column) - F.min(column) + 1).alias("width"),
        )
        collected_blocks = blocks.orderBy("lowest").head(MAX_LISTED_BLOCKS + 1)
        if len(collected_blocks) > MAX_LISTED_BLOCKS:
            block_offsets = with_running_aggregates(
                blocks, order=["lowest"], offset=total_before("width")
            )
            origins_df = block_offsets.selectExpr(
                "_id_block", "struct(lowest, offset) AS _origin"
            )

            def join_origins(df: DataFrame) -> DataFrame:
                return join_many_to_one(
                    df.withColumn("_id_block", F.expr(block_expr)),
                    origins_df,
                    "_id_block",
                ).drop("_id_block")

            return cls(
                column, block_offsets.agg(F.sum("width")).first()[0], join_origins
            )

        *offsets, span = accumulate(
            (width for _, _, width in collected_blocks), initial=0
        )
        map_entries = ", ".join(
            f"{block_id}L, named_struct('lowest', {lowest}L, 'offset', {offset}L)"
            for (block_id, lowest, _), offset in zip(
                collected_blocks or [(0, 0, 0)], offsets or [0]
            )
        )
        return cls(
            column,
            span,
            lambda df: df.withColumn(
                "_origin", F.expr(f"map({map_entries})[{block_expr}]")
            ),
        )


def with_new_ids(
    rows: DataFrame, positions: Positions, ceiling: int = MAX_ID, **floors: int
) -> DataFrame:
    """Add one unique id column per keyword argument, with values above its floor and at most ``ceiling``.

    Ids depend only on the data, so they are stable across reruns and task retries.
    """
    if positions.span > (available_ids := ceiling - max(floors.values())):
        raise OverflowError(
            f"Only {available_ids} ids are left for {', '.join(floors)}"
        )
    offset = F.col(positions.column) - F.col("_origin.lowest") + F.col("_origin.offset")
    id_columns = {name: offset + floor + 1 for name, floor in floors.items()}
    return positions.with_origin(rows).withColumns(id_columns).drop("_origin")


def find_widest_unused_range(rows: DataFrame, column: str) -> tuple[int, int]:
    """Return the exclusive floor and inclusive ceiling of a large range of positive ids unused by ``column``.

    This is the widest such range, unless ids are so evenly distributed that no gap covers 1/4096 of the id space.
    """
    buckets = rows.filter(F.col(column) > 0).groupBy(F.shiftright(column, _PART_BITS))
    used_ranges = sorted(buckets.agg(F.min(column), F.max(column)).collect())
    floors = [0, *(max_id for _, _, max_id in used_ranges)]
    ceilings = [*(min_id - 1 for _, min_id, _ in used_ranges), MAX_ID]
    return max(zip(floors, ceilings), key=lambda bounds: bounds[1] - bounds[0])
