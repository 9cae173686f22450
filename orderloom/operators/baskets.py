"""Exact frequent item pair mining that avoids enumerating every pair in every basket.

* Items below the minimum support cannot be in a frequent pair and are pruned first. This bounds basket
  size by the number of frequent items, regardless of the basket's original row count.
* A frequent pair occurs in at least ``min_support`` baskets, so excluding any ``min_support - 1`` cannot hide it.
  The largest baskets therefore skip candidate generation and are tracked in a per-item bitmask instead.
* Identical baskets are deduplicated with a count, and pairs are pre-aggregated in the task that generates them.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_many_to_one
from orderloom.operators.parallelism import spread
from orderloom.session import checkpoint, checkpoint_to_parquet

_MASK_BITS = 64
_ITEMS_PER_PART = 16


def generate_item_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each basket's sorted ``items`` into pairs, keeping ``copies``. Large baskets are split across tasks."""
    chunks = baskets.selectExpr(
        "*", f"explode(sequence(0, size(items) - 1, {_ITEMS_PER_PART})) AS skipped"
    )
    return (
        spread(chunks, "items", "skipped")
        .selectExpr(
            "*",
            f"posexplode(slice(items, skipped + 1, {_ITEMS_PER_PART})) AS (position, item_a)",
        )
        .selectExpr(
            "item_a",
            "explode(slice(items, skipped + position + 2, size(items))) AS item_b",
            "copies",
        )
    )


def frequent_pairs(
    rows: DataFrame, min_support_ratio: Fraction, min_baskets: int = 2
) -> DataFrame:
    """Find item pairs that meet the minimum support, given rows with an integer ``basket`` and an ``item``.

    Returns ``item_a < item_b``, the basket counts for the pair (``both``) and for each item (``baskets_a`` and
    ``baskets_b``), and ``lift``: the ratio of observed co-occurrence to that expected under independence.
    """
    basket_items = checkpoint(rows.select("basket", "item").distinct())
    basket_sizes = checkpoint(basket_items.groupBy("basket").count())
    basket_count = basket_sizes.count()
    min_support = max(min_baskets, math.ceil(basket_count * min_support_ratio))
    largest_baskets = [
        row.basket
        for row in basket_sizes.orderBy(F.desc("count"), "basket").head(
            min(min_support - 1, _MASK_BITS)
        )
    ]
    basket_items = basket_items.withColumn(
        "bit",
        F.array_position(F.lit(largest_baskets).cast("array<long>"), F.col("basket")),
    )

    frequent_items = checkpoint_to_parquet(
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.expr("bit_or(if(bit > 0, shiftleft(1L, int(bit) - 1), 0L)) AS mask"),
        )
        .filter(F.col("baskets") >= min_support)
    )
    distinct_baskets = (
        join_many_to_one(
            basket_items.filter("bit = 0"),
            frequent_items,
            "item",
            "left_semi",
            row_id="basket",
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )
    pairs = (
        generate_item_pairs(distinct_baskets)
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("unmasked"))
        .filter(F.col("unmasked") >= min_support - len(largest_baskets))
    )
    for side in "ab":
        pairs = join_many_to_one(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}", f"mask_{side}"),
            f"item_{side}",
        )
    return (
        pairs.selectExpr(
            "item_a",
            "item_b",
            "unmasked + bit_count(mask_a & mask_b) AS both",
            "baskets_a",
            "baskets_b",
        )
        .filter(F.col("both") >= min_support)
        .withColumn(
            "lift",
            F.expr(
                f"double(`both`) * {basket_count} / (double(baskets_a) * baskets_b)"
            ),
        )
    )
