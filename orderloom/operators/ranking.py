"""Exact ranks and order statistics. Tied values are pre-aggregated to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_many_to_one
from orderloom.operators.ordered import (
    count_preceding,
    with_running_aggregates,
    total_before,
)


def nth_highest(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the n-th highest distinct value as one row, or no rows if there are fewer than ``n``."""
    return df.select(column).distinct().orderBy(F.desc(column)).offset(n - 1).limit(1)


def with_rank(
    df: DataFrame,
    value_column: str,
    rank_column: str,
    *,
    by: Sequence[str] = (),
    dense: bool = False,
    row_id: str | None = None,
) -> DataFrame:
    """Add ``rank_column``, the 1-based rank by descending ``value_column``, or the dense rank if ``dense``.

    ``row_id`` distinguishes tied rows, so that a very frequent value can be salted.
    """
    value_counts = (
        df.groupBy(*by, value_column)
        .count()
        .withColumn("_descending", -F.col(value_column))
    )
    ranked = with_running_aggregates(
        value_counts,
        by=by,
        order=["_descending"],
        _above=count_preceding() if dense else total_before("count"),
    )
    ranks = ranked.select(*by, value_column, (F.col("_above") + 1).alias(rank_column))
    return join_many_to_one(df, ranks, [*by, value_column], row_id=row_id)


def lower_medians(
    histogram: DataFrame, by: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Return each group's exact ``median`` (the lower one for an even count) and ``size``.

    ``histogram`` has one row per group and value, with its frequency in ``count_column``.
    """
    cumulative = with_running_aggregates(
        histogram, by=by, order=[value_column], _below=total_before(count_column)
    )
    group_sizes = cumulative.groupBy(*by).agg(F.sum(count_column).alias("size"))
    contains_median = f"2 * _below < size AND size <= 2 * (_below + `{count_column}`)"
    medians = join_many_to_one(cumulative, group_sizes, by, row_id=value_column).filter(
        contains_median
    )
    return medians.select(*by, F.col(value_column).alias("median"), "size")
