"""Deduplication by key, and update and upsert operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    anti_join,
    is_small,
    join_many_to_one,
    filter_by_batch_keys,
)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*value_columns), order).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` per key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` per key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def update_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Overwrite the shared columns of matching ``target`` rows with values from ``source``, including nulls.

    ``source`` must have one row per key; ``target`` may have several, distinguished by ``row_id``.
    """
    shared_columns = [
        name for name in source.columns if name in target.columns and name not in keys
    ]
    updates = source.select(*keys, F.struct(*shared_columns).alias("_update"))
    update_exprs = {
        name: F.expr(f"if(_update IS NULL, `{name}`, _update.`{name}`)")
        for name in shared_columns
    }
    return (
        join_many_to_one(target, updates, keys, "left", row_id)
        .withColumns(update_exprs)
        .drop("_update")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    row_id: str | None = None,
) -> DataFrame:
    """Update existing keys and insert new ones. Existing rows retain their ``keep`` columns, such as an id."""
    inserts = anti_join(source, target, *keys).select(*target.columns)
    return update_matching(target, source.drop(*keep), keys, row_id).unionByName(
        inserts
    )


def rows_to_insert(
    target: DataFrame, source: DataFrame, key: str, order: Column | str
) -> DataFrame:
    """Return the first ``source`` row for each key that is not in ``target``."""
    existing_keys = target.select(key)
    if not is_small(existing_keys):
        existing_keys = filter_by_batch_keys(existing_keys, source, key).distinct()
    return first_per_key(source, [key], order).join(existing_keys, key, "left_anti")
