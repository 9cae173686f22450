"""Joins that stay parallel under key skew.

Skew is handled in two ways. Given a ``row_id``, a column that distinguishes rows with the same key, a join
salts the hottest keys regardless of session settings. Adaptive query execution (AQE) splits the rest.

When one side is too large to broadcast, a Bloom filter of its keys can be broadcast instead, so that
only the rows that pass the filter are shuffled for the exact join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.membership import BloomFilter, filter_capacity
from orderloom.operators.parallelism import is_auto_broadcastable, estimate_size_bytes
from orderloom.operators.pruning import in_ranges, compute_key_ranges
from orderloom.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys
from orderloom.session import checkpoint, checkpoint_to_parquet

BROADCAST_LIMIT_BYTES = 32 * 2**20
SMALL_TABLE_BYTES = 8 * 2**20

# Deliberately low, so that row counts derived from file size are overestimates.
_STORED_ROW_BYTES = 4


class ForeignKey:
    """Foreign key ``key`` of the materialised table ``children``, where ``row_id`` distinguishes rows sharing a key.

    Joins any DataFrame derived from that table that still has both columns. Hot keys are detected
    once, on the source table, so detection does not evaluate the derived DataFrame.
    """

    def __init__(self, children: DataFrame, key: str, row_id: str):
        self._children = children
        self._key = key
        self._row_id = row_id

    @cached_property
    def _hot(self) -> HotKeys | None:
        return find_hot_keys(self._children, [self._key], self._row_id)

    def join_parents(
        self, rows: DataFrame, parents: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``parents``, which must be unique by key. ``how`` is ``inner`` or a left join type."""
        if is_auto_broadcastable(parents) or self._hot is None:
            return rows.join(parents, self._key, how)
        return (
            self._hot.scatter(rows)
            .join(self._hot.replicate(parents), [self._key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def join_children(self, parents: DataFrame, rows: DataFrame) -> DataFrame:
        """Left join ``parents`` to their child ``rows``.

        The right side of a left join cannot be split, so with hot keys this runs as an inner join
        unioned with the unmatched parents.
        """
        if self._hot is None:
            return parents.join(rows, self._key, "left")
        return union_all(
            [self.join_parents(rows, parents), anti_join(parents, rows, self._key)]
        )


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_many_to_one(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has at most one row per key, using null-safe equality.

    Pass ``row_id`` only if ``rows`` is cheap to re-read, because it is sampled for hot keys. Otherwise,
    ``like`` can supply a materialised DataFrame with the same keys to sample instead.

    AQE splits a skewed key only if both inputs come directly from a shuffle and no downstream operator
    relies on the join's partitioning. With ``=``, an aggregation on the same key before or after the
    join prevents this. Null-safe equality partitions by different expressions, so the join always
    gets its own shuffles and can always be split.
    """
    keys = _as_list(keys)
    sample_source = rows if like is None else like
    if (
        row_id
        and not is_auto_broadcastable(lookup_df)
        and (hot_keys := find_hot_keys(sample_source, keys, row_id))
    ):
        return join_many_to_one(
            hot_keys.scatter(rows),
            hot_keys.replicate(lookup_df),
            [*keys, SALT_COLUMN],
            how,
        ).drop(SALT_COLUMN)
    key_aliases = {key: f"_one_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    rows: DataFrame, other: DataFrame, *keys: str, row_id: str | None = None
) -> DataFrame:
    """Return the rows whose key exists in ``other``. Either side may contain duplicate keys."""
    return join_many_to_one(
        rows, other.select(*keys).distinct(), keys, "left_semi", row_id
    )


def anti_join(
    rows: DataFrame, other: DataFrame, *keys: str, row_id: str | None = None
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Either side may contain duplicate keys."""
    return join_many_to_one(
        rows, other.select(*keys).distinct(), keys, "left_anti", row_id
    )


def filter_multi_value_groups(
    rows: DataFrame, keys: Sequence[str], column: str, row_id: str
) -> DataFrame:
    """Return the rows of groups with more than one distinct value of ``column``.

    Adds ``group_id``, the group's minimum ``row_id``, which is cheaper to shuffle and sort than the keys.
    """
    rows = checkpoint_to_parquet(rows)
    groups = rows.groupBy(*keys).agg(
        F.min(row_id).alias("group_id"),
        (F.min(column) < F.max(column)).alias("is_mixed"),
    )
    return join_many_to_one(
        rows,
        checkpoint_to_parquet(groups.filter("is_mixed").drop("is_mixed")),
        keys,
        row_id=row_id,
    )


def resolve_natural_key(
    rows: DataFrame,
    parents: DataFrame,
    natural_key: str,
    id_column: str,
    row_id: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Resolve a natural key to the parent's id.

    Adds ``id_column`` and ``match_count``, the number of parents with that key. The id is null
    unless there is exactly one match.
    """
    matches = parents.groupBy(natural_key).agg(
        F.expr(f"if(count(*) = 1, min({id_column}), NULL) AS {id_column}"),
        F.expr("count(*) AS match_count"),
    )
    return join_many_to_one(rows, matches, natural_key, "left", row_id, like).fillna(
        {"match_count": 0}
    )


def _total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size, which compressed file size does not reflect."""
    row_bytes = F.lit(16 * len(rows.columns)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            # A nested value is at most eight times the size of its string representation.
            row_bytes += 8 * F.zeroifnull(
                F.octet_length(F.col(name).cast("string"))
            ).cast("long")
    return F.zeroifnull(F.sum(row_bytes))


def fits_broadcast(stored: DataFrame) -> bool:
    """Check whether a materialised table fits ``BROADCAST_LIMIT_BYTES``. Skips the scan if its files are larger."""
    if estimate_size_bytes(stored) > BROADCAST_LIMIT_BYTES:
        return False
    return stored.agg(_total_bytes(stored)).first()[0] <= BROADCAST_LIMIT_BYTES


def exceeds_filter_capacity(stored: DataFrame) -> bool:
    """Check whether a materialised key table exceeds the Bloom filter capacity. Skips the count for small tables."""
    return not is_small(stored) and stored.count() > filter_capacity()


def broadcast_join_if_fits(
    rows: DataFrame,
    stored: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Run ``join_many_to_one`` against a materialised table, broadcasting it if it fits to avoid shuffling ``rows``."""
    if fits_broadcast(stored):
        return join_many_to_one(rows, F.broadcast(stored), keys, how)
    return join_many_to_one(rows, stored, keys, how, row_id)


def bloom_join(
    wide_df: DataFrame,
    stored: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Join like ``broadcast_join_if_fits``, for rows that are expensive to shuffle and mostly unmatched.

    If ``stored`` cannot be broadcast, only the rows that pass a Bloom filter of its keys are shuffled. A left or anti
    join then scans ``wide_df`` a second time for the remaining rows.
    """
    if fits_broadcast(stored):
        return join_many_to_one(wide_df, F.broadcast(stored), keys, how)
    bloom_filter = BloomFilter(stored, _as_list(keys), wide_df)
    joined = join_many_to_one(bloom_filter.passing(wide_df), stored, keys, how, row_id)
    return (
        joined
        if how in ("inner", "left_semi")
        else union_all([joined, bloom_filter.failing(wide_df)])
    )


def bloom_anti_join(
    wide_df: DataFrame,
    listed: DataFrame,
    keys: str | Sequence[str],
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Anti join against the materialised table ``listed`` without shuffling the dropped rows or most of the others.

    If ``listed`` cannot be broadcast, a Bloom filter of it is used instead. False positives are identified up front
    from the key columns alone. ``all_keys`` can supply the keys of ``wide_df`` from a narrower table.
    """
    keys = _as_list(keys)
    listed = listed.select(*keys)
    if fits_broadcast(listed):
        return join_many_to_one(wide_df, F.broadcast(listed), keys, "left_anti")
    bloom_filter = BloomFilter(listed, keys, wide_df)
    candidate_keys = bloom_filter.passing(
        (wide_df if all_keys is None else all_keys).select(*keys)
    ).distinct()
    false_positives = checkpoint_to_parquet(
        anti_join(candidate_keys, listed, *keys).withColumn("_is_mistaken", F.lit(True))
    )
    flagged_df = bloom_join(
        bloom_filter.marking(wide_df, "_is_suspect"), false_positives, keys, "left"
    )
    return flagged_df.filter("NOT _is_suspect OR _is_mistaken").drop(
        "_is_suspect", "_is_mistaken"
    )


def join_to_small(
    table: DataFrame,
    small_df: DataFrame,
    key: str,
    how: str = "inner",
    row_id: str | None = None,
    few_row_id: str | None = None,
) -> DataFrame:
    """Join a materialised table to a flat DataFrame that is usually small. ``how`` is ``inner`` or ``left_semi``.

    The result matches ``join_many_to_one`` at any size, so the join is null-safe. Pass ``row_id`` if ``table``
    has duplicate keys or, for an inner join, ``few_row_id`` if ``small_df`` does.

    Spark estimates the size of a filtered or joined result from its inputs, and would shuffle the whole table
    before discovering that few rows remain. For a large table, ``small_df`` is therefore computed and measured
    first. Its keys prune the scan, and it is broadcast if it fits the limit. Otherwise a Bloom filter of its
    keys is broadcast, so shuffle volume still scales with ``small_df`` rather than with ``table``.
    """
    if is_small(table):
        return join_many_to_one(table, small_df, key, how)

    if small_df.inputFiles():
        small_df = checkpoint(small_df)
    size_bytes, has_null_key = small_df.agg(
        _total_bytes(small_df), F.count_if(F.isnull(key)) > 0
    ).first()
    table = table.filter(
        in_ranges(key, compute_key_ranges(small_df, key))
        | (F.isnull(key) & F.lit(has_null_key))
    )
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return join_many_to_one(table, F.broadcast(small_df), key, how)
    table = BloomFilter(
        small_df,
        [key],
        table,
        strangers=estimate_size_bytes(table) // _STORED_ROW_BYTES,
    ).passing(table)
    if few_row_id:
        return join_many_to_one(small_df, table, key, how, few_row_id).select(
            *table.columns, *small_df.drop(key).columns
        )
    return join_many_to_one(table, small_df, key, how, row_id)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, row_id: str | None = None
) -> DataFrame:
    """Return the rows of a materialised table whose key exists in ``batch``, which is usually much smaller."""
    return join_to_small(table, batch.select(key).distinct(), key, "left_semi", row_id)


def is_small(table: DataFrame) -> bool:
    """Check whether a materialised table is small enough that avoiding a shuffle is not worth the overhead."""
    return estimate_size_bytes(table) <= SMALL_TABLE_BYTES


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
