"""Key salting for skewed joins, which distributes the rows of a hot join key across many tasks.

Each row of a hot key gets one of several salts, and the single matching row on the other side is replicated
once per salt. Joining on key and salt then returns exactly the same rows as joining on the key. Sampling
affects only the partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.parallelism import estimate_size_bytes, shuffle_partitions

SALT_COLUMN = "_salt"
# Smaller inputs are cheap to process even in a single task.
MIN_SALTED_BYTES = 2 * 2**20
SAMPLED_SHARE = 0.01
# A key with fewer occurrences in the sample may look hot because of sampling noise.
MIN_SIGHTINGS = 30
# Any further key has under 0.1% of the rows, and is left to adaptive query execution.
MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """The number of ``salts`` for each hot value of ``key_hash``, a SQL expression over the key columns."""

    key_hash: str
    row_id: str
    salts: Mapping[int, int]

    def scatter(self, skewed_df: DataFrame) -> DataFrame:
        """Assign each row a salt derived from ``row_id``, so partitioning is deterministic across task retries."""
        return skewed_df.withColumn(
            SALT_COLUMN, F.expr(f"pmod(hash(`{self.row_id}`), {self._salt_count})")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return lookup_df.withColumn(
            SALT_COLUMN, F.expr(f"explode(sequence(0, {self._salt_count} - 1))")
        )

    @property
    def _salt_count(self) -> str:
        hashes = ", ".join(f"{key}L" for key in self.salts)
        map_entries = ", ".join(f"{key}L, {count}" for key, count in self.salts.items())
        return (
            f"if({self.key_hash} IN ({hashes}), map({map_entries})[{self.key_hash}], 1)"
        )


def find_hot_keys(rows: DataFrame, keys: Sequence[str], row_id: str) -> HotKeys | None:
    """Return the keys that would each fill over half a shuffle partition, or None if there are none.

    ``row_id`` distinguishes rows with the same key. This scans ``rows``, so it should come directly from storage.
    """
    if estimate_size_bytes(rows) < MIN_SALTED_BYTES:
        return None
    dtypes = dict(rows.dtypes)
    # Equal numbers of different types hash differently, so cast both sides of the join to the same type.
    key_hash = (
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    # Unlike sample(), a filter is pushed down below any key-cleaning expressions.
    sample = rows.filter(F.xxhash64(row_id).between(0, int(SAMPLED_SHARE * 2**64)))
    counts_df = sample.selectExpr(f"{key_hash} AS key").rollup("key").count()
    key_counts = dict(
        counts_df.filter(F.col("count") >= MIN_SIGHTINGS)
        .orderBy(F.desc("count"))
        .head(MAX_HOT_KEYS + 1)
    )
    # The rollup's grand total is the row with a null key.
    rows_per_partition = key_counts.pop(None, 0) / shuffle_partitions(rows)
    salts = {
        key: min(math.ceil(_SALTS_PER_PARTITION * count / rows_per_partition), count)
        for key, count in key_counts.items()
        if 2 * count > rows_per_partition
    }
    return HotKeys(key_hash, row_id, salts) if salts else None
