"""A size-bounded Bloom filter for key sets that are too large to broadcast.

This is a split-block filter (Putze, Sanders and Singler, 2007) stored as a table. A key's hash selects one row of
eight words and one bit in each word. It is built with an aggregation and probed with a broadcast join, so the probe
side is not shuffled. There are no false negatives, but false positives are possible, so an exact join must follow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import checkpoint_to_parquet

# Gives a false positive rate of about 1 in 10,000.
BITS_PER_KEY = 24
# Upper limit when the probe side is much larger than the key set. Gives a false positive rate of 1 in 20 million.
MAX_BITS_PER_KEY = 96
# Size cap, reached at 45 million keys. The false positive rate is about 1 in 140 at 100 million keys and
# close to 100% at a billion.
MAX_FILTER_BYTES = 128 * 2**20

_KEYS_PER_FALSE_POSITIVE = 10
_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_HELPER_COLUMNS = (
    "_key_hash",
    "_wanted_block",
    "_bit_hash",
    "_filter_block",
    *_WORD_COLUMNS,
)


def _bit(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bit_hash, {6 * word}) & 63))"


def filter_capacity() -> int:
    """Return the maximum number of keys a filter can hold before its false positive rate degrades."""
    return 8 * MAX_FILTER_BYTES // BITS_PER_KEY


def false_positive_rate(bits_per_key: int) -> float:
    """Return the expected false positive rate, modelling the number of keys per block as Poisson distributed."""
    mean = _BLOCK_BITS / bits_per_key
    return sum(
        math.exp(key_count * math.log(mean) - mean - math.lgamma(key_count + 1))
        * (1 - (63 / 64) ** key_count) ** len(_WORD_COLUMNS)
        for key_count in range(2 * _BLOCK_BITS)
    )


def _bits_per_key(keys: int, strangers: int) -> int:
    candidate_bits = range(BITS_PER_KEY, MAX_BITS_PER_KEY, 8)
    sufficient_bits = (
        bits
        for bits in candidate_bits
        if _KEYS_PER_FALSE_POSITIVE * false_positive_rate(bits) * strangers <= keys
    )
    return next(sufficient_bits, MAX_BITS_PER_KEY)


class BloomFilter:
    """Bloom filter over the ``keys`` of ``stored``, which is read twice. Null and duplicate keys are supported.

    Equal numbers of different types hash differently, so ``probe_df`` is needed, but only to determine
    a common type for each key.

    At a fixed rate, false positives from a large probe side would outnumber the keys. Given ``strangers``, the expected
    number of non-matching rows, the filter grows to allow only one false positive per ten keys, up to its size limits.
    """

    def __init__(
        self,
        stored: DataFrame,
        keys: Sequence[str],
        probe_df: DataFrame,
        strangers: int = 0,
    ):
        key_types = stored.select(*keys).union(probe_df.select(*keys)).dtypes
        self._key_hash = F.xxhash64(
            *(F.col(key).cast(dtype) for key, dtype in key_types)
        )
        key_count = stored.count()
        total_bits = min(
            _bits_per_key(key_count, strangers) * key_count, 8 * MAX_FILTER_BYTES
        )
        self.blocks = max(1, math.ceil(total_bits / _BLOCK_BITS))
        word_aggs = (
            F.expr(f"bit_or({_bit(index)}) AS {word}")
            for index, word in enumerate(_WORD_COLUMNS)
        )
        self._table = checkpoint_to_parquet(
            self._hashed(stored)
            .groupBy(F.col("_wanted_block").alias("_filter_block"))
            .agg(*word_aggs)
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        hash_columns = {
            "_wanted_block": F.pmod("_key_hash", F.lit(self.blocks)),
            "_bit_hash": F.xxhash64("_key_hash"),
        }
        return rows.withColumn("_key_hash", self._key_hash).withColumns(hash_columns)

    def _probe(self, rows: DataFrame, how: str, *extra_columns: Column) -> DataFrame:
        all_bits_set = " AND ".join(
            f"({word} & {_bit(index)}) <> 0" for index, word in enumerate(_WORD_COLUMNS)
        )
        condition = F.expr(f"_wanted_block = _filter_block AND {all_bits_set}")
        return (
            self._hashed(rows)
            .join(F.broadcast(self._table), condition, how)
            .select("*", *extra_columns)
            .drop(*_HELPER_COLUMNS)
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the set, including false positives."""
        return self._probe(rows, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose keys are definitely not in the set."""
        return self._probe(rows, "left_anti")

    def marking(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a boolean ``column`` indicating whether each row passes the filter."""
        return self._probe(rows, "left", F.isnotnull("_filter_block").alias(column))
