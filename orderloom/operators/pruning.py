"""Data-skipping filters that prune files and row groups containing none of a batch's keys.

A batch's keys are mostly recent, but one standing order or resent old record would stretch a single min/max
range over the whole table. Several ranges are used instead, excluding the gaps between key clusters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import groupby, takewhile
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32

_MAX_PREFIX_LENGTH = 20
_KEY_SAMPLE_SIZE = 4096
_INTEGER_TYPES = ("int", "bigint")
# A gap of up to this fraction of the next range prunes too little to justify extra comparisons on every row.
_GAP_MERGE_THRESHOLD = 0.5


def _merge_nearby_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for lower, upper in sorted(ranges):
        if merged and lower - merged[-1][1] <= _GAP_MERGE_THRESHOLD * (upper - lower):
            merged[-1] = (merged[-1][0], max(merged[-1][1], upper))
        else:
            merged.append((lower, upper))
    return merged


def compute_key_ranges(
    df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[tuple[Column, Column]]:
    """Return up to ``max_ranges`` pairs of literal bounds that cover all non-null keys.

    Keys are clustered by the longest string prefix that stays within that limit. Nearby integer ranges
    are merged.
    """
    key_type = dict(df.dtypes)[key]
    key_string = F.col(key).cast("string")
    if key_type in _INTEGER_TYPES:
        key_string = F.lpad(key_string, _MAX_PREFIX_LENGTH, "0")
    keys_df = df.filter(F.isnotnull(key)).select(
        F.col(key).alias("key"), key_string.substr(1, _MAX_PREFIX_LENGTH).alias("text")
    )
    # A prefix too granular for the sample is too granular for all keys, and grouping by it would shuffle every key.
    sample = [row.text for row in keys_df.select("text").head(_KEY_SAMPLE_SIZE)]
    prefix_length = max(
        n
        for n in range(_MAX_PREFIX_LENGTH + 1)
        if len({value[:n] for value in sample}) <= max_ranges
    )
    clusters = (
        keys_df.groupBy(F.col("text").substr(1, prefix_length).alias("text"))
        .agg(F.min("key").alias("lowest"), F.max("key").alias("highest"))
        .withColumn("_length", F.explode(F.sequence(F.lit(0), F.lit(prefix_length))))
        .groupBy("_length", F.left("text", "_length"))
        .agg(
            F.min("lowest").cast("string").alias("lowest"),
            F.max("highest").cast("string").alias("highest"),
        )
        .orderBy("_length")
        .head((_MAX_PREFIX_LENGTH + 1) * max_ranges + 1)
    )
    levels = (list(level) for _, level in groupby(clusters, attrgetter("_length")))
    *_, finest_level = [], *takewhile(lambda level: len(level) <= max_ranges, levels)
    ranges = [(cluster.lowest, cluster.highest) for cluster in finest_level]
    if key_type in _INTEGER_TYPES:
        ranges = _merge_nearby_ranges(
            (int(lower), int(upper)) for lower, upper in ranges
        )
    return [
        (F.lit(lower).cast(key_type), F.lit(upper).cast(key_type))
        for lower, upper in ranges
    ]


def in_ranges(column: str, ranges: Iterable[tuple[Column, Column]]) -> Column:
    """Build a predicate that matches any of the ranges and that Spark can push down to a Parquet scan."""
    ranges = list(ranges)
    in_any_range = reduce(
        or_, (F.col(column).between(*bounds) for bounds in ranges), F.lit(False)
    )
    if len(ranges) < 2:
        return in_any_range
    # Checking the overall bounds first eliminates most rows of a table with a long history.
    lower_bounds, upper_bounds = zip(*ranges)
    return (
        F.col(column).between(F.least(*lower_bounds), F.greatest(*upper_bounds))
        & in_any_range
    )
