"""Planner size estimates, and repartitioning for steps whose cost is not reflected in their input size."""

from pyspark.sql import DataFrame

from orderloom.sources.files import count_row_groups

_MEGABYTE = 2**20
_MAX_REPARTITION_BYTES = 1024 * _MEGABYTE
_FILE_COUNT_THRESHOLD = 4
# Compressed input size that justifies a separate task when all rows (heavy) or only some (light) are expensive.
HEAVY_TASK_BYTES = _MEGABYTE // 2
LIGHT_TASK_BYTES = 2 * _MEGABYTE


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for stored tables is their total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at one task per core or per megabyte, whichever is more."""
    max_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MEGABYTE,
    )
    return min(shuffle_partitions(df), max_tasks)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input, and would give such a step too few.
    """
    return df.repartition(task_count(df), *keys)


def ensure_parallelism(
    df: DataFrame, key: str, task_bytes: int = HEAVY_TASK_BYTES
) -> DataFrame:
    """Repartition a medium-sized table before expensive per-row work if its scan would leave most cores idle.

    A Parquet row group is read by a single task. A table with enough row groups is returned unchanged
    to avoid an unnecessary shuffle.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // task_bytes)
    if num_tasks <= 2 or size_bytes > _MAX_REPARTITION_BYTES:
        return df
    files = df.inputFiles()
    if not 0 < len(files) < _FILE_COUNT_THRESHOLD or not all(
        path.endswith(".parquet") for path in files
    ):
        return df
    num_row_groups = sum(count_row_groups(spark, path) for path in files)
    return df.repartition(num_tasks, key) if num_tasks > 2 * num_row_groups else df
