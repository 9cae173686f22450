"""Stream feed files into a warehouse with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.schema import FEED
from orderloom.session import (
    STREAM_STATE_SETTINGS,
    checkpoint,
    released_afterwards,
    temporary_settings,
)
from orderloom.sources.warehouse import Transaction, Warehouse
from orderloom.streaming.backlog import Backlog

# Maximum Parquet bytes read from an inbox per micro-batch. Remaining files are deferred to the next batch.
BATCH_BYTES = 4 * 2**30

# A streaming query copies its session's settings on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies ``transform`` to the stream and writes each micro-batch with ``merge``.

    If ``transform`` aggregates, Spark's state store keeps the aggregate, and a batch holds the current
    row of each key that it updated. Such a job must set ``stateful``. ``reads`` lists the job's input
    feed columns, and each batch is applied inside the context manager returned by ``around``.
    """

    name: str
    transform: Callable[[DataFrame], DataFrame]
    merge: Callable[[Transaction, DataFrame], object]
    stateful: bool = False
    reads: Sequence[str] = tuple(FEED.columns)
    around: Callable[[Warehouse], AbstractContextManager] = nullcontext


def read_feed_stream(
    spark: SparkSession, inbox_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet feed files recursively from ``inbox_dir``, oldest first and in size-limited micro-batches."""
    rate_limit_options = (
        {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    )
    return (
        spark.readStream.schema(FEED.schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(inbox_dir)
    )


def start(
    job: StreamJob,
    warehouse: Warehouse,
    stream_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job. Without a ``trigger_interval``, it processes the available data and stops.

    The checkpoint is stored inside the warehouse. A batch that Spark replays after a crash is recognised by
    its batch ID and changes no table. State is kept on disk, unless the session is configured otherwise.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if job.stateful:
            # Materialising the batch advances the state store exactly once, even for a replayed batch.
            batch_df = checkpoint(batch_df)
        # A stateful stream disables adaptive query execution in its session, but the merge's joins need it.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            with released_afterwards(spark), job.around(warehouse):
                warehouse.apply_once(
                    job.name, batch_id, lambda txn: job.merge(txn, batch_df)
                )

    spark = stream_df.sparkSession
    # Backfill chunks are already size-limited, and splitting them further would break their ordering.
    backfill_df = read_feed_stream(
        spark, Backlog(warehouse, job.name).open_outlet(), batch_bytes=None
    )
    feed_df = stream_df.select(*job.reads).union(backfill_df.select(*job.reads))
    writer = (
        job.transform(feed_df)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STREAM_STATE_SETTINGS.items()
        }
        with temporary_settings(spark, settings):
            return writer.start(
                checkpointLocation=f"{warehouse.root}/_streams/{job.name}"
            )


def process_available_files(
    job: StreamJob, warehouse: Warehouse, inbox_dir: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Process the files available in ``inbox_dir`` and any remaining backfill chunks, then stop.

    The job stops after each backfill chunk and resumes from its checkpoint.
    """
    backlog = Backlog(warehouse, job.name)
    # After a crash, finish the in-flight chunk before releasing another.
    if not backlog.has_begun():
        backlog.release_next()
    while True:
        start(
            job, warehouse, read_feed_stream(warehouse.spark, inbox_dir, batch_bytes)
        ).awaitTermination()
        if not backlog.release_next():
            return


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key and add ``is_new``, which is true in the first batch containing the key.

    In a streaming query, ``current_timestamp`` is the batch timestamp and stays the same on replay.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    return grouped.agg(
        *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    )


def aggregate_first_seen_keys(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key and emit each key only in the first batch containing it.

    Unlike ``dropDuplicates``, this can choose among a batch's rows, and pre-aggregates hot keys before the shuffle.
    """
    return (
        aggregate_with_new_key_flag(stream_df, keys, *aggregates)
        .filter("is_new")
        .drop("is_new")
    )
