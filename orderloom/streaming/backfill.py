"""Backfill a streaming job's tables from a stored feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import FEED, Table
from orderloom.session import new_temp_path
from orderloom.sources.files import Folder
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse
from orderloom.streaming.backlog import BATCH_ROWS, Backlog
from orderloom.streaming.runner import StreamJob, process_available_files

# Split even a small feed into this many batches, so that a trial run exercises stopping and resuming the job.
MIN_BATCHES = 3


def backfill(
    job: StreamJob,
    root: str,
    feed: DataFrame,
    input_dir: str,
    batch_rows: int = BATCH_ROWS,
) -> Warehouse:
    """Run a job over a stored feed in arrival order, in batches of up to roughly ``batch_rows`` rows.

    After a crash, call this again or just restart the job to resume. Backfilling the same rows is
    idempotent. The job can then continue with live files in ``input_dir``, which is created if missing.
    Returns the updated warehouse at ``root``.
    """
    warehouse = Warehouse(feed.sparkSession, root)
    Backlog(warehouse, job.name).add(feed.select(*job.reads), batch_rows, MIN_BATCHES)
    if not (input_folder := Folder(warehouse.spark, input_dir)).exists():
        input_folder.create()
    process_available_files(job, warehouse, input_dir)
    return warehouse


def run_trial_backfill(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    feed: Table = FEED,
    seed_tables: Iterable[Table] = (),
) -> Warehouse:
    """Backfill a scratch warehouse, seeded with ``seed_tables``, from a feed in ``data_dir``."""
    root = create_scratch_warehouse(spark, data_dir, seed_tables).root
    return backfill(
        job, root, read_table(spark, data_dir, feed), new_temp_path(spark, "inbox")
    )
