"""Spark session settings, shared checkpoint storage and helpers for running actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Streaming state has no TTL, so store it on disk in RocksDB.
STREAM_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Joins explicitly salt the most skewed keys and rely on adaptive query execution for the rest.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, and rows sharing a hot key compress far better than other rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark local property holding the current job's scratch folder. Threads started through Spark inherit it.
_JOB_FOLDER_KEY = "orderloom.jobFolder"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out, and then gets a temporary folder until the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{PurePosixPath(urlsplit(configured_dir).path)}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="orderloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current job's scratch folder, or in the shared folder if none is set."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _JOB_FOLDER_KEY
    ) or get_shared_folder(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, which enables column pruning and gives the planner accurate size statistics.

    Use this in iterative algorithms. ``checkpoint`` retains the plan's size estimate and joins multiply estimates,
    so after a dozen self-joins, computing the estimates takes longer than processing the data.
    """
    return _write_and_read_back(
        rows, new_temp_path(rows.sparkSession, "table"), *partition_by
    )


def _write_and_read_back(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """A temporary folder for a job's intermediate tables, deleted when the ``with`` block exits.

    DataFrames used after the block must not depend on these tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = new_temp_path(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def write(self, rows: DataFrame, **options: str) -> DataFrame:
        """Checkpoint ``rows`` to this folder like ``checkpoint_to_parquet``, passing ``options`` to the writer."""
        return _write_and_read_back(
            rows, f"{self.folder}/{uuid.uuid4().hex}", **options
        )


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all paths allocated by ``checkpoint_to_parquet`` and ``new_temp_path`` within the block."""
    sc = spark.sparkContext
    previous_job_dir = sc.getLocalProperty(_JOB_FOLDER_KEY)
    with ScratchSpace(spark) as scratch:
        sc.setLocalProperty(_JOB_FOLDER_KEY, scratch.folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_JOB_FOLDER_KEY, previous_job_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish, even if one fails, then raises the first failure in argument order.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
