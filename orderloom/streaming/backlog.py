"""A queue of stored feeds that a stream has yet to process, split into chunks of bounded size.

Progress is tracked entirely by folder location. A feed's chunks appear atomically under ``waiting``, in a folder
named with its checksum, and are moved one at a time to ``released``, which the stream reads. So a killed job
resumes where it stopped, and a resubmitted feed is detected as a duplicate.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ids import MAX_ID
from orderloom.operators.parallelism import LIGHT_TASK_BYTES, ensure_parallelism
from orderloom.sources.files import Folder
from orderloom.sources.warehouse import Warehouse

BATCH_ROWS = 100_000_000

_CHUNK_PREFIX = "piece="
# Cleaning costs far more than reading, so keep row groups small enough to split each file across tasks.
_ROWS_PER_GROUP = 100_000


def _chunk_number(feed: DataFrame, num_chunks: int) -> Column:
    """Return each row's chunk index, splitting ``src_seq`` into ``num_chunks`` consecutive ranges of similar size."""
    if num_chunks == 1:
        return F.lit(0)
    quantiles = feed.approxQuantile(
        "src_seq",
        [n / num_chunks for n in range(1, num_chunks)],
        relativeError=0.01 / num_chunks,
    )
    boundaries = F.from_json(
        F.lit(json.dumps([min(int(quantile), MAX_ID) for quantile in quantiles])),
        "array<long>",
    )
    binary_search_steps = F.lit(
        [2**power for power in reversed(range(num_chunks.bit_length()))]
    )
    return F.aggregate(
        binary_search_steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(boundaries, index + step - 1) < feed.src_seq, index + step
        ).otherwise(index),
    )


def _feed_checksum(feed: DataFrame) -> Column:
    """Return an aggregate checksum that depends on every value and its column, but not on row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.hex(F.bit_xor(F.xxhash64(*feed.columns, *map(F.isnull, feed.columns))))


class Backlog:
    """The backlog of one job, stored inside its warehouse."""

    def __init__(self, warehouse: Warehouse, job_name: str):
        self._spark = warehouse.spark
        self._root = Folder(warehouse.spark, f"{warehouse.root}/_backlog/{job_name}")

    def _folder(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._root.path}/{name}")

    def _feeds(self) -> list[str]:
        return [
            name for name in self._folder("waiting").names() if not name.startswith("_")
        ]

    def add(
        self, feed: DataFrame, batch_rows: int = BATCH_ROWS, min_chunks: int = 1
    ) -> None:
        """Enqueue a feed in chunks of up to roughly ``batch_rows`` rows, unless it was queued before."""
        row_count, checksum = feed.agg(F.count("*"), _feed_checksum(feed)).first()
        queued_feeds = self._feeds()
        if not row_count or any(
            name.endswith(f"-{row_count}-{checksum}") for name in queued_feeds
        ):
            return
        chunk_number = _chunk_number(
            feed, max(min_chunks, math.ceil(row_count / batch_rows))
        )
        waiting_folder = self._folder("waiting")
        temp_name = f"_draft-{uuid.uuid4().hex}"
        writer = (
            ensure_parallelism(feed, "src_seq", LIGHT_TASK_BYTES)
            .withColumn("piece", chunk_number)
            .write.partitionBy("piece")
        )
        writer.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(
            f"{waiting_folder.path}/{temp_name}"
        )
        waiting_folder.rename(
            temp_name, f"{len(queued_feeds):06d}-{row_count}-{checksum}"
        )

    def open_outlet(self) -> str:
        """Return the path of the folder for released chunks, creating it if missing."""
        released_folder = self._folder("released")
        if not released_folder.exists():
            released_folder.create()
        return released_folder.path

    def has_begun(self) -> bool:
        """Return whether any chunk has been released."""
        return bool(self._folder("released").names())

    def release_next(self) -> bool:
        """Release the next chunk to the stream in arrival order. Return False if none remain."""
        for feed in self._feeds():
            names = self._folder(f"waiting/{feed}").names()
            if chunk_numbers := [
                int(name.removeprefix(_CHUNK_PREFIX))
                for name in names
                if name.startswith(_CHUNK_PREFIX)
            ]:
                self.open_outlet()
                self._root.rename(
                    f"waiting/{feed}/{_CHUNK_PREFIX}{min(chunk_numbers)}",
                    f"released/{feed}-{min(chunk_numbers)}",
                )
                return True
        return False
