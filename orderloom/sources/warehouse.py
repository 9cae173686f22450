"""A set of Parquet tables with atomic multi-table commits.

Plain Parquet cannot update rows or commit two tables at once, and a load needs both. So every
write goes to a new folder, and a small versioned manifest lists the folders of each table. Readers
use the latest manifest, which is written last. A job that fails before then leaves only unreferenced
folders. An append writes only the new rows, and no file is ever overwritten or deleted.

Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import anti_join, filter_by_batch_keys
from orderloom.schema import Field, Table
from orderloom.session import run_concurrently, new_temp_path, checkpoint_to_parquet
from orderloom.sources.files import Folder, uri_to_path
from orderloom.sources.manifest import Manifest, publish_manifest, read_manifest
from orderloom.sources.tables import (
    Ledger,
    conform_to_schema,
    resolve_table_paths,
    read_paths,
)


def _is_partition(path: str) -> bool:
    return "=" in path.rpartition("/")[2]


class Snapshot:
    """A point-in-time view of the tables and the job progress markers committed with them."""

    def __init__(
        self,
        spark: SparkSession,
        folders: dict[str, list[str]],
        marks: dict[str, Any] | None = None,
    ):
        self.spark = spark
        self.folders = folders
        self.marks = marks or {}

    def folders_of(self, table: Table) -> list[str]:
        """Return the table's data paths."""
        return self.folders.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return read_paths(self.spark, table, self.folders_of(table))

    def read_beyond(self, other: Snapshot, table: Table) -> DataFrame:
        """Read the folders that are not in ``other``, such as those appended since that snapshot."""
        other_folders = set(other.folders_of(table))
        return read_paths(
            self.spark,
            table,
            [
                folder
                for folder in self.folders_of(table)
                if folder not in other_folders
            ],
        )

    def lacking(self, table: Table, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Anti-join ``df`` against the table on ``columns``, which must include the table's key."""
        if not self.folders_of(table):
            return df
        return anti_join(
            conform_to_schema(df, table),
            filter_by_batch_keys(self.read(table), df, table.key),
            *columns,
        )

    @property
    def ledger(self) -> Ledger:
        """The five business tables in their current state, isolated from later writes."""
        return Ledger(Snapshot(self.spark, dict(self.folders)).read)

    def fragmented_tables(self) -> list[Table]:
        """Return the unpartitioned tables that span multiple folders, regardless of which job wrote them."""
        return [
            Table(
                name,
                *(
                    Field(column.name, column.dataType)
                    for column in self.spark.read.parquet(paths[-1]).schema
                ),
            )
            for name, paths in self.folders.items()
            if len(paths) > 1 and not _is_partition(paths[-1])
        ]

    def create_views(self) -> None:
        """Register every written table as a Spark SQL temporary view with the same name."""
        for name, folders in self.folders.items():
            if folders:
                self.spark.read.parquet(*folders).createOrReplaceTempView(name)


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark,
            dict(warehouse.current.folders),
            dict(warehouse.current.marks),
        )
        self._write = warehouse.write_folder

    def append(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append rows to tables, running the writes concurrently."""
        writes = [partial(self._write, table, df) for table, df in dfs_by_table.items()]
        for table, folder in zip(dfs_by_table, run_concurrently(self.spark, *writes)):
            self.folders[table.name] = [*self.folders_of(table), folder]

    def append_and_read(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> list[DataFrame]:
        """Append each DataFrame and return it read back from storage, to avoid recomputing it on reuse."""
        self.append(dfs_by_table)
        return [
            read_paths(self.spark, table, self.folders_of(table)[-1:])
            for table in dfs_by_table
        ]

    def clear(self, tables: Iterable[Table]) -> None:
        """Truncate tables. DataFrames already read from them stay valid."""
        self.folders.update({table.name: [] for table in tables})

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite tables. The new contents may be derived from the old."""
        self.clear(dfs_by_table)
        self.append(dfs_by_table)

    def take_out(self, table: Table, keys_df: DataFrame, key: str) -> DataFrame:
        """Delete and return the rows whose ``key`` occurs in ``keys_df``. Only the affected files are rewritten."""
        if not self.folders_of(table):
            return self.read(table)
        rows_with_file = self.read(table).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        matched_rows = checkpoint_to_parquet(
            filter_by_batch_keys(rows_with_file, keys_df, key, row_id=table.key)
        )
        if affected_files := {
            uri_to_path(self.spark, uri)
            for [uri] in matched_rows.select("_file").distinct().collect()
        }:
            candidate_paths = []
            for path in self.folders_of(table):
                if any(file.startswith(f"{path}/") for file in affected_files):
                    candidate_paths += [
                        uri_to_path(self.spark, uri)
                        for uri in read_paths(self.spark, table, [path]).inputFiles()
                    ]
                else:
                    candidate_paths.append(path)
            self.folders[table.name] = [
                path for path in candidate_paths if path not in affected_files
            ]
            remaining_rows = anti_join(
                read_paths(self.spark, table, sorted(affected_files)),
                matched_rows,
                key,
                row_id=table.key,
            )
            self.append({table: remaining_rows})
        return matched_rows.drop("_file")

    def take_latest(self, table: Table, num_folders: int) -> DataFrame:
        """Delete and return the rows in the table's last ``num_folders`` folders."""
        folders = self.folders_of(table)
        self.folders[table.name] = folders[:-num_folders]
        return read_paths(self.spark, table, folders[-num_folders:])

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite the partitions present in ``df`` and keep the others (dynamic partition overwrite)."""
        folder = self._write(table, df, partition_column)
        written_partitions = [
            name for name in Folder(self.spark, folder).names() if _is_partition(name)
        ]
        retained_paths = [
            path
            for path in self.folders_of(table)
            if path.rpartition("/")[2] not in written_partitions
        ]
        self.folders[table.name] = retained_paths + [
            f"{folder}/{name}" for name in written_partitions
        ]


class Warehouse:
    """The tables under ``root``. A folder that does not exist yet is treated as an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._changing = threading.Lock()
        manifest = read_manifest(spark, self.root)
        self._version = manifest.version
        self.current = Snapshot(spark, manifest.folders, manifest.marks)

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse, raising if there is none so that a mistyped path fails fast."""
        warehouse = cls(spark, root)
        if not warehouse.current.folders:
            raise FileNotFoundError(f"There is no warehouse at {warehouse.root}")
        return warehouse

    def read(self, table: Table) -> DataFrame:
        """Read the last committed version of the table."""
        return self.current.read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        with self._changing:
            txn = Transaction(self)
            yield txn
            self._publish(txn)

    def _publish(self, txn: Transaction) -> None:
        publish_manifest(
            self.spark, self.root, Manifest(self._version + 1, txn.folders, txn.marks)
        )
        self._version += 1
        self.current = Snapshot(self.spark, txn.folders, txn.marks)

    def apply_once(
        self,
        progress_key: str,
        batch_id: int,
        apply_batch: Callable[[Transaction], None],
    ) -> bool:
        """Run ``apply_batch`` in one transaction, unless this or a later batch is committed for ``progress_key``.

        The batch id is committed with the rows, so replaying a batch after a crash is idempotent.
        """
        if batch_id <= self.current.marks.get(progress_key, -1):
            return False
        with self.change() as txn:
            apply_batch(txn)
            txn.marks[progress_key] = batch_id
        return True

    def write_folder(
        self, table: Table, df: DataFrame, partition_column: str | None = None
    ) -> str:
        """Write rows to a new folder that no manifest lists yet, and return its path."""
        folder = (
            f"{self.root}/{table.name}/{self._version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        df = conform_to_schema(df, table)
        if partition_column is None:
            df.write.parquet(folder)
        else:
            # Partition by a copy to keep the column in the data files, so any set of partitions can be read back.
            partition_alias = f"by_{partition_column}"
            df.withColumn(partition_alias, F.col(partition_column)).write.partitionBy(
                partition_alias
            ).parquet(folder)
        return folder

    def create_tables(self, tables: Iterable[Table]) -> None:
        """Create each missing table as an empty table with its declared schema."""
        missing = [table for table in tables if table.name not in self.current.folders]
        if missing:
            with self.change() as txn:
                txn.replace({table: txn.read(table) for table in missing})

    def compact(self, tables: Iterable[Table]) -> None:
        """Rewrite each table as one folder of evenly sized files, for instance after many small appends.

        Rows are sorted by key, so that a scan for recent rows can still skip old files.
        """
        with self.change() as txn:
            txn.replace({table: txn.read(table).orderBy(table.key) for table in tables})

    def adopt(self, data_dir: str, tables: Iterable[Table]) -> None:
        """Shallow-clone tables from ``data_dir``. The source files are read in place and never modified."""
        manifest = read_manifest(self.spark, data_dir)
        with self.change() as txn:
            for table in tables:
                if table.name in txn.folders:
                    raise FileExistsError(
                        f"{self.root} already has the table {table.name}"
                    )
                sources = [
                    Folder(self.spark, path)
                    for path in resolve_table_paths(manifest, data_dir, table)
                ]
                if missing := [
                    source.path for source in sources if not source.exists()
                ]:
                    raise FileNotFoundError(f"There is no table at {missing[0]}")
                txn.folders[table.name] = [source.path for source in sources]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, tables: Iterable[Table] = ()
) -> Warehouse:
    """Create a warehouse in the shared temp folder, seeded with the given tables from ``data_dir``."""
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    if data_dir is not None:
        warehouse.adopt(data_dir, tables)
    return warehouse
