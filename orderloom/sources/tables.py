"""Typed access to Parquet tables. Schemas are always declared and never inferred."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.joins import ForeignKey
from orderloom.schema import (
    ARCHIVE,
    INVOICE,
    INVOICE_LINE,
    LEDGER_TABLES,
    LINE,
    ORDER,
    SUPPLIER,
    Table,
)
from orderloom.sources.manifest import Manifest, read_manifest

_TABLE_WITH_FOREIGN_KEY = {
    foreign_key.name: table for table in LEDGER_TABLES for foreign_key in table.links
}


class Ledger:
    """The five business tables as DataFrames, each loaded lazily on first access."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = cache(read)
        self._links: dict[str, ForeignKey] = {}

    def link(self, key: str) -> ForeignKey:
        """Return the join helper for one of the four foreign keys, such as ``order_id`` from lines to orders."""
        child_table = _TABLE_WITH_FOREIGN_KEY[key]
        return self._links.setdefault(
            key, ForeignKey(self.read(child_table), key, child_table.key)
        )

    @property
    def suppliers(self) -> DataFrame:
        return self.read(SUPPLIER)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDER)

    @property
    def lines(self) -> DataFrame:
        return self.read(LINE)

    @property
    def invoices(self) -> DataFrame:
        return self.read(INVOICE)

    @property
    def invoice_lines(self) -> DataFrame:
        return self.read(INVOICE_LINE)


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's default path under ``data_dir``, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{table.name}.parquet"


def resolve_table_paths(manifest: Manifest, data_dir: str, table: Table) -> list[str]:
    """Return a table's paths from the warehouse manifest, falling back to its default path under ``data_dir``."""
    return manifest.folders.get(table.name, [table_path(data_dir, table)])


def get_archive_paths(folders: Mapping[str, list[str]], table: Table) -> list[str]:
    """Return the folders holding rows moved from a live table to the archive. Suppliers and logs are never moved."""
    return (
        folders.get(ARCHIVE[table].name, [])
        if table in ARCHIVE and table is not SUPPLIER
        else []
    )


def read_paths(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Read ``paths`` with the table's schema, or return an empty DataFrame if there are no paths."""
    if paths:
        return spark.read.schema(table.schema).parquet(*paths)
    null_exprs = [
        f"CAST(NULL AS {field.type.simpleString()}) AS {field.name}"
        for field in table.fields
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_paths(
        spark,
        table,
        resolve_table_paths(read_manifest(spark, data_dir), data_dir, table),
    )


def read_ledger(
    spark: SparkSession, data_dir: str, with_archive: bool = False
) -> Ledger:
    """Read a consistent snapshot of the business tables in ``data_dir``.

    ``with_archive`` includes archived rows, which a load also treats as existing records. An invoice that is both
    live and archived then appears twice.
    """
    manifest = read_manifest(spark, data_dir)
    archive_folders = manifest.folders if with_archive else {}
    return Ledger(
        lambda table: read_paths(
            spark,
            table,
            resolve_table_paths(manifest, data_dir, table)
            + get_archive_paths(archive_folders, table),
        )
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.type.simpleString()}) AS {field.name}"
            for field in table.fields
        )
    )
