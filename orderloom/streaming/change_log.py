"""Merge-on-read tables that a stream updates by appending only the rows changed in each batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.merge import last_per_key
from orderloom.schema import Table, number
from orderloom.sources.tables import conform_to_schema
from orderloom.sources.warehouse import Transaction, Snapshot

# Tiered compaction merges this many folders of one tier, so a row is rewritten once per power of this number.
MERGE_FACTOR = 16


class ChangeLog:
    """A log of changes to ``table``, each tagged with its ``revision`` number, stored as ``<name>_change``.

    Changes are merged on ``keys`` by taking the latest row, or by summing if ``increments`` is set.
    Readers see only the merged rows that satisfy the SQL predicate ``listed``.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        increments: bool = False,
        listed: str = "true",
    ):
        self.table = table
        self.stored = Table(f"{table.name}_change", *table.fields, number("revision"))
        self._keys = keys
        self._increments = increments
        self._listed = listed

    def fold(self, changes: DataFrame) -> DataFrame:
        """Merge change records into one row per key."""
        if not self._increments:
            return last_per_key(changes, self._keys, "revision")
        sums = (
            F.sum(name).alias(name)
            for name in self.table.columns
            if name not in self._keys
        )
        return changes.groupBy(*self._keys).agg(
            *sums, F.max("revision").alias("revision")
        )

    def current(self, tables: Snapshot) -> DataFrame:
        """Return the current state of the table."""
        return conform_to_schema(
            self.fold(tables.read(self.stored)).filter(self._listed), self.table
        )

    def record(self, txn: Transaction, rows: DataFrame) -> None:
        """Append one batch's rows, at most one per key, and periodically compact the latest folders."""
        revision = txn.marks[self.stored.name] = txn.marks.get(self.stored.name, 0) + 1
        txn.append({self.stored: rows.withColumn("revision", F.lit(revision))})
        while revision % MERGE_FACTOR == 0:
            revision //= MERGE_FACTOR
            txn.append(
                {
                    self.stored: self.fold(
                        txn.take_latest(self.stored, MERGE_FACTOR)
                    ).orderBy(*self._keys)
                }
            )
