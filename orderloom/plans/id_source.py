"""Surrogate key allocation for the rows that a load inserts."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ids import Positions, with_new_ids
from orderloom.operators.joins import union_all
from orderloom.schema import LEDGER_TABLES, Table
from orderloom.sources.warehouse import Transaction, Snapshot

_HIGHEST_IDS_MARKER = "highest_ids"
_KEYS = [table.key for table in LEDGER_TABLES]


@dataclass(frozen=True)
class IdHighWaterMarks:
    """The maximum id used in ``folders`` for each key column.

    Foreign key values count as used ids, so that a new row never becomes the parent of an existing orphan.
    """

    folders: dict[str, list[str]]
    ids: dict[str, int]

    @classmethod
    def saved(cls, snapshot: Snapshot) -> IdHighWaterMarks:
        """Return the last saved high-water marks. After a load, ids above them are the ones it allocated."""
        return cls(
            **snapshot.marks.get(
                _HIGHEST_IDS_MARKER, {"folders": {}, "ids": dict.fromkeys(_KEYS, 0)}
            )
        )

    @classmethod
    def find(cls, snapshot: Snapshot) -> IdHighWaterMarks:
        """Compute the current high-water marks. Folders are immutable, so previously scanned ones are skipped."""
        previous = cls.saved(snapshot)
        scanned = Snapshot(snapshot.spark, previous.folders)
        used_ids = union_all(
            snapshot.read_beyond(scanned, table).select(
                table.key, *(fk.name for fk in table.links)
            )
            for table in LEDGER_TABLES
        )
        max_ids = used_ids.agg(*map(F.max, _KEYS)).first()
        folders = {table.name: snapshot.folders_of(table) for table in LEDGER_TABLES}
        return cls(
            folders,
            {
                key: max(max_id or 0, previous.ids[key])
                for key, max_id in zip(_KEYS, max_ids)
            },
        )

    @classmethod
    def reserve(cls, draft: Transaction, ceilings: dict[str, int]) -> None:
        """Reserve all ids up to ``ceilings``, used or not, so that later loads only allocate above them."""
        previous = cls.saved(draft)
        cls(
            previous.folders,
            {key: max(max_id, ceilings[key]) for key, max_id in previous.ids.items()},
        ).save(draft)

    def save(self, draft: Transaction) -> None:
        """Save the high-water marks and scanned folders so that the next load does not rescan them."""
        draft.marks[_HIGHEST_IDS_MARKER] = asdict(self)


@dataclass(frozen=True)
class IdAllocator:
    """Allocates ids to one feed's rows, starting above the existing tables' high-water marks."""

    positions: Positions
    highest: IdHighWaterMarks

    def assign(self, rows: DataFrame, *tables: Table) -> DataFrame:
        """Add a new id column for each of ``tables``. ``rows`` must include ``src_seq``."""
        return with_new_ids(
            rows,
            self.positions,
            **{table.key: self.highest.ids[table.key] for table in tables},
        )
