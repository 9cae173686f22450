"""Revocable loads, which can be rolled back even after later feeds have been loaded.

A journal records three things for each such load: its reserved id range, a pre-load snapshot of its suppliers,
and a copy of its feed. A rollback operates on the current state of the tables:

1. Find the affected orders: those that the load inserted, added a line to, or created the supplier for.
2. Delete the rows that it and later loads inserted for those orders, and restore the suppliers.
3. Replay the later feeds' rows for those orders in their original order, along with each supplier's latest header.

Ids are derived from the load's id range and the row's ``src_seq``, so a reinserted row gets its original id.
Other orders are never modified, and only files that contain an affected row are rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.references import parent_ref
from orderloom.operators.constraints import require_unique_key
from orderloom.operators.ids import Positions
from orderloom.operators.joins import (
    anti_join,
    bloom_join,
    filter_by_batch_keys,
    semi_join,
    union_all,
)
from orderloom.operators.merge import first_per_key, update_matching
from orderloom.plans import stages
from orderloom.plans.archive import restore_orders, read_full_ledger
from orderloom.plans.control_totals import supplier_totals
from orderloom.plans.entries import REJECTED_ENTRIES
from orderloom.plans.feed import clean_headers
from orderloom.plans.id_source import IdHighWaterMarks, IdAllocator
from orderloom.plans.migration import stored_id
from orderloom.plans.quarantine import load_good_rows, logged_load, get_row_outcomes
from orderloom.schema import (
    ARCHIVE,
    BRANCH_FEED,
    FEED,
    INVOICE,
    INVOICE_LINE,
    LEDGER_TABLES,
    LINE,
    ORDER,
    SUPPLIER,
    SUPPLIER_DETAILS,
    Table,
)
from orderloom.session import (
    run_concurrently,
    released_afterwards,
    checkpoint_to_parquet,
)
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    create_scratch_warehouse,
)

# Number of most recent loads that can be rolled back. Each retains a copy of its feed.
JOURNAL_LENGTH = 30

_JOURNAL_MARKER = "journal"


class CannotBackOut(Exception):
    """Raised when the journal lacks the data needed to roll back a load."""


@dataclass(frozen=True)
class _JournalEntry:
    """Journal record for one load. Its ids for each key column are in the range ``(floor, floor + span]``."""

    name: str
    token: str
    floors: dict[str, int]
    span: int

    @property
    def suppliers_found(self) -> Table:
        return Table(f"journal_{self.token}_supplier", *SUPPLIER.fields)

    def gave_out(self, table: Table) -> Column:
        return F.col(table.key).between(
            self.floors[table.key] + 1, self.floors[table.key] + self.span
        )


def _feed_copy_table(token: str) -> Table:
    return Table(f"journal_{token}_feed", *FEED.fields)


@dataclass
class _Journal:
    """The ``entries`` in load order, the ``backed_out`` load names, and the load count as of the last save."""

    entries: list[_JournalEntry] = field(default_factory=list)
    backed_out: list[str] = field(default_factory=list)
    loads: int = 0

    @classmethod
    def read(cls, snapshot: Snapshot) -> _Journal:
        saved = cls(**snapshot.marks.get(_JOURNAL_MARKER, {}))
        return cls(
            [_JournalEntry(**entry) for entry in saved.entries],
            list(saved.backed_out),
            saved.loads,
        )

    def is_unbroken(self, snapshot: Snapshot) -> bool:
        return self.loads == stages.get_load_count(snapshot)

    def forget(self, draft: Transaction, entries: Sequence[_JournalEntry]) -> None:
        for entry in entries:
            del (
                draft.folders[_feed_copy_table(entry.token).name],
                draft.folders[entry.suppliers_found.name],
            )
        self.entries = [entry for entry in self.entries if entry not in entries]

    def save(self, draft: Transaction) -> None:
        draft.marks[_JOURNAL_MARKER] = asdict(
            _Journal(
                self.entries,
                self.backed_out[-JOURNAL_LENGTH:],
                stages.get_load_count(draft),
            )
        )


def _is_allocated_id(entries: Sequence[_JournalEntry], table: Table) -> Column:
    return reduce(or_, (entry.gave_out(table) for entry in entries))


def _id_allocated_with_line(entries: Sequence[_JournalEntry], table: Table) -> Column:
    """Return the id in ``table`` that was allocated to the same feed row as ``order_line_id``."""
    offsets = (
        F.when(entry.gave_out(LINE), entry.floors[table.key] - entry.floors[LINE.key])
        for entry in entries
    )
    return (F.col(LINE.key) + F.coalesce(*offsets)).alias(table.key)


def _load(
    draft: Transaction, entry: _JournalEntry, rows: DataFrame, positions: Positions
) -> DataFrame:
    suppliers = draft.read(SUPPLIER)
    allocator = IdAllocator(positions, IdHighWaterMarks({}, entry.floors))

    def snapshot_suppliers() -> None:
        feed_suppliers = filter_by_batch_keys(
            suppliers, clean_headers(rows), "name", row_id=SUPPLIER.key
        )
        draft.replace({entry.suppliers_found: feed_suppliers})

    return run_concurrently(
        draft.spark,
        lambda: load_good_rows(draft, rows, ids=allocator),
        snapshot_suppliers,
    )[0]


def load_revocably(warehouse: Warehouse, feed: DataFrame, name: str) -> DataFrame:
    """Like ``load_with_quarantine``, but journal the load for ``back_out``. Loads sharing a name roll back together."""
    with logged_load(warehouse), warehouse.change() as draft:
        journal = _Journal.read(draft)
        token = uuid.uuid4().hex[:12]
        if not journal.is_unbroken(draft):
            journal.forget(draft, journal.entries)
        feed_copy = {_feed_copy_table(token): feed.filter("order_ref <> ''")}
        [rows], high_water_marks = run_concurrently(
            draft.spark,
            lambda: draft.append_and_read(feed_copy),
            lambda: IdHighWaterMarks.find(draft),
        )
        high_water_marks.save(draft)
        positions = Positions.measure(rows, FEED.key)
        entry = _JournalEntry(name, token, high_water_marks.ids, positions.span)
        outcomes = _load(draft, entry, rows, positions)
        # Reserve the whole id range, because a row that is skipped now may be accepted on replay.
        IdHighWaterMarks.reserve(
            draft, {key: floor + entry.span for key, floor in entry.floors.items()}
        )
        journal.entries.append(entry)
        journal.forget(draft, journal.entries[:-JOURNAL_LENGTH])
        journal.save(draft)
    return get_row_outcomes(feed, outcomes)


def _find_affected_orders(
    draft: Transaction, wrong: Sequence[_JournalEntry]
) -> DataFrame:
    ledger = read_full_ledger(draft)
    created_order_ids = ledger.orders.filter(
        _is_allocated_id(wrong, ORDER) | _is_allocated_id(wrong, SUPPLIER)
    ).select(ORDER.key)
    parent_order_ids = ledger.lines.filter(_is_allocated_id(wrong, LINE)).select(
        ORDER.key
    )
    return checkpoint_to_parquet(
        filter_by_batch_keys(
            ledger.orders.select(ORDER.key, "order_ref"),
            created_order_ids.union(parent_order_ids),
            ORDER.key,
        )
    )


def _delete_inserted_rows(
    draft: Transaction, undone: Sequence[_JournalEntry], orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the rows these loads inserted for ``orders``. Return the deleted invoices and dependent manual lines."""
    inserted_lines = filter_by_batch_keys(
        draft.read(LINE).filter(_is_allocated_id(undone, LINE)),
        orders,
        ORDER.key,
        row_id=LINE.key,
    )
    line_ids = checkpoint_to_parquet(inserted_lines.select(LINE.key))
    invoices, invoice_lines, *_ = run_concurrently(
        draft.spark,
        lambda: draft.take_out(
            INVOICE,
            line_ids.select(_id_allocated_with_line(undone, INVOICE)),
            INVOICE.key,
        ),
        lambda: draft.take_out(INVOICE_LINE, line_ids, LINE.key),
        lambda: draft.take_out(LINE, line_ids, LINE.key),
        lambda: draft.take_out(
            ORDER, orders.filter(_is_allocated_id(undone, ORDER)), ORDER.key
        ),
    )
    invoice_lines = invoice_lines.union(
        draft.take_out(INVOICE_LINE, invoices, INVOICE.key)
    )
    return invoices, invoice_lines.filter(
        ~F.col(INVOICE_LINE.key).eqNullSafe(
            _id_allocated_with_line(undone, INVOICE_LINE)
        )
    )


def _restore_suppliers(
    draft: Transaction, undone: Sequence[_JournalEntry], wrong: Sequence[_JournalEntry]
) -> None:
    snapshots = union_all(
        draft.read(entry.suppliers_found).withColumn("nth", F.lit(i))
        for i, entry in enumerate(undone)
    )
    earliest = first_per_key(snapshots, [SUPPLIER.key], "nth")
    suppliers = draft.read(SUPPLIER)
    draft.take_out(
        ARCHIVE[SUPPLIER],
        suppliers.filter(_is_allocated_id(wrong, SUPPLIER)),
        SUPPLIER.key,
    )
    draft.replace(
        {
            SUPPLIER: update_matching(
                suppliers.filter(~_is_allocated_id(undone, SUPPLIER)),
                earliest,
                [SUPPLIER.key],
            )
        }
    )


def _latest_valid_headers(feed: DataFrame) -> DataFrame:
    """Return the ``src_seq`` of each supplier's latest header with valid supplier details."""
    # Avoid a filter: predicate pushdown would move the rules below the cleaning and re-evaluate it for each rule.
    latest_valid_seq = F.expr(f"max(if(problems IS NULL, {FEED.key}, NULL))").alias(
        FEED.key
    )
    return (
        stages.validate_suppliers(clean_headers(feed))
        .groupBy("name")
        .agg(latest_valid_seq)
        .select(FEED.key)
        .dropna()
    )


def _rows_to_revalidate(
    draft: Transaction, entry: _JournalEntry, orders: DataFrame
) -> tuple[DataFrame, Positions]:
    feed = draft.read(_feed_copy_table(entry.token))
    order_refs = feed.select(FEED.key, parent_ref("order_ref").alias("order_ref"))
    # Range filters on a derived join key would not prune any files, and each bound would recompute the key.
    affected_refs = bloom_join(
        order_refs, orders.select("order_ref"), "order_ref", "left_semi", FEED.key
    )
    rows = checkpoint_to_parquet(
        filter_by_batch_keys(
            feed, union_all([affected_refs, _latest_valid_headers(feed)]), FEED.key
        )
    )
    return rows, Positions.measure(feed, FEED.key)


def _preserve_status_updates(draft: Transaction, deleted_invoices: DataFrame) -> None:
    """Reapply later status updates to reinserted invoices, which the replay resets to their feed values."""
    reinserted = checkpoint_to_parquet(
        filter_by_batch_keys(draft.read(INVOICE), deleted_invoices, INVOICE.key)
    )
    changed = checkpoint_to_parquet(
        anti_join(
            semi_join(deleted_invoices, reinserted, INVOICE.key),
            reinserted,
            *INVOICE.columns,
        )
    )
    if not changed.isEmpty():
        draft.take_out(INVOICE, changed, INVOICE.key)
        draft.append({INVOICE: changed})


def _restore_manual_lines(draft: Transaction, manual_lines: DataFrame) -> None:
    """Reinsert manual invoice lines whose order line and invoice both still exist, and reject the orphans."""
    if manual_lines.isEmpty():
        return
    valid_lines = manual_lines
    for parent in (LINE, INVOICE):
        valid_lines = semi_join(
            valid_lines,
            filter_by_batch_keys(draft.read(parent), manual_lines, parent.key),
            parent.key,
        )
    orphans = anti_join(manual_lines, valid_lines, INVOICE_LINE.key).selectExpr(
        "*", "NULL AS entry_seq", "'orphan' AS outcome"
    )
    draft.append({INVOICE_LINE: valid_lines, REJECTED_ENTRIES: orphans})


def back_out(warehouse: Warehouse, name: str) -> bool:
    """Atomically roll back the loads named ``name`` from the five ledger tables. Return False if already rolled back.

    Older rows and surviving rows from later loads keep their ids. Surviving rows also keep subsequent invoice status
    updates and manually entered invoice lines. A manual line that becomes orphaned goes to ``REJECTED_ENTRIES``.
    Affected orders that were archived are restored to the live tables. Log and quarantine history is preserved.

    All later loads must have used ``load_revocably``, since their rows are needed for the replay. If not, or if a
    manual line's id collides with that of a newly accepted row, an error is raised and nothing is committed.
    """
    journal = _Journal.read(warehouse.current)
    if not (
        target_entries := [entry for entry in journal.entries if entry.name == name]
    ):
        if name in journal.backed_out:
            return False
        raise CannotBackOut(f"The journal has no load named {name!r}")
    if not journal.is_unbroken(warehouse.current):
        raise CannotBackOut(f"A load that is not in the journal came after {name!r}")

    entries_to_undo = journal.entries[journal.entries.index(target_entries[0]) :]
    entries_to_replay = [
        entry for entry in entries_to_undo if entry not in target_entries
    ]
    with released_afterwards(warehouse.spark), warehouse.change() as draft:
        orders = _find_affected_orders(draft, target_entries)
        restore_orders(draft, orders)
        (deleted_invoices, manual_lines), _, *replay_inputs = run_concurrently(
            draft.spark,
            partial(_delete_inserted_rows, draft, entries_to_undo, orders),
            partial(_restore_suppliers, draft, entries_to_undo, target_entries),
            *(
                partial(_rows_to_revalidate, draft, entry, orders)
                for entry in entries_to_replay
            ),
        )
        for entry, (rows, positions) in zip(entries_to_replay, replay_inputs):
            _load(draft, entry, rows, positions)
        _preserve_status_updates(draft, deleted_invoices)
        _restore_manual_lines(draft, manual_lines)
        require_unique_key(
            read_full_ledger(draft).invoice_lines.filter(
                _is_allocated_id(entries_to_undo, INVOICE_LINE)
            ),
            INVOICE_LINE.key,
        )
        journal.forget(draft, target_entries)
        journal.backed_out.append(name)
        journal.save(draft)
    return True


@query
def back_out_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch and main feeds, roll back the branch feed, and return supplier totals before and after."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    before_load = warehouse.current
    for feed in (BRANCH_FEED, FEED):
        load_revocably(warehouse, read_table(spark, data_dir, feed), feed.name)
    after_load = warehouse.current
    back_out(warehouse, BRANCH_FEED.name)
    supplier_columns = stored_id(before_load, SUPPLIER), "name", *SUPPLIER_DETAILS
    return union_all(
        supplier_totals(
            snapshot.ledger, [F.lit(phase).alias("phase"), *supplier_columns]
        )
        for phase, snapshot in (
            ("loaded", after_load),
            ("backed_out", warehouse.current),
        )
    )
