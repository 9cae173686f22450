"""Incremental batch loading of a feed. Lines that arrive before their order are parked until it is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from orderloom.catalog import query
from orderloom.plans.control_totals import count_rows
from orderloom.plans.feed import IS_HEADER
from orderloom.plans.id_source import IdHighWaterMarks
from orderloom.plans.quarantine import PARKED_LINES, load_good_rows, logged_load
from orderloom.schema import (
    FEED,
    INVOICE,
    LEDGER_TABLES,
    LINE,
    ORDER,
    SUPPLIER,
    Field,
    Table,
    number,
)
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    create_scratch_warehouse,
)

QUARTER_STARTS = (date(2023, 1, 1), date(2023, 4, 1), date(2023, 7, 1))

_PARKED_LINES_ORDER_MARKER = "orders_offered_to_parked_lines"

BATCH_LOG = Table(
    "batch_log",
    Field("batch_no", IntegerType()),
    number("rows_offered"),
    number("suppliers_added"),
    number("orders_added"),
    number("lines_added"),
    number("invoices_added"),
    number("rows_quarantined"),
    number("lines_parked"),
)


def load_with_parked_lines(draft: Transaction, rows: DataFrame) -> DataFrame:
    """Run ``load_good_rows`` on a batch plus any parked lines whose order may have arrived.

    A parked line is retried if this batch has its order's header, or another job loaded the order since the last batch.
    """
    last_batch_snapshot = Snapshot(
        draft.spark, {ORDER.name: draft.marks.get(_PARKED_LINES_ORDER_MARKER, [])}
    )
    new_orders = draft.read_beyond(last_batch_snapshot, ORDER)
    order_refs = (
        rows.filter(IS_HEADER).select("order_ref").union(new_orders.select("order_ref"))
    )
    lines_to_retry = draft.take_out(
        PARKED_LINES, order_refs.toDF("parent_ref"), "parent_ref"
    )
    outcomes = load_good_rows(
        draft,
        rows.select(*FEED.columns).union(lines_to_retry.select(*FEED.columns)),
        is_batch=True,
    )
    draft.marks[_PARKED_LINES_ORDER_MARKER] = draft.folders_of(ORDER)
    return outcomes


def _find_inserted_rows(
    draft: Transaction, before: Snapshot, table: Table
) -> DataFrame:
    """Return the rows inserted by the current load, excluding rows restored from the archive."""
    return draft.read_beyond(before, table).filter(
        F.col(table.key) > IdHighWaterMarks.saved(draft).ids[table.key]
    )


def load_batch(warehouse: Warehouse, rows: DataFrame, batch_no: int) -> bool:
    """Load a batch and record its counts in one transaction, and log the load. Return False if already loaded."""
    before = warehouse.current

    def load(draft: Transaction) -> None:
        outcomes = load_with_parked_lines(draft, rows)
        counts = count_rows(
            rows_offered=rows.select("src_seq").union(
                before.read(PARKED_LINES).select("src_seq")
            ),
            suppliers_before=before.read(SUPPLIER),
            suppliers_after=draft.read(SUPPLIER),
            orders_added=_find_inserted_rows(draft, before, ORDER),
            lines_added=_find_inserted_rows(draft, before, LINE),
            invoices_added=_find_inserted_rows(draft, before, INVOICE),
            rows_quarantined=outcomes.filter("outcome <> 'inserted'"),
            lines_parked=draft.read(PARKED_LINES),
        )
        derived_columns = {
            "batch_no": F.lit(batch_no),
            "suppliers_added": F.expr("suppliers_after - suppliers_before"),
        }
        draft.append({BATCH_LOG: counts.withColumns(derived_columns)})

    with logged_load(warehouse):
        return warehouse.apply_once(BATCH_LOG.name, batch_no, load)


def split_by_sending_time(feed: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split the feed on ``sent_at`` at ascending ``cutoffs``. The last batch holds the rest, including undated rows."""
    batches = []
    for cutoff in cutoffs:
        is_before = f"sent_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
        batches.append(feed.filter(is_before))
        feed = feed.filter(f"sent_at IS NULL OR NOT {is_before}")
    return [*batches, feed]


def load_in_batches(
    warehouse: Warehouse, feed: DataFrame, cutoffs: Sequence[date] = QUARTER_STARTS
) -> None:
    """Load a feed in batches by ``sent_at``. Completed batches are skipped on restart."""
    for batch_no, rows in enumerate(split_by_sending_time(feed, cutoffs), start=1):
        load_batch(warehouse, rows, batch_no)


@query
def migrate_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in quarterly batches and return the batch log."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    load_in_batches(warehouse, read_table(spark, data_dir, FEED))
    return warehouse.read(BATCH_LOG)
