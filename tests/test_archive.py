"""Tests for loading after archiving: archived rows are not reloaded, and an order with a new line is restored."""

from datetime import date

import pytest

from orderloom.plans.archive import archive_orders, read_ledgers_by_tier
from orderloom.plans.batches import BATCH_LOG, load_batch
from orderloom.plans.entries import insert_entries
from orderloom.plans.maintenance import fold_duplicate_suppliers, merge_invoice_states
from orderloom.plans.migration import migrate
from orderloom.plans.period_totals import PERIOD_TOTALS, update_period_totals
from orderloom.plans.quarantine import load_with_quarantine
from orderloom.plans.verification import verify_feed
from orderloom.quality.integrity import count_violations
from orderloom.quality.preview import preview_load
from orderloom.schema import (
    ARCHIVE,
    INVOICE,
    INVOICE_LINE,
    INVOICE_LINE_ENTRY,
    LINE,
    ORDER,
    SUPPLIER,
)
from orderloom.sources.tables import read_ledger
from orderloom.sources.warehouse import Warehouse
from tests.support.rows import (
    feed,
    make_dataframe,
    header,
    invoiced,
    line,
    seed_warehouse,
    values,
)

OLD = {"order_date": date(2021, 12, 31), "status": "Closed"}
LOADERS = {
    "strict": migrate,
    "quarantine": load_with_quarantine,
    "batch": lambda warehouse, feed_df: load_batch(
        warehouse, feed_df, warehouse.current.marks.get(BATCH_LOG.name, 0) + 1
    ),
}
REDELIVERED_ROWS = [
    header("PO3"),
    invoiced("PO3-1", "INV2", order_line_amount="100"),
    line("PO3-1", order_line_amount="100"),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Order 1 is live, and 2 and 3 are archived. Invoice 1 bills orders 1 and 2, and invoice 2 bills 2 and 3."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("archived")))
    line_invoice_pairs = [(1, 1), (2, 1), (2, 2), (2, 3), (3, 2)]
    rows_by_table = {
        SUPPLIER: [{}, {"name": "Acme Ltd."}],
        ORDER: [
            {},
            {**OLD, "order_ref": "PO2", "supplier_id": 2},
            {**OLD, "order_ref": "PO3"},
        ],
        LINE: [{"order_id": order_id} for order_id in (1, 2, 3)],
        INVOICE: [{"invoice_reference": f"INV{n}"} for n in (1, 2, 3)],
        INVOICE_LINE: [
            {"order_line_id": line_id, "invoice_id": invoice_id}
            for line_id, invoice_id in line_invoice_pairs
        ],
    }
    seed_warehouse(warehouse, rows_by_table)
    archive_orders(warehouse)
    return warehouse.current


@pytest.fixture
def warehouse(warehouse, archived):
    with warehouse.change() as draft:
        draft.folders.update(archived.folders)
        draft.marks.update(archived.marks)
    return warehouse


def ids(warehouse):
    """Return the order, line, invoice and invoice line IDs for the live tier, then for the archive tier."""
    return [
        [values(warehouse.read(table), table.key) for table in list(tier)[1:]]
        for tier in (ARCHIVE, ARCHIVE.values())
    ]


@pytest.mark.parametrize("kind", LOADERS)
def test_load_skips_archived_rows_and_restores_only_orders_with_new_lines(
    spark, warehouse, kind
):
    feed_df = feed(spark, *REDELIVERED_ROWS, invoiced("PO2-2", "INV9"), header("PO4"))
    for _ in range(2):
        LOADERS[kind](warehouse, feed_df)
        assert ids(warehouse) == [
            [[1, 2, 8], [1, 2, 7], [1, 2, 3, 7], [1, 2, 3, 4, 9]],
            [[3], [3], [2], [5]],
        ]
    assert all(
        count_violations(ledger).isEmpty()
        for ledger in read_ledgers_by_tier(warehouse.current).values()
    )
    if kind == "batch":
        added_counts = values(
            warehouse.read(BATCH_LOG),
            "batch_no",
            "orders_added",
            "lines_added",
            "invoices_added",
        )
        assert added_counts == [(1, 1, 1, 1), (2, 0, 0, 0)]


def test_failed_line_stage_does_not_restore_archived_rows(spark, warehouse):
    ids_before = ids(warehouse)
    assert not migrate(warehouse, feed(spark, line("PO2-2"), line("PO404-1"))).succeeded
    assert ids(warehouse) == ids_before


def test_restored_order_uses_merged_supplier_and_leaves_live_invoice_unchanged(
    spark, warehouse
):
    fold_duplicate_suppliers(warehouse)
    with warehouse.change() as draft:
        draft.replace(
            {INVOICE: make_dataframe(spark, INVOICE, [{"invoice_status": "Disputed"}])}
        )
    migrate(warehouse, feed(spark, line("PO2-2")))
    assert values(warehouse.read(ORDER), "order_id", "supplier_id") == [(1, 1), (2, 1)]
    statuses = values(warehouse.read(INVOICE), "invoice_id", "invoice_status")
    assert statuses == [(1, "Disputed"), (2, "Paid"), (3, "Paid")]


def test_invoice_update_restores_all_linked_archived_orders(spark, warehouse):
    ids_before = ids(warehouse)
    assert (
        merge_invoice_states(warehouse, feed(spark, *REDELIVERED_ROWS)).isEmpty()
        and ids(warehouse) == ids_before
    )

    update_df = feed(
        spark,
        invoiced("PO3-1", "INV2", order_line_amount="100", invoice_status="Pending"),
    )
    assert values(merge_invoice_states(warehouse, update_df), "invoice_id") == [2]
    assert ids(warehouse) == [
        [[1, 2, 3], [1, 2, 3], [1, 2, 3], [1, 2, 3, 4, 5]],
        [[], [], [], []],
    ]
    assert values(warehouse.read(INVOICE), "invoice_id", "invoice_status") == [
        (1, "Paid"),
        (2, "Pending"),
        (3, "Paid"),
    ]
    assert merge_invoice_states(warehouse, update_df).isEmpty()


def test_monthly_totals_include_archived_orders_before_and_after_supplier_merge(
    spark, warehouse
):
    def get_december_order_counts():
        return values(
            warehouse.read(PERIOD_TOTALS).filter("period = DATE '2021-12-01'"),
            "order_count",
        )

    update_period_totals(warehouse)
    assert get_december_order_counts() == [1, 1]
    fold_duplicate_suppliers(warehouse)
    update_period_totals(warehouse, rebuild=True)
    assert get_december_order_counts() == [2]
    migrate(warehouse, feed(spark, header("PO4", order_date="2021-12-15")))
    update_period_totals(warehouse)
    assert get_december_order_counts() == [3]


def test_preview_verification_and_manual_entry_ids_account_for_archived_rows(
    spark, warehouse
):
    feed_df = feed(spark, *REDELIVERED_ROWS)
    full_ledger = read_ledger(spark, warehouse.root, with_archive=True)
    assert values(preview_load(feed_df, full_ledger), "verdict") == ["stored"] * 3
    assert values(verify_feed(warehouse, feed_df), "match_count") == [1, 1, 1]

    valid_entry = {"invoice_id": 1, "invoice_amount": -5, "order_line_id": 1}
    entries_df = make_dataframe(
        spark,
        INVOICE_LINE_ENTRY,
        [
            valid_entry,
            {**valid_entry, "invoice_line_id": 4},
            {**valid_entry, "order_line_id": 3},
        ],
    )
    outcomes = values(insert_entries(warehouse, entries_df), "outcome", "assigned_id")
    assert outcomes == [("duplicate_id", 4), ("inserted", 6), ("orphan", 8)]
