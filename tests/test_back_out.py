"""Tests that backing out a load gives the same data as never running it."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from orderloom.operators import joins
from orderloom.plans.archive import archive_orders
from orderloom.plans.back_out import CannotBackOut, back_out, load_revocably
from orderloom.plans.control_totals import supplier_totals
from orderloom.plans.entries import REJECTED_ENTRIES, insert_entries
from orderloom.plans.maintenance import merge_invoice_states
from orderloom.plans.migration import migrate
from orderloom.plans.quarantine import QUARANTINE, load_with_quarantine
from orderloom.quality.integrity import count_violations
from orderloom.schema import (
    ARCHIVE,
    INVOICE,
    INVOICE_LINE,
    INVOICE_LINE_ENTRY,
    LEDGER_TABLES,
    LINE,
    ORDER,
    SUPPLIER,
)
from orderloom.sources.warehouse import Warehouse
from tests.support.event_log import recording
from tests.support.rows import (
    feed,
    make_dataframe,
    header,
    invoiced,
    ledger,
    line,
    seed_warehouse,
    values,
)


def collect_rows_by_id(warehouse):
    """Collect each table's rows by ID, replacing foreign keys with the parent row's values."""
    tables = {}
    for table in LEDGER_TABLES:
        tables[table] = {
            row[table.key]: tuple(
                (
                    tables[field.parent][row[field.name]]
                    if field.parent
                    else row[field.name]
                )
                for field in table.fields[1:]
            )
            for row in warehouse.read(table).collect()
        }
    return tables


def count_rows_ignoring_ids(warehouse):
    return {
        table: Counter(rows.values())
        for table, rows in collect_rows_by_id(warehouse).items()
    }


def collect_line_ids(warehouse):
    lines_df = (
        warehouse.read(LINE)
        .join(warehouse.read(ORDER), "order_id")
        .join(warehouse.read(INVOICE_LINE), LINE.key)
    )
    return values(
        lines_df,
        "order_ref",
        "order_line_number",
        LINE.key,
        INVOICE.key,
        INVOICE_LINE.key,
    )


def test_back_out_matches_running_only_remaining_loads_and_preserves_ids(
    spark, tmp_path
):
    feeds = {
        "wrong": [
            *(
                header("PO2", supp_email="wrong@acme.example"),
                invoiced("PO2-1"),
                invoiced("PO1-2"),
                line("PO1-3"),
            ),
            *(
                header("PO3", supplier_name="Shared", order_status="Wrong"),
                header("PO4", supplier_name="Only wrong"),
            ),
        ],
        "second": [
            *(
                header("PO3", supplier_name="Shared"),
                invoiced("PO3-1"),
                invoiced("PO4-1"),
            ),
            *(
                header("PO5", supplier_name="Shared"),
                header("PO6", supplier_name="Own"),
                invoiced("PO6-1"),
            ),
            invoiced("PO1-2"),
        ],
        "third": [
            invoiced("PO1-9"),
            header("PO7", supplier_name="Own", supp_email="new@own.example"),
            line("PO3-2"),
        ],
    }

    def build_warehouse(dir_name, feed_names, loader):
        warehouse = Warehouse(spark, str(tmp_path / dir_name))
        seed_warehouse(warehouse, dict.fromkeys(LEDGER_TABLES, [{}]))
        for name in feed_names:
            loader(warehouse, feed(spark, *feeds[name]), name)
        return warehouse

    def load_without_journal(warehouse, feed_df, _):
        load_with_quarantine(warehouse, feed_df)

    warehouse = build_warehouse("all", feeds, load_revocably)
    order_ids_before = dict(values(warehouse.read(ORDER), "order_ref", "order_id"))
    line_ids_before = collect_line_ids(warehouse)
    assert back_out(warehouse, "wrong")

    assert count_rows_ignoring_ids(warehouse) == count_rows_ignoring_ids(
        build_warehouse("two", ["second", "third"], load_without_journal)
    )
    assert count_violations(warehouse.current.ledger).isEmpty()
    order_ids_after = dict(values(warehouse.read(ORDER), "order_ref", "order_id"))
    assert [
        ref
        for ref, order_id in order_ids_after.items()
        if order_ids_before[ref] != order_id
    ] == ["PO3"]
    assert [
        row[:2] for row in collect_line_ids(warehouse) if row not in line_ids_before
    ] == [("PO1", 2)]
    assert values(warehouse.read(QUARANTINE), "order_ref") == ["PO4-1"]

    reopened = Warehouse(spark, warehouse.root)
    assert (
        not back_out(reopened, "wrong")
        and reopened.current.folders == warehouse.current.folders
    )
    assert back_out(reopened, "second")
    assert count_rows_ignoring_ids(reopened) == count_rows_ignoring_ids(
        build_warehouse("one", ["third"], load_without_journal)
    )


def test_back_out_handles_later_status_updates_manual_entries_and_archiving(
    spark, warehouse
):
    archivable_fields = {"order_date": "2021-05-06", "order_status": "Closed"}
    load_revocably(
        warehouse,
        feed(spark, header("PO1", **archivable_fields), invoiced("PO1-1")),
        "wrong",
    )
    load_revocably(
        warehouse,
        feed(spark, header("PO1", **archivable_fields), invoiced("PO1-2", "INV2")),
        "right",
    )
    merge_invoice_states(
        warehouse, feed(spark, invoiced("PO1-2", "INV2", invoice_status="Refunded"))
    )
    credits = [
        {"order_line_id": row_id, "invoice_id": row_id, "invoice_amount": -row_id}
        for row_id in (2, 4)
    ]
    insert_entries(warehouse, make_dataframe(spark, INVOICE_LINE_ENTRY, credits))
    archive_orders(warehouse, date(2022, 1, 1))
    assert warehouse.read(ORDER).isEmpty() and back_out(warehouse, "wrong")

    assert values(warehouse.read(INVOICE), "invoice_id", "invoice_status") == [
        (4, "Refunded")
    ]
    assert values(warehouse.read(INVOICE_LINE), "invoice_amount") == [-4, 400]
    assert values(warehouse.read(REJECTED_ENTRIES), "invoice_amount", "outcome") == [
        (-2, "orphan")
    ]
    assert count_violations(warehouse.current.ledger).isEmpty()
    assert all(warehouse.read(table).isEmpty() for table in ARCHIVE.values())


def test_failed_or_rejected_back_out_leaves_warehouse_unchanged(
    spark, warehouse, monkeypatch
):
    load_revocably(warehouse, feed(spark, header(), invoiced()), "wrong")
    folders_before = warehouse.current.folders
    write_folder = warehouse.write_folder

    def fail_on_suppliers(table, *args):
        if table is SUPPLIER:
            raise OSError("disk full")
        return write_folder(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "write_folder", fail_on_suppliers)
        back_out(warehouse, "wrong")
    assert Warehouse(spark, warehouse.root).current.folders == folders_before

    migrate(warehouse, feed(spark, line("PO1-2")))
    with pytest.raises(CannotBackOut, match="not in the journal"):
        back_out(warehouse, "wrong")


def test_back_out_uses_latest_valid_header_without_repeating_cleaning_in_filters(
    spark, warehouse, tmp_path, monkeypatch
):
    def collect_filters(node):
        node_filters = [node["simpleString"]] if node["nodeName"] == "Filter" else []
        return node_filters + [
            condition
            for child in node["children"]
            for condition in collect_filters(child)
        ]

    load_revocably(
        warehouse, feed(spark, header("PO1", supplier_name="Only wrong")), "wrong"
    )
    later_headers = (
        header("PO2"),
        header("PO3", supp_email="new@acme.example"),
        header("PO4", supp_contact_number=None),
    )
    load_revocably(warehouse, feed(spark, *later_headers), "right")
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    with recording(spark, tmp_path / "events") as log:
        assert back_out(warehouse, "wrong")
    assert values(warehouse.read(SUPPLIER), "name", "email_address") == [
        ("ACME LTD", "new@acme.example")
    ]
    conditions = [
        condition
        for event in log.events
        if "sparkPlanInfo" in event
        for condition in collect_filters(event["sparkPlanInfo"])
    ]
    assert conditions and not [
        condition for condition in conditions if "supp_contact_number" in condition
    ]
    assert not [
        condition
        for condition in conditions
        if "substring_index" in condition and ">=" in condition
    ]


def test_supplier_totals_are_exact_for_credits_and_cents_exceeding_int64(spark):
    amounts = [Decimal("9999999999999999.99")] * 20 + [
        Decimal("-12345678901.23"),
        Decimal("-0.01"),
        Decimal("0.07"),
    ]
    lines, invoice_lines = (
        [{name: amount} for amount in amounts]
        for name in ("order_line_amount", "invoice_amount")
    )
    tables = ledger(
        spark,
        {
            SUPPLIER: [{}, {"name": "Idle"}],
            ORDER: [{}],
            LINE: lines,
            INVOICE_LINE: invoice_lines[-3:],
        },
    )
    expected = [
        ("ACME LTD", 1, 100, 23, sum(amounts), 3, sum(amounts[-3:])),
        ("Idle", 0, 0, 0, 0, 0, 0),
    ]
    assert values(supplier_totals(tables)) == expected
