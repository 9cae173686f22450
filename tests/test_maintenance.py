"""Tests for the output and idempotency of the maintenance jobs."""

from datetime import date

from orderloom.plans.adoption import INVALID_ROWS, validate_and_import
from orderloom.plans.archive import archive_orders
from orderloom.plans.entries import REJECTED_ENTRIES, insert_entries
from orderloom.plans.maintenance import fold_duplicate_suppliers, merge_invoice_states
from orderloom.plans.period_totals import PERIOD_TOTALS, update_period_totals
from orderloom.plans.verification import LOAD_EXCEPTIONS, verify_feed
from orderloom.schema import (
    ARCHIVE,
    INVOICE,
    INVOICE_LINE,
    INVOICE_LINE_ENTRY,
    LEDGER_TABLES,
    LINE,
    ORDER,
    SUPPLIER,
    SUPPLIER_REDIRECTS,
)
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

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)


def test_entries_are_inserted_or_rejected(spark, warehouse):
    seed_warehouse(warehouse, dict.fromkeys(LEDGER_TABLES, [{}]))
    valid_entry = {"invoice_id": 1, "invoice_amount": -5, "order_line_id": 1}
    entries = [
        {**valid_entry, "invoice_line_id": 7, "order_line_id": 404},
        {**valid_entry, "invoice_line_id": 7, "invoice_description": ""},
        {**valid_entry, "invoice_line_id": 7},
        {**valid_entry, "invoice_line_id": 1},
        {**valid_entry, "invoice_description": "é" * 101, "invoice_id": 404},
        {**valid_entry, "invoice_description": "é" * 101, "invoice_amount": None},
        {**valid_entry, "invoice_description": "Carriage"},
    ]
    insert_entries(warehouse, make_dataframe(spark, INVOICE_LINE_ENTRY, entries))

    assert values(
        warehouse.read(INVOICE_LINE), "invoice_line_id", "invoice_description"
    ) == [
        (1, None),
        (7, None),
        (14, "Carriage"),
    ]
    rejected = dict(values(warehouse.read(REJECTED_ENTRIES), "entry_seq", "outcome"))
    assert rejected == {
        1: "orphan",
        3: "duplicate_id",
        4: "duplicate_id",
        5: "too_long",
        6: "missing",
    }


def test_very_large_explicit_id_does_not_affect_generated_ids(spark, warehouse):
    seed_warehouse(warehouse, dict.fromkeys(LEDGER_TABLES, [{}]))
    valid_entry = {"invoice_id": 1, "invoice_amount": 5, "order_line_id": 1}
    entries = [
        {"invoice_line_id": 2**63 - 1},
        valid_entry,
        {**valid_entry, "invoice_line_id": 2**63 - 2},
        valid_entry,
    ]
    outcomes_df = insert_entries(
        warehouse, make_dataframe(spark, INVOICE_LINE_ENTRY, entries)
    )
    assert values(outcomes_df, "outcome") == [
        "inserted",
        "inserted",
        "inserted",
        "missing",
    ]
    assert values(warehouse.read(INVOICE_LINE), "invoice_line_id") == [
        1,
        3,
        5,
        2**63 - 2,
    ]


def test_invoice_merge_applies_latest_valid_status_idempotently(spark, warehouse):
    seed_warehouse(
        warehouse,
        {
            **dict.fromkeys(LEDGER_TABLES, [{}]),
            INVOICE: [{"invoice_status": "Pending", "invoice_hold_reason": "Late"}],
        },
    )
    updates_df = feed(
        spark,
        *(
            invoiced(order_line_amount="100", invoice_status=status)
            for status in ("Rejected", "Paid", "Outstanding")
        ),
    )

    assert merge_invoice_states(warehouse, updates_df).count() == 1
    assert merge_invoice_states(warehouse, updates_df).count() == 0
    assert values(warehouse.read(INVOICE), "invoice_status", "invoice_hold_reason") == [
        ("Paid", None)
    ]


def test_supplier_name_variants_are_deduplicated_idempotently(warehouse):
    names = ["ACME CO.LTD", "Acme Co Ltd", "ACMÉ CO LTD", "...", "---"]
    seed_warehouse(
        warehouse,
        {
            SUPPLIER: [{"name": name} for name in names],
            ORDER: [{"supplier_id": key} for key in (1, 2, 3, 404)],
        },
    )
    for _ in range(2):
        fold_duplicate_suppliers(warehouse)
        assert values(warehouse.read(SUPPLIER), "supplier_id") == [1, 3, 4, 5]
        assert values(warehouse.read(ORDER), "order_id", "supplier_id") == [
            (1, 1),
            (2, 1),
            (3, 3),
            (4, 404),
        ]
        assert values(warehouse.read(SUPPLIER_REDIRECTS)) == [(2, 1)]


def test_only_month_partitions_with_new_orders_are_rewritten(warehouse):
    seed_warehouse(
        warehouse,
        {SUPPLIER: [{}], ORDER: [{"order_date": JANUARY}, {"order_date": FEBRUARY}]},
    )
    update_period_totals(warehouse)
    january_dir, february_dir = warehouse.current.folders_of(PERIOD_TOTALS)

    seed_warehouse(
        warehouse, {ORDER: [{"order_id": 3, "order_date": date(2022, 1, 31)}]}
    )
    update_period_totals(warehouse)
    refreshed_dirs = warehouse.current.folders_of(PERIOD_TOTALS)
    assert february_dir in refreshed_dirs and january_dir not in refreshed_dirs

    update_period_totals(warehouse)
    assert warehouse.current.folders_of(PERIOD_TOTALS) == refreshed_dirs
    assert values(warehouse.read(PERIOD_TOTALS)) == [
        (JANUARY, "ACME LTD", 2, 200, True),
        (FEBRUARY, "ACME LTD", 1, 100, False),
    ]


def test_table_import_is_atomic(spark, warehouse):
    valid_tables = {
        **dict.fromkeys(LEDGER_TABLES, [{}]),
        INVOICE_LINE: [{}, *[{"invoice_line_id": None}] * 2],
    }
    assert not validate_and_import(
        warehouse,
        ledger(spark, {**valid_tables, ORDER: [{"status": ""}, {"order_id": 1}]}),
    )
    violations = ["order_id:duplicate", "status:missing,order_id:duplicate"]
    assert (
        values(warehouse.read(INVALID_ROWS), "problems") == violations
        and warehouse.read(SUPPLIER).isEmpty()
    )

    assert validate_and_import(warehouse, ledger(spark, valid_tables))
    assert values(warehouse.read(INVOICE_LINE), "invoice_line_id") == [1, 2, 3]


def test_archive_is_idempotent_and_keeps_shared_invoice_in_live_and_archive_tables(
    warehouse,
):
    old_order = {"order_date": date(2021, 12, 31), "status": "Closed"}
    tables = {
        SUPPLIER: [{}],
        ORDER: [old_order, old_order, {**old_order, "order_date": JANUARY}],
        LINE: [{"order_id": order_id} for order_id in (1, 1, 2, 3)],
        INVOICE: [{}, {}, {"invoice_status": "Pending"}],
        INVOICE_LINE: [
            {"order_line_id": n, "invoice_id": key}
            for n, key in enumerate((1, 2, 3, 2), start=1)
        ],
    }
    seed_warehouse(warehouse, tables)
    archive_orders(warehouse)
    archive_orders(warehouse)
    live, archived = (
        [values(warehouse.read(tbl), tbl.key) for tbl in group]
        for group in (ARCHIVE, ARCHIVE.values())
    )
    assert live == [[1], [2, 3], [3, 4], [2, 3], [3, 4]]
    assert archived == [[1], [1], [1, 2], [1, 2], [1, 2]]


def test_verify_feed_reports_mismatch_if_any_matched_row_differs(spark, warehouse):
    seed_warehouse(
        warehouse,
        {
            **dict.fromkeys(LEDGER_TABLES, [{}]),
            INVOICE_LINE: [{}, {"invoice_description": "Credit"}],
        },
    )
    amounts = {"order_line_amount": "100", "invoice_amount": "100"}
    feed_df = feed(
        spark,
        header(),
        line(**amounts),
        invoiced(**amounts),
        invoiced("PO1-1", "INV2", **amounts),
        line(""),
    )
    assert values(verify_feed(warehouse, feed_df)) == [
        (1, "differs", 1, "order_total_amount"),
        (2, "equal", 1, None),
        (3, "differs", 2, "invoice_description"),
        (4, "absent", 0, None),
        (5, "ignored", 0, None),
    ]
    assert values(warehouse.read(LOAD_EXCEPTIONS), "src_seq") == [1, 3, 4]
