"""Tests for load verification: shuffle volume and exception details for rows with one or multiple matches."""

import json

from orderloom.plans.verification import LOAD_EXCEPTIONS, verify_feed
from orderloom.schema import INVOICE, INVOICE_LINE, LINE, ORDER, SUPPLIER
from orderloom.session import checkpoint_to_parquet
from orderloom.sources.warehouse import Warehouse
from tests.support.event_log import recording
from tests.support.rows import (
    feed,
    invoiced,
    line,
    incompressible_text,
    seed_warehouse,
    values,
)


def test_single_match_is_not_shuffled_as_both_min_and_max(static, tmp_path):
    warehouse = Warehouse(static, str(tmp_path / "warehouse"))
    line_numbers = range(1, 1001)
    invoice_lines = [
        {
            LINE.key: n,
            "invoice_amount": 400,
            "invoice_description": incompressible_text(n, 2000),
        }
        for n in line_numbers
    ]
    order_lines = [
        {"order_line_number": n, "order_line_amount": 1000} for n in line_numbers
    ]
    seed_warehouse(
        warehouse,
        {
            SUPPLIER: [{}],
            ORDER: [{}],
            LINE: order_lines,
            INVOICE: [{}],
            INVOICE_LINE: invoice_lines,
        },
    )
    feed_df = checkpoint_to_parquet(
        feed(
            static,
            *(
                invoiced(f"PO1-{n}", invoice_description=incompressible_text(n, 2000))
                for n in line_numbers
            ),
        )
    )
    with recording(static, tmp_path / "events") as event_log:
        assert values(verify_feed(warehouse, feed_df)) == [
            (n, "equal", 1, None) for n in line_numbers
        ]
    assert (
        event_log.bytes_shuffled < 4.5 * 1000 * 2000 and event_log.rows_written < 1000
    )


def test_exceptions_report_min_and_max_for_single_and_multiple_matches(
    spark, warehouse
):
    order_lines = [
        {},
        {"order_line_number": 2},
        {"order_line_number": 2, "order_line_status": "Held"},
    ]
    seed_warehouse(
        warehouse,
        {
            SUPPLIER: [{}],
            ORDER: [{}],
            LINE: [{**row, "order_line_amount": 1000} for row in order_lines],
        },
    )
    feed_df = feed(
        spark, line("PO1-1", order_status="Lost"), line("PO1-2"), line("PO1-3")
    )
    expected = [
        (1, "differs", 1, "order_status"),
        (2, "differs", 2, "order_status"),
        (3, "absent", 0, None),
    ]
    assert values(verify_feed(warehouse, feed_df)) == expected
    received = {"order_status": "Received"}
    held = {"order_status": "Held"}
    stored_values = [
        json.loads(text)
        for _, text in values(
            warehouse.read(LOAD_EXCEPTIONS), "src_seq", "stored_values"
        )
    ]
    assert stored_values == [
        {"lowest": received, "highest": received},
        {"lowest": held, "highest": received},
        {},
    ]
