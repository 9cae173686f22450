"""Boundary tests for analytics queries, data quality checks and load steps, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.catalog import all_queries
from orderloom.schema import (
    ERROR_LOG,
    FEED,
    INVOICE,
    INVOICE_LINE,
    LINE,
    MIGRATION_LOG,
    ORDER,
    SUPPLIER,
)
from tests.support.awkward_tables import write_empty_tables
from tests.support.rows import header, invoiced, line, values, write_table

NOON = datetime(2022, 5, 1, 12)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, tables, *columns):
        write_empty_tables(tmp_path)
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return values(all_queries()[name](spark, str(tmp_path)), *columns)

    return run_query


def day(offset):
    return date(2022, 1, 1) + timedelta(offset)


def make_invoice_row(reference, invoice_date, amount=100, **overrides):
    return {
        "invoice_reference": reference,
        "invoice_date": invoice_date,
        "invoice_amount": amount,
        **overrides,
    }


def billed(*invoices):
    """Build table rows for one order, with an order line, an invoice and an invoice line per input row."""
    rows = [
        {"invoice_id": n, "order_line_id": n, **invoice}
        for n, invoice in enumerate(invoices, start=1)
    ]
    return {SUPPLIER: [{}], ORDER: [{}], LINE: rows, INVOICE: rows, INVOICE_LINE: rows}


def test_duplicate_billing_matches_different_invoices_within_30_days(run):
    tables = billed(
        *(
            make_invoice_row("A", day(0)),
            make_invoice_row("A", day(1)),
            make_invoice_row("B", day(30)),
            make_invoice_row("C", day(31)),
            make_invoice_row("D", day(62)),
        ),
        *(
            make_invoice_row("E", day(30), 101),
            make_invoice_row("F", day(30), order_line_description="pens"),
        ),
        *(make_invoice_row("G", day(0), -5), make_invoice_row("H", day(0), -5)),
    )
    duplicates = run(
        "duplicate_billing", tables, "invoice_line_id", "earlier_twins", "first_twin_id"
    )
    assert duplicates == [(3, 2, 1), (4, 2, 2)]


def test_instalments_require_two_references_and_count_line_amount_once(run):
    tables = billed(
        *(
            make_invoice_row("B", day(9), 70),
            make_invoice_row("A", day(1), 40),
            make_invoice_row("B", day(9), -15),
        ),
        *(
            make_invoice_row("C", day(1), order_line_number=2),
            make_invoice_row("C", day(2), order_line_number=2),
        ),
        make_invoice_row("D", day(3), order_line_amount=99),
    )
    instalments = run(
        "instalment_billing",
        tables,
        "instalment_no",
        "invoice_line_id",
        "billed_to_date",
        "remaining",
    )
    assert instalments == [(1, 2, 40, 60), (2, 1, 110, -10), (3, 3, 95, 5)]


def test_aging_buckets_end_at_30_60_and_90_days(run):
    def make_pending(age_days, amount=100, reason=None, status="Pending"):
        issued_on = date(2022, 9, 30) - timedelta(age_days)
        return make_invoice_row(
            f"INV{age_days}",
            issued_on,
            amount,
            invoice_status=status,
            invoice_hold_reason=reason,
        )

    recent = (
        make_pending(0, 10, "b"),
        make_pending(0, -3, "B"),
        make_pending(30, 5, ""),
        make_pending(5, status="pending"),
    )
    assert run(
        "pending_invoice_aging",
        billed(*recent, *map(make_pending, (-1, 31, 60, 61, 90, 91))),
    ) == [
        (1, "0-30", 2, 12, 7, "B"),
        (1, "31-60", 2, 200, 0, None),
        (1, "61-90", 2, 200, 0, None),
        (1, "future", 1, 100, 0, None),
        (1, "over 90", 1, 100, 0, None),
    ]


def test_order_burst_gap_and_amount_thresholds_are_inclusive(run):
    totals = {
        0: "24999.99",
        7: "0.01",
        15: "20000",
        19: "25000",
        20: "0",
        23: "5000",
        40: "24999.98",
        41: "0.01",
    }
    orders = [
        {"order_date": day(offset), "order_total_amount": total}
        for offset, total in totals.items()
    ]
    assert run("split_order_bursts", {ORDER: orders}) == [
        (1, "Stationery", day(0), day(7), 2, 25000)
    ]


def test_supplier_starting_at_exactly_80_or_95_percent_gets_next_abc_class(run):
    totals = [(7, 50), (7, 30), (3, 15), (5, "2.5"), (4, "2.5"), (8, 10), (8, -10)]
    orders = [
        {"supplier_id": supplier_id, "order_total_amount": total}
        for supplier_id, total in totals
    ]
    columns = "spend_rank", "supplier_id", "cumulative_share", "spend_class"
    classes = run("supplier_concentration", {ORDER: orders}, *columns)
    expected_shares = map(pytest.approx, (0.8, 0.95, 0.975, 1))
    assert classes == list(zip((1, 2, 3, 4), (7, 3, 4, 5), expected_shares, "ABCC"))


def test_audit_sample_selects_lines_where_running_total_reaches_interval_multiple(run):
    amounts = ["499999.99", "0.01", "-900000", "0.01", "1000000", "499999.98"]
    sample = run(
        "invoice_audit_sample",
        {INVOICE_LINE: [{"invoice_amount": amount} for amount in amounts]},
    )
    assert sample == [
        (2, Decimal("0.01"), 500_000, 1),
        (5, 1_000_000, Decimal("1500000.01"), 2),
    ]


def test_error_matches_latest_run_within_preceding_hour(run):
    hour = timedelta(hours=1)
    delays = [-MICROSECOND, timedelta(0), hour - MICROSECOND, hour, hour + MICROSECOND]
    tables = {
        MIGRATION_LOG: [{"migration_timestamp": NOON}, {"migration_timestamp": NOON}],
        ERROR_LOG: [{"error_timestamp": NOON + delay} for delay in delays],
    }
    matched = run("errors_by_run", tables, "e_log_id", "m_log_id", "seconds_after")
    assert matched == [
        (1, None, None),
        (2, 2, 0),
        (3, 2, 3599),
        (4, 2, 3600),
        (5, None, None),
    ]


def test_outage_spans_first_failure_to_next_success(run):
    runs = [
        (0, "Failed, a"),
        (5, "succeeded"),
        (9, "Failed"),
        (59.9, "Succeeded"),
        (59.9, "Failed, b"),
    ]
    log = [
        {
            "migration_timestamp": NOON + timedelta(seconds=secs),
            "message": f"Migration {msg}",
        }
        for secs, msg in runs
    ]
    outages = run(
        "migration_outages",
        {MIGRATION_LOG: log},
        "first_log_id",
        "failure_count",
        "outage_seconds",
    )
    assert outages == [(1, 2, 59), (5, 1, None)]


def test_reverting_supplier_details_creates_new_version(run):
    equivalent = header(
        supplier_name=" ACME LTD", supp_contact_number="5550100.55550199"
    )
    rows = [
        header(),
        equivalent,
        header(supp_email=None),
        header(supp_email=""),
        header(supplier_name=" "),
        header(),
    ]
    versions = run(
        "supplier_history",
        {FEED: rows},
        "version_no",
        "from_seq",
        "to_seq",
        "header_count",
    )
    assert versions == [(1, 1, 3, 2), (2, 3, 6, 2), (3, 6, None, 1)]


def test_load_preview_classifies_existing_duplicate_and_new_rows(run):
    existing_fields = {"order_line_amount": "100"}
    cases = [
        (header(), "stored", None),
        (line(**existing_fields), "stored", None),
        (invoiced("PO1-1", "INV2", **existing_fields), "new", None),
        (line("PO2-1"), "new", None),
        (invoiced("PO2-1"), "new", None),
        (invoiced("PO2-2"), "new", None),
        (line("PO2-2"), "repeat", 6),
        (line("PO2-x"), "new", None),
        (line("PO2-x"), "new", None),
        (line(""), "ignored", None),
    ]
    tables = {
        **billed(make_invoice_row("INV1", day(0))),
        FEED: [row for row, *_ in cases],
    }
    assert run("load_preview", tables) == [
        (n, *expected) for n, (_, *expected) in enumerate(cases, start=1)
    ]


def test_forecast_extrapolates_trend_and_clamps_at_zero(run):
    months = [date(2021 + month // 12, month % 12 + 1, 28) for month in range(21)]
    orders = [
        {"order_date": month, "order_total_amount": 100 + 10 * n}
        for n, month in enumerate(months)
    ]
    orders += [
        {"order_date": date(2022, 10, 1)},
        {"order_date": date(2021, 1, 1), "supplier_id": 2},
    ]
    forecast = run(
        "forecast_supplier_spend",
        {ORDER: orders},
        "supplier_id",
        "forecast_total",
        "active_months",
    )
    assert forecast == [
        *((1, pytest.approx(total), 21) for total in (310, 320, 330)),
        *[(2, 0, 1)] * 3,
    ]


def test_known_suppliers_skips_blank_names_and_invalid_headers(run):
    rows = [
        header(),
        header(supplier_name="NEW"),
        header(supplier_name=" "),
        header(supplier_name="X", supp_email=""),
    ]
    assert run("known_suppliers_semi", {SUPPLIER: [{}], FEED: rows}) == [
        ("ACME LTD", True),
        ("NEW", False),
    ]


def test_insert_if_absent_skips_invalid_headers(run):
    rows = [
        header(order_date="someday"),
        header(),
        header(),
        header("PO2", order_status=None),
    ]
    assert run("insert_if_absent", {FEED: rows}, "src_seq") == [2]


def test_fan_out_assigns_no_ids_to_invalid_lines(run):
    rows = [
        header(),
        invoiced(),
        invoiced("PO1-2", invoice_date=None),
        line("PO404-1"),
        line("PO1-3"),
    ]
    assert run("fan_out_lines", {FEED: rows}) == [
        (2, "po_invoice", 2),
        (2, "po_invoice_line", 2),
        (2, "po_line", 2),
        (5, "po_line", 5),
    ]


def test_uninvoiced_line_is_flagged_for_verification(run):
    tables = billed(
        make_invoice_row("A", day(0)),
        make_invoice_row("B", day(0), invoice_status="Pending"),
    )
    actions = run(
        "invoice_action", {**tables, LINE: [{}, {}, {}]}, "order_line_id", "shown"
    )
    assert actions == [(1, "OK"), (2, "To follow up"), (3, "To verify")]
