"""Test the three reports and the end-to-end job against manually calculated results."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from orderloom.catalog import equivalent_sql
from orderloom.plans.nightly import load_and_report
from orderloom.reports.exports import build_standard_exports, write_reports
from orderloom.reports.orders import order_invoice_summary, get_ranked_order_details
from orderloom.reports.suppliers import supplier_order_info, build_supplier_period_rows
from orderloom.schema import ERROR_LOG, LINE, ORDER, SUPPLIER
from orderloom.steps.reporting import sort_ascending, sort_descending
from tests.support.compare import run_sql
from tests.support.rows import feed, header, invoiced, ledger, line, values


def report_lines(path):
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(Path(path).glob("part-*"))
    ).splitlines()


def fields(text, separator=" | "):
    return [field.strip() for field in text.split(separator)]


def test_dirty_feed_produces_expected_reports(spark, warehouse, tmp_path):
    other_supplier = {
        "supplier_name": "BRIGHT CO.LTD",
        "supp_contact_number": "5555 0142.",
    }
    df = feed(
        spark,
        header(
            "PO001",
            order_date="03-JAN-2022",
            order_total_amount="12,000",
            supp_contact_number="555 0100, 5555019S",
        ),
        invoiced("PO001-1", "INV_A", invoice_amount="48oo"),
        header(
            "PO002",
            order_date="03-06-2022",
            order_total_amount="640,000",
            **other_supplier,
        ),
        invoiced(
            "PO002-1", "INV_B.2", invoice_amount="40,000", invoice_status="Pending"
        ),
        invoiced("PO002-1", "INV_B.1", invoice_amount="600000"),
        header("PO003", order_date="15-09-2022", order_total_amount="731,0045"),
        line("PO003-1", order_status="Cancelled"),
    )
    result = load_and_report(warehouse, df, str(tmp_path / "reports"))
    assert result.succeeded
    summary, second_highest, suppliers = map(report_lines, result.reports.values())

    assert [fields(text) for text in summary[2:]] == [
        [
            "3",
            "SEP-2022",
            "Acme Ltd",
            "7,310,045.00",
            "Open",
            "-",
            "-",
            "-",
            "To verify",
        ],
        [
            "2",
            "MAR-2022",
            "Bright Co.Ltd",
            "640,000.00",
            "Open",
            "INV_B.2",
            "40,000.00",
            "Pending",
            "To follow up",
        ],
        [
            "2",
            "MAR-2022",
            "Bright Co.Ltd",
            "640,000.00",
            "Open",
            "INV_B.1",
            "600,000.00",
            "Paid",
            "OK",
        ],
        [
            "1",
            "JAN-2022",
            "Acme Ltd",
            "12,000.00",
            "Open",
            "INV_A",
            "48.00",
            "Paid",
            "OK",
        ],
    ]
    assert second_highest == [
        "Order      ¦ Order Dat ¦ Supplier Name                  ¦ Order Total          ¦ Order Status    ¦ "
        "Invoice References",
        "-" * 149,
        "         2 ¦ March     ¦ BRIGHT CO.LTD                  ¦           640,000.00 ¦ Open            ¦ "
        "INV_B.1|INV_B.2",
    ]
    assert [fields(text) for text in suppliers[2:]] == [
        ["ACME LTD", "Kim Doe", "555-0100", "5555-0199", "1", "12,000.00"],
        ["BRIGHT CO.LTD", "Kim Doe", "5555-0142", "-", "1", "640,000.00"],
    ]
    assert warehouse.read(ERROR_LOG).isEmpty()


def test_reports_use_parsed_order_dates_and_rerun_is_idempotent(
    spark, warehouse, tmp_path
):
    # Supplier, date, total and line count for orders 1 to 8. Supplier names are fictional.
    orders = [
        ("ALDER LTD", "03-JAN-2022", "10,000", 6),
        ("BIRCH CORP.", "10-JAN-2022", "750000", 3),
        ("CEDAR CO. LTD.", "07-APR-2022", "21,000", 4),
        ("ALDER LTD", "03-06-2022", "26700", 5),
        ("CEDAR CO. LTD.", "18-JUN-2022", "36,800", 1),
        ("ALDER LTD", "06-07-2022", "43,200", 2),
        ("BIRCH CORP.", "20-08-2022", "581,9625", 4),
        ("CEDAR CO. LTD.", "15-SEP-2022", "400,120", 20),
    ]
    rows = []
    for number, (name, day, total, line_count) in enumerate(orders, start=1):
        rows += [
            invoiced(f"PO{number:03}-1", f"INV_{number}.{part}")
            for part in range(line_count, 0, -1)
        ]
        rows.append(
            header(
                f"PO{number:03}",
                supplier_name=name,
                order_date=day,
                order_total_amount=total,
            )
        )
    first, second = (
        load_and_report(warehouse, feed(spark, *rows), str(tmp_path / run))
        for run in ("first", "second")
    )
    summary, second_highest, suppliers = reports = list(
        map(report_lines, first.reports.values())
    )

    lines_per_order = Counter(int(fields(text)[0]) for text in summary[2:])
    assert list(lines_per_order.items()) == [
        (8, 20),
        (7, 4),
        (5, 1),
        (6, 2),
        (3, 4),
        (4, 5),
        (2, 3),
        (1, 6),
    ]
    assert fields(second_highest[2], " ¦ ")[2:] == [
        "BIRCH CORP.",
        "750,000.00",
        "Open",
        "INV_2.1|INV_2.2|INV_2.3",
    ]
    assert [fields(text)[4:] for text in suppliers[2:]] == [
        ["3", "79,900.00"],
        ["2", "6,569,625.00"],
        ["2", "57,800.00"],
    ]
    assert list(map(report_lines, second.reports.values())) == reports


def test_reports_are_written_after_unexpected_load_error(spark, warehouse, tmp_path):
    result = load_and_report(
        warehouse, feed(spark, header()).drop("supp_email"), str(tmp_path / "reports")
    )

    assert result.load is None and not result.succeeded
    assert [len(report_lines(path)) for path in result.reports.values()] == [2, 2, 2]
    assert values(warehouse.read(ERROR_LOG), "e_log_id", "error_message") == [
        (1, "Migration Failed"),
        (2, "Display Error => No data found for the second highest order"),
    ]


def test_report_failure_is_logged_without_overwriting_files_or_blocking_other_reports(
    warehouse, tmp_path
):
    (tmp_path / "order_invoice_summary").write_text("somebody's file")
    written = write_reports(warehouse, str(tmp_path), build_standard_exports())

    assert list(written) == ["second_highest_order", "supplier_order_info"]
    assert "Display Error " in values(warehouse.read(ERROR_LOG), "error_message")
    assert (tmp_path / "order_invoice_summary").read_text() == "somebody's file"


@pytest.mark.parametrize(
    "totals, orders_with_lines, expected",
    [
        pytest.param([9, 9, 5, 5, 1], [1, 2, 3, 4, 5], [3, 4], id="ties"),
        pytest.param([9, 5, 1], [2, 3], [2], id="highest order has no lines"),
        pytest.param([9, 5, 1], [1, 3], [], id="second-highest order has no lines"),
        pytest.param([9, 9], [1, 2], [], id="one distinct total"),
    ],
)
def test_selects_orders_with_second_highest_total(
    spark, totals, orders_with_lines, expected
):
    orders = [
        {"order_ref": f"PO{number}", "order_total_amount": total}
        for number, total in enumerate(totals, start=1)
    ]
    tables = ledger(
        spark,
        {
            SUPPLIER: [{}],
            ORDER: orders,
            LINE: [{"order_id": i} for i in orders_with_lines],
        },
    )
    assert values(
        get_ranked_order_details(tables), "order_number", "invoice_references"
    ) == [(number, None) for number in expected]


def test_period_bounds_are_inclusive(spark):
    dates = [date(2021, 12, 31), date(2022, 1, 1), date(2022, 8, 31), date(2022, 9, 1)]
    tables = ledger(
        spark,
        {
            SUPPLIER: [{"contact_number_1": "555o100"}],
            ORDER: [{"order_date": day} for day in dates],
        },
    )
    assert values(
        build_supplier_period_rows(tables), "total_orders", "supplier_contact_no_1"
    ) == [(2, None)]
    assert values(
        build_supplier_period_rows(tables, dates[0], dates[2]), "total_orders"
    ) == [3]


@pytest.mark.parametrize(
    "query",
    [order_invoice_summary, supplier_order_info, sort_ascending, sort_descending],
)
def test_row_order_matches_sql(scattered, data_root, query):
    data_dir = data_root / "sf0.01"
    assert (
        list(map(tuple, query(scattered, str(data_dir)).collect()))
        == run_sql(equivalent_sql(query), data_dir)[1]
    )
