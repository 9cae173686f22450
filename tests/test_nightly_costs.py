"""Check that optimisations in the load and the summary report reduce work without changing the output."""

from datetime import date
from itertools import product

import pytest

from orderloom.operators.pruning import in_ranges, compute_key_ranges
from orderloom.plans.migration import migrate
from orderloom.reports.exports import SUMMARY_LAYOUT, write_summary
from orderloom.reports.orders import summarise_orders
from orderloom.schema import INVOICE, INVOICE_LINE, LEDGER_TABLES, LINE, ORDER, SUPPLIER
from orderloom.session import checkpoint_to_parquet
from orderloom.sources.text_report import SEPARATOR_LINE, read_report
from orderloom.sources.warehouse import Warehouse
from tests.support.event_log import recording
from tests.support.rows import feed, header, invoiced, line, seed_warehouse, values


def flatten_plan(plan):
    return [plan, *(node for child in plan["children"] for node in flatten_plan(child))]


def test_summary_formats_orders_before_sort_and_invoices_after(static, tmp_path):
    warehouse = Warehouse(static, str(tmp_path / "warehouse"))
    seed_warehouse(warehouse, {table: [{}] for table in LEDGER_TABLES})
    with recording(static, tmp_path / "events") as log:
        write_summary(warehouse, str(tmp_path / "summary"))
    *_, plan = (
        event["sparkPlanInfo"] for event in log.events if "sparkPlanInfo" in event
    )
    post_sort, pre_sort = " ".join(
        node["simpleString"] for node in flatten_plan(plan)
    ).split("rangepartitioning")

    assert (
        "format_number(invoice_amount" in post_sort
        and "format_number(invoice_amount" not in pre_sort
    )
    assert "supplier_name" in pre_sort and "supplier_name" not in post_sort


def test_summary_preserves_sort_order_with_extreme_and_null_sort_keys(
    scattered, tmp_path
):
    dates = [date(1969, 12, 31), None, date.max, date(1970, 1, 1), date(1583, 1, 1)]
    references = [f"PO{number}" for number in (2**30, "X", 10**18 - 1, 0, 2**30 - 1, 7)]
    orders = [
        {"order_date": day, "order_ref": reference}
        for day, reference in product(dates, references)
    ]
    warehouse = Warehouse(scattered, str(tmp_path / "warehouse"))
    path = str(tmp_path / "summary")
    # The embedded line breaks are synthetic test data.
    rows = {
        SUPPLIER: [{"name": "ÉTOILE\r\nLTD"}],
        ORDER: orders,
        LINE: [
            {"order_id": 1 + number % len(orders)} for number in range(2 * len(orders))
        ],
        INVOICE: [{"invoice_reference": "INV\n1"}],
        INVOICE_LINE: [
            {"order_line_id": 1 + number // 2, "invoice_amount": number}
            for number in range(80)
        ],
    }
    seed_warehouse(warehouse, rows)
    write_summary(warehouse, path)

    expected = [
        text
        for [text] in summarise_orders(warehouse.current.ledger)
        .select(SUMMARY_LAYOUT.line())
        .collect()
    ]
    assert values(read_report(scattered, path)) == list(
        enumerate([SUMMARY_LAYOUT.title, SEPARATOR_LINE, *expected], start=1)
    )
    assert (
        len(expected) == 100
        and "| Étoile  Ltd " in expected[0]
        and "| INV 1 " in expected[0]
    )


def test_uninvoiced_line_does_not_reshuffle_entire_order(static, tmp_path):
    invoiced_lines = [
        invoiced(f"PO1-{n}", order_description=f"Item {n}") for n in range(2000)
    ]
    duplicate = line("PO1-7", order_description="Item 7")
    new_line = line("PO1-2000", order_description="Item 8")

    def run_load(name, *lines):
        warehouse = Warehouse(static, str(tmp_path / name))
        df = checkpoint_to_parquet(feed(static, header(), *lines))
        with recording(static, tmp_path / f"{name}-events") as log:
            assert migrate(warehouse, df).succeeded
        return values(warehouse.read(LINE), "order_line_number"), log.rows_shuffled

    _, baseline_shuffle_rows = run_load("plain", *invoiced_lines)
    line_numbers, mixed_shuffle_rows = run_load(
        "mixed", *invoiced_lines, duplicate, new_line, new_line
    )
    assert line_numbers == list(range(2001))
    assert mixed_shuffle_rows < baseline_shuffle_rows + 100


@pytest.mark.parametrize("start", [100_000, -50_000, -(2**63), 2**63 - 100_000])
def test_uniformly_distributed_keys_produce_single_range(spark, start):
    keys = spark.range(0, 100_000, 9).selectExpr(f"id + {start}L AS key")
    ranges = compute_key_ranges(keys, "key")
    assert len(ranges) == 1 and keys.filter(~in_ranges("key", ranges)).isEmpty()
