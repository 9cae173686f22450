"""Export the three standard reports as fixed-width text."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.display import format_count
from orderloom.plans.audit_log import NO_SECOND_HIGHEST_ORDER, REPORT_FAILED, log_error
from orderloom.reports.orders import (
    invoice_display_columns,
    get_ranked_order_details,
    summary_sort_keys,
    build_summary_rows,
    summary_partition_key,
)
from orderloom.reports.suppliers import (
    PERIOD_END,
    PERIOD_START,
    build_supplier_period_rows,
)
from orderloom.schema import LEDGER_TABLES, ORDER, SUPPLIER, Table
from orderloom.session import checkpoint, run_concurrently, new_temp_path
from orderloom.sources.text_report import Cell, Layout, read_report, write_report
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

Export = Callable[[Warehouse, str], None]

COUNT_WIDTH = 5

# Column titles, widths and separators for the three reports.
SUMMARY_LAYOUT = Layout(
    cells=(
        Cell("order_number", "Order#", 10, right_aligned=True),
        Cell("order_period", "Order Period", 15),
        Cell("supplier_name", "Supplier Name", 30),
        Cell("order_total_amount", "Order Total", 20, right_aligned=True),
        Cell("order_status", "Order Status", 15),
        Cell("invoice_reference", "Invoice Reference", 20),
        Cell("invoice_total_amount", "Invoice Total", 20, right_aligned=True),
        Cell("invoice_status", "Invoice Status", 20),
        Cell("action", "Action", 20),
    ),
    separator=" | ",
    title_separator=" ¦ ",
    missing="-",
)
SECOND_HIGHEST_LAYOUT = Layout(
    cells=(
        Cell("order_number", "Order", 10, right_aligned=True),
        Cell("order_date", "Order Date", 9),
        Cell("supplier_name", "Supplier Name", 30),
        Cell("order_total_amount", "Order Total", 20, right_aligned=True),
        Cell("order_status", "Order Status", 15),
        Cell("invoice_references", "Invoice References"),
    ),
    separator=" ¦ ",
    title_separator=" ¦ ",
    missing="",
)
SUPPLIER_LAYOUT = Layout(
    cells=(
        Cell("supplier_name", "Supplier Name", 30),
        Cell("supplier_contact_name", "Supplier Contact", 25),
        Cell("supplier_contact_no_1", "Contact No. 1", 15, right_aligned=True),
        Cell("supplier_contact_no_2", "Contact No. 2", 15, right_aligned=True),
        Cell("total_orders", "Total", COUNT_WIDTH, right_aligned=True),
        Cell("order_total_amount", "Order Total Amount", 20, right_aligned=True),
    ),
    separator=" | ",
    title_separator=" | ",
    missing="-",
)

_logger = logging.getLogger(__name__)


def write_summary(warehouse: Warehouse, path: str) -> None:
    """Write the order and invoice summary, newest order first. Order fields are formatted once per order, not per line."""
    order_layout, invoice_layout = SUMMARY_LAYOUT.split_at("invoice_reference")
    rows = build_summary_rows(warehouse.current.ledger, order_text=order_layout.line())
    line = F.concat_ws(
        SUMMARY_LAYOUT.separator,
        "order_text",
        invoice_layout.line(**invoice_display_columns()),
    )
    write_report(
        rows,
        SUMMARY_LAYOUT,
        summary_sort_keys(),
        path,
        line=line,
        section=summary_partition_key(),
    )


def write_second_highest(warehouse: Warehouse, path: str) -> None:
    """Write the lowest-numbered order with the second-highest total, and log an error if there is none."""
    tied_orders = get_ranked_order_details(warehouse.current.ledger)
    first_order = checkpoint(
        tied_orders.orderBy(
            F.asc_nulls_last("order_number"), SECOND_HIGHEST_LAYOUT.line()
        ).limit(1)
    )
    write_report(first_order, SECOND_HIGHEST_LAYOUT, [], path)
    if first_order.isEmpty():
        log_error(warehouse, NO_SECOND_HIGHEST_ORDER)


def write_supplier_totals(
    warehouse: Warehouse, path: str, start: date = PERIOD_START, end: date = PERIOD_END
) -> None:
    """Write the supplier totals for the period, sorted by supplier name."""
    rows = build_supplier_period_rows(warehouse.current.ledger, start, end)
    rows = rows.withColumn(
        "total_orders", format_count(F.col("total_orders"), COUNT_WIDTH)
    )
    write_report(rows, SUPPLIER_LAYOUT, rows.columns, path)


def build_standard_exports(
    start: date = PERIOD_START, end: date = PERIOD_END
) -> dict[str, Export]:
    """Return the three export functions keyed by report name. The period applies only to the supplier totals."""
    return {
        "order_invoice_summary": write_summary,
        "second_highest_order": write_second_highest,
        "supplier_order_info": partial(write_supplier_totals, start=start, end=end),
    }


def write_reports(
    warehouse: Warehouse, out_dir: str, exports: Mapping[str, Export]
) -> dict[str, str]:
    """Write each report to a new ``out_dir/<name>`` directory and return the successful reports' paths by name.

    Reports run concurrently. A failure is recorded in the error log and does not stop the other reports.
    """

    def try_export(name: str) -> bool:
        try:
            exports[name](warehouse, f"{out_dir}/{name}")
        except Exception as error:
            _logger.exception("Report %s failed", name)
            log_error(warehouse, REPORT_FAILED, error)
            return False
        return True

    results = run_concurrently(
        warehouse.spark, *(partial(try_export, name) for name in exports)
    )
    return {
        name: f"{out_dir}/{name}"
        for name, succeeded in zip(exports, results)
        if succeeded
    }


def _export_and_read_report(
    spark: SparkSession, data_dir: str, export: Export, tables: Sequence[Table]
) -> DataFrame:
    path = new_temp_path(spark, "report")
    export(create_scratch_warehouse(spark, data_dir, tables), path)
    return read_report(spark, path)


@query
def export_order_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order and invoice summary as text, and return the lines as written."""
    return _export_and_read_report(spark, data_dir, write_summary, LEDGER_TABLES)


@query
def export_second_highest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one order with the second-highest total as text, and return the lines as written."""
    return _export_and_read_report(spark, data_dir, write_second_highest, LEDGER_TABLES)


@query
def export_supplier_order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the period's supplier totals as text, and return the lines as written."""
    return _export_and_read_report(
        spark, data_dir, write_supplier_totals, [SUPPLIER, ORDER]
    )
