"""The intermediate rows and aggregates of the three reports, before formatting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.ranking import nth_highest
from orderloom.reports.facts import join_lines_to_invoices
from orderloom.reports.orders import (
    collect_invoice_references_by_order,
    get_orders_at_rank,
)
from orderloom.reports.suppliers import (
    CONTACT_COLUMNS,
    in_period,
    aggregate_totals_by_contact,
)
from orderloom.schema import ORDER, SUPPLIER
from orderloom.sources.tables import read_ledger, read_table


@query
def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines included in the summary: those with a matching order and supplier."""
    ledger = read_ledger(spark, data_dir)
    orders = ledger.link("supplier_id").join_parents(ledger.orders, ledger.suppliers)
    lines = ledger.link("order_id").join_parents(ledger.lines, orders)
    return lines.select(
        "order_line_id", "order_line_status", "order_ref", "status", "name"
    )


@query
def key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cancelled lines of open orders, which the summary does not filter out."""
    return inner_join(spark, data_dir).filter(
        "status = 'Open' AND order_line_status = 'Cancelled'"
    )


@query
def left_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join order lines to their invoices, keeping uninvoiced lines."""
    rows = join_lines_to_invoices(read_ledger(spark, data_dir))
    return rows.select(
        "order_line_id",
        "invoice_line_id",
        "invoice_amount",
        "invoice_reference",
        "invoice_status",
    )


@query
def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders, newest first."""
    return read_table(spark, data_dir, ORDER).orderBy(F.desc("order_date"), "order_id")


@query
def distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct order totals used to rank orders."""
    return read_table(spark, data_dir, ORDER).select("order_total_amount").distinct()


@query
def nth_highest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the second-highest order total."""
    return nth_highest(read_table(spark, data_dir, ORDER), "order_total_amount", 2)


@query
def scalar_subquery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders with the second-highest total, including those without a supplier or lines."""
    return get_orders_at_rank(read_table(spark, data_dir, ORDER), 2)


@query
def ordered_listagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invoiced order's invoice references."""
    return collect_invoice_references_by_order(read_ledger(spark, data_dir))


@query
def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders in the reporting period."""
    return read_table(spark, data_dir, ORDER).filter(in_period())


@query
def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the period's orders by supplier name, contact and phone numbers."""
    return aggregate_totals_by_contact(read_ledger(spark, data_dir)).select(
        *CONTACT_COLUMNS, "total_orders"
    )


@query
def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the period's order totals by supplier name, contact and phone numbers, with no field width limit."""
    return aggregate_totals_by_contact(read_ledger(spark, data_dir)).select(
        *CONTACT_COLUMNS, "order_total"
    )


@query
def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suppliers sorted by name."""
    return read_table(spark, data_dir, SUPPLIER).orderBy("name", "supplier_id")
