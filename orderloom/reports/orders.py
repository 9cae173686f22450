"""Reports on orders and their invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.display import (
    action_for,
    format_amount,
    format_long_date,
    format_period,
)
from orderloom.functions.references import order_number
from orderloom.functions.text import title_case
from orderloom.operators.joins import join_to_small, union_all
from orderloom.operators.lists import sorted_list_agg
from orderloom.operators.ranking import nth_highest, with_rank
from orderloom.reports.facts import billed_lines, join_lines_to_invoices
from orderloom.session import checkpoint
from orderloom.sources.tables import Ledger, read_ledger

SUMMARY_COLUMNS = (
    "order_number",
    "order_period",
    "supplier_name",
    "order_total_amount",
    "order_status",
    "invoice_reference",
    "invoice_total_amount",
    "invoice_status",
    "action",
)
# Bits left in a positive long after encoding the nullable order date.
_ORDER_NUMBER_BITS = 30


def invoice_display_columns() -> dict[str, Column]:
    """Return the summary columns derived from a line's ``invoice_amount`` and ``invoice_status``."""
    return {
        "invoice_total_amount": format_amount("invoice_amount"),
        "action": action_for(F.col("invoice_status")),
    }


def build_summary_rows(ledger: Ledger, **extra_order_columns: Column) -> DataFrame:
    """Build the unsorted order and invoice summary.

    The result includes the input columns of ``summary_sort_keys`` and ``invoice_display_columns``. Supplier names
    and order values are formatted once per supplier and order, before the join to order lines. Any
    ``extra_order_columns`` derived from them are also computed before that join.
    """
    supplier_names = ledger.suppliers.select(
        "supplier_id", title_case("name").alias("supplier_name")
    )
    orders = (
        ledger.link("supplier_id")
        .join_parents(ledger.orders, supplier_names)
        .select(
            "order_id",
            "order_date",
            order_number("order_ref").alias("order_number"),
            format_period("order_date").alias("order_period"),
            "supplier_name",
            format_amount("order_total_amount").alias("order_total_amount"),
            F.col("status").alias("order_status"),
        )
    )
    joined_df = ledger.link("order_id").join_parents(
        join_lines_to_invoices(ledger), orders.withColumns(extra_order_columns)
    )
    helper_columns = (
        "order_date",
        "order_line_id",
        "invoice_line_id",
        "invoice_amount",
    )
    return joined_df.withColumns(invoice_display_columns()).select(
        *SUMMARY_COLUMNS, *helper_columns, *extra_order_columns
    )


def summary_sort_keys() -> list[Column]:
    """Return newest-first sort keys. Tiebreakers make the sort deterministic and spread a skewed date across tasks."""
    return [
        F.desc("order_date"),
        *map(F.asc_nulls_last, ("order_number", "order_line_id", "invoice_line_id")),
    ]


def summary_partition_key() -> Column:
    """Pack the order date and number into a long that is non-decreasing in ``summary_sort_keys`` order.

    Very large order numbers are capped, so they tie within a date.
    """
    inverted_date = F.coalesce(
        2**31 - 1 - F.unix_date("order_date").cast("long"), F.lit(2**32)
    )
    return F.shiftleft(inverted_date, _ORDER_NUMBER_BITS) + F.least(
        "order_number", F.lit(2**_ORDER_NUMBER_BITS - 1)
    )


def summarise_orders(ledger: Ledger) -> DataFrame:
    """Return every order line with its order, supplier, invoice and the action to take, newest order first."""
    return (
        build_summary_rows(ledger)
        .orderBy(*summary_sort_keys())
        .select(*SUMMARY_COLUMNS)
    )


def _order_detail_columns() -> list[Column | str]:
    return [
        format_long_date("order_date").alias("order_date"),
        F.upper("name").alias("supplier_name"),
        format_amount("order_total_amount").alias("order_total_amount"),
        F.col("status").alias("order_status"),
        "invoice_references",
    ]


def get_orders_at_rank(orders: DataFrame, rank: int) -> DataFrame:
    """Return the orders with the ``rank``-th highest distinct total, or no rows if there are fewer distinct totals."""
    return orders.filter(
        F.col("order_total_amount")
        == nth_highest(orders, "order_total_amount", rank).scalar()
    )


def get_ranked_order_details(ledger: Ledger, rank: int = 2) -> DataFrame:
    """Return the orders at the given rank that have a supplier and lines, with all their invoice references.

    Usually only a few orders match, so the large tables are joined without being shuffled.
    Falls back to shuffle joins when a very large number of orders tie.
    """
    detail_columns = ["order_ref", "order_date", "name", "order_total_amount", "status"]
    orders = join_to_small(
        ledger.suppliers,
        get_orders_at_rank(ledger.orders, rank),
        "supplier_id",
        few_row_id="order_id",
    )
    line_ids = ledger.lines.select("order_line_id", "order_id")
    lines = checkpoint(
        join_to_small(
            line_ids,
            orders.select("order_id", *detail_columns),
            "order_id",
            row_id="order_line_id",
        )
    )
    invoice_lines = join_to_small(
        ledger.invoice_lines, lines, "order_line_id", row_id="invoice_line_id"
    )
    invoice_lines = invoice_lines.select(
        "invoice_line_id", "invoice_id", *detail_columns
    )
    invoiced_df = join_to_small(
        ledger.invoices, invoice_lines, "invoice_id", few_row_id="invoice_line_id"
    )
    aggregated_df = sorted_list_agg(
        union_all([invoiced_df, lines.select(*detail_columns)]),
        detail_columns,
        "invoice_reference",
        "invoice_references",
    )
    return aggregated_df.select(
        order_number("order_ref").alias("order_number"), *_order_detail_columns()
    )


def collect_invoice_references_by_order(ledger: Ledger) -> DataFrame:
    """Aggregate the references of all invoice lines into ``invoice_references`` for each invoiced ``order_id``."""
    return sorted_list_agg(
        billed_lines(ledger), ["order_id"], "invoice_reference", "invoice_references"
    )


def list_orders(ledger: Ledger) -> DataFrame:
    """Return every order with the dense rank of its total and all its invoice references."""
    ranked_orders = with_rank(
        ledger.orders, "order_total_amount", "total_rank", dense=True, row_id="order_id"
    )
    return (
        ledger.link("supplier_id")
        .join_parents(
            ranked_orders, ledger.suppliers.select("supplier_id", "name"), "left"
        )
        .join(collect_invoice_references_by_order(ledger), "order_id", "left")
        .select("order_id", "total_rank", *_order_detail_columns())
    )


@query
def order_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order line with its order, supplier, invoice and the action to take."""
    return summarise_orders(read_ledger(spark, data_dir))


@query
def second_highest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the orders with the second-highest total, with their supplier and invoice references."""
    return get_ranked_order_details(read_ledger(spark, data_dir))


@query
def order_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order with its rank and its invoice references."""
    return list_orders(read_ledger(spark, data_dir))
