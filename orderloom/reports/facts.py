"""Base joins shared by reports, analyses and models. Spark prunes any unused columns."""

from pyspark.sql import DataFrame

from orderloom.sources.tables import Ledger


def join_invoice_lines_to_invoices(ledger: Ledger, how: str = "inner") -> DataFrame:
    """Join invoice lines to their invoices. A ``left`` join keeps lines that have no invoice."""
    return ledger.link("invoice_id").join_parents(
        ledger.invoice_lines, ledger.invoices, how
    )


def join_lines_to_invoices(ledger: Ledger) -> DataFrame:
    """Return one row per order line and invoice line. Uninvoiced order lines appear once, with null invoice columns."""
    return ledger.link("order_line_id").join_children(
        ledger.lines, join_invoice_lines_to_invoices(ledger, "left")
    )


def billed_lines(ledger: Ledger) -> DataFrame:
    """Inner join invoice lines to their invoices and order lines."""
    return ledger.link("order_line_id").join_parents(
        join_invoice_lines_to_invoices(ledger), ledger.lines
    )


def join_billed_lines_to_orders(ledger: Ledger) -> DataFrame:
    """Inner join billed lines to their orders."""
    return ledger.link("order_id").join_parents(billed_lines(ledger), ledger.orders)
