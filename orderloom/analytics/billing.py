"""Reconciliation and audit checks of invoices against purchase orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import as_total
from orderloom.functions.text import empty_to_null
from orderloom.operators.budget import draw_down
from orderloom.operators.joins import filter_multi_value_groups
from orderloom.operators.ordered import (
    count_preceding,
    with_running_aggregates,
    total_before,
)
from orderloom.reports.facts import (
    billed_lines,
    join_billed_lines_to_orders,
    join_invoice_lines_to_invoices,
)
from orderloom.schema import INVOICE_LINE
from orderloom.sources.tables import Ledger, read_ledger, read_table

SAMPLING_INTERVAL = 500_000

# An order line billed in instalments is stored once per invoice. Those rows share this key.
_PURCHASE_KEY = (
    "order_id",
    "order_line_number",
    "order_line_amount",
    "order_line_description",
)
_BILLING_SORT_COLUMNS = ("invoice_date", "invoice_line_id")

_RECONCILIATION_STATUS_SQL = """
    CASE
        WHEN NOT has_lines THEN 'no_lines'
        WHEN invoiced_total > order_total THEN 'over_invoiced'
        WHEN line_total <> order_total THEN 'lines_differ'
        WHEN invoiced_total < order_total THEN 'under_invoiced'
        ELSE 'matched'
    END
"""


def reconcile_orders(ledger: Ledger) -> DataFrame:
    """Return each order's total with its line, invoiced and paid totals and a reconciliation status."""
    line_totals = (
        ledger.lines.groupBy(*_PURCHASE_KEY)
        .agg(F.expr("bool_or(order_line_status <> 'Cancelled') AS stands"))
        .groupBy("order_id")
        .agg(F.expr("sum(if(stands, order_line_amount, 0)) AS line_total"))
    )
    invoice_lines = ledger.link("order_line_id").join_parents(
        join_invoice_lines_to_invoices(ledger, "left"), ledger.lines
    )
    invoiced_totals = invoice_lines.groupBy("order_id").agg(
        F.expr("sum(invoice_amount) AS invoiced_total"),
        F.expr(
            "sum(invoice_amount) FILTER (WHERE invoice_status = 'Paid') AS paid_total"
        ),
    )
    return (
        ledger.orders.join(line_totals, "order_id", "left")
        .join(invoiced_totals, "order_id", "left")
        .select(
            "order_id",
            F.col("order_total_amount").alias("order_total"),
            *(
                as_total(name).alias(name)
                for name in ("line_total", "invoiced_total", "paid_total")
            ),
            F.isnotnull("line_total").alias("has_lines"),
        )
        .withColumn("verdict", F.expr(_RECONCILIATION_STATUS_SQL))
        .drop("has_lines")
    )


def roll_up_invoices(ledger: Ledger) -> DataFrame:
    """Return one row per invoice reference, with its total and a flag for inconsistent dates or statuses."""
    invoice_amounts = ledger.invoice_lines.groupBy("invoice_id").agg(
        F.sum("invoice_amount").alias("amount")
    )
    hold_reasons = F.sort_array(
        F.array_remove(F.collect_set("invoice_hold_reason"), "")
    )
    return (
        ledger.invoices.join(invoice_amounts, "invoice_id", "left")
        .groupBy("invoice_reference")
        .agg(
            F.count("*").alias("invoice_rows"),
            as_total(F.sum("amount")).alias("invoice_total"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.sort_array(F.collect_set("invoice_status")).alias("statuses"),
            F.array_join(hold_reasons, "|").alias("hold_reasons"),
        )
        .withColumns(
            {
                "statuses": F.array_join("statuses", "|"),
                "hold_reasons": empty_to_null("hold_reasons"),
                "inconsistent": F.expr("first_date < last_date OR size(statuses) > 1"),
            }
        )
    )


def follow_instalments(ledger: Ledger) -> DataFrame:
    """Return invoice lines of purchases billed under multiple references, with running total and remaining balance."""
    invoice_lines = billed_lines(ledger).select(
        *_PURCHASE_KEY, *_BILLING_SORT_COLUMNS, "invoice_reference", "invoice_amount"
    )
    instalments = filter_multi_value_groups(
        invoice_lines, _PURCHASE_KEY, "invoice_reference", row_id="invoice_line_id"
    )
    running_totals = with_running_aggregates(
        instalments.drop("order_line_description"),
        by=["group_id"],
        order=_BILLING_SORT_COLUMNS,
        earlier=count_preceding(),
        billed_before=total_before("invoice_amount"),
    )
    return running_totals.select(
        "invoice_line_id",
        "order_id",
        "order_line_number",
        "invoice_reference",
        "invoice_amount",
        F.expr("earlier + 1 AS instalment_no"),
        as_total(F.expr("billed_before + invoice_amount")).alias("billed_to_date"),
        as_total(F.expr("order_line_amount - billed_before - invoice_amount")).alias(
            "remaining"
        ),
    )


def approve_against_orders(ledger: Ledger) -> DataFrame:
    """Draw down each order's total in billing order, returning the approval and remaining budget per invoice line."""
    charges = join_billed_lines_to_orders(ledger).select(
        "order_id", *_BILLING_SORT_COLUMNS, "invoice_amount", "order_total_amount"
    )
    decisions = draw_down(
        charges,
        "order_id",
        _BILLING_SORT_COLUMNS,
        amount="invoice_amount",
        budget="order_total_amount",
    )
    return decisions.select(
        "invoice_line_id", "order_id", "invoice_amount", "approved", "budget_left"
    )


def monetary_unit_sample(
    invoice_lines: DataFrame, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Sample positive-amount lines where the running total crosses a multiple of ``interval``, with hit counts."""

    def count_intervals(total_col: str) -> Column:
        # Decimal division is ten times slower, so only fall back to it for totals that overflow BIGINT.
        return F.expr(
            f"coalesce(try_cast({total_col} AS BIGINT) DIV {interval}, {total_col} DIV {interval})"
        )

    positive_lines = invoice_lines.filter("invoice_amount > 0").select(
        "invoice_line_id", "invoice_amount"
    )
    return (
        with_running_aggregates(
            positive_lines,
            order=["invoice_line_id"],
            total_before=total_before("invoice_amount"),
        )
        .withColumn("running_total", as_total(F.expr("total_before + invoice_amount")))
        .withColumn(
            "hits", count_intervals("running_total") - count_intervals("total_before")
        )
        .filter("hits > 0")
        .drop("total_before")
    )


@query
def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its lines, invoices and payments."""
    return reconcile_orders(read_ledger(spark, data_dir))


@query
def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line-level invoice rows to one row per invoice."""
    return roll_up_invoices(read_ledger(spark, data_dir))


@query
def instalment_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track order lines billed across multiple invoices."""
    return follow_instalments(read_ledger(spark, data_dir))


@query
def order_budget_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve invoice lines sequentially against their order's remaining budget."""
    return approve_against_orders(read_ledger(spark, data_dir))


@query
def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an audit sample of invoice lines, weighted by amount."""
    return monetary_unit_sample(read_table(spark, data_dir, INVOICE_LINE))
