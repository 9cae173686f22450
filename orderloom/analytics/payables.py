"""Accounts payable reports per supplier: open balances, invoice aging, invoice lag and required actions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import as_total
from orderloom.operators.joins import union_all
from orderloom.reports.facts import (
    billed_lines,
    join_billed_lines_to_orders,
    join_lines_to_invoices,
)
from orderloom.sources.tables import Ledger, read_ledger

AGING_DATE = date(2022, 9, 30)


def count_orders_by_action(ledger: Ledger) -> DataFrame:
    """Count each supplier's orders by action (follow up, verify or OK), based on each order's most urgent line."""
    action_counts = (
        join_lines_to_invoices(ledger)
        .groupBy("order_id")
        .agg(
            F.expr("bool_or(invoice_status <=> 'Pending') AS pending"),
            F.expr("bool_or(invoice_status IS NULL) AS unbilled"),
        )
        .join(ledger.orders, "order_id")
        .groupBy("supplier_id")
        .agg(
            F.expr("count_if(pending) AS orders_to_follow_up"),
            F.expr("count_if(NOT pending AND unbilled) AS orders_to_verify"),
            F.expr("count_if(NOT pending AND NOT unbilled) AS orders_ok"),
        )
    )
    return ledger.suppliers.select("supplier_id", "name").join(
        action_counts, "supplier_id"
    )


def age_band(age_days: Column) -> Column:
    """Map an age in days to its aging band."""
    return (
        F.when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("over 90")
    )


def age_pending_invoices(ledger: Ledger, as_of: date = AGING_DATE) -> DataFrame:
    """Summarize pending invoices per supplier and age band, with the amount on hold and most common hold reason.

    The first pass aggregates by invoice and by hold reason; the second rolls both up to the age band.
    """
    pending_lines = join_billed_lines_to_orders(ledger).filter(
        "invoice_status = 'Pending'"
    )
    group_cols = ["supplier_id", "age_band"]
    detail_cols = ["invoice_reference", "invoice_hold_reason"]
    # The minimum of this struct is the reason with the most lines, with ties broken lexicographically.
    hold_struct = F.expr(
        "if(invoice_hold_reason <> '', struct(-lines, invoice_hold_reason AS reason, amount), NULL)"
    )
    return (
        pending_lines.withColumn(
            "age_band", age_band(F.datediff(F.lit(as_of), "invoice_date"))
        )
        .groupingSets(
            [[*group_cols, detail_col] for detail_col in detail_cols],
            *group_cols,
            *detail_cols
        )
        .agg(F.count("*").alias("lines"), F.sum("invoice_amount").alias("amount"))
        .withColumn("hold", hold_struct)
        .groupBy(*group_cols)
        .agg(
            F.count("invoice_reference").alias("invoice_count"),
            as_total(
                F.expr("sum(amount) FILTER (WHERE invoice_reference IS NOT NULL)")
            ).alias("pending_amount"),
            as_total(F.sum("hold.amount")).alias("held_amount"),
            F.min("hold")["reason"].alias("top_hold_reason"),
        )
    )


def measure_invoice_lag(ledger: Ledger) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of days from order to invoice, per supplier.

    The percentile aggregate keeps one counter per distinct lag, so its state is bounded by the date range.
    """
    order_invoices = (
        billed_lines(ledger)
        .groupBy("order_id", "invoice_reference")
        .agg(
            F.min("invoice_date").alias("billed_on"),
            F.min("order_line_id").alias("order_line_id"),
        )
    )
    return (
        ledger.link("order_id")
        .join_parents(order_invoices, ledger.orders)
        .withColumn("lag", F.datediff("billed_on", "order_date"))
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("bill_count"),
            F.expr("count_if(lag < 0) AS early_count"),
            F.avg("lag").alias("mean_lag"),
            F.percentile("lag", [0.5, 0.9])
            .cast("array<decimal(12,1)>")
            .alias("percentiles"),
        )
        .selectExpr(
            "* EXCEPT (percentiles)",
            "percentiles[0] AS median_lag",
            "percentiles[1] AS p90_lag",
        )
    )


def track_open_commitment(ledger: Ledger) -> DataFrame:
    """Return the running balance of value ordered but not yet invoiced, per supplier and activity date.

    Events are pre-aggregated, so each window partition has one row per day regardless of order volume.
    """
    events = union_all(
        [
            ledger.orders.selectExpr(
                "supplier_id",
                "order_date AS activity_date",
                "order_total_amount AS ordered",
            ),
            join_billed_lines_to_orders(ledger).selectExpr(
                "supplier_id",
                "invoice_date AS activity_date",
                "invoice_amount AS invoiced",
            ),
        ]
    )
    daily_totals = events.groupBy("supplier_id", "activity_date").agg(
        *(as_total(F.sum(name)).alias(name) for name in ("ordered", "invoiced"))
    )
    running_window = Window.partitionBy("supplier_id").orderBy("activity_date")
    return daily_totals.withColumn(
        "open_balance",
        as_total(F.sum(F.expr("ordered - invoiced")).over(running_window)),
    )


@query
def supplier_action_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's orders by the most urgent action their invoices require."""
    return count_orders_by_action(read_ledger(spark, data_dir))


@query
def pending_invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an aging report of each supplier's pending invoices."""
    return age_pending_invoices(read_ledger(spark, data_dir))


@query
def invoice_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each supplier takes from order to invoice."""
    return measure_invoice_lag(read_ledger(spark, data_dir))


@query
def daily_open_commitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each supplier's balance of value ordered but not yet invoiced."""
    return track_open_commitment(read_ledger(spark, data_dir))
