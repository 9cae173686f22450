"""Reports on suppliers with and without orders in a reporting period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import as_total
from orderloom.functions.display import format_amount, format_phone
from orderloom.sources.tables import Ledger, read_ledger

# The default reporting period.
PERIOD_START = date(2022, 1, 1)
PERIOD_END = date(2022, 8, 31)

CONTACT_COLUMNS = ("name", "contact_person", "contact_number_1", "contact_number_2")


def in_period(start: date = PERIOD_START, end: date = PERIOD_END) -> Column:
    """Return a predicate for ``order_date`` between ``start`` and ``end``, inclusive."""
    return F.col("order_date").between(start, end)


def aggregate_totals_by_contact(
    ledger: Ledger, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Aggregate the period's ``total_orders`` and ``order_total`` by name, contact person and phone numbers."""
    orders = ledger.orders.filter(in_period(start, end))
    return (
        orders.groupBy("supplier_id")
        .agg(F.count("*").alias("orders"), F.sum("order_total_amount").alias("total"))
        .join(ledger.suppliers, "supplier_id")
        .groupBy(*CONTACT_COLUMNS)
        .agg(
            F.sum("orders").alias("total_orders"),
            as_total(F.sum("total")).alias("order_total"),
        )
    )


def build_supplier_period_rows(
    ledger: Ledger, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Return the period's totals per supplier, formatted for the report and unsorted."""
    return aggregate_totals_by_contact(ledger, start, end).select(
        F.col("name").alias("supplier_name"),
        F.col("contact_person").alias("supplier_contact_name"),
        format_phone("contact_number_1").alias("supplier_contact_no_1"),
        format_phone("contact_number_2").alias("supplier_contact_no_2"),
        "total_orders",
        format_amount("order_total").alias("order_total_amount"),
    )


def find_suppliers_without_orders(
    ledger: Ledger, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Return suppliers with no orders in the period, with their previous and next order dates and open order count."""
    order_date = F.col("order_date")
    activity_df = ledger.orders.groupBy("supplier_id").agg(
        F.bool_or(in_period(start, end)).alias("is_active"),
        F.max(F.when(order_date < start, order_date)).alias("last_order_date"),
        F.min(F.when(order_date > end, order_date)).alias("next_order_date"),
        F.count_if(F.col("status") == "Open").alias("open_orders"),
    )
    return (
        ledger.suppliers.join(activity_df, "supplier_id", "left")
        .filter("is_active IS NOT TRUE")
        .select(
            "supplier_id",
            "name",
            "last_order_date",
            "next_order_date",
            F.zeroifnull("open_orders").alias("open_orders"),
        )
    )


@query
def supplier_order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each supplier's contacts, order count and order total for the period, sorted by name."""
    report_df = build_supplier_period_rows(read_ledger(spark, data_dir))
    return report_df.orderBy(*report_df.columns)


@query
def dormant_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suppliers with no orders in the reporting period."""
    return find_suppliers_without_orders(read_ledger(spark, data_dir))
