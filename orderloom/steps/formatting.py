"""Queries that show each report formatting rule's output alongside the stored value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions import display
from orderloom.functions.references import order_number
from orderloom.functions.text import title_case
from orderloom.reports.exports import COUNT_WIDTH, SUMMARY_LAYOUT, SUPPLIER_LAYOUT
from orderloom.reports.facts import join_lines_to_invoices
from orderloom.reports.orders import build_summary_rows
from orderloom.schema import INVOICE_LINE, ORDER, SUPPLIER, Table
from orderloom.sources.tables import read_ledger, read_table


def _format_table_column(
    spark: SparkSession, data_dir: str, table: Table, source: str, formatted: Column
) -> DataFrame:
    return read_table(spark, data_dir, table).select(
        table.key, source, formatted.alias("shown")
    )


@query
def order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the order number extracted from each order reference."""
    return _format_table_column(
        spark, data_dir, ORDER, "order_ref", order_number("order_ref")
    )


@query
def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show supplier names in title case, as in the summary report."""
    return _format_table_column(spark, data_dir, SUPPLIER, "name", title_case("name"))


@query
def upper_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show supplier names in upper case, as in the second-highest order report."""
    return _format_table_column(spark, data_dir, SUPPLIER, "name", F.upper("name"))


@query
def format_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order's month and year."""
    return _format_table_column(
        spark, data_dir, ORDER, "order_date", display.format_period("order_date")
    )


@query
def format_long_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order date in long format."""
    return _format_table_column(
        spark, data_dir, ORDER, "order_date", display.format_long_date("order_date")
    )


@query
def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each invoice amount right-aligned with thousands separators."""
    return _format_table_column(
        spark,
        data_dir,
        INVOICE_LINE,
        "invoice_amount",
        display.format_amount("invoice_amount"),
    )


@query
def format_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each supplier's first phone number in hyphenated format."""
    return _format_table_column(
        spark,
        data_dir,
        SUPPLIER,
        "contact_number_1",
        display.format_phone("contact_number_1"),
    )


@query
def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each supplier's second phone number, or a placeholder if it is null."""
    return _format_table_column(
        spark,
        data_dir,
        SUPPLIER,
        "contact_number_2",
        SUPPLIER_LAYOUT.text_of("contact_number_2"),
    )


@query
def invoice_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the action derived from each order line's invoice status, including uninvoiced lines."""
    action = display.action_for(F.col("invoice_status")).alias("shown")
    lines = join_lines_to_invoices(read_ledger(spark, data_dir))
    return lines.select("order_line_id", "invoice_id", "invoice_status", action)


@query
def format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each supplier's order count formatted to the report's field width."""
    counts = (
        read_table(spark, data_dir, ORDER)
        .groupBy("supplier_id")
        .agg(F.count("*").alias("order_count"))
    )
    return counts.withColumn(
        "shown", display.format_count(F.col("order_count"), COUNT_WIDTH)
    )


@query
def pad_and_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each line of the text summary alongside the ids of its source rows."""
    rows = build_summary_rows(read_ledger(spark, data_dir))
    return rows.select(
        "order_line_id", "invoice_line_id", SUMMARY_LAYOUT.line().alias("line_text")
    )
