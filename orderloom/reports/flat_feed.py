"""Denormalize the ledger back into a flat feed for systems that only support that format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.display import format_plain_amount
from orderloom.operators.joins import union_all
from orderloom.reports.facts import join_lines_to_invoices
from orderloom.schema import FEED_TEXT_COLUMNS
from orderloom.session import new_temp_path
from orderloom.sources.delimited import read_feed_files, write_feed_files
from orderloom.sources.tables import Ledger, read_ledger


def flatten(ledger: Ledger) -> DataFrame:
    """Return one header row per order that has a supplier, and one line row per order line and invoice line."""
    common_columns = [
        F.col("order_date").cast("string"),
        F.col("name").alias("supplier_name"),
        F.col("contact_person").alias("supp_contact_name"),
        F.col("address").alias("supp_address"),
        F.concat_ws(", ", "contact_number_1", "contact_number_2").alias(
            "supp_contact_number"
        ),
        F.col("email_address").alias("supp_email"),
    ]
    orders = ledger.link("supplier_id").join_parents(ledger.orders, ledger.suppliers)
    headers = orders.select(
        *common_columns,
        "order_ref",
        format_plain_amount("order_total_amount").alias("order_total_amount"),
        "order_description",
        F.col("status").alias("order_status"),
    )
    lines = (
        ledger.link("order_id")
        .join_parents(join_lines_to_invoices(ledger), orders)
        .select(
            *common_columns,
            F.concat_ws("-", "order_ref", "order_line_number").alias("order_ref"),
            F.col("order_line_description").alias("order_description"),
            F.col("order_line_status").alias("order_status"),
            format_plain_amount("order_line_amount").alias("order_line_amount"),
            "invoice_reference",
            F.col("invoice_date").cast("string"),
            "invoice_status",
            "invoice_hold_reason",
            format_plain_amount("invoice_amount").alias("invoice_amount"),
            "invoice_description",
        )
    )
    return union_all([headers, lines]).select(*FEED_TEXT_COLUMNS)


@query
def rebuild_flat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV feed files, then read them back and return the rows."""
    path = new_temp_path(spark, "flat-feed")
    write_feed_files(flatten(read_ledger(spark, data_dir)), path)
    return read_feed_files(spark, path)
