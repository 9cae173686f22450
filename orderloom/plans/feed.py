"""Classify feed rows as headers or lines, and parse their raw text into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import clean_amount
from orderloom.functions.contacts import clean_address, phone_numbers
from orderloom.functions.dates import normalize_date
from orderloom.functions.references import line_number, parent_ref
from orderloom.functions.text import empty_to_null, trimmed
from orderloom.operators.joins import union_all
from orderloom.operators.parallelism import ensure_parallelism
from orderloom.schema import BRANCH_FEED, FEED, FEED_TEXT_COLUMNS
from orderloom.sources.tables import read_table

IS_HEADER = "order_ref <> '' AND NOT contains(order_ref, '-')"
IS_LINE = "contains(order_ref, '-')"
IS_INVOICED_LINE = f"{IS_LINE} AND invoice_reference <> ''"

# The feed columns needed to clean each row type.
HEADER_COLUMNS = tuple(FEED.columns[: FEED.columns.index("order_status") + 1])
LINE_COLUMNS = (
    "src_seq",
    "order_ref",
    *FEED_TEXT_COLUMNS[FEED_TEXT_COLUMNS.index("order_description") :],
)


def read_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main and branch feeds, adding a ``feed`` column that identifies the source."""
    feeds = (
        read_table(spark, data_dir, table).withColumn("feed", F.lit(table.name))
        for table in (FEED, BRANCH_FEED)
    )
    return union_all(feeds)


def classify_row() -> Column:
    """Return the row type: ``header``, ``invoiced``, ``uninvoiced``, or ``ignored`` if it has no order reference."""
    return (
        F.when(F.expr(IS_HEADER), "header")
        .when(F.expr(IS_INVOICED_LINE), "invoiced")
        .when(F.expr(IS_LINE), "uninvoiced")
        .otherwise("ignored")
    )


def header_values() -> list[Column | str]:
    """Return expressions for a header's ``src_seq`` and its cleaned supplier and order columns."""
    first_phone, second_phone = phone_numbers("supp_contact_number")
    return [
        "src_seq",
        trimmed("supplier_name").alias("name"),
        clean_address("supp_address").alias("address"),
        first_phone.alias("contact_number_1"),
        second_phone.alias("contact_number_2"),
        empty_to_null("supp_contact_name").alias("contact_person"),
        empty_to_null("supp_email").alias("email_address"),
        "order_ref",
        normalize_date("order_date").alias("order_date"),
        clean_amount("order_total_amount").alias("order_total_amount"),
        empty_to_null("order_description").alias("order_description"),
        empty_to_null("order_status").alias("status"),
    ]


def clean_headers(feed: DataFrame, *extra: Column | str) -> DataFrame:
    """Return the feed's header rows projected to ``header_values``, plus any ``extra`` feed columns."""
    return feed.filter(IS_HEADER).select(*header_values(), *extra)


def clean_lines(feed: DataFrame, *extra: Column | str) -> DataFrame:
    """Return the feed's line rows with cleaned order line and invoice columns, plus any ``extra`` feed columns.

    ``order_ref`` is replaced with the parent order's reference. The invoice columns are only meaningful where
    ``invoice_reference`` is not null.
    """
    return ensure_parallelism(feed.filter(IS_LINE), "src_seq").select(
        "src_seq",
        parent_ref("order_ref").alias("order_ref"),
        line_number("order_ref").alias("order_line_number"),
        empty_to_null("order_description").alias("order_line_description"),
        clean_amount("order_line_amount").alias("order_line_amount"),
        empty_to_null("order_status").alias("order_line_status"),
        empty_to_null("invoice_reference").alias("invoice_reference"),
        normalize_date("invoice_date").alias("invoice_date"),
        empty_to_null("invoice_status").alias("invoice_status"),
        empty_to_null("invoice_hold_reason").alias("invoice_hold_reason"),
        clean_amount("invoice_amount").alias("invoice_amount"),
        empty_to_null("invoice_description").alias("invoice_description"),
        *extra,
    )
