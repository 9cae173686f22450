"""Queries that show each cleaning rule's output alongside the raw feed value."""

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.catalog import query
from orderloom.functions.contacts import clean_address, phone_numbers
from orderloom.functions.dates import parse_iso_date
from orderloom.functions.references import line_number, parent_ref, whole_number
from orderloom.functions.text import trimmed
from orderloom.schema import FEED
from orderloom.sources.tables import read_table


def _clean_feed_column(
    spark: SparkSession, data_dir: str, source: str, **cleaned_columns: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, FEED)
        .select("src_seq", source)
        .withColumns(cleaned_columns)
    )


@query
def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the trimmed name used as each row's supplier join key."""
    return _clean_feed_column(
        spark, data_dir, "supplier_name", name=trimmed("supplier_name")
    )


@query
def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each address with its placeholders removed."""
    return _clean_feed_column(
        spark, data_dir, "supp_address", address=clean_address("supp_address")
    )


@query
def split_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the two phone numbers extracted from each list of contact numbers."""
    first, second = phone_numbers("supp_contact_number")
    return _clean_feed_column(
        spark,
        data_dir,
        "supp_contact_number",
        contact_number_1=first,
        contact_number_2=second,
    )


@query
def text_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each row's phone numbers as numeric values, or null if missing or non-numeric."""
    first, second = map(whole_number, phone_numbers("supp_contact_number"))
    return _clean_feed_column(
        spark, data_dir, "supp_contact_number", number_1=first, number_2=second
    )


@query
def split_order_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parent order reference and line number parsed from each reference."""
    parts = {
        "parent_ref": parent_ref("order_ref"),
        "line_number": line_number("order_ref"),
    }
    return _clean_feed_column(spark, data_dir, "order_ref", **parts)


@query
def parse_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which order dates can be parsed as ISO dates."""
    return _clean_feed_column(
        spark, data_dir, "order_date", iso_date=parse_iso_date("order_date")
    )
