"""Dry-run checks that show what a load would insert, skip or silently ignore, without modifying any table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.dates import normalize_date
from orderloom.functions.text import trimmed
from orderloom.operators.joins import join_many_to_one, union_all
from orderloom.operators.merge import first_per_key
from orderloom.plans.feed import IS_HEADER, clean_headers, clean_lines
from orderloom.plans.repeats import (
    HAS_IDENTITY,
    LINE_KEY,
    claims,
    lookup_orders_for_feed,
    get_stored_line_keys,
)
from orderloom.schema import FEED
from orderloom.session import checkpoint
from orderloom.sources.tables import Ledger, read_ledger, read_table

# Order columns that can conflict between duplicate headers, mapped from feed name to cleaned name.
_ORDER_VALUES = {
    "supplier_name": "name",
    "order_date": "order_date",
    "order_total_amount": "order_total_amount",
    "order_description": "order_description",
    "order_status": "status",
}


def _classify_rows(
    df: DataFrame, incoming_keys: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Classify rows as ``stored``, ``repeat`` or ``new``, using the columns of ``stored_keys`` as the deduplication key.

    Only duplicate keys are joined back, since a row with a unique key is always new.
    """
    duplicate_keys = (
        union_all([incoming_keys.select(*stored_keys.columns, "src_seq"), stored_keys])
        .groupBy(*stored_keys.columns)
        .agg(
            F.min("src_seq").alias("first_seq"),
            F.bool_or(F.isnull("src_seq")).alias("is_stored"),
            F.count("*").alias("claims"),
        )
        .filter("first_seq IS NOT NULL AND claims > 1")
    )
    verdict = F.expr(
        "CASE WHEN is_stored THEN 'stored' WHEN first_seq < src_seq THEN 'repeat' ELSE 'new' END"
    )
    classified = join_many_to_one(
        df, duplicate_keys, stored_keys.columns, "left", row_id="src_seq"
    ).withColumn("verdict", verdict)
    return classified.selectExpr(
        "src_seq", "verdict", "if(verdict = 'repeat', first_seq, NULL) AS first_seq"
    )


def preview_load(feed: DataFrame, ledger: Ledger) -> DataFrame:
    """Classify each feed row as ``ignored``, ``stored``, ``repeat`` (a duplicate of row ``first_seq``) or ``new``."""
    headers = feed.filter(IS_HEADER)
    lines = checkpoint(clean_lines(feed).select("src_seq", *LINE_KEY))
    stored_line_keys = get_stored_line_keys(
        ledger, lookup_orders_for_feed(ledger.orders, feed)
    )
    return union_all(
        [
            _classify_rows(headers, headers, ledger.orders.select("order_ref")),
            _classify_rows(lines, claims(lines.filter(HAS_IDENTITY)), stored_line_keys),
            feed.filter("order_ref IS NULL OR order_ref = ''").selectExpr(
                "src_seq", "'ignored' AS verdict"
            ),
        ]
    )


def find_conflicting_headers(feed: DataFrame) -> DataFrame:
    """Return headers whose cleaned values differ from their order's first header, listing the changed columns."""
    headers = clean_headers(feed).select(
        "src_seq", "order_ref", F.struct(*_ORDER_VALUES.values()).alias("sent")
    )
    duplicate_orders = (
        headers.groupBy("order_ref")
        .agg(
            F.min("src_seq").alias("first_seq"),
            F.min_by("sent", "src_seq").alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    diff_exprs = [
        F.expr(f"if(sent.{column} <=> first.{column}, NULL, '{label}')")
        for label, column in _ORDER_VALUES.items()
    ]
    return (
        join_many_to_one(headers, duplicate_orders, "order_ref", row_id="src_seq")
        .filter("sent <> first")
        .select(
            "src_seq",
            "order_ref",
            "first_seq",
            F.concat_ws(",", *diff_exprs).alias("changed_columns"),
        )
    )


def find_line_header_mismatches(feed: DataFrame) -> DataFrame:
    """Return lines whose supplier or order date differs from their order's first header."""
    headers = first_per_key(
        clean_headers(feed).select("order_ref", "src_seq", "name", "order_date"),
        ["order_ref"],
        "src_seq",
    )
    lines = clean_lines(
        feed,
        trimmed("supplier_name").alias("line_name"),
        normalize_date("order_date").alias("line_date"),
    )
    return (
        join_many_to_one(
            lines,
            headers.withColumnRenamed("src_seq", "header_seq"),
            "order_ref",
            row_id="src_seq",
        )
        .selectExpr(
            "src_seq",
            "order_ref AS parent_ref",
            "header_seq",
            "(line_name <> name) IS TRUE AS supplier_differs",
            "(line_date <> order_date) IS TRUE AS date_differs",
        )
        .filter("supplier_differs OR date_differs")
    )


@query
def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which feed rows are new, already stored or duplicates within the feed."""
    return preview_load(
        read_table(spark, data_dir, FEED),
        read_ledger(spark, data_dir, with_archive=True),
    )


@query
def conflicting_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate headers whose changes are dropped because the load keeps only each order's first header."""
    return find_conflicting_headers(read_table(spark, data_dir, FEED))


@query
def line_header_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose supplier or order date (both ignored by the load) differs from their header."""
    return find_line_header_mismatches(read_table(spark, data_dir, FEED))
