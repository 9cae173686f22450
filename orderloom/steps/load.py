"""Dry runs of individual load steps against the stored tables. No table is modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators import constraints
from orderloom.operators.joins import (
    anti_join,
    resolve_natural_key,
    semi_join,
    union_all,
)
from orderloom.plans import stages
from orderloom.plans.feed import (
    IS_HEADER,
    IS_LINE,
    clean_headers,
    clean_lines,
    classify_row,
)
from orderloom.plans.repeats import (
    LINE_KEY,
    drop_duplicate_lines,
    lookup_orders_for_feed,
    lookup_orders_by_ref,
    get_stored_line_keys,
)
from orderloom.quality.supplier_details import count_supplier_variants
from orderloom.schema import BRANCH_FEED, FEED, LEDGER_TABLES, ORDER, SUPPLIER
from orderloom.session import checkpoint
from orderloom.sources.tables import Ledger, read_ledger, read_table
from orderloom.sources.warehouse import create_scratch_warehouse

_SUPPLIER_VALUE_FIELDS = SUPPLIER.fields[1:]


def _read_feed_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Ledger]:
    return read_table(spark, data_dir, FEED), read_ledger(spark, data_dir)


def _read_prepared_feed(spark: SparkSession, data_dir: str) -> stages.PreparedFeed:
    snapshot = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES).current
    return stages.prepare_feed(read_table(spark, data_dir, FEED), snapshot)


def _get_orders_to_insert(feed: stages.PreparedFeed, ledger: Ledger) -> DataFrame:
    """Return the first valid header of each new order, with its ids assigned."""
    headers = constraints.filter_valid_rows(feed.headers)
    validated_headers = stages.validate_orders(
        headers, stages.merge_suppliers(ledger.suppliers, headers, feed.ids)
    )
    return feed.ids.assign(
        stages.select_new_orders(
            constraints.filter_valid_rows(validated_headers), ledger.orders
        ),
        ORDER,
    )


def _get_unloaded_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    feed, ledger = _read_feed_and_ledger(spark, data_dir)
    lines = clean_lines(feed.filter(classify_row() == kind)).select(
        "src_seq", *LINE_KEY
    )
    return anti_join(
        lines,
        get_stored_line_keys(ledger, lookup_orders_for_feed(ledger.orders, feed)),
        *LINE_KEY,
        row_id="src_seq",
    )


def _list_supplier_violations(
    spark: SparkSession, data_dir: str, rules: list[constraints.Rule]
) -> DataFrame:
    headers = clean_headers(read_table(spark, data_dir, BRANCH_FEED))
    return constraints.explode_problems(
        constraints.validate_rows(headers, rules), "src_seq"
    )


@query
def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed rows classified as order headers."""
    return read_table(spark, data_dir, FEED).filter(IS_HEADER)


@query
def line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed rows classified as order lines."""
    return read_table(spark, data_dir, FEED).filter(IS_LINE)


@query
def invoiced_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as invoiced or uninvoiced."""
    return line_rows(spark, data_dir).select(
        "src_seq", "invoice_reference", classify_row().alias("kind")
    )


@query
def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the headers mapped to the column names and types of the supplier and order tables."""
    return clean_headers(read_table(spark, data_dir, FEED))


@query
def distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw supplier details on the headers."""
    return count_supplier_variants(read_table(spark, data_dir, FEED))


@query
def known_suppliers_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each supplier name in the valid headers as existing (update) or new (insert)."""
    feed, ledger = _read_feed_and_ledger(spark, data_dir)
    names = (
        constraints.filter_valid_rows(stages.validate_suppliers(clean_headers(feed)))
        .select("name")
        .distinct()
    )
    existing_names = semi_join(names, ledger.suppliers, "name").withColumn(
        "known", F.lit(True)
    )
    return existing_names.union(
        anti_join(names, ledger.suppliers, "name").withColumn("known", F.lit(False))
    )


@query
def upsert_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the supplier table after upserting the feed's valid headers."""
    feed = _read_prepared_feed(spark, data_dir)
    return stages.merge_suppliers(
        read_table(spark, data_dir, SUPPLIER),
        constraints.filter_valid_rows(feed.headers),
        feed.ids,
    )


@query
def new_orders_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers whose order is not stored yet, including duplicates."""
    feed, ledger = _read_feed_and_ledger(spark, data_dir)
    headers = feed.filter(IS_HEADER).select("src_seq", "order_ref")
    return anti_join(headers, ledger.orders, "order_ref", row_id="src_seq")


@query
def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header that would be inserted for each new order, excluding invalid rows."""
    orders = _get_orders_to_insert(
        _read_prepared_feed(spark, data_dir), read_ledger(spark, data_dir)
    )
    return orders.drop(ORDER.key, SUPPLIER.key, "match_count")


@query
def supplier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each header's supplier id in the stored suppliers."""
    feed, ledger = _read_feed_and_ledger(spark, data_dir)
    headers = clean_headers(feed).select("src_seq", "name")
    return resolve_natural_key(
        headers, ledger.suppliers, "name", SUPPLIER.key, row_id="src_seq"
    )


@query
def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's order id in the stored orders."""
    feed, ledger = _read_feed_and_ledger(spark, data_dir)
    lines = clean_lines(feed).select("src_seq", "order_ref")
    return resolve_natural_key(
        lines, ledger.orders, "order_ref", ORDER.key, row_id="src_seq"
    )


@query
def new_uninvoiced_lines_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uninvoiced lines that match no stored line."""
    return _get_unloaded_lines(spark, data_dir, "uninvoiced")


@query
def new_invoiced_lines_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoiced lines that match no stored line on the same invoice."""
    return _get_unloaded_lines(spark, data_dir, "invoiced")


@query
def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's lines against stored lines and earlier lines in the feed."""
    feed, ledger = _read_feed_and_ledger(spark, data_dir)
    return drop_duplicate_lines(
        clean_lines(feed),
        get_stored_line_keys(ledger, lookup_orders_for_feed(ledger.orders, feed)),
    )


@query
def fan_out_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the target tables and row ids that each new line would get, excluding invalid rows."""
    (feed, ledger), prepared_feed = _read_feed_and_ledger(
        spark, data_dir
    ), _read_prepared_feed(spark, data_dir)
    existing_orders = lookup_orders_by_ref(ledger.orders, prepared_feed.line_refs)
    parent_orders = existing_orders.union(
        _get_orders_to_insert(prepared_feed, ledger).select(*existing_orders.columns)
    )
    valid_lines = constraints.filter_valid_rows(
        checkpoint(
            stages.validate_lines(
                clean_lines(feed), parent_orders, prepared_feed.line_refs
            )
        )
    )
    lines = checkpoint(
        drop_duplicate_lines(
            valid_lines, get_stored_line_keys(ledger, existing_orders)
        ).select("src_seq", "invoice_reference")
    )
    return union_all(
        df.selectExpr(
            "src_seq", f"'{table.name}' AS table_name", f"{table.key} AS row_id"
        )
        for table, df in stages.split_lines_into_tables(
            lines, prepared_feed.ids
        ).items()
    )


@query
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required supplier fields that are missing from the branch feed's headers."""
    return _list_supplier_violations(
        spark, data_dir, constraints.not_null_rules(_SUPPLIER_VALUE_FIELDS)
    )


@query
def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier fields in the branch feed that exceed their maximum length."""
    return _list_supplier_violations(
        spark, data_dir, constraints.length_rules(_SUPPLIER_VALUE_FIELDS)
    )


@query
def stage_failure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether the branch feed would pass the supplier stage, and which invalid row would be logged."""
    validated_headers = stages.validate_suppliers(
        clean_headers(read_table(spark, data_dir, BRANCH_FEED))
    )
    summary = constraints.summarise_invalid_rows(
        validated_headers, "name", order="src_seq"
    )
    return summary.selectExpr(
        "bad_row_count = 0 AS passes", "bad_row_count", "key AS first_bad_name"
    )
