"""Maintenance jobs that apply corrections to existing rows outside the regular load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import as_total
from orderloom.functions.text import match_key
from orderloom.operators.constraints import filter_valid_rows, text_rules, validate_rows
from orderloom.operators.joins import join_many_to_one
from orderloom.operators.merge import last_per_key, update_matching
from orderloom.plans.archive import restore_invoices, read_full_ledger
from orderloom.plans.feed import IS_INVOICED_LINE, clean_lines
from orderloom.plans.repeats import (
    LINE_KEY,
    join_line_invoices,
    get_stored_lines,
    lookup_orders_for_feed,
)
from orderloom.schema import (
    FEED,
    INVOICE,
    INVOICE_LINE,
    LINE,
    ORDER,
    SUPPLIER,
    SUPPLIER_REDIRECTS,
)
from orderloom.session import checkpoint, checkpoint_to_parquet
from orderloom.sources.tables import Ledger, read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

_INVOICE_STATE_COLUMNS = ("invoice_status", "invoice_hold_reason")


def find_invoice_state_changes(feed: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the existing invoices whose status or hold reason differs in the feed, with the new values.

    A feed line matches an invoice if it has the same invoice reference and the key of a line that the invoice bills.
    """
    invoiced_lines = clean_lines(feed.filter(IS_INVOICED_LINE))
    valid_lines = filter_valid_rows(
        validate_rows(
            invoiced_lines,
            [
                rule
                for name in _INVOICE_STATE_COLUMNS
                for rule in text_rules(INVOICE[name])
            ],
        )
    )
    feed_states = last_per_key(
        valid_lines.select(
            *LINE_KEY, "src_seq", F.struct(*_INVOICE_STATE_COLUMNS).alias("new")
        ),
        LINE_KEY,
        "src_seq",
    )
    stored_lines = join_line_invoices(
        ledger, get_stored_lines(ledger, lookup_orders_for_feed(ledger.orders, feed))
    )
    stored_states = checkpoint_to_parquet(
        stored_lines.select(
            *LINE_KEY, "invoice_id", F.struct(*_INVOICE_STATE_COLUMNS).alias("old")
        ).distinct()
    )
    matches = join_many_to_one(
        stored_states, feed_states, LINE_KEY, row_id="invoice_id"
    ).drop(*LINE_KEY)
    return (
        last_per_key(matches, ["invoice_id"], "src_seq")
        .filter("new <> old")
        .select("invoice_id", "new.*")
    )


def merge_invoice_states(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Update the invoice table with the feed's latest statuses and hold reasons, and return the changes.

    An archived invoice that changes is restored to the live tables with the orders that it bills. Orders that are
    still settled are archived again by the next archive run.
    """
    with warehouse.change() as draft:
        changes = checkpoint(find_invoice_state_changes(feed, read_full_ledger(draft)))
        restore_invoices(draft, changes)
        draft.replace(
            {INVOICE: update_matching(draft.read(INVOICE), changes, ["invoice_id"])}
        )
    return changes


def find_duplicate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Map each duplicate supplier to ``surviving_id``, the lowest id with the same normalized name."""
    normalized = suppliers.select("supplier_id", match_key("name").alias("key")).filter(
        "key <> ''"
    )
    survivors = normalized.groupBy("key").agg(
        F.min("supplier_id").alias("surviving_id"), F.count("*").alias("spellings")
    )
    duplicates = join_many_to_one(
        normalized, survivors.filter("spellings > 1"), "key", row_id="supplier_id"
    )
    return duplicates.filter("supplier_id <> surviving_id").select(
        "supplier_id", "surviving_id"
    )


def fold_duplicate_suppliers(warehouse: Warehouse) -> DataFrame:
    """Deduplicate suppliers and reassign their orders to the survivors in one transaction. Return the new redirects."""
    with warehouse.change() as draft:
        [redirects] = draft.append_and_read(
            {SUPPLIER_REDIRECTS: find_duplicate_suppliers(draft.read(SUPPLIER))}
        )
        orders = draft.ledger.link("supplier_id").join_parents(
            draft.read(ORDER), redirects, "left"
        )
        draft.replace(
            {
                SUPPLIER: draft.read(SUPPLIER).join(
                    redirects, "supplier_id", "left_anti"
                ),
                ORDER: orders.withColumn(
                    "supplier_id", F.coalesce("surviving_id", "supplier_id")
                ),
            }
        )
    return redirects


@query
def invoice_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's latest invoice statuses into the existing invoices and return the updated table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [ORDER, LINE, INVOICE, INVOICE_LINE]
    )
    changes = merge_invoice_states(warehouse, read_table(spark, data_dir, FEED))
    change_flags = changes.selectExpr("invoice_id", "true AS changed")
    return (
        warehouse.read(INVOICE)
        .join(change_flags, "invoice_id", "left")
        .fillna({"changed": False})
    )


@query
def merge_duplicate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate suppliers and return each surviving supplier with its updated order count and total."""
    warehouse = create_scratch_warehouse(spark, data_dir, [SUPPLIER, ORDER])
    redirects = fold_duplicate_suppliers(warehouse)
    merged_counts = redirects.groupBy(F.col("surviving_id").alias("supplier_id")).agg(
        F.count("*").alias("merged_count")
    )
    orders_by_supplier = warehouse.read(ORDER).groupBy("supplier_id")
    order_totals = orders_by_supplier.agg(
        F.count("*").alias("order_count"),
        F.sum("order_total_amount").alias("order_total"),
    )
    return (
        warehouse.read(SUPPLIER)
        .join(merged_counts, "supplier_id", "left")
        .join(order_totals, "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            F.zeroifnull("merged_count").alias("merged_count"),
            F.zeroifnull("order_count").alias("order_count"),
            as_total("order_total").alias("order_total"),
        )
    )
