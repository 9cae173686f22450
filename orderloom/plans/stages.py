"""Validation rules and transformations for the supplier, order and line stages, shared by all load types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import parent_ref
from orderloom.functions.text import empty_to_null
from orderloom.operators.constraints import (
    lookup_rules,
    conditional_rules,
    parseable_rule,
    text_rules,
    validate_rows,
)
from orderloom.operators.ids import Positions
from orderloom.operators.joins import (
    bloom_join,
    join_many_to_one,
    resolve_natural_key,
    union_all,
)
from orderloom.operators.membership import BloomFilter
from orderloom.operators.merge import last_per_key, rows_to_insert, upsert
from orderloom.operators.parallelism import LIGHT_TASK_BYTES, ensure_parallelism
from orderloom.plans.feed import IS_HEADER, IS_LINE, header_values
from orderloom.plans.id_source import IdHighWaterMarks, IdAllocator
from orderloom.plans.repeats import drop_duplicate_lines
from orderloom.schema import (
    INVOICE,
    INVOICE_LINE,
    LINE,
    ORDER,
    SUPPLIER,
    SUPPLIER_DETAILS,
    Table,
)
from orderloom.session import run_concurrently, checkpoint_to_parquet
from orderloom.sources.warehouse import Transaction, Snapshot

SUPPLIER_RULES = [rule for field in SUPPLIER.fields[1:] for rule in text_rules(field)]

ORDER_RULES = [
    *text_rules(ORDER["order_ref"]),
    parseable_rule("order_date"),
    parseable_rule("order_total_amount"),
    *text_rules(ORDER["order_description"]),
    *text_rules(ORDER["status"], reported_as="order_status"),
    *lookup_rules(reported_as="supplier_name"),
]

_INVOICE_RULES = [
    *text_rules(INVOICE["invoice_reference"]),
    parseable_rule("invoice_date"),
    *text_rules(INVOICE["invoice_status"]),
    *text_rules(INVOICE["invoice_hold_reason"]),
    parseable_rule("invoice_amount"),
    *text_rules(INVOICE_LINE["invoice_description"]),
]
_LINE_VALUE_RULES = [
    *text_rules(LINE["order_line_description"], reported_as="order_description"),
    *text_rules(LINE["order_line_status"], reported_as="order_status"),
    parseable_rule("order_line_amount"),
    *conditional_rules("invoice_reference IS NOT NULL", _INVOICE_RULES),
]
# A line's values are validated only if it matches exactly one order and has a valid line number.
LINE_RULES = [
    *lookup_rules(reported_as="order_ref"),
    parseable_rule("order_line_number", reported_as="line_number"),
    *conditional_rules(
        "match_count = 1 AND order_line_number IS NOT NULL", _LINE_VALUE_RULES
    ),
]

_LOAD_COUNT_MARKER = "loads"
_IS_UNINVOICED = "coalesce(invoice_reference, '') = ''"


def get_load_count(snapshot: Snapshot) -> int:
    """Return the load counter, which increases whenever any type of load commits."""
    return snapshot.marks.get(_LOAD_COUNT_MARKER, 0)


def increment_load_count(txn: Transaction) -> None:
    """Increment the load counter to mark this transaction as a load or a load stage."""
    txn.marks[_LOAD_COUNT_MARKER] = get_load_count(txn) + 1


def validate_suppliers(headers: DataFrame) -> DataFrame:
    """Validate the supplier fields of cleaned headers, adding a ``problems`` column."""
    return validate_rows(headers, SUPPLIER_RULES)


@dataclass(frozen=True)
class PreparedFeed:
    """A feed's id allocator, its headers after ``validate_suppliers``, and its line references.

    ``line_refs`` holds each line's ``src_seq``, parent ``order_ref``, ``is_uninvoiced`` and, if uninvoiced, description.
    """

    ids: IdAllocator
    headers: DataFrame
    line_refs: DataFrame

    def orders_with_uninvoiced_lines(self) -> BloomFilter:
        """Build a Bloom filter on the ``order_ref`` and description of uninvoiced lines."""
        keys = ["order_ref", "order_line_description"]
        return BloomFilter(self.line_refs.filter("is_uninvoiced"), keys, self.line_refs)


def prepare_feed(
    feed: DataFrame, snapshot: Snapshot, *extra_cols: Column
) -> PreparedFeed:
    """Extract the inputs shared by all loads in one scan. Only line cleaning needs to read the feed again."""

    def scan_feed() -> tuple[DataFrame, Positions]:
        projected = ensure_parallelism(
            feed.filter("order_ref <> ''"), "src_seq", LIGHT_TASK_BYTES
        ).select(
            "src_seq",
            parent_ref("order_ref").alias("order_ref"),
            F.expr(_IS_UNINVOICED).alias("is_uninvoiced"),
            F.expr(
                f"if({IS_LINE} AND {_IS_UNINVOICED}, order_description, NULL) AS description"
            ),
            F.when(F.expr(IS_HEADER), F.struct(*header_values(), *extra_cols)).alias(
                "header"
            ),
            F.expr(IS_HEADER).alias("is_header"),
        )
        checkpointed = checkpoint_to_parquet(projected, "is_header")
        return checkpointed, Positions.measure(checkpointed, "src_seq")

    (rows, positions), high_water_marks = run_concurrently(
        snapshot.spark, scan_feed, lambda: IdHighWaterMarks.find(snapshot)
    )
    headers = validate_suppliers(rows.filter("is_header").select("header.*"))
    description = empty_to_null("description").alias("order_line_description")
    line_refs = rows.filter("NOT is_header").select(
        "src_seq", "order_ref", "is_uninvoiced", description
    )
    return PreparedFeed(IdAllocator(positions, high_water_marks), headers, line_refs)


def get_latest_suppliers(headers: DataFrame) -> DataFrame:
    """Return the supplier details from the latest header for each supplier name."""
    return last_per_key(
        headers.select("name", "src_seq", *SUPPLIER_DETAILS), ["name"], "src_seq"
    )


def merge_suppliers(
    suppliers: DataFrame, headers: DataFrame, ids: IdAllocator
) -> DataFrame:
    """Return ``suppliers`` with the latest details from valid headers upserted by name."""
    updates = ids.assign(get_latest_suppliers(headers), SUPPLIER)
    return upsert(
        suppliers, updates, ["name"], keep=[SUPPLIER.key], row_id=SUPPLIER.key
    )


def select_new_orders(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the first header for each reference not in ``orders``. Existing orders are never updated."""
    return rows_to_insert(
        orders, headers.drop(*SUPPLIER_DETAILS), "order_ref", "src_seq"
    )


def validate_orders(
    headers: DataFrame, suppliers: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Resolve ``supplier_id`` and validate the order fields of cleaned headers, adding a ``problems`` column.

    If ``headers`` is expensive to compute, pass materialized headers as ``like`` to detect skewed supplier keys.
    """
    resolved = resolve_natural_key(
        headers.drop(*SUPPLIER_DETAILS),
        suppliers,
        "name",
        SUPPLIER.key,
        "src_seq",
        like,
    )
    return validate_rows(resolved, ORDER_RULES)


def validate_new_orders(
    headers: DataFrame, suppliers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Apply ``validate_orders`` only to the headers that would be inserted as new orders."""
    return validate_orders(select_new_orders(headers, orders), suppliers, like=headers)


def validate_lines(
    lines: DataFrame, orders: DataFrame, line_refs: DataFrame | None = None
) -> DataFrame:
    """Resolve ``order_id`` and validate all cleaned lines, including duplicates, adding a ``problems`` column.

    If a prepared feed's ``line_refs`` is given, it is used instead of the feed to detect skewed order keys.
    """
    return validate_rows(
        resolve_natural_key(
            lines, orders, "order_ref", ORDER.key, "src_seq", line_refs
        ),
        LINE_RULES,
    )


def with_match_counts(
    lines: DataFrame, orders: DataFrame, line_refs: DataFrame
) -> DataFrame:
    """Add ``match_count``, the number of ``orders`` with the same reference, to each cleaned line.

    ``line_refs`` must cover all lines. Unmatched and ambiguous references are found there to avoid shuffling other lines.
    """
    incoming_refs = line_refs.selectExpr("order_ref", "true AS sent")
    existing_refs = orders.selectExpr("order_ref", "true AS known")
    unresolved_refs = (
        union_all([incoming_refs, existing_refs])
        .groupBy("order_ref")
        .agg(F.count("known").alias("match_count"), F.bool_or("sent").alias("sent"))
        .filter("sent AND match_count <> 1")
        .drop("sent")
    )
    return bloom_join(
        lines, checkpoint_to_parquet(unresolved_refs), "order_ref", "left", "src_seq"
    ).fillna({"match_count": 1})


def validate_new_lines(
    lines: DataFrame,
    orders: DataFrame,
    stored_keys: DataFrame,
    feed: PreparedFeed | None = None,
) -> DataFrame:
    """Deduplicate and validate cleaned lines. Duplicates are never written, so they need no validation."""
    lines_with_counts = with_match_counts(
        lines, orders, feed.line_refs if feed else lines
    )
    uninvoiced_filter = feed.orders_with_uninvoiced_lines() if feed else None
    return validate_rows(
        drop_duplicate_lines(
            lines_with_counts, stored_keys, "match_count <> 1", uninvoiced_filter
        ),
        LINE_RULES,
    )


def split_lines_into_tables(
    lines: DataFrame, ids: IdAllocator
) -> dict[Table, DataFrame]:
    """Build an order line for each new line, plus an invoice and an invoice line for each invoiced one."""
    lines_with_ids = ids.assign(lines, LINE, INVOICE, INVOICE_LINE)
    invoiced = lines_with_ids.filter("invoice_reference IS NOT NULL")
    return {LINE: lines_with_ids, INVOICE: invoiced, INVOICE_LINE: invoiced}


def build_line_inserts(
    lines: DataFrame, orders: DataFrame, feed: PreparedFeed
) -> dict[Table, DataFrame]:
    """Apply ``split_lines_into_tables`` to valid lines and look up ``order_id``, shuffling only order line columns."""
    inserts = split_lines_into_tables(lines, feed.ids)
    return {
        **inserts,
        LINE: join_many_to_one(
            inserts[LINE], orders, "order_ref", "left", "src_seq", like=feed.line_refs
        ),
    }
