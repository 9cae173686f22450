"""Order line deduplication.

A line's identity is its order, number, description and amount. A line billed in instalments appears
once per invoice, so the rule is asymmetric:

* an invoiced line duplicates only a line with the same identity and invoice reference;
* an uninvoiced line duplicates any line with the same identity.

To cover both cases, every line emits its own deduplication key (identity, invoice reference), and an
invoiced line also emits (identity, null). A line is new if it is the first to emit its own key. This
needs a single aggregation, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import parent_ref
from orderloom.operators.joins import (
    is_small,
    join_to_small,
    join_many_to_one,
    filter_by_batch_keys,
    union_all,
)
from orderloom.operators.membership import BloomFilter
from orderloom.plans.feed import IS_LINE
from orderloom.session import checkpoint
from orderloom.sources.tables import Ledger

LINE_IDENTITY = (
    "order_ref",
    "order_line_number",
    "order_line_description",
    "order_line_amount",
)
LINE_KEY = (*LINE_IDENTITY, "invoice_reference")
HAS_IDENTITY = " AND ".join(f"{name} IS NOT NULL" for name in LINE_IDENTITY)

# Above this fraction of all lines, looking up their invoices costs more than joining the full tables.
MAX_LOOKUP_FRACTION = 1 / 3


def claims(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per deduplication key. ``is_own`` flags the line's own key."""
    exploded = lines.withColumn(
        "is_own",
        F.expr(
            "explode(if(invoice_reference IS NULL, array(true), array(true, false)))"
        ),
    )
    return exploded.withColumn(
        "invoice_reference", F.expr("if(is_own, invoice_reference, NULL)")
    )


def lookup_orders_by_ref(orders: DataFrame, order_refs: DataFrame) -> DataFrame:
    """Return the id and reference of the orders matching ``order_refs``, checkpointed."""
    return checkpoint(
        filter_by_batch_keys(
            orders.select("order_id", "order_ref"),
            order_refs,
            "order_ref",
            row_id="order_id",
        )
    )


def lookup_orders_for_feed(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Look up the orders referenced by a feed's lines, using ``lookup_orders_by_ref``."""
    return lookup_orders_by_ref(
        orders, feed.filter(IS_LINE).select(parent_ref("order_ref").alias("order_ref"))
    )


def get_stored_lines(ledger: Ledger, orders: DataFrame) -> DataFrame:
    """Return the id and identity columns of the given orders' stored lines, checkpointed."""
    lines = join_to_small(ledger.lines, orders, "order_id", row_id="order_line_id")
    return checkpoint(lines.select("order_line_id", *LINE_IDENTITY))


def join_line_invoices(
    ledger: Ledger, stored_lines: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join stored lines to their invoices, one row per line and invoice, with ``extra_cols`` from the invoice line."""
    invoice_lines = ledger.invoice_lines.select(
        "invoice_line_id", "order_line_id", "invoice_id", *extra_cols
    )
    if (
        not is_small(invoice_lines)
        and stored_lines.count() > MAX_LOOKUP_FRACTION * ledger.lines.count()
    ):
        invoice_details = join_many_to_one(
            invoice_lines, ledger.invoices, "invoice_id", row_id="invoice_line_id"
        )
        joined = join_many_to_one(
            invoice_details,
            stored_lines,
            "order_line_id",
            row_id="invoice_line_id",
            like=invoice_lines,
        )
        return joined.drop("invoice_line_id")
    joined = join_to_small(
        invoice_lines, stored_lines, "order_line_id", row_id="invoice_line_id"
    )
    return join_to_small(
        ledger.invoices, joined, "invoice_id", few_row_id="invoice_line_id"
    ).drop("invoice_line_id")


def get_stored_line_keys(ledger: Ledger, orders: DataFrame) -> DataFrame:
    """Return the deduplication keys of the given orders' stored lines. The result may contain duplicates."""
    lines = get_stored_lines(ledger, orders)
    return union_all(
        [
            join_line_invoices(ledger, lines).select(*LINE_KEY),
            lines.select(*LINE_IDENTITY),
        ]
    )


def drop_duplicate_lines(
    lines: DataFrame,
    stored_keys: DataFrame,
    exempt_condition: str = "false",
    uninvoiced: BloomFilter | None = None,
) -> DataFrame:
    """Drop cleaned lines that duplicate a line with a lower ``src_seq`` or match a key in ``stored_keys``.

    Lines with a null identity column, or that satisfy the SQL predicate ``exempt_condition``, are always kept.
    ``uninvoiced`` is an optional Bloom filter on a subset of the identity columns that must match every uninvoiced
    line. Keys with no invoice reference that fail the filter are pruned before the aggregation.
    """
    payload = F.struct(*(name for name in lines.columns if name not in LINE_KEY))
    incoming_keys = claims(lines).select(
        *LINE_KEY,
        "src_seq",
        F.when(F.col("is_own"), payload).alias("line"),
        F.expr(f"if({HAS_IDENTITY} AND NOT ({exempt_condition}), NULL, src_seq)").alias(
            "kept_apart"
        ),
    )
    all_keys = union_all([incoming_keys, stored_keys])
    if uninvoiced:
        all_keys = uninvoiced.marking(all_keys, "is_contested").filter(
            "invoice_reference IS NOT NULL OR is_contested"
        )
    # This is a sort-based aggregation. Most references share a prefix, so a leading hash speeds up comparisons.
    return (
        all_keys.withColumn("key_hash", F.xxhash64(*LINE_KEY))
        .groupBy("key_hash", *LINE_KEY, "kept_apart")
        .agg(
            F.min_by("line", "src_seq").alias("line"),
            F.bool_or(F.isnull("src_seq")).alias("is_stored"),
        )
        .filter("line IS NOT NULL AND NOT is_stored")
        .select(*LINE_KEY, "line.*")
    )
