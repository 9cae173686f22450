"""Verify a load by reconciling every feed row, column by column, against the written tables.

Stored rows are first aggregated to a row count and min/max values per key. A feed row equals all of its matches
if and only if it equals both the min and the max, which avoids join fan-out on heavily duplicated keys.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.text import empty_to_null
from orderloom.operators.joins import (
    bloom_anti_join,
    bloom_join,
    join_to_small,
    join_many_to_one,
    filter_by_batch_keys,
    union_all,
)
from orderloom.operators.membership import BloomFilter
from orderloom.plans.archive import read_ledgers_by_tier
from orderloom.plans.feed import IS_HEADER, clean_headers, clean_lines
from orderloom.plans.migration import migrate
from orderloom.plans.repeats import (
    HAS_IDENTITY,
    LINE_IDENTITY,
    LINE_KEY,
    join_line_invoices,
    lookup_orders_for_feed,
)
from orderloom.schema import FEED, LEDGER_TABLES, Table, number, text
from orderloom.session import checkpoint, checkpoint_to_parquet
from orderloom.sources.tables import Ledger, read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

LOAD_EXCEPTIONS = Table(
    "load_exception",
    number("src_seq"),
    *map(text, ("verdict", "differing_columns", "feed_values", "stored_values")),
)

_KEY = ("is_header", *LINE_KEY)
_ORDER_VALUES = (
    "order_date",
    "supplier_name",
    "order_total_amount",
    "order_description",
    "order_status",
)
_INVOICE_VALUES = (
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)
_COMPARED = (*_ORDER_VALUES, *_INVOICE_VALUES)


def _to_header_rows(orders: DataFrame) -> DataFrame:
    renamed = orders.withColumnsRenamed(
        {"name": "supplier_name", "status": "order_status"}
    )
    return renamed.selectExpr("true AS is_header", "*")


def _to_line_rows(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "false AS is_header", "order_line_status AS order_status", "*"
    )


def _with_key_hash(df: DataFrame) -> DataFrame:
    """Add a ``key_hash`` column, which is cheaper to group and sort by than the composite key."""
    return df.select(F.xxhash64(*_KEY).alias("key_hash"), "*")


def _get_feed_values(feed: DataFrame) -> DataFrame:
    invoice_columns = {
        name: F.when(F.isnotnull("invoice_reference"), F.col(name))
        for name in _INVOICE_VALUES
    }
    rows = union_all(
        [
            _to_header_rows(clean_headers(feed)),
            _to_line_rows(clean_lines(feed).withColumns(invoice_columns)),
        ]
    )
    return _with_key_hash(rows.select("src_seq", *_KEY, *_COMPARED))


def _get_candidate_matches(feed: DataFrame, ledger: Ledger) -> DataFrame:
    orders = filter_by_batch_keys(
        ledger.orders, feed.filter(IS_HEADER), "order_ref", row_id="order_id"
    )
    orders_with_supplier = ledger.link("supplier_id").join_parents(
        orders, ledger.suppliers.select("supplier_id", "name"), "left"
    )
    lines = join_to_small(
        ledger.lines,
        lookup_orders_for_feed(ledger.orders, feed),
        "order_id",
        row_id="order_line_id",
    )
    lines = checkpoint(
        _to_line_rows(
            lines.select("order_line_id", "order_line_status", *LINE_IDENTITY)
        ).filter(HAS_IDENTITY)
    )
    invoiced_lines = join_line_invoices(
        ledger, lines, "invoice_amount", "invoice_description"
    )
    # A stored line without its invoice columns can only match a feed line that has no invoice.
    uninvoiced_refs = (
        clean_lines(feed).filter("invoice_reference IS NULL").select("order_ref")
    )
    uninvoiced_candidates = BloomFilter(
        checkpoint_to_parquet(uninvoiced_refs), ["order_ref"], lines
    ).passing(lines)
    return union_all(
        [
            _to_header_rows(orders_with_supplier),
            uninvoiced_candidates,
            invoiced_lines.filter("invoice_reference <> ''"),
        ]
    ).select(*_KEY, *_COMPARED)


def _aggregate_stored_values(feed: DataFrame, ledgers: Iterable[Ledger]) -> DataFrame:
    """Return the ``match_count`` and each compared column's ``lowest`` and ``highest`` value per candidate key.

    A row with a unique key hash is the only match for its key, so it skips aggregation and ``highest`` is left null.
    """
    candidates = union_all(_get_candidate_matches(feed, ledger) for ledger in ledgers)
    normalized_strings = {
        name: empty_to_null(name)
        for name, dtype in candidates.select(*_COMPARED).dtypes
        if dtype == "string"
    }
    candidates = checkpoint(_with_key_hash(candidates.withColumns(normalized_strings)))
    duplicate_hashes = checkpoint_to_parquet(
        candidates.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    unique_rows = bloom_anti_join(candidates, duplicate_hashes, "key_hash").select(
        "key_hash",
        *_KEY,
        F.lit(1).alias("match_count"),
        F.struct(*_COMPARED).alias("lowest"),
    )
    # Wrap each value in an array so that min and max do not skip nulls.
    min_max_aggs = (
        F.struct(*(agg_func(F.array(name))[0].alias(name) for name in _COMPARED)).alias(
            label
        )
        for label, agg_func in (("lowest", F.min), ("highest", F.max))
    )
    duplicate_groups = bloom_join(
        candidates, duplicate_hashes, "key_hash", "left_semi"
    ).groupBy("key_hash", *_KEY)
    return union_all(
        [
            duplicate_groups.agg(F.count("*").alias("match_count"), *min_max_aggs),
            unique_rows,
        ]
    )


def verify_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return each feed row's ``verdict``, ``match_count`` and ``differing_columns`` without modifying business data.

    The verdict is ``ignored``, ``absent``, ``differs`` or ``equal``. ``LOAD_EXCEPTIONS`` is overwritten with the
    absent and differing rows, including their feed and stored values as JSON. Archived rows count as stored.
    """
    stored = _aggregate_stored_values(
        feed, read_ledgers_by_tier(warehouse.current).values()
    )
    diff_exprs = ", ".join(
        f"if({c} <=> lowest.{c} AND {c} <=> highest.{c}, NULL, '{c}')"
        for c in _COMPARED
    )
    is_exception = F.col("verdict") != "equal"
    classified = checkpoint(
        join_many_to_one(
            _get_feed_values(feed),
            stored,
            ["key_hash", *_KEY],
            "left",
            row_id="src_seq",
        )
        .fillna({"match_count": 0})
        .withColumn("highest", F.coalesce("highest", "lowest"))
        .withColumn(
            "differing_columns",
            F.expr(
                f"if(match_count > 0, nullif(concat_ws(',', {diff_exprs}), ''), NULL)"
            ),
        )
        .withColumn(
            "verdict",
            F.expr(
                "if(match_count = 0, 'absent', nvl2(differing_columns, 'differs', 'equal'))"
            ),
        )
        .select(
            *("src_seq", "verdict", "match_count", "differing_columns"),
            F.when(is_exception, F.to_json(F.struct(*LINE_KEY, *_COMPARED))).alias(
                "feed_values"
            ),
            F.when(is_exception, F.to_json(F.struct("lowest", "highest"))).alias(
                "stored_values"
            ),
        )
    )
    with warehouse.change() as transaction:
        transaction.replace({LOAD_EXCEPTIONS: classified.filter(is_exception)})
    ignored = feed.filter("coalesce(order_ref, '') = ''").selectExpr(
        "src_seq", "'ignored'", "0", "NULL"
    )
    return classified.drop("feed_values", "stored_values").union(ignored)


@query
def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then check every feed row against the tables that were written."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    feed = read_table(spark, data_dir, FEED)
    migrate(warehouse, feed)
    return verify_feed(warehouse, feed)
