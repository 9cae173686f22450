"""Report every row that a load would reject, not just the first, so the sender can fix a feed in one pass."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import query
from orderloom.operators.constraints import filter_valid_rows, explode_problems
from orderloom.operators.joins import anti_join, union_all
from orderloom.plans import stages
from orderloom.plans.feed import IS_HEADER, clean_headers, clean_lines
from orderloom.plans.repeats import lookup_orders_for_feed, get_stored_line_keys
from orderloom.schema import BRANCH_FEED
from orderloom.sources.tables import Ledger, read_ledger, read_table


def _append_missing_keys(
    stored: DataFrame, incoming: DataFrame, natural_key: str
) -> DataFrame:
    """Simulate a load by returning the stored rows plus a placeholder row for each new incoming key."""
    return union_all(
        [
            stored,
            anti_join(incoming.select(natural_key).distinct(), stored, natural_key),
        ]
    )


def find_supplier_rejects(feed: DataFrame) -> DataFrame:
    """Return supplier validation errors for all headers, including duplicate and superseded ones."""
    return explode_problems(stages.validate_suppliers(clean_headers(feed)), "src_seq")


def find_order_rejects(feed: DataFrame, ledger: Ledger) -> DataFrame:
    """Return validation errors for the headers of new orders, assuming all valid suppliers are loaded."""
    headers = clean_headers(feed)
    suppliers = _append_missing_keys(
        ledger.suppliers, filter_valid_rows(stages.validate_suppliers(headers)), "name"
    )
    return explode_problems(
        stages.validate_new_orders(headers, suppliers, ledger.orders), "src_seq"
    )


def find_line_rejects(feed: DataFrame, ledger: Ledger) -> DataFrame:
    """Return validation errors for the lines left after deduplication, assuming all headers are loaded."""
    lines = clean_lines(feed)
    stored_parents = lookup_orders_for_feed(ledger.orders, feed)
    parents = _append_missing_keys(stored_parents, feed.filter(IS_HEADER), "order_ref")
    return explode_problems(
        stages.validate_new_lines(
            lines, parents, get_stored_line_keys(ledger, stored_parents)
        ),
        "src_seq",
    )


@query
def supplier_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the branch feed's headers whose supplier details would be rejected."""
    return find_supplier_rejects(read_table(spark, data_dir, BRANCH_FEED))


@query
def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the branch feed's new orders that would be rejected."""
    ledger = read_ledger(spark, data_dir, with_archive=True)
    return find_order_rejects(read_table(spark, data_dir, BRANCH_FEED), ledger)


@query
def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the branch feed's lines that would be rejected, including orphans."""
    ledger = read_ledger(spark, data_dir, with_archive=True)
    return find_line_rejects(read_table(spark, data_dir, BRANCH_FEED), ledger)
