"""Streaming jobs that ingest, deduplicate and load feed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import as_total
from orderloom.operators.constraints import filter_valid_rows
from orderloom.operators.joins import filter_by_batch_keys, union_all
from orderloom.plans.batches import load_with_parked_lines
from orderloom.plans.feed import (
    HEADER_COLUMNS,
    LINE_COLUMNS,
    clean_headers,
    clean_lines,
)
from orderloom.plans.migration import stored_id
from orderloom.plans.quarantine import logged_load
from orderloom.plans.repeats import HAS_IDENTITY, LINE_KEY, claims
from orderloom.plans.stages import validate_suppliers
from orderloom.plans.staging import STAGING, with_nulls_for_empty_text
from orderloom.schema import (
    BRANCH_FEED,
    FEED,
    INVOICE,
    INVOICE_LINE,
    LEDGER_TABLES,
    LINE,
    ORDER,
    SUPPLIER,
    SUPPLIER_DETAILS,
    Table,
    number,
)
from orderloom.session import new_temp_path
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Transaction, Snapshot, create_scratch_warehouse
from orderloom.streaming.backfill import backfill, run_trial_backfill
from orderloom.streaming.change_log import ChangeLog
from orderloom.streaming.runner import StreamJob, aggregate_first_seen_keys

CURRENT_SUPPLIERS = ChangeLog(
    Table(
        "current_supplier",
        *SUPPLIER.fields[1:],
        number("last_seq"),
        number("header_count")
    ),
    keys=["name"],
)
DEDUPLICATED_LINES = Table(
    "passed_line",
    number("src_seq"),
    ORDER["order_ref"],
    LINE["order_line_number"],
    LINE["order_line_description"],
    LINE["order_line_amount"],
    INVOICE["invoice_reference"],
)


def _append_deduplicated_to_staging(draft: Transaction, rows: DataFrame) -> None:
    """Append rows, dropping redeliveries. Rows with a null ``sent_at`` cannot be deduplicated and are all appended.

    Deduplicating against the staging table avoids holding a second copy of the feed as streaming state. A
    redelivery keeps its ``sent_at``, so only staged rows whose exact timestamp occurs in the batch are compared.
    """
    timestamped_rows = rows.filter("sent_at IS NOT NULL")
    dedup_columns = FEED.columns[1:]
    new_rows = (
        union_all(
            [
                timestamped_rows,
                filter_by_batch_keys(
                    draft.read(STAGING), timestamped_rows, "sent_at", row_id="src_seq"
                ).select(*dedup_columns),
            ]
        )
        .groupBy(*dedup_columns)
        .agg(
            F.min("src_seq").alias("src_seq"),
            F.bool_or(F.isnull("src_seq")).alias("is_landed"),
        )
        .filter("NOT is_landed")
    )
    rows_to_append = union_all([new_rows, rows.filter("sent_at IS NULL")])
    draft.append({STAGING: rows_to_append.withColumn("file_name", F.lit(None))})


def _get_latest_supplier_details(feed: DataFrame) -> DataFrame:
    latest = (
        filter_valid_rows(validate_suppliers(clean_headers(feed)))
        .groupBy("name")
        .agg(
            F.max_by(F.struct(*SUPPLIER_DETAILS), "src_seq").alias("details"),
            F.max("src_seq").alias("last_seq"),
            F.count("*").alias("header_count"),
        )
    )
    return latest.select("name", "details.*", "last_seq", "header_count")


def _deduplicate_line_stream(feed: DataFrame) -> DataFrame:
    """Keep each line unless an earlier line already covers its deduplication key."""
    line_keys = claims(
        clean_lines(feed).select("src_seq", *LINE_KEY).filter(HAS_IDENTITY)
    )
    first_seen_aggs = F.min("src_seq").alias("src_seq"), F.min_by(
        "is_own", "src_seq"
    ).alias("is_own")
    return aggregate_first_seen_keys(line_keys, LINE_KEY, *first_seen_aggs).filter(
        "is_own"
    )


def _append_deduplicated_lines(draft: Transaction, lines: DataFrame) -> None:
    draft.append({DEDUPLICATED_LINES: lines})


# These three jobs keep a row from the first batch containing it: its lowest src_seq, if batches arrive in src_seq order.
INGEST_ROWS = StreamJob(
    "land_rows", with_nulls_for_empty_text, _append_deduplicated_to_staging
)
LOAD_LEDGER = StreamJob(
    "load_ledger", lambda feed: feed, load_with_parked_lines, around=logged_load
)
DEDUPLICATE_LINES = StreamJob(
    "deduplicate_lines",
    _deduplicate_line_stream,
    _append_deduplicated_lines,
    stateful=True,
    reads=LINE_COLUMNS,
)
# This job produces the same table regardless of arrival order.
TRACK_SUPPLIERS = StreamJob(
    "track_suppliers",
    _get_latest_supplier_details,
    CURRENT_SUPPLIERS.record,
    stateful=True,
    reads=HEADER_COLUMNS,
)
JOBS = (INGEST_ROWS, LOAD_LEDGER, DEDUPLICATE_LINES, TRACK_SUPPLIERS)
CHANGE_LOGS = (CURRENT_SUPPLIERS,)


def find_changed_orders(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the orders inserted or given new lines between two snapshots, with the added counts and amounts."""
    new_line_totals = (
        after.read_beyond(before, LINE)
        .filter(F.isnull(stored_id(before, LINE)))
        .join(after.read_beyond(before, INVOICE_LINE), "order_line_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("invoice_id").alias("invoices"),
            F.sum("order_line_amount").alias("amount"),
        )
    )
    orders = after.read(ORDER).withColumn("is_new", F.isnull(stored_id(before, ORDER)))
    changed_orders = orders.join(new_line_totals, "order_id", "left").filter(
        "is_new OR lines > 0"
    )
    return (
        after.ledger.link("supplier_id")
        .join_parents(changed_orders, after.read(SUPPLIER), "left")
        .select(
            "order_ref",
            "is_new",
            F.col("name").alias("supplier_name"),
            "email_address",
            "order_total_amount",
            F.zeroifnull("lines").alias("lines_added"),
            F.zeroifnull("invoices").alias("invoices_added"),
            as_total("amount").alias("line_amount_added"),
        )
    )


@query
def stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the staging table, dropping redeliveries, and return the table."""
    return (
        run_trial_backfill(INGEST_ROWS, spark, data_dir)
        .read(STAGING)
        .select(*FEED.columns)
    )


@query
def stream_migrate_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the branch feed into the stored tables, and return the orders that it inserted or added lines to."""
    initial_warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    loaded_warehouse = backfill(
        LOAD_LEDGER,
        initial_warehouse.root,
        read_table(spark, data_dir, BRANCH_FEED),
        new_temp_path(spark, "inbox"),
    )
    return find_changed_orders(initial_warehouse.current, loaded_warehouse.current)


@query
def stream_supplier_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each supplier's latest valid details from a stream of headers, and return the table."""
    return CURRENT_SUPPLIERS.current(
        run_trial_backfill(TRACK_SUPPLIERS, spark, data_dir).current
    )


@query
def stream_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of order lines, and return the emitted lines."""
    deduplicated_lines = run_trial_backfill(DEDUPLICATE_LINES, spark, data_dir).read(
        DEDUPLICATED_LINES
    )
    return deduplicated_lines.withColumnsRenamed(
        {
            "order_ref": "parent_ref",
            "order_line_number": "line_number",
            "order_line_description": "order_description",
        }
    )
