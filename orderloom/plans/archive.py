"""Archive old, settled orders, and restore them when they gain a line or one of their invoices changes.

The live and archive tiers are updated atomically, so an interrupted job can simply be rerun. Each tier keeps its own
referential integrity: a row's parents are always in the same tier, copied if necessary. Loads treat archived rows as
existing, and so never reload them.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import as_total
from orderloom.operators.joins import (
    anti_join,
    broadcast_join_if_fits,
    filter_by_batch_keys,
    union_all,
)
from orderloom.plans.id_source import IdHighWaterMarks
from orderloom.reports.facts import billed_lines
from orderloom.schema import (
    ARCHIVE,
    INVOICE,
    INVOICE_LINE,
    LEDGER_TABLES,
    LINE,
    ORDER,
    SUPPLIER,
    SUPPLIER_REDIRECTS,
    Table,
)
from orderloom.session import released_afterwards, checkpoint_to_parquet
from orderloom.sources.tables import Ledger, get_archive_paths, read_paths
from orderloom.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    create_scratch_warehouse,
)

ARCHIVE_BEFORE = date(2022, 1, 1)

_LIVE_TABLES = {table: table for table in LEDGER_TABLES}


def read_full_ledger(snapshot: Snapshot) -> Ledger:
    """Return the union of live and archived rows as of this call. An invoice in both tiers appears twice."""
    spark = snapshot.spark
    folders = dict(snapshot.folders)
    return Ledger(
        lambda table: read_paths(
            spark,
            table,
            folders.get(table.name, []) + get_archive_paths(folders, table),
        )
    )


def read_ledgers_by_tier(snapshot: Snapshot) -> dict[str, Ledger]:
    """Return the ``live`` ledger and, if anything has been archived, the ``archive`` ledger."""
    if not snapshot.folders_of(ARCHIVE[ORDER]):
        return {"live": snapshot.ledger}
    return {
        "live": snapshot.ledger,
        "archive": Ledger(lambda table: snapshot.read(ARCHIVE[table])),
    }


def remap_merged_suppliers(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Replace the ids of merged suppliers in ``orders`` with those of the surviving suppliers."""
    if not snapshot.folders_of(SUPPLIER_REDIRECTS):
        return orders
    with_redirects = broadcast_join_if_fits(
        orders,
        snapshot.read(SUPPLIER_REDIRECTS),
        SUPPLIER.key,
        "left",
        row_id=ORDER.key,
    )
    return with_redirects.withColumn(
        SUPPLIER.key, F.coalesce("surviving_id", SUPPLIER.key)
    ).drop("surviving_id")


def find_settled_orders(ledger: Ledger, cutoff_date: date) -> DataFrame:
    """Return the ids of closed orders dated before ``cutoff_date`` that have no pending invoice."""
    closed_order_ids = ledger.orders.filter(
        (F.col("order_date") < cutoff_date) & (F.col("status") == "Closed")
    ).select(ORDER.key)
    return anti_join(
        closed_order_ids,
        billed_lines(ledger).filter("invoice_status = 'Pending'"),
        ORDER.key,
    )


def _extract_orders(
    txn: Transaction, tier: Mapping[Table, Table], order_ids: DataFrame
) -> dict[Table, DataFrame]:
    """Remove orders and their related rows from a tier and return them. Invoices still referenced there are copied."""
    extracted = {ORDER: txn.take_out(tier[ORDER], order_ids, ORDER.key)}
    extracted[LINE] = txn.take_out(tier[LINE], extracted[ORDER], ORDER.key)
    extracted[INVOICE_LINE] = txn.take_out(
        tier[INVOICE_LINE], extracted[LINE], LINE.key
    )
    extracted[INVOICE] = checkpoint_to_parquet(
        filter_by_batch_keys(
            txn.read(tier[INVOICE]), extracted[INVOICE_LINE], INVOICE.key
        )
    )
    remaining_invoice_lines = filter_by_batch_keys(
        txn.read(tier[INVOICE_LINE]),
        extracted[INVOICE],
        INVOICE.key,
        row_id=INVOICE_LINE.key,
    )
    txn.take_out(
        tier[INVOICE],
        anti_join(extracted[INVOICE], remaining_invoice_lines, INVOICE.key),
        INVOICE.key,
    )
    return extracted


def archive_orders(warehouse: Warehouse, cutoff_date: date = ARCHIVE_BEFORE) -> None:
    """Move settled orders, their lines and invoice lines to the ``ARCHIVE`` tables, preserving referential integrity.

    Referenced invoices and suppliers are copied. An invoice also stays live while a live invoice line
    references it. Suppliers always stay live.
    """
    with released_afterwards(warehouse.spark), warehouse.change() as txn:
        # Save the high-water marks so that later loads do not reuse archived ids.
        IdHighWaterMarks.find(txn).save(txn)
        extracted = _extract_orders(
            txn, _LIVE_TABLES, find_settled_orders(txn.ledger, cutoff_date)
        )
        extracted[SUPPLIER] = checkpoint_to_parquet(
            filter_by_batch_keys(txn.read(SUPPLIER), extracted[ORDER], SUPPLIER.key)
        )
        for parent_table in (INVOICE, SUPPLIER):
            # Delete copies from earlier runs so that the current rows replace them.
            txn.take_out(
                ARCHIVE[parent_table], extracted[parent_table], parent_table.key
            )
        txn.append({ARCHIVE[table]: df for table, df in extracted.items()})


def restore_orders(txn: Transaction, order_ids: DataFrame) -> None:
    """Restore archived orders whose ``order_id`` is in ``order_ids`` to the live tables, preserving their ids.

    Their lines, invoice lines and invoices are restored too. Invoices that are already live are left unchanged, and
    orders whose supplier has since been merged are remapped to the surviving supplier.
    """
    if not txn.folders_of(ARCHIVE[ORDER]):
        return
    ids_to_restore = checkpoint_to_parquet(
        filter_by_batch_keys(
            txn.read(ARCHIVE[ORDER]).select(ORDER.key), order_ids, ORDER.key
        )
    )
    if ids_to_restore.isEmpty():
        return
    extracted = _extract_orders(txn, ARCHIVE, ids_to_restore)
    extracted[INVOICE] = txn.lacking(INVOICE, extracted[INVOICE], [INVOICE.key])
    extracted[ORDER] = remap_merged_suppliers(txn, extracted[ORDER])
    txn.append(extracted)


def restore_invoices(txn: Transaction, invoice_ids: DataFrame) -> None:
    """Restore all archived orders billed by the given ``invoice_id`` values, leaving no archived copy of those invoices."""
    if txn.folders_of(ARCHIVE[ORDER]):
        invoice_lines = filter_by_batch_keys(
            txn.read(ARCHIVE[INVOICE_LINE]),
            invoice_ids,
            INVOICE.key,
            row_id=INVOICE_LINE.key,
        )
        restore_orders(
            txn, filter_by_batch_keys(txn.read(ARCHIVE[LINE]), invoice_lines, LINE.key)
        )


def order_summaries(ledger: Ledger, previous_max_line_id: int) -> DataFrame:
    """Return each order's id, reference, ``line_count``, ``lines_added`` and ``invoiced_total``.

    ``lines_added`` counts the lines with an id above ``previous_max_line_id``.
    """
    invoiced_lines = ledger.link(LINE.key).join_parents(
        ledger.invoice_lines, ledger.lines
    )
    input_dfs = [
        ledger.orders.selectExpr(ORDER.key, "order_ref", "true AS is_order"),
        ledger.lines.select(ORDER.key, LINE.key),
        invoiced_lines.select(ORDER.key, "invoice_amount"),
    ]
    summaries = (
        union_all(input_dfs)
        .groupBy(ORDER.key)
        .agg(
            F.max("is_order").alias("is_order"),
            F.max("order_ref").alias("order_ref"),
            F.count(LINE.key).alias("line_count"),
            F.count_if(F.col(LINE.key) > previous_max_line_id).alias("lines_added"),
            as_total(F.sum("invoice_amount")).alias("invoiced_total"),
        )
    )
    return summaries.filter("is_order").drop("is_order")


@query
def archive_settled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive settled orders dated before 2022, and report whether each row is live, archived or both."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    archive_orders(warehouse)
    row_tiers = union_all(
        warehouse.read(tier_table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"'{tier_name}' AS place",
        )
        for table in LEDGER_TABLES
        for tier_name, tier_table in (("live", table), ("archive", ARCHIVE[table]))
    )
    return row_tiers.groupBy("table_name", "row_id").agg(
        F.expr("if(count(*) > 1, 'both', min(place)) AS place")
    )
