"""Control totals (row counts and sums) used to reconcile a load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import as_total
from orderloom.operators.joins import union_all
from orderloom.schema import MONEY, Table
from orderloom.sources.tables import Ledger
from orderloom.sources.warehouse import Snapshot

# Summing wide decimals is slow, so cents are split into two integers whose sums don't overflow up to nine billion rows.
_CENTS_SPLIT_BASE = 10**9


def count_rows(**dataframes: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    markers = union_all(
        df.selectExpr(f"true AS {name}") for name, df in dataframes.items()
    )
    return markers.selectExpr(*(f"count({name}) AS {name}" for name in dataframes))


def table_totals(snapshot: Snapshot, tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``amount`` (the sum of the money column, if any) for each table."""
    null_amount = f"CAST(NULL AS {MONEY.simpleString()})"
    return union_all(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"sum({table.money_column or null_amount}) AS amount",
        )
        for table in tables
    )


def table_changes(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return a single row with the number of rows added to or changed in a table between two snapshots.

    Files are immutable, so only the folders that differ between the snapshots are compared.
    """
    new = after.read_beyond(before, table).select(table.key, F.struct("*").alias("new"))
    old = before.read_beyond(after, table).select(table.key, F.struct("*").alias("old"))
    change_flags = new.join(old, table.key, "left").selectExpr(
        "old IS NULL AS is_added", "old <> new AS is_changed"
    )
    return union_all(
        [change_flags, after.read(table).selectExpr("true AS is_present")]
    ).selectExpr(
        f"'{table.name}' AS table_name",
        "count_if(is_added) AS rows_added",
        "count_if(is_changed) AS rows_changed",
        "count(is_present) AS rows_after",
    )


def supplier_totals(
    ledger: Ledger, supplier_columns: Sequence[Column | str] = ("name",)
) -> DataFrame:
    """Return ``supplier_columns`` plus counts and totals of orders, order lines and invoice lines per supplier."""
    invoice_lines = ledger.link("order_line_id").join_parents(
        ledger.invoice_lines, ledger.lines
    )
    amounts = union_all(
        [
            ledger.orders.selectExpr(
                "order_id",
                "supplier_id",
                "bigint(order_total_amount * 100) AS order_cents",
            ),
            ledger.lines.selectExpr(
                "order_id", "bigint(order_line_amount * 100) AS line_cents"
            ),
            invoice_lines.selectExpr(
                "order_id", "bigint(invoice_amount * 100) AS invoice_cents"
            ),
        ]
    )
    order_aggs, supplier_aggs = [], []
    for level in ("order", "line", "invoice"):
        high, low = f"{level}_high", f"{level}_low"
        order_aggs += [
            F.count(f"{level}_cents").alias(f"{level}_count"),
            F.expr(f"sum({level}_cents div {_CENTS_SPLIT_BASE})").alias(high),
            F.expr(f"sum({level}_cents % {_CENTS_SPLIT_BASE})").alias(low),
        ]
        supplier_aggs += [
            F.zeroifnull(F.sum(f"{level}_count")).alias(f"{level}_count"),
            as_total(
                F.expr(f"(sum({high}) * {_CENTS_SPLIT_BASE}BD + sum({low})) * 0.01BD")
            ).alias(f"{level}_total"),
        ]
    per_order = amounts.groupBy("order_id").agg(
        F.max("supplier_id").alias("supplier_id"), *order_aggs
    )
    per_supplier = (
        union_all([per_order, ledger.suppliers.select("supplier_id")])
        .groupBy("supplier_id")
        .agg(*supplier_aggs)
    )
    return ledger.suppliers.join(per_supplier, "supplier_id").select(
        *supplier_columns, *per_supplier.columns[1:]
    )
