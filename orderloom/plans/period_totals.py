"""An aggregate table of order totals per month and supplier, refreshed incrementally by monthly partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from orderloom.catalog import query
from orderloom.functions.dates import month_of
from orderloom.plans.archive import read_full_ledger, remap_merged_suppliers
from orderloom.plans.migration import Stage, migrate
from orderloom.schema import (
    FEED,
    MONEY_TOTAL,
    ORDER,
    SUPPLIER,
    Field,
    Table,
    number,
    text,
)
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

PERIOD_TOTALS = Table(
    "period_total",
    Field("period", DateType()),
    text("supplier_name"),
    number("order_count"),
    Field("order_total", MONEY_TOTAL),
    Field("refreshed", BooleanType()),
)

# The highest order id included in the totals. Orders loaded later get higher ids, regardless of order date.
_ORDER_ID_WATERMARK = "period_total.order_id"


def monthly_totals(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the order count and total per month and supplier name, pre-aggregating before the supplier join."""
    totals_by_supplier_id = orders.groupBy(
        month_of("order_date").alias("period"), "supplier_id"
    ).agg(F.count("*").alias("orders"), F.sum("order_total_amount").alias("total"))
    return (
        totals_by_supplier_id.join(suppliers, "supplier_id")
        .groupBy("period", F.col("name").alias("supplier_name"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("total").cast(MONEY_TOTAL).alias("order_total"),
        )
    )


def update_period_totals(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Build the table, or overwrite only the monthly partitions with new orders since the last call.

    Affected partitions are fully recomputed, so the refresh is idempotent. Pass ``rebuild`` after
    modifying existing rows, for example after merging suppliers. Archived orders are included,
    so archiving does not affect the totals.
    """
    with warehouse.change() as txn:
        orders = remap_merged_suppliers(txn, read_full_ledger(txn).orders)
        orders = orders.withColumn("period", month_of("order_date"))
        watermark = None if rebuild else txn.marks.get(_ORDER_ID_WATERMARK)
        txn.marks[_ORDER_ID_WATERMARK] = orders.agg(F.max("order_id")).first()[0] or 0
        if watermark is None:
            txn.clear([PERIOD_TOTALS])
        else:
            # Safe to broadcast: at most one row per calendar month.
            affected_months = F.broadcast(
                orders.filter(F.col("order_id") > watermark).select("period").distinct()
            )
            orders = orders.join(affected_months, "period", "left_semi")
        totals = monthly_totals(orders, txn.read(SUPPLIER)).withColumn(
            "refreshed", F.lit(watermark is not None)
        )
        txn.replace_partitions(
            PERIOD_TOTALS, totals.hint("rebalance", "period"), "period"
        )


@query
def refresh_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly totals, load the feed's orders, and return the incrementally refreshed table."""
    warehouse = create_scratch_warehouse(spark, data_dir, [SUPPLIER, ORDER])
    update_period_totals(warehouse)
    migrate(
        warehouse, read_table(spark, data_dir, FEED), [Stage.SUPPLIERS, Stage.ORDERS]
    )
    update_period_totals(warehouse)
    return warehouse.read(PERIOD_TOTALS)
