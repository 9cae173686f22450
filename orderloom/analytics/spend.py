"""Spend analysis by month and supplier, and split-order detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import as_total
from orderloom.functions.dates import month_of
from orderloom.operators.joins import join_many_to_one
from orderloom.operators.ordered import (
    count_preceding,
    with_running_aggregates,
    total_before,
)
from orderloom.operators.ranking import with_rank
from orderloom.schema import ORDER
from orderloom.session import checkpoint
from orderloom.sources.tables import read_table

APPROVAL_LIMIT = 25_000
BURST_GAP_DAYS = 7
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def spend_by_month(orders: DataFrame) -> DataFrame:
    """Return monthly spend per supplier, with previous-month and year-to-date totals and its rank for the month."""
    monthly_spend = orders.groupBy(
        "supplier_id", month_of("order_date").alias("period")
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("order_total_amount").alias("order_total"),
    )
    previous_month_window = (
        Window.partitionBy("supplier_id")
        .orderBy(F.expr("12 * year(period) + month(period)"))
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("supplier_id", F.year("period")).orderBy("period")
    monthly_spend = monthly_spend.withColumns(
        {
            "previous_total": as_total(
                F.sum("order_total").over(previous_month_window)
            ),
            "year_to_date": as_total(F.sum("order_total").over(ytd_window)),
        }
    )
    return with_rank(
        checkpoint(monthly_spend),
        "order_total",
        "month_rank",
        by=["period"],
        row_id="supplier_id",
    )


def roll_up_spend(orders: DataFrame) -> DataFrame:
    """Aggregate order count, supplier count and spend by year, month and status, with subtotals and a grand total.

    Orders are pre-aggregated per supplier so that the rollup expands those aggregates rather than every order.
    """
    rollup_cols = ["order_year", "order_month", "status"]
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'status' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END"
    return (
        orders.withColumns(
            {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
        )
        .groupBy(*rollup_cols, "supplier_id")
        .agg(F.count("*").alias("orders"), F.sum("order_total_amount").alias("total"))
        .rollup(*rollup_cols)
        .agg(
            F.expr(grain_sql).alias("grain"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("supplier_id").alias("supplier_count"),
            as_total(F.sum("total")).alias("order_total"),
        )
        .select("grain", *rollup_cols, "order_count", "supplier_count", "order_total")
    )


def classify_suppliers_by_spend(orders: DataFrame) -> DataFrame:
    """Rank suppliers with positive spend, compute their share and assign ABC classes by cumulative share."""
    supplier_totals = (
        orders.groupBy("supplier_id")
        .agg(F.sum("order_total_amount").alias("order_total"))
        .filter("order_total > 0")
    )
    ranked_suppliers = with_running_aggregates(
        supplier_totals.withColumn("descending", -F.col("order_total")),
        order=["descending", "supplier_id"],
        above=count_preceding(),
        held_above=total_before("order_total"),
    )
    total_spend = ranked_suppliers.agg(as_total(F.sum("order_total"))).scalar()
    return ranked_suppliers.withColumns(
        {"held_above": as_total("held_above"), "all_spend": total_spend}
    ).selectExpr(
        "supplier_id",
        "order_total",
        "above + 1 AS spend_rank",
        "double(order_total) / double(all_spend) AS share",
        "double(held_above + order_total) / double(all_spend) AS cumulative_share",
        f"""CASE
            WHEN 100 * held_above < {CLASS_A_PERCENT} * all_spend THEN 'A'
            WHEN 100 * held_above < {CLASS_B_PERCENT} * all_spend THEN 'B'
            ELSE 'C'
        END AS spend_class""",
    )


def runner_up_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with the second-highest distinct total per supplier and year, along with the highest total.

    Spark applies the top-two limit within each task before the window's shuffle.
    """
    group_cols = ["supplier_id", "order_year"]
    orders = orders.withColumn("order_year", F.year("order_date"))
    top_two_totals = (
        orders.select(*group_cols, "order_total_amount")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*group_cols).orderBy(F.desc("order_total_amount"))
            ),
        )
        .filter("place <= 2")
        .groupBy(*group_cols)
        .agg(
            F.max("order_total_amount").alias("highest_total"),
            F.min("order_total_amount").alias("order_total_amount"),
        )
        .filter("order_total_amount < highest_total")
    )
    second_highest_orders = join_many_to_one(
        orders, top_two_totals, [*group_cols, "order_total_amount"], row_id="order_id"
    )
    return second_highest_orders.select(
        "order_id", *group_cols, "order_ref", "order_total_amount", "highest_total"
    )


def find_split_orders(
    orders: DataFrame, limit: int = APPROVAL_LIMIT, gap_days: int = BURST_GAP_DAYS
) -> DataFrame:
    """Find bursts of orders with the same supplier and description that are each below ``limit`` but together reach it.

    Orders are pre-aggregated by day, so window partition size is bounded by the date range.
    """
    group_cols = ["supplier_id", "order_description"]
    date_window = Window.partitionBy(*group_cols).orderBy("order_date")
    return (
        orders.filter(f"order_total_amount > 0 AND order_total_amount < {limit}")
        .groupBy(*group_cols, "order_date")
        .agg(F.count("*").alias("orders"), F.sum("order_total_amount").alias("total"))
        .withColumn(
            "follows_gap",
            F.datediff("order_date", F.lag("order_date").over(date_window)) > gap_days,
        )
        .withColumn("burst", F.count_if("follows_gap").over(date_window))
        .groupBy(*group_cols, "burst")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("orders").alias("order_count"),
            as_total(F.sum("total")).alias("order_total"),
        )
        .filter(F.col("order_total") >= limit)
        .drop("burst")
    )


@query
def monthly_supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's monthly spend with its rank, previous-month total and year-to-date total."""
    return spend_by_month(read_table(spark, data_dir, ORDER))


@query
def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order totals by year, month and status."""
    return roll_up_spend(read_table(spark, data_dir, ORDER))


@query
def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend and classify them as A, B or C."""
    return classify_suppliers_by_spend(read_table(spark, data_dir, ORDER))


@query
def second_highest_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders with the second-highest total for each supplier and year."""
    return runner_up_orders(read_table(spark, data_dir, ORDER))


@query
def split_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that may have been split into small orders to avoid approval."""
    return find_split_orders(read_table(spark, data_dir, ORDER))
