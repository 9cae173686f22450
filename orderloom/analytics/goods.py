"""Price outlier detection, supplier price indexes and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.baskets import frequent_pairs
from orderloom.operators.joins import ForeignKey, join_many_to_one
from orderloom.operators.ranking import lower_medians
from orderloom.schema import LINE, MONEY
from orderloom.session import checkpoint_to_parquet
from orderloom.sources.tables import Ledger, read_ledger, read_table

_GOODS_COLUMN = "order_line_description"
# Iterations within one query plan reuse the shuffles of their input, but make the plan deeper.
_ITERATIONS_PER_PLAN = 5


def find_price_outliers(
    lines: DataFrame, min_lines: int = 5, mad_threshold: int = 10
) -> DataFrame:
    """Return lines more than ``mad_threshold`` median absolute deviations (MAD) from their goods' median amount.

    Both medians are exact and are computed from counts per goods and amount rather than from individual lines.
    """
    amount_counts = checkpoint_to_parquet(
        lines.groupBy(_GOODS_COLUMN, "order_line_amount").agg(
            F.count("*").alias("lines")
        )
    )
    medians = lower_medians(
        amount_counts, [_GOODS_COLUMN], "order_line_amount", "lines"
    ).filter(F.col("size") >= min_lines)
    deviation_counts = (
        join_many_to_one(
            amount_counts,
            medians.selectExpr(_GOODS_COLUMN, "median AS median_amount"),
            _GOODS_COLUMN,
            row_id="order_line_amount",
        )
        .groupBy(
            _GOODS_COLUMN,
            "median_amount",
            F.expr("abs(order_line_amount - median_amount) AS distance"),
        )
        .agg(F.sum("lines").alias("lines"))
    )
    price_stats = lower_medians(
        deviation_counts, [_GOODS_COLUMN, "median_amount"], "distance", "lines"
    ).filter("median > 0")
    return (
        join_many_to_one(
            lines,
            checkpoint_to_parquet(price_stats),
            _GOODS_COLUMN,
            row_id="order_line_id",
        )
        .filter(f"abs(order_line_amount - median_amount) > {mad_threshold} * median")
        .select(
            "order_line_id",
            _GOODS_COLUMN,
            "order_line_amount",
            "median_amount",
            F.col("median").cast(MONEY).alias("median_deviation"),
        )
    )


def find_goods_pairs(
    lines: DataFrame, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Find pairs of goods that co-occur in at least two orders and meet ``min_support``, ignoring cancelled lines."""
    baskets = lines.filter("order_line_status <> 'Cancelled'").selectExpr(
        "order_id AS basket", f"{_GOODS_COLUMN} AS item"
    )
    return frequent_pairs(baskets, min_support).toDF(
        "goods_a", "goods_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def fit_price_index(ledger: Ledger, iterations: int = 10) -> DataFrame:
    """Fit a price index per supplier, adjusted for its mix of goods. Above 1 means more expensive than others.

    Log amounts are decomposed into goods and supplier effects by alternately fitting each to the other's
    residuals. One pseudo-observation with zero effect shrinks the estimate for suppliers with few lines.
    The fit uses aggregates per supplier and goods, so the lines are read only once.
    """
    priced_lines = ledger.link("order_id").join_parents(
        ledger.lines.filter("order_line_amount > 0"), ledger.orders
    )
    agg_exprs = F.count("*").alias("lines"), F.sum(F.ln("order_line_amount")).alias(
        "log_sum"
    )
    price_stats = checkpoint_to_parquet(
        priced_lines.groupBy("supplier_id", _GOODS_COLUMN).agg(*agg_exprs)
    )
    residual_sum = F.expr("sum(log_sum - lines * effect)")
    line_count = F.sum("lines")

    goods_fk = ForeignKey(price_stats, _GOODS_COLUMN, "supplier_id")
    supplier_fk = ForeignKey(price_stats, "supplier_id", _GOODS_COLUMN)
    with_supplier_effect = price_stats.withColumn("effect", F.lit(0.0))
    for iteration in range(1, iterations + 1):
        goods_effects = with_supplier_effect.groupBy(_GOODS_COLUMN).agg(
            (residual_sum / line_count).alias("effect")
        )
        supplier_effects = (
            goods_fk.join_parents(price_stats, goods_effects)
            .groupBy("supplier_id")
            .agg(
                line_count.alias("line_count"),
                (residual_sum / (line_count + 1)).alias("effect"),
            )
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            supplier_effects = checkpoint_to_parquet(supplier_effects)
        with_supplier_effect = supplier_fk.join_parents(price_stats, supplier_effects)
    return supplier_effects.selectExpr(
        "supplier_id", "line_count", "exp(effect) AS price_index"
    )


@query
def line_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order lines priced far from the median for the same goods."""
    return find_price_outliers(read_table(spark, data_dir, LINE))


@query
def goods_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of goods frequently ordered together, as candidates for joint purchasing."""
    return find_goods_pairs(read_table(spark, data_dir, LINE))


@query
def supplier_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's relative price level, adjusted for the goods it sells."""
    return fit_price_index(read_ledger(spark, data_dir))
