"""Fast cardinality and distribution statistics from mergeable summaries, which avoid shuffling raw values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.dates import month_of
from orderloom.functions.references import parent_ref
from orderloom.functions.text import empty_to_null, trimmed
from orderloom.operators.joins import union_all
from orderloom.reports.facts import join_invoice_lines_to_invoices
from orderloom.schema import FEED, MONEY, ORDER
from orderloom.session import checkpoint
from orderloom.sources.tables import Ledger, read_ledger, read_table

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.04%.
_KLL_SIZE = 8192
# Tracking this many keys bounds each key's count error to 0.1% of all rows.
_MAX_TRACKED_KEYS = 3000
# Per-partition sketches are first merged in this many groups, so no single task has to read them all.
_MERGE_GROUPS = 64

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_KEY_MIN_SHARE = 0.0075
ACTIVE_DAYS = 90


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def estimate_cardinality(feed: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct suppliers, orders and invoices, per sent month and overall (``all``)."""
    distinct_cols = {
        "supplier_count": trimmed("supplier_name"),
        "order_count": parent_ref("order_ref"),
        "invoice_count": empty_to_null("invoice_reference"),
    }
    sketches = (
        _with_merge_group(
            feed.withColumns({"month": month_of(F.to_date("sent_at")), **distinct_cols})
        )
        .groupBy("month", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.hll_sketch_agg(name, _HLL_PRECISION).alias(name)
                for name in distinct_cols
            ),
        )
    )
    sketches = checkpoint(sketches)
    agg_exprs = [
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    ]
    monthly_counts = sketches.groupBy(
        F.expr("coalesce(date_format(month, 'yyyy-MM'), 'unknown') AS sent_month")
    ).agg(*agg_exprs)
    return monthly_counts.union(sketches.agg(F.lit("all"), *agg_exprs))


def estimate_invoice_quantiles(ledger: Ledger) -> DataFrame:
    """Return the line count and approximate p50, p90 and p99 amounts per invoice month and status.

    Amounts are sketched as integer cents, so every estimate exactly matches an amount in the data.
    """

    def get_quantile(rank: float) -> Column:
        return F.expr(f"kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01").cast(
            MONEY
        )

    amounts = join_invoice_lines_to_invoices(ledger).select(
        month_of("invoice_date").alias("period"),
        "invoice_status",
        F.expr("CAST(invoice_amount * 100 AS BIGINT) AS cents"),
    )
    return (
        _with_merge_group(amounts)
        .groupBy("period", "invoice_status", "merge_group")
        .agg(F.kll_sketch_agg_bigint("cents", _KLL_SIZE).alias("sketch"))
        .groupBy("period", "invoice_status")
        .agg(F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
        .select(
            "period",
            "invoice_status",
            F.kll_sketch_get_n_bigint("sketch").alias("line_count"),
            *(get_quantile(rank).alias(name) for name, rank in QUANTILES.items()),
        )
    )


def find_heavy_keys(feed: DataFrame, share: float = HEAVY_KEY_MIN_SHARE) -> DataFrame:
    """Find heavy hitters: suppliers, orders and descriptions estimated to appear in at least ``share`` of feed rows.

    The default reports every key with a frequency of at least 1% and none below 0.5%. Raises
    ``ValueError`` if ``share`` is too small for the sketch's accuracy.
    """
    if share < 2 / _MAX_TRACKED_KEYS:
        raise ValueError(f"share must be at least 2/{_MAX_TRACKED_KEYS}")
    key_cols = {
        "supplier": trimmed("supplier_name"),
        "order": parent_ref("order_ref"),
        "description": empty_to_null("order_description"),
    }
    top_k = int(2 / share)
    unpivoted_keys = feed.select(
        *(key.alias(kind) for kind, key in key_cols.items())
    ).unpivot([], list(key_cols), "key_kind", "key")
    return (
        _with_merge_group(unpivoted_keys)
        .groupBy("key_kind", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key, {_MAX_TRACKED_KEYS}) AS sketch"),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}) AS sketch"),
        )
        .selectExpr(
            "rows",
            "key_kind",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, row_estimate)",
        )
        .filter(f"key_value IS NOT NULL AND row_estimate >= {share} * rows")
        .drop("rows")
    )


def count_active_suppliers(
    orders: DataFrame, window_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return exact order and distinct supplier counts over the rolling window ending on each order date.

    An order keeps its supplier active for ``window_days`` days, so only a supplier's first and last order
    dates in each bucket of that length are needed, which is smaller than any sketch. Each active interval
    emits +1 at its start and -1 at its end, and these deltas are summed cumulatively over one row per day.
    """
    order_days = orders.select("supplier_id", F.unix_date("order_date").alias("day"))
    active_intervals = (
        order_days.groupBy(
            "supplier_id", F.floor(F.col("day") / window_days).alias("span")
        )
        .agg(F.min("day").alias("start"), (F.max("day") + window_days).alias("stop"))
        .withColumn(
            "start",
            F.greatest(
                "start",
                F.lag("stop").over(Window.partitionBy("supplier_id").orderBy("span")),
            ),
        )
    )
    deltas = union_all(
        [
            active_intervals.selectExpr(
                "stack(2, start, 1, stop, -1) AS (day, suppliers)"
            ),
            order_days.groupBy("day")
            .count()
            .selectExpr(
                f"stack(2, day, count, day + {window_days}, -count) AS (day, orders)"
            ),
        ]
    )
    running_window = Window.orderBy("day")
    return (
        deltas.groupBy("day")
        .agg(
            F.sum("suppliers").alias("suppliers"),
            F.sum("orders").alias("orders"),
            F.expr("bool_or(orders > 0) AS has_orders"),
        )
        .withColumns(
            {
                "order_count": F.sum("orders").over(running_window),
                "active_suppliers": F.sum("suppliers").over(running_window),
            }
        )
        .filter("has_orders")
        .select(
            F.date_from_unix_date("day").alias("order_date"),
            "order_count",
            "active_suppliers",
        )
    )


@query
def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct suppliers, orders and invoices in the feed, per month and overall."""
    return estimate_cardinality(read_table(spark, data_dir, FEED))


@query
def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate invoice amount quantiles per month and status."""
    return estimate_invoice_quantiles(read_ledger(spark, data_dir))


@query
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent suppliers, orders and goods in the feed."""
    return find_heavy_keys(read_table(spark, data_dir, FEED))


@query
def approx_active_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order date, count the suppliers with an order in the last 90 days."""
    return count_active_suppliers(read_table(spark, data_dir, ORDER))
