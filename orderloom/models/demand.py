"""Supplier segmentation and spend forecasting."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.dates import month_of
from orderloom.schema import ORDER
from orderloom.session import checkpoint
from orderloom.sources.tables import read_table

SEGMENTS = 5
TREND_START = date(2021, 1, 1)
TREND_MONTHS = 21
FORECAST_MONTHS = 3


def segment_suppliers(
    orders: DataFrame, num_segments: int = SEGMENTS, seed: int = 1
) -> DataFrame:
    """Cluster suppliers with k-means on order recency, frequency and monetary value (RFM).

    Segments are numbered from 0 by descending order frequency.
    """
    idle_days = F.datediff(orders.agg(F.max("order_date")).scalar(), "last_order")
    suppliers = checkpoint(
        orders.groupBy("supplier_id")
        .agg(
            F.count("*").alias("order_count"),
            F.expr("double(sum(order_total_amount)) / count(*) AS mean_total"),
            F.max("order_date").alias("last_order"),
        )
        .select(
            "supplier_id", "order_count", "mean_total", idle_days.alias("idle_days")
        )
    )
    features = F.expr(
        "array(log1p(order_count), log1p(greatest(mean_total, 0)), idle_days)"
    )
    has_variance = suppliers.agg(F.min(features) < F.max(features)).first()[0]
    if not has_variance:
        return suppliers.withColumn("segment", F.lit(0))

    unscaled = suppliers.withColumn("habits", array_to_vector(features))
    scaled = (
        StandardScaler(inputCol="habits", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(scaled)
    centroids = model.clusterCenters()
    clusters_by_frequency = sorted(
        range(len(centroids)), key=lambda cluster: tuple(-centroids[cluster])
    )
    segment = (
        F.array_position(F.lit(clusters_by_frequency), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(scaled).select(*suppliers.columns, segment.alias("segment"))


def forecast_spend(
    orders: DataFrame,
    start: date = TREND_START,
    num_months: int = TREND_MONTHS,
    horizon: int = FORECAST_MONTHS,
) -> DataFrame:
    """Fit a linear trend to each supplier's monthly order value and forecast ``horizon`` months, floored at 0.

    The trend is fitted on ``num_months`` months from ``start``. Months without orders count as 0 and
    contribute nothing to the two least-squares sums, so no gap filling is needed.
    """
    first_month = month_of(F.lit(start))
    mean_month = (num_months - 1) / 2
    month_sum_of_squares = num_months * (num_months**2 - 1) / 12
    trends = (
        orders.filter(
            (F.col("order_date") >= first_month)
            & (F.col("order_date") < F.add_months(first_month, num_months))
        )
        .groupBy(
            "supplier_id",
            F.months_between(month_of("order_date"), first_month)
            .cast("int")
            .alias("month"),
        )
        .agg(F.sum("order_total_amount").alias("total"))
        .groupBy("supplier_id")
        .agg(
            (F.expr("double(sum(total))") / num_months).alias("level"),
            (
                F.expr(f"double(sum(total * (2 * month - {num_months - 1})))")
                / (2 * month_sum_of_squares)
            ).alias("slope"),
            F.count("*").cast("int").alias("active_months"),
        )
    )
    return trends.withColumn(
        "month", F.expr(f"explode(sequence({num_months}, {num_months + horizon - 1}))")
    ).select(
        "supplier_id",
        F.add_months(first_month, "month").alias("period"),
        F.expr(
            f"greatest(level + slope * (month - {mean_month}), 0) AS forecast_total"
        ),
        "active_months",
    )


@query
def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each supplier to one of five segments by order recency, frequency and value."""
    return segment_suppliers(read_table(spark, data_dir, ORDER))


@query
def forecast_supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each supplier's order value for the next quarter."""
    return forecast_spend(read_table(spark, data_dir, ORDER))
