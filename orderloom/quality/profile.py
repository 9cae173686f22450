"""Profile a feed's raw text columns before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.text import value_shape
from orderloom.operators.parallelism import ensure_parallelism
from orderloom.plans.feed import IS_HEADER, IS_LINE
from orderloom.schema import FEED, FEED_TEXT_COLUMNS
from orderloom.session import checkpoint
from orderloom.sources.tables import read_table

FORMATTED_COLUMNS = (
    "order_ref",
    "order_date",
    "invoice_date",
    "order_total_amount",
    "order_line_amount",
    "invoice_amount",
    "supp_contact_number",
)


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile missing values, cardinality, padding and length per text column and row type (header, line, ignored).

    All metrics, including the exact distinct count, are derived from value counts computed in a single scan.
    """
    row_type = F.expr(
        f"CASE WHEN {IS_HEADER} THEN 'header' WHEN {IS_LINE} THEN 'line' ELSE 'ignored' END"
    )
    values = feed.withColumn("kind", row_type).unpivot(
        "kind", list(FEED_TEXT_COLUMNS), "column_name", "value"
    )
    return (
        values.groupBy("kind", "column_name", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("kind", "column_name")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            F.expr("sum(if(value = '', n, 0)) AS empty_count"),
            F.expr("count_if(value <> '') AS distinct_count"),
            F.expr(
                "sum(if(startswith(value, ' ') OR endswith(value, ' '), n, 0)) AS padded_count"
            ),
            F.expr("max(octet_length(value)) AS max_bytes"),
        )
    )


def count_value_patterns(feed: DataFrame) -> DataFrame:
    """Return the patterns of non-empty values per formatted column, each with its count, share and an example."""
    values = feed.unpivot([], list(FORMATTED_COLUMNS), "column_name", "value").filter(
        "value <> ''"
    )
    pattern_counts = checkpoint(
        values.groupBy("column_name", value_shape("value").alias("shape")).agg(
            F.count("*").alias("value_count"), F.min("value").alias("example")
        )
    )
    # Safe to broadcast: one row per formatted column.
    totals = F.broadcast(
        pattern_counts.groupBy("column_name").agg(F.sum("value_count").alias("total"))
    )
    return pattern_counts.join(totals, "column_name").selectExpr(
        "column_name", "shape", "value_count", "value_count / total AS share", "example"
    )


@query
def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the feed."""
    return profile_columns(
        ensure_parallelism(read_table(spark, data_dir, FEED), "src_seq")
    )


@query
def feed_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns of the feed's references, dates, amounts and phone numbers."""
    return count_value_patterns(
        ensure_parallelism(read_table(spark, data_dir, FEED), "src_seq")
    )
