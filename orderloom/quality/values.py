"""Show how a load parses a feed's dates and amounts, and flag values that may be parsed incorrectly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.amounts import clean_amount, is_damaged_amount, likely_amount
from orderloom.functions.dates import day_first_date, normalize_date
from orderloom.operators.parallelism import ensure_parallelism
from orderloom.plans.feed import IS_HEADER, IS_INVOICED_LINE, IS_LINE, read_both_feeds
from orderloom.schema import FEED
from orderloom.sources.tables import read_table

# Predicates that select the rows on which a load parses each column.
DATE_COLUMN_FILTERS = {"order_date": IS_HEADER, "invoice_date": IS_INVOICED_LINE}
AMOUNT_COLUMN_FILTERS = {
    "order_total_amount": IS_HEADER,
    "order_line_amount": IS_LINE,
    "invoice_amount": IS_INVOICED_LINE,
}


def unpivot_raw_values(
    feed: DataFrame, column_filters: dict[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null values a load reads into ``src_seq``, the ``keep`` columns, ``column_name`` and ``raw_text``."""
    stack_args = ", ".join(
        f"'{name}', if({condition}, {name}, NULL)"
        for name, condition in column_filters.items()
    )
    values = feed.selectExpr(
        "src_seq",
        *keep,
        f"stack({len(column_filters)}, {stack_args}) AS (column_name, raw_text)",
    )
    return values.filter("raw_text IS NOT NULL")


def find_ambiguous_dates(feed: DataFrame) -> DataFrame:
    """Return dates that the load parses month-first but that yield a different valid date when parsed day-first."""
    return (
        unpivot_raw_values(ensure_parallelism(feed, "src_seq"), DATE_COLUMN_FILTERS)
        .filter("NOT raw_text RLIKE '[A-Za-z]'")
        .withColumns(
            {
                "loaded_date": normalize_date("raw_text"),
                "day_first_date": day_first_date("raw_text"),
            }
        )
        .filter("day_first_date <> loaded_date")
        .withColumn("days_apart", F.datediff("day_first_date", "loaded_date"))
    )


def find_malformed_amounts(feed: DataFrame) -> DataFrame:
    """Return amounts containing characters other than digits, commas and spaces, with the likely intended value."""
    return (
        unpivot_raw_values(feed, AMOUNT_COLUMN_FILTERS)
        .filter(is_damaged_amount("raw_text"))
        .withColumns(
            {
                "loaded_amount": clean_amount("raw_text"),
                "likely_amount": likely_amount("raw_text"),
            }
        )
        .withColumn("difference", F.expr("likely_amount - loaded_amount"))
    )


@query
def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings in both feeds into dates."""
    feeds = ensure_parallelism(read_both_feeds(spark, data_dir), "src_seq")
    return feeds.select(
        "feed",
        "src_seq",
        *(normalize_date(name).alias(name) for name in DATE_COLUMN_FILTERS),
    )


@query
def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount strings in both feeds into monetary values."""
    feeds = read_both_feeds(spark, data_dir)
    return feeds.select(
        "feed",
        "src_seq",
        *(clean_amount(name).alias(name) for name in AMOUNT_COLUMN_FILTERS),
    )


@query
def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that the load parses month-first but that could also be day-first."""
    return find_ambiguous_dates(read_table(spark, data_dir, FEED))


@query
def amount_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amounts that may be corrupted by stripping non-digit characters."""
    return find_malformed_amounts(read_table(spark, data_dir, FEED))
