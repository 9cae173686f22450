"""Ingest raw records into the staging table, and partition staged rows by row type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.references import line_number, order_number, parent_ref
from orderloom.functions.text import empty_to_null
from orderloom.operators.joins import union_all
from orderloom.operators.parallelism import ensure_parallelism
from orderloom.plans.feed import read_both_feeds, classify_row
from orderloom.schema import FEED, FEED_FILE, FEED_TEXT_COLUMNS, Table, text
from orderloom.session import checkpoint, new_temp_path, checkpoint_to_parquet
from orderloom.sources.delimited import parse_records
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

STAGING = Table("staging", *FEED.fields, text("file_name"))
REJECTED_RECORDS = Table("refused_record", *FEED_FILE.fields, text("outcome"))


def ingest_to_staging(warehouse: Warehouse, records: DataFrame) -> None:
    """Append well-formed records to staging, uncleaned, and malformed ones to ``REJECTED_RECORDS`` as raw text.

    Each file's first record is its CSV header. CSV headers and blank records are skipped, as are records
    already staged or rejected by an earlier run.
    """
    # Checkpointing to Parquet gives Spark size statistics, so it broadcasts the CSV headers if they fit.
    csv_headers = checkpoint_to_parquet(
        records.groupBy("file_name")
        .agg(F.min("src_seq").alias("src_seq"))
        .select("src_seq")
    )
    data_rows = ensure_parallelism(records.filter("record_text <> ''"), "src_seq").join(
        csv_headers, "src_seq", "left_anti"
    )
    is_well_formed = F.col("outcome") == "landed"
    parsed = checkpoint(
        parse_records(data_rows).withColumn(
            "record_text", F.when(~is_well_formed, F.col("record_text"))
        )
    )
    staged = parsed.filter(is_well_formed).withColumn("sent_at", F.lit(None))
    with warehouse.change() as txn:
        inserts = {STAGING: staged, REJECTED_RECORDS: parsed.filter(~is_well_formed)}
        txn.append(
            {
                table: txn.lacking(table, df, table.columns)
                for table, df in inserts.items()
            }
        )


def with_nulls_for_empty_text(feed: DataFrame) -> DataFrame:
    """Replace empty strings with null in all 17 text columns of the feed."""
    return feed.withColumns({name: empty_to_null(name) for name in FEED_TEXT_COLUMNS})


def partition_by_row_type(feed: DataFrame, path: str) -> DataFrame:
    """Parse order references, write the feed as Parquet partitioned by row type, and read it back."""
    classified = with_nulls_for_empty_text(feed).withColumns(
        {
            "kind": classify_row(),
            "parent_ref": parent_ref("order_ref"),
            "line_number": line_number("order_ref"),
        }
    )
    classified = classified.withColumn("order_number", order_number("parent_ref"))
    classified.write.partitionBy("kind").parquet(path)
    return feed.sparkSession.read.schema(classified.schema).parquet(path)


@query
def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV records into staging, and return the outcome of each."""
    warehouse = create_scratch_warehouse(spark)
    ingest_to_staging(warehouse, read_table(spark, data_dir, FEED_FILE))
    written = union_all(
        [
            warehouse.read(STAGING).withColumn("outcome", F.lit("landed")),
            warehouse.read(REJECTED_RECORDS),
        ]
    )
    return written.select("src_seq", "file_name", "outcome", *FEED_TEXT_COLUMNS)


@query
def route_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition both feeds into headers, invoiced lines, uninvoiced lines and ignored rows."""
    partitioned = partition_by_row_type(
        read_both_feeds(spark, data_dir), new_temp_path(spark, "routed")
    )
    return partitioned.select(
        "feed", "src_seq", "kind", "parent_ref", "line_number", "order_number"
    )
