"""Read and write steps for the tables and logs, each run in isolation."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import query
from orderloom.plans.control_totals import table_totals
from orderloom.plans.migration import migrate
from orderloom.reports.exports import write_second_highest
from orderloom.schema import BRANCH_FEED, ERROR_LOG, FEED, LEDGER_TABLES, MIGRATION_LOG
from orderloom.session import new_temp_path
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import create_scratch_warehouse


@query
def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged feed with its declared schema."""
    return read_table(spark, data_dir, FEED)


@query
def typed_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five stored tables to a scratch warehouse, and return control totals of the written data."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    warehouse.compact(LEDGER_TABLES)
    return table_totals(warehouse.current, LEDGER_TABLES)


@query
def migration_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load on the branch feed, then return the migration log's messages."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [*LEDGER_TABLES, MIGRATION_LOG]
    )
    migrate(warehouse, read_table(spark, data_dir, BRANCH_FEED))
    return warehouse.read(MIGRATION_LOG).select("m_log_id", "message")


@query
def error_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second-highest order report before any load, then return the error log's messages."""
    warehouse = create_scratch_warehouse(spark, data_dir, [ERROR_LOG])
    write_second_highest(warehouse, new_temp_path(spark, "report"))
    return warehouse.read(ERROR_LOG).select("e_log_id", "error_message")
