"""Recovery drills that show on real data that a load is idempotent and tolerates crashes and unwritable logs."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.joins import union_all
from orderloom.plans.audit_log import LOAD_FAILED
from orderloom.plans.control_totals import table_changes, table_totals
from orderloom.plans.migration import migrate
from orderloom.plans.nightly import load_and_report
from orderloom.schema import (
    FEED,
    INVOICE,
    INVOICE_LINE,
    LEDGER_TABLES,
    LOG_TABLES,
    MIGRATION_LOG,
    Table,
)
from orderloom.session import new_temp_path
from orderloom.sources.files import Folder
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing all error handlers, so nothing is logged."""


class _CrashBeforeInvoices(Warehouse):
    """A warehouse that writes new order lines but crashes before writing their invoices."""

    def write_folder(
        self, table: Table, rows: DataFrame, partition_column: str | None = None
    ) -> str:
        if table in (INVOICE, INVOICE_LINE):
            raise _SimulatedCrash
        return super().write_folder(table, rows, partition_column)


def simulate_rerun(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """Load a feed twice into the warehouse at ``root`` and return each run's change counts per table."""
    changes = []
    for run_no in (1, 2):
        warehouse = Warehouse(spark, root)
        before = warehouse.current
        migrate(warehouse, feed)
        for table in (*LEDGER_TABLES, MIGRATION_LOG):
            changes.append(
                table_changes(before, warehouse.current, table).select(
                    F.lit(run_no).alias("run_no"), "*"
                )
            )
    return union_all(changes)


def simulate_crash(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """Crash a load between two writes, restart it, and return the committed totals after each step."""

    def read_committed_totals(phase: str) -> DataFrame:
        return table_totals(Warehouse(spark, root).current, LEDGER_TABLES).select(
            F.lit(phase).alias("phase"), "*"
        )

    with suppress(_SimulatedCrash):
        migrate(_CrashBeforeInvoices(spark, root), feed)
    totals_after_crash = read_committed_totals("stopped")
    migrate(Warehouse(spark, root), feed)
    return totals_after_crash.union(read_committed_totals("restarted"))


@query
def migrate_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that the load is idempotent: a second run adds only a log row."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [*LEDGER_TABLES, MIGRATION_LOG]
    )
    return simulate_rerun(spark, warehouse.root, read_table(spark, data_dir, FEED))


@query
def migrate_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a load that crashes in its line stage exposes no partially written stage and can be restarted."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    return simulate_crash(spark, warehouse.root, read_table(spark, data_dir, FEED))


@query
def run_all_unwritable_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that the load and the reports complete with the correct outcome when neither log is writable."""
    tables = (*LEDGER_TABLES, *LOG_TABLES)
    warehouse = create_scratch_warehouse(spark, data_dir, tables)
    for log_table in LOG_TABLES:
        Folder(spark, warehouse.root).write_text(
            log_table.name, "A file where the log's folder belongs blocks all writes."
        )
    result = load_and_report(
        warehouse, read_table(spark, data_dir, FEED), new_temp_path(spark, "reports")
    )
    totals = table_totals(Warehouse(spark, warehouse.root).current, tables).toDF(
        "output_name", "row_count", "amount"
    )
    report_counts = (
        spark.read.text(path, lineSep="\n").selectExpr(
            f"'{name}' AS output_name", "count(*) AS row_count"
        )
        for name, path in result.reports.items()
    )
    message = result.load.message if result.load else LOAD_FAILED
    return union_all([totals, *report_counts]).withColumn("message", F.lit(message))
