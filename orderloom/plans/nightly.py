"""The end-to-end job: load a feed, then write the three text reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.joins import union_all
from orderloom.plans.migration import Outcome, migrate, stored_id
from orderloom.reports.exports import Export, build_standard_exports, write_reports
from orderloom.schema import BRANCH_FEED, FEED, LOG_TABLES, WAREHOUSE_TABLES
from orderloom.session import new_temp_path
from orderloom.sources.tables import read_table
from orderloom.sources.text_report import read_report
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The load outcome (None after an unexpected error), report output directories and failed report names."""

    load: Outcome | None
    reports: dict[str, str]
    failed_reports: list[str]

    @property
    def succeeded(self) -> bool:
        return self.load is not None and self.load.succeeded and not self.failed_reports


def load_and_report(
    warehouse: Warehouse,
    feed: DataFrame,
    out_dir: str,
    exports: Mapping[str, Export] | None = None,
) -> RunResult:
    """Load a feed and write the reports, by default the standard three, under ``out_dir``.

    Reports are written even if the load fails, using the last committed state of the tables. Failures
    are recorded in the warehouse's migration and error logs.
    """
    warehouse.create_tables(WAREHOUSE_TABLES)
    try:
        outcome = migrate(warehouse, feed)
    except Exception:
        _logger.exception("The load failed; reporting on the tables as they are")
        outcome = None
    exports = build_standard_exports() if exports is None else exports
    report_paths = write_reports(warehouse, out_dir, exports)
    return RunResult(
        outcome, report_paths, [name for name in exports if name not in report_paths]
    )


@query
def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the existing tables, write the three reports and return their lines."""
    warehouse = create_scratch_warehouse(spark, data_dir, WAREHOUSE_TABLES)
    result = load_and_report(
        warehouse, read_table(spark, data_dir, FEED), new_temp_path(spark, "reports")
    )
    return union_all(
        read_report(spark, path).select(F.lit(name).alias("report"), "*")
        for name, path in result.reports.items()
    )


@query
def run_all_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the unvalidated branch feed and empty ledger tables, and return both logs."""
    warehouse = create_scratch_warehouse(spark, data_dir, LOG_TABLES)
    before = warehouse.current
    load_and_report(
        warehouse,
        read_table(spark, data_dir, BRANCH_FEED),
        new_temp_path(spark, "reports"),
    )
    return union_all(
        warehouse.read(log_table)
        .select(F.lit(log_table.name), stored_id(before, log_table), *log_table.columns)
        .toDF(
            "log_name",
            "stored_id",
            "log_id",
            "logged_at",
            "message",
            "exception_message",
        )
        for log_table in LOG_TABLES
    )
