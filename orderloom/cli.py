"""The command line. Exit status 1 means that a load or a report failed, and 2 that an input is unusable."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import all_queries
from orderloom.functions.dates import create_sql_function
from orderloom.operators.constraints import BrokenKeyError, require_unique_key
from orderloom.plans.adoption import INVALID_ROWS, validate_and_import
from orderloom.plans.archive import archive_orders
from orderloom.plans.back_out import CannotBackOut, back_out, load_revocably
from orderloom.plans.control_totals import count_rows
from orderloom.plans.entries import insert_entries
from orderloom.plans.maintenance import fold_duplicate_suppliers, merge_invoice_states
from orderloom.plans.migration import Outcome, migrate
from orderloom.plans.nightly import load_and_report
from orderloom.plans.period_totals import update_period_totals
from orderloom.plans.quarantine import load_with_quarantine, quarantine_and_retry
from orderloom.plans.staging import REJECTED_RECORDS, STAGING, ingest_to_staging
from orderloom.plans.verification import verify_feed
from orderloom.quality.integrity import count_violations
from orderloom.reports.exports import build_standard_exports, write_reports
from orderloom.reports.flat_feed import flatten
from orderloom.reports.suppliers import PERIOD_END, PERIOD_START
from orderloom.schema import (
    FEED,
    FEED_FILE,
    INVOICE_LINE_ENTRY,
    WAREHOUSE_TABLES,
    Table,
)
from orderloom.session import build_session, released_afterwards
from orderloom.sources.delimited import read_as_feed, write_feed_files
from orderloom.sources.tables import read_ledger, read_paths, read_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import loading, monitoring
from orderloom.streaming.backfill import backfill
from orderloom.streaming.backlog import BATCH_ROWS
from orderloom.streaming.runner import (
    BATCH_BYTES,
    process_available_files,
    read_feed_stream,
    start,
)

FEED_READERS = {
    "parquet": lambda spark, path: read_paths(spark, FEED, [path]),
    "csv": read_as_feed,
    "staged": lambda spark, path: Warehouse.existing(spark, path)
    .read(STAGING)
    .select(*FEED.columns),
}
STREAM_JOBS = {job.name: job for job in (*loading.JOBS, *monitoring.JOBS)}
MAINTENANCE_TASKS = {
    "compact": lambda warehouse: warehouse.compact(
        warehouse.current.fragmented_tables()
    ),
    "fold_suppliers": fold_duplicate_suppliers,
    "refresh_totals": update_period_totals,
    "rebuild_totals": partial(update_period_totals, rebuild=True),
}


def _read_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """New ids are derived from ``src_seq``, so a feed in which it repeats is turned away."""
    return require_unique_key(
        FEED_READERS[options.format](spark, options.feed), FEED.key
    )


def _read_input(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return require_unique_key(read_paths(spark, table, [path]), table.key)


def _show_outcomes(rows: DataFrame) -> None:
    rows.groupBy("outcome").count().orderBy("outcome").show()


def _print_outcome(outcome: Outcome) -> None:
    print(
        outcome.message
        if outcome.succeeded
        else f"{outcome.message}: {outcome.details}"
    )


def _init(options: argparse.Namespace) -> bool:
    """Create a warehouse, empty or on top of existing tables, whose ids must be unique. Other faults are listed."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if options.data:
        for table in WAREHOUSE_TABLES:
            require_unique_key(
                read_table(warehouse.spark, options.data, table), table.key
            )
        for fault in sorted(
            count_violations(read_ledger(warehouse.spark, options.data)).collect()
        ):
            print(
                f"{fault.table_name}.{fault.column_name}: {fault.problem} on {fault.row_count} row(s)"
            )
        warehouse.adopt(options.data, WAREHOUSE_TABLES)
    warehouse.create_tables(WAREHOUSE_TABLES)
    return True


def _adopt(options: argparse.Namespace) -> bool:
    """Copy five typed tables into an empty warehouse, unless any row breaks a rule."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if not (
        adopted := validate_and_import(
            warehouse, read_ledger(warehouse.spark, options.data)
        )
    ):
        warehouse.read(INVALID_ROWS).groupBy("table_name", "problems").count().show(
            truncate=False
        )
    return adopted


def _verify(options: argparse.Namespace) -> bool:
    """Compare every row of a feed with a warehouse's tables, and store the exceptions."""
    warehouse = Warehouse.existing(build_session(), options.warehouse)
    verify_feed(warehouse, _read_feed(warehouse.spark, options)).groupBy(
        "verdict"
    ).count().orderBy("verdict").show()
    return True


def _archive(options: argparse.Namespace) -> bool:
    """Move old, settled orders out of the live tables."""
    archive_orders(
        Warehouse.existing(build_session(), options.warehouse), options.before
    )
    return True


def _land(options: argparse.Namespace) -> bool:
    """Land delivered comma-separated records in a warehouse's staging table."""
    warehouse = Warehouse(build_session(), options.warehouse)
    before = warehouse.current
    ingest_to_staging(
        warehouse, _read_input(warehouse.spark, FEED_FILE, options.records)
    )
    added = partial(warehouse.current.read_beyond, before)
    count_rows(landed=added(STAGING), refused=added(REJECTED_RECORDS)).show()
    return True


def _load(options: argparse.Namespace) -> bool:
    """Load a feed into a warehouse."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    feed = _read_feed(spark, options)
    if options.revocable_as:
        _show_outcomes(load_revocably(warehouse, feed, options.revocable_as))
        return True
    if options.bad_rows == "quarantine":
        _show_outcomes(load_with_quarantine(warehouse, feed))
        return True
    if options.bad_rows == "withdraw":
        outcomes = [
            attempt.outcome for attempt in quarantine_and_retry(warehouse, feed)
        ]
    else:
        outcomes = [migrate(warehouse, feed)]
    for outcome in outcomes:
        _print_outcome(outcome)
    return outcomes[-1].succeeded


def _revoke(options: argparse.Namespace) -> bool:
    """Back a revocable load out of a warehouse, keeping what later ones brought."""
    changed = back_out(
        Warehouse.existing(build_session(), options.warehouse), options.name
    )
    print(f"{options.name} {'has been' if changed else 'was already'} backed out")
    return True


def _enter(options: argparse.Namespace) -> bool:
    """Insert hand-keyed invoice lines, and set aside those that break a rule."""
    warehouse = Warehouse.existing(build_session(), options.warehouse)
    _show_outcomes(
        insert_entries(
            warehouse, _read_input(warehouse.spark, INVOICE_LINE_ENTRY, options.entries)
        )
    )
    return True


def _statuses(options: argparse.Namespace) -> bool:
    """Bring the stored invoices' statuses up to date from a feed."""
    warehouse = Warehouse.existing(build_session(), options.warehouse)
    changes = merge_invoice_states(warehouse, _read_feed(warehouse.spark, options))
    print(f"Invoices changed: {changes.count()}")
    return True


def _export(options: argparse.Namespace) -> bool:
    """Write a warehouse's ledger as comma-separated feed files."""
    write_feed_files(
        flatten(Warehouse.existing(build_session(), options.warehouse).current.ledger),
        options.out,
    )
    return True


def _report(options: argparse.Namespace) -> bool:
    """Write the three text reports."""
    exports = build_standard_exports(options.start, options.end)
    written = write_reports(
        Warehouse.existing(build_session(), options.warehouse), options.reports, exports
    )
    print(*written.values(), sep="\n")
    return written.keys() == exports.keys()


def _run(options: argparse.Namespace) -> bool:
    """Load a feed, then write the three text reports even if the load failed."""
    spark = build_session()
    exports = build_standard_exports(options.start, options.end)
    result = load_and_report(
        Warehouse(spark, options.warehouse),
        _read_feed(spark, options),
        options.reports,
        exports,
    )
    if result.load:
        _print_outcome(result.load)
    print(*result.reports.values(), sep="\n")
    return result.succeeded


def _maintain(options: argparse.Namespace) -> bool:
    """Run a maintenance task on a warehouse."""
    MAINTENANCE_TASKS[options.task](
        Warehouse.existing(build_session(), options.warehouse)
    )
    return True


def _stream(options: argparse.Namespace) -> bool:
    """Run a streaming job on the feed files in an inbox."""
    spark = build_session()
    job = STREAM_JOBS[options.job]
    if options.backfill:
        feed = _read_input(spark, FEED, options.backfill)
        warehouse = backfill(
            job, options.warehouse, feed, options.inbox, options.batch_rows
        )
    else:
        warehouse = Warehouse(spark, options.warehouse)
        process_available_files(job, warehouse, options.inbox, options.batch_bytes)
    if options.every:
        stream = read_feed_stream(spark, options.inbox, options.batch_bytes)
        start(job, warehouse, stream, options.every).awaitTermination()
    return True


def _output_result(result: DataFrame, options: argparse.Namespace) -> bool:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)
    return True


def _query(options: argparse.Namespace) -> bool:
    """Run a named query on a folder of tables or a warehouse."""
    return _output_result(
        all_queries()[options.name](build_session(), options.data), options
    )


def _sql(options: argparse.Namespace) -> bool:
    """Run a Spark SQL query on a warehouse's tables."""
    spark = build_session()
    tables = Warehouse.existing(spark, options.warehouse).current
    tables.create_views()
    for log in (*loading.CHANGE_LOGS, *monitoring.CHANGE_LOGS):
        log.current(tables).createOrReplaceTempView(log.table.name)
    create_sql_function(spark)
    return _output_result(spark.sql(options.statement), options)


def _list(_: argparse.Namespace) -> bool:
    """List the named queries."""
    for name, function in all_queries().items():
        print(f"{name:<30}{inspect.getdoc(function)}")
    return True


def _parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the tables and logs"
    )
    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument(
        "--feed",
        required=True,
        help="a feed file, a folder of them, or the warehouse that staged it",
    )
    feed.add_argument(
        "--format",
        choices=FEED_READERS,
        default="parquet",
        help="'staged' reads a staging table",
    )
    reports = argparse.ArgumentParser(add_help=False)
    reports.add_argument(
        "--reports", required=True, help="where to create one folder per report"
    )
    for option, default, end in (
        ("--start", PERIOD_START, "first"),
        ("--end", PERIOD_END, "last"),
    ):
        reports.add_argument(
            option,
            type=date.fromisoformat,
            default=default,
            help=f"{end} day of the supplier report",
        )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out",
        help="write the whole result here as Parquet; else its first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="orderloom", description="Load purchase-order feeds and report on them."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), parents=parents, help=inspect.getdoc(action)
        )
        added.set_defaults(action=action)
        return added

    command(_init, warehouse).add_argument(
        "--data", help="a folder of existing tables, which are read in place"
    )
    command(_adopt, warehouse).add_argument(
        "--data", required=True, help="a folder of the five typed tables"
    )
    command(_run, warehouse, feed, reports)
    command(_verify, warehouse, feed)
    command(_archive, warehouse).add_argument(
        "--before", type=date.fromisoformat, required=True, help="an order date"
    )
    command(_land, warehouse).add_argument(
        "--records", required=True, help="a Parquet table of delivered records"
    )
    policy = command(_load, warehouse, feed).add_mutually_exclusive_group()
    policy.add_argument(
        "--bad-rows", choices=["stop", "quarantine", "withdraw"], default="stop"
    )
    policy.add_argument(
        "--revocable-as",
        metavar="NAME",
        help="quarantine bad rows, and keep what 'revoke' needs",
    )
    command(_revoke, warehouse).add_argument(
        "name", help="the name under which the feed was loaded"
    )
    command(_enter, warehouse).add_argument(
        "--entries", required=True, help="a Parquet table of hand-keyed rows"
    )
    command(_statuses, warehouse, feed)
    command(_report, warehouse, reports)
    command(_export, warehouse).add_argument(
        "--out", required=True, help="the folder to create"
    )
    command(_maintain, warehouse).add_argument("task", choices=MAINTENANCE_TASKS)
    stream = command(_stream, warehouse)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet feed files arrive"
    )
    stream.add_argument(
        "--backfill", help="a stored Parquet feed to work through first"
    )
    stream.add_argument(
        "--batch-rows",
        type=int,
        default=BATCH_ROWS,
        help="the size of a backfill's batches",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most a batch takes from the inbox",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    command(_sql, warehouse, output).add_argument("statement")
    named = command(_query, output)
    named.add_argument("name", choices=all_queries(), metavar="name")
    named.add_argument(
        "--data", required=True, help="a folder of tables, or a warehouse"
    )
    command(_list)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(arguments)
    try:
        with (
            nullcontext()
            if options.action is _list
            else released_afterwards(build_session())
        ):
            return 0 if options.action(options) else 1
    except (
        AnalysisException,
        BrokenKeyError,
        CannotBackOut,
        FileExistsError,
        FileNotFoundError,
    ) as mistake:
        print(f"orderloom: {mistake}", file=sys.stderr)
        return 2
