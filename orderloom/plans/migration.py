"""Strict load of suppliers, orders and lines, in that order, stopping at the first stage with an invalid row.

Each stage validates all its rows before writing and commits atomically. Earlier stages are not rolled
back. Loads are idempotent, so a failed or interrupted load can simply be rerun.

Archived rows count as existing rows. An archived order that receives a new line is restored in the same transaction.
"""

from __future__ import annotations

import enum
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.constraints import (
    ValidationFailure,
    find_validation_failure,
    filter_valid_rows,
)
from orderloom.operators.joins import join_many_to_one, union_all
from orderloom.plans import stages
from orderloom.plans.archive import (
    archive_orders,
    read_ledgers_by_tier,
    order_summaries,
    restore_orders,
    read_full_ledger,
)
from orderloom.plans.audit_log import (
    LOAD_FAILED,
    LOAD_SUCCEEDED,
    STAGE_FAILED,
    log_error,
    log_migration,
)
from orderloom.plans.control_totals import supplier_totals, table_totals
from orderloom.plans.feed import clean_lines
from orderloom.plans.id_source import IdHighWaterMarks
from orderloom.plans.repeats import (
    LINE_IDENTITY,
    lookup_orders_by_ref,
    get_stored_line_keys,
)
from orderloom.schema import (
    FEED,
    INVOICE,
    INVOICE_LINE,
    LEDGER_TABLES,
    LINE,
    MIGRATION_LOG,
    ORDER,
    SUPPLIER,
    SUPPLIER_DETAILS,
    WAREHOUSE_TABLES,
    Table,
)
from orderloom.session import checkpoint, run_concurrently, released_afterwards
from orderloom.sources.tables import Ledger, read_table
from orderloom.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    create_scratch_warehouse,
)


class Stage(enum.Enum):
    """Load stages in execution order. Each value labels the stage in migration log failure messages."""

    SUPPLIERS = "Supplier"
    ORDERS = "Order with reference"
    LINES = "Invoice associated to Order with reference"


@dataclass(frozen=True)
class Outcome:
    """The result of a load. Both fields are None on success."""

    failed_stage: Stage | None = None
    refusal: ValidationFailure | None = None

    @property
    def succeeded(self) -> bool:
        return self.failed_stage is None

    @property
    def message(self) -> str:
        """The message for the migration log."""
        if self.succeeded:
            return LOAD_SUCCEEDED
        return STAGE_FAILED.format(place=self.failed_stage.value, key=self.refusal.key)

    @property
    def details(self) -> str | None:
        """The exception text for the migration log."""
        if self.succeeded:
            return None
        return f"{self.refusal.problems} (bad rows in this stage: {self.refusal.bad_row_count})"


class _StagedLoad:
    """Loads one feed into a warehouse. Each stage returns its validation failure, or None after committing."""

    def __init__(self, warehouse: Warehouse, feed: DataFrame):
        self.warehouse = warehouse
        self.feed = feed
        self.before = warehouse.current
        self.opened = stages.prepare_feed(feed, self.before)
        self.ids, self.headers, self.line_refs = (
            self.opened.ids,
            self.opened.headers,
            self.opened.line_refs,
        )

    def run(self, to_run: Sequence[Stage]) -> Outcome:
        if Stage.LINES not in to_run:
            return self._run_header_stages(to_run)
        line_stage_index = to_run.index(Stage.LINES)
        # New orders have no stored lines, so the line lookup can run concurrently with the header stages.
        outcome, lookup_result = run_concurrently(
            self.warehouse.spark,
            lambda: self._run_header_stages(to_run[:line_stage_index]),
            self._look_up_stored,
        )
        if not outcome.succeeded:
            return outcome
        if failure := self.lines(*lookup_result):
            return Outcome(Stage.LINES, failure)
        return self._run_header_stages(to_run[line_stage_index:])

    def _run_header_stages(self, to_run: Sequence[Stage]) -> Outcome:
        handlers = {Stage.SUPPLIERS: self.suppliers, Stage.ORDERS: self.orders}
        for stage in to_run:
            if stage in handlers and (
                failure := handlers[stage](read_full_ledger(self.warehouse.current))
            ):
                return Outcome(stage, failure)
        return Outcome()

    def _look_up_stored(self) -> tuple[DataFrame, DataFrame]:
        ledger = read_full_ledger(self.before)
        parent_orders = lookup_orders_by_ref(ledger.orders, self.line_refs)
        return parent_orders, get_stored_line_keys(ledger, parent_orders)

    @contextmanager
    def _change(self) -> Iterator[Transaction]:
        with self.warehouse.change() as txn:
            stages.increment_load_count(txn)
            yield txn

    def suppliers(self, ledger: Ledger) -> ValidationFailure | None:
        failure = find_validation_failure(self.headers, "name", order="src_seq")
        if failure is None:
            with self._change() as txn:
                txn.replace(
                    {
                        SUPPLIER: stages.merge_suppliers(
                            ledger.suppliers, self.headers, self.ids
                        )
                    }
                )
        return failure

    def orders(self, ledger: Ledger) -> ValidationFailure | None:
        orders = checkpoint(
            stages.validate_new_orders(
                filter_valid_rows(self.headers), ledger.suppliers, ledger.orders
            )
        )
        failure = find_validation_failure(orders, "order_ref")
        if failure is None:
            with self._change() as txn:
                txn.append({ORDER: self.ids.assign(orders, ORDER)})
        return failure

    def lines(
        self, stored_orders: DataFrame, stored_keys: DataFrame
    ) -> ValidationFailure | None:
        new_orders = self.warehouse.current.read_beyond(self.before, ORDER)
        parent_orders = stored_orders.union(new_orders.select(*stored_orders.columns))
        lines = checkpoint(
            stages.validate_new_lines(
                clean_lines(self.feed), parent_orders, stored_keys, self.opened
            )
        )
        failure = find_validation_failure(lines, "order_ref")
        if failure is None:
            with self._change() as txn:
                inserts = stages.build_line_inserts(lines, parent_orders, self.opened)
                restore_orders(txn, inserts[LINE])
                txn.append(inserts)
                self.ids.highest.save(txn)
        return failure


def migrate(
    warehouse: Warehouse, feed: DataFrame, to_run: Sequence[Stage] = tuple(Stage)
) -> Outcome:
    """Load a feed and record the outcome in the migration log.

    Validation failures are returned in the outcome. Unexpected exceptions go to the error log and are re-raised.
    Success is logged only if all three stages have run.
    """
    try:
        with released_afterwards(warehouse.spark):
            outcome = _StagedLoad(warehouse, feed).run(to_run)
    except Exception as error:
        log_error(warehouse, LOAD_FAILED, error)
        raise
    if not outcome.succeeded or set(to_run) == set(Stage):
        log_migration(warehouse, outcome.message, outcome.details)
    return outcome


def _trial_load(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    to_run: Sequence[Stage] = tuple(Stage),
) -> tuple[Snapshot, Snapshot]:
    """Load the main feed into a scratch warehouse seeded with ``tables``, and return the before and after snapshots."""
    warehouse = create_scratch_warehouse(spark, data_dir, tables)
    before = warehouse.current
    migrate(warehouse, read_table(spark, data_dir, FEED), to_run)
    return before, warehouse.current


def stored_id(before: Snapshot, table: Table) -> Column:
    """Return a row's id if it existed in ``before``, else null. New ids are greater than all existing ones."""
    max_id = read_full_ledger(before).read(table).agg(F.max(table.key)).scalar()
    return F.when(F.col(table.key) <= max_id, F.col(table.key)).alias("stored_id")


@query
def migrate_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert suppliers from the feed's headers, and return the resulting table."""
    before, after = _trial_load(spark, data_dir, [SUPPLIER], [Stage.SUPPLIERS])
    return after.read(SUPPLIER).select(
        "supplier_id", stored_id(before, SUPPLIER), "name", *SUPPLIER_DETAILS
    )


@query
def migrate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load suppliers and new orders, and return the resulting order table with supplier names."""
    before, after = _trial_load(
        spark, data_dir, [SUPPLIER, ORDER], [Stage.SUPPLIERS, Stage.ORDERS]
    )
    ledger = after.ledger
    supplier_names = ledger.suppliers.selectExpr("supplier_id", "name AS supplier_name")
    orders = ledger.link("supplier_id").join_parents(
        ledger.orders, supplier_names, "left"
    )
    return orders.select(
        "order_id",
        stored_id(before, ORDER),
        "order_ref",
        "order_date",
        "order_total_amount",
        "order_description",
        "status",
        "supplier_name",
    )


@query
def migrate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load stages, and read back the inserted lines joined to their invoices."""
    before, after = _trial_load(spark, data_dir, LEDGER_TABLES)
    invoice_details = after.read_beyond(before, INVOICE_LINE).join(
        after.read_beyond(before, INVOICE), "invoice_id"
    )
    order_refs = after.read(ORDER).select("order_id", "order_ref")
    lines = join_many_to_one(
        after.read_beyond(before, LINE), order_refs, "order_id", row_id="order_line_id"
    )
    return lines.join(invoice_details, "order_line_id", "left").select(
        *LINE_IDENTITY,
        "order_line_status",
        *INVOICE.columns[1:],
        "invoice_amount",
        "invoice_description",
    )


@query
def migrate_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load stages, and return each table's control totals with the logged message."""
    tables = (*LEDGER_TABLES, MIGRATION_LOG)
    warehouse = create_scratch_warehouse(spark, data_dir, tables)
    before = table_totals(warehouse.current, tables).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    outcome = migrate(warehouse, read_table(spark, data_dir, FEED))
    after = table_totals(warehouse.current, tables).toDF(
        "table_name", "rows_after", "amount_after"
    )
    return before.join(after, "table_name").withColumn(
        "message", F.lit(outcome.message)
    )


@query
def migrate_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables, run the initial load, and return the totals per supplier."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create_tables(WAREHOUSE_TABLES)
    migrate(warehouse, read_table(spark, data_dir, FEED))
    return supplier_totals(warehouse.current.ledger)


@query
def migrate_after_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive settled orders, load the feed, and return each order's storage tier, line counts and invoiced total."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    archive_orders(warehouse)
    max_ids = IdHighWaterMarks.saved(warehouse.current).ids
    outcome = migrate(warehouse, read_table(spark, data_dir, FEED))
    return union_all(
        order_summaries(ledger, max_ids[LINE.key]).select(
            F.when(F.col(ORDER.key) <= max_ids[ORDER.key], F.col(ORDER.key)).alias(
                "stored_id"
            ),
            *(
                "order_ref",
                F.lit(tier).alias("place"),
                "line_count",
                "lines_added",
                "invoiced_total",
            ),
            F.lit(outcome.message).alias("message"),
        )
        for tier, ledger in read_ledgers_by_tier(warehouse.current).items()
    )
