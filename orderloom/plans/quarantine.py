"""Loads for unvalidated feeds that quarantine invalid rows with their validation errors instead of failing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.constraints import bad_rows, filter_valid_rows, validate_rows
from orderloom.operators.joins import anti_join, filter_by_batch_keys, union_all
from orderloom.plans import stages
from orderloom.plans.archive import restore_orders, read_full_ledger
from orderloom.plans.audit_log import (
    LOAD_FAILED,
    LOAD_SUCCEEDED,
    log_error,
    log_migration,
)
from orderloom.plans.control_totals import count_rows
from orderloom.plans.feed import clean_headers, clean_lines
from orderloom.plans.id_source import IdAllocator
from orderloom.plans.migration import Outcome, Stage, migrate
from orderloom.plans.repeats import (
    drop_duplicate_lines,
    lookup_orders_by_ref,
    get_stored_line_keys,
)
from orderloom.schema import (
    BRANCH_FEED,
    FEED,
    INVOICE,
    LEDGER_TABLES,
    LINE,
    MIGRATION_LOG,
    ORDER,
    SUPPLIER,
    Table,
    text,
)
from orderloom.session import (
    checkpoint,
    run_concurrently,
    released_afterwards,
    checkpoint_to_parquet,
)
from orderloom.sources.tables import Ledger, read_table
from orderloom.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    create_scratch_warehouse,
)

QUARANTINE = Table("quarantine", *FEED.fields, text("outcome"), text("problems"))
PARKED_LINES = Table("parked_line", *FEED.fields, text("parent_ref"))

_REJECTED_COUNT_MARKER = "rows_refused_by_last_load"
_REJECT_OUTCOME_BY_STAGE = {
    Stage.SUPPLIERS: "bad_supplier",
    Stage.ORDERS: "bad_order",
    Stage.LINES: "bad_line",
}


def _raw_row_struct() -> Column:
    """Return the raw feed row as a struct, kept alongside the cleaned values to avoid joining back to the feed."""
    return F.struct(*FEED.columns).alias("raw")


def _settle(validated: DataFrame) -> DataFrame:
    """Checkpoint validated rows, setting ``raw`` to null on valid rows, which no longer need it."""
    return checkpoint(
        validated.withColumn("raw", F.expr("if(problems IS NULL, NULL, raw)"))
    )


def _select_quarantine_rows(validated: DataFrame, stage: Stage) -> DataFrame:
    return bad_rows(validated).select(
        "raw.*", F.lit(_REJECT_OUTCOME_BY_STAGE[stage]).alias("outcome"), "problems"
    )


@dataclass(frozen=True)
class _HeaderLoadResult:
    """Output of the supplier and order stages, consumed by the line stage."""

    inserted: DataFrame
    written_orders: DataFrame
    refused: DataFrame


def _overwrite_suppliers(
    draft: Transaction, headers: DataFrame, ids: IdAllocator
) -> DataFrame:
    draft.replace(
        {SUPPLIER: stages.merge_suppliers(draft.read(SUPPLIER), headers, ids)}
    )
    return draft.read(SUPPLIER)


def _upsert_suppliers(
    draft: Transaction, headers: DataFrame, ids: IdAllocator
) -> DataFrame:
    """Upsert only new or changed suppliers, and return all suppliers referenced by the headers."""
    existing = checkpoint_to_parquet(
        filter_by_batch_keys(draft.read(SUPPLIER), headers, "name", row_id=SUPPLIER.key)
    )
    merged = checkpoint_to_parquet(stages.merge_suppliers(existing, headers, ids))
    changed = anti_join(merged, existing, *SUPPLIER.columns)
    draft.take_out(SUPPLIER, changed, SUPPLIER.key)
    draft.append({SUPPLIER: changed})
    return merged


def _load_headers(
    draft: Transaction, ledger: Ledger, feed: stages.PreparedFeed, is_batch: bool
) -> _HeaderLoadResult:
    """Write the suppliers and new orders from valid headers."""
    headers = filter_valid_rows(feed.headers)
    suppliers = (_upsert_suppliers if is_batch else _overwrite_suppliers)(
        draft, headers, feed.ids
    )
    orders = _settle(stages.validate_orders(headers, suppliers))
    new_orders = checkpoint(
        feed.ids.assign(
            stages.select_new_orders(
                filter_valid_rows(orders).drop("raw"), ledger.orders
            ),
            ORDER,
        )
    )
    [written_orders] = draft.append_and_read({ORDER: new_orders})
    rejected = _select_quarantine_rows(feed.headers, Stage.SUPPLIERS).union(
        _select_quarantine_rows(orders, Stage.ORDERS)
    )
    return _HeaderLoadResult(new_orders.select("src_seq"), written_orders, rejected)


def _look_up_stored(
    ledger: Ledger, line_refs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored orders referenced by the feed's lines, and the deduplication keys of their stored lines."""
    parent_orders = lookup_orders_by_ref(ledger.orders, line_refs)
    return parent_orders, checkpoint(get_stored_line_keys(ledger, parent_orders))


def load_good_rows(
    draft: Transaction,
    feed: DataFrame,
    is_batch: bool = False,
    ids: IdAllocator | None = None,
) -> DataFrame:
    """Load valid rows, quarantine the rest, and return the ``outcome`` of inserted and rejected rows.

    All three stages run. Validation precedes deduplication, so an invalid row never masks a later valid one.
    Rows already in quarantine are not added again. With ``is_batch``, the input is a micro-batch of a feed: lines whose
    order is not loaded yet go to ``PARKED_LINES``, and only affected supplier files are rewritten. Archived rows
    count as existing rows, and an archived order that receives a new line is restored. New ids are greater than
    all existing ones, unless ``ids`` is given.
    """
    ledger, prepared_feed = read_full_ledger(draft), stages.prepare_feed(
        feed, draft, _raw_row_struct()
    )
    stages.increment_load_count(draft)
    prepared_feed.ids.highest.save(draft)
    prepared_feed = replace(prepared_feed, ids=ids or prepared_feed.ids)
    # New orders have no stored lines, so the line lookup can run concurrently with the header stages.
    header_result, (stored_orders, stored_keys), uninvoiced_filter = run_concurrently(
        draft.spark,
        lambda: _load_headers(draft, ledger, prepared_feed, is_batch),
        lambda: _look_up_stored(ledger, prepared_feed.line_refs),
        prepared_feed.orders_with_uninvoiced_lines,
    )
    parent_orders = stored_orders.union(
        header_result.written_orders.select(*stored_orders.columns)
    )
    lines_with_counts = stages.with_match_counts(
        clean_lines(feed, _raw_row_struct()), parent_orders, prepared_feed.line_refs
    )
    lines = _settle(validate_rows(lines_with_counts, stages.LINE_RULES))
    is_parked = F.expr("match_count = 0") & F.lit(is_batch)
    new_lines, rejected = run_concurrently(
        draft.spark,
        lambda: checkpoint(
            drop_duplicate_lines(
                filter_valid_rows(lines).drop("raw"),
                stored_keys,
                uninvoiced=uninvoiced_filter,
            )
        ),
        lambda: checkpoint(
            header_result.refused.union(
                _select_quarantine_rows(lines.filter(~is_parked), Stage.LINES)
            )
        ),
    )

    inserts = stages.build_line_inserts(new_lines, parent_orders, prepared_feed)
    restore_orders(draft, inserts[LINE])
    inserts[QUARANTINE] = draft.lacking(QUARANTINE, rejected, FEED.columns)
    if is_batch:
        inserts[PARKED_LINES] = lines.filter(is_parked).selectExpr(
            "raw.*", "order_ref AS parent_ref"
        )
    _, draft.marks[_REJECTED_COUNT_MARKER] = run_concurrently(
        draft.spark, lambda: draft.append(inserts), rejected.count
    )
    inserted = header_result.inserted.union(new_lines.select("src_seq")).withColumn(
        "outcome", F.lit("inserted")
    )
    return rejected.select("src_seq", "outcome").union(inserted)


@contextmanager
def logged_load(warehouse: Warehouse) -> Iterator[None]:
    """Log the result of the enclosed ``load_good_rows`` call. Success is logged only if the block committed."""
    before = warehouse.current
    try:
        with released_afterwards(warehouse.spark):
            yield
    except Exception as error:
        log_error(warehouse, LOAD_FAILED, error)
        raise
    if warehouse.current is not before:
        rejected_count = warehouse.current.marks[_REJECTED_COUNT_MARKER]
        log_migration(
            warehouse,
            LOAD_SUCCEEDED,
            f"bad rows quarantined: {rejected_count}" if rejected_count else None,
        )


def get_row_outcomes(feed: DataFrame, load_outcomes: DataFrame) -> DataFrame:
    """Return the ``outcome`` of every feed row by ``src_seq``, given the result of ``load_good_rows``."""
    return feed.join(load_outcomes, "src_seq", "left").selectExpr(
        "src_seq",
        "coalesce(outcome, if(order_ref <> '', 'skipped', 'ignored')) AS outcome",
    )


def load_with_quarantine(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Load valid rows in one transaction, log the result, and return each feed row's ``outcome`` by ``src_seq``."""
    with logged_load(warehouse), warehouse.change() as draft:
        load_outcomes = load_good_rows(draft, feed)
    return get_row_outcomes(feed, load_outcomes)


@dataclass(frozen=True)
class LoadAttempt:
    """The outcome of one strict load attempt, the resulting snapshot and the rows moved from the feed to quarantine."""

    outcome: Outcome
    tables: Snapshot
    withdrawn: DataFrame


def _validate_stage_rows(feed: DataFrame, ledger: Ledger, stage: Stage) -> DataFrame:
    if stage is Stage.LINES:
        return stages.validate_lines(
            clean_lines(feed, _raw_row_struct()), ledger.orders
        )
    headers = clean_headers(feed, _raw_row_struct())
    if stage is Stage.ORDERS:
        return stages.validate_orders(headers, ledger.suppliers)
    return stages.validate_suppliers(headers)


def quarantine_and_retry(warehouse: Warehouse, feed: DataFrame) -> list[LoadAttempt]:
    """Retry the strict load until it succeeds, quarantining the failed stage's invalid rows after each failure.

    A stage cannot fail twice, so this takes at most one attempt per stage plus a final one.
    """
    attempts = []
    for _ in range(len(Stage) + 1):
        outcome = migrate(warehouse, feed)
        if outcome.succeeded:
            attempts.append(LoadAttempt(outcome, warehouse.current, feed.limit(0)))
            break
        with warehouse.change() as draft:
            validated = _validate_stage_rows(
                feed, read_full_ledger(draft), outcome.failed_stage
            )
            rejected = checkpoint(
                _select_quarantine_rows(validated, outcome.failed_stage)
            )
            draft.append(
                {QUARANTINE: draft.lacking(QUARANTINE, rejected, FEED.columns)}
            )
        attempts.append(LoadAttempt(outcome, warehouse.current, rejected))
        feed = feed.join(rejected.select("src_seq"), "src_seq", "left_anti")
    return attempts


@query
def migrate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the branch feed, and return the outcome of every row."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER_TABLES)
    return load_with_quarantine(warehouse, read_table(spark, data_dir, BRANCH_FEED))


@query
def migrate_fix_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch feed, quarantining invalid rows after each failure, and return one row per attempt."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [*LEDGER_TABLES, MIGRATION_LOG]
    )
    attempts = quarantine_and_retry(warehouse, read_table(spark, data_dir, BRANCH_FEED))
    return union_all(
        count_rows(
            rows_withdrawn=attempt.withdrawn,
            supplier_count=attempt.tables.read(SUPPLIER),
            order_count=attempt.tables.read(ORDER),
            line_count=attempt.tables.read(LINE),
            invoice_count=attempt.tables.read(INVOICE),
        ).select(
            F.lit(run_no).alias("run_no"),
            F.lit(attempt.outcome.message).alias("message"),
            "*",
        )
        for run_no, attempt in enumerate(attempts, start=1)
    )
