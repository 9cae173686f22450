"""Tests that a backfill recovers from a crash and that batch cost does not grow with history size."""

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.operators import joins
from orderloom.plans.staging import STAGING
from orderloom.schema import FEED, LOG_TABLES
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import loading, monitoring
from orderloom.streaming.backfill import backfill
from orderloom.streaming.backlog import Backlog
from orderloom.streaming.runner import process_available_files
from tests.support.event_log import recording
from tests.support.rows import (
    SENT_AT,
    feed,
    header,
    invoiced,
    line,
    values,
    write_table,
)

JOBS_BY_NAME = {job.name: job for job in (*loading.JOBS, *monitoring.JOBS)}


@pytest.fixture(scope="module")
def session(spark):
    """Create a session that uses only the library's size-checked broadcasts and has few state store partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    return session


def order(number, status="Pending", **header_overrides):
    """Return an order header, its invoiced line, and an orphan line with no matching order."""
    event_time = {"sent_at": SENT_AT + timedelta(days=number)}
    return [
        header(
            f"PO{number}",
            supplier_name=f"Supplier {number}",
            **event_time,
            **header_overrides,
        ),
        invoiced(f"PO{number}-1", f"INV{number}", invoice_status=status, **event_time),
        line(f"PX{number}-1", **event_time),
    ]


def collect_tables(warehouse):
    folders = {
        name: paths for name, paths in warehouse.current.folders.items() if paths
    }
    table_names = folders.keys() - {log.name for log in LOG_TABLES}
    return {
        name: values(warehouse.spark.read.parquet(*folders[name]))
        for name in table_names
    }


def kill_and_restart(session, job, folder):
    feed_df = feed(
        session, *order(1), *order(2), *order(1, "Paid", supp_email="new@acme.example")
    ).coalesce(1)
    root = str(folder / "killed")
    inbox = str(folder / "inbox")

    def fail_after_first_batch(draft, batch_df):
        if job.name in draft.marks:
            raise OSError("power cut")
        job.merge(draft, batch_df)

    with pytest.raises(StreamingQueryException, match="power cut"):
        backfill(replace(job, merge=fail_after_first_batch), root, feed_df, inbox)
    process_available_files(job, Warehouse(session, root), inbox)
    after_restart = collect_tables(Warehouse(session, root))
    after_rerun = collect_tables(backfill(job, root, feed_df, inbox))
    return (
        after_restart,
        after_rerun,
        collect_tables(backfill(job, str(folder / "unbroken"), feed_df, inbox)),
    )


@pytest.fixture(scope="module")
def restarts(session, tmp_path_factory):
    """Run the restart scenario for all jobs concurrently, because a single job cannot saturate the cores."""
    with ThreadPoolExecutor(max_workers=len(JOBS_BY_NAME)) as pool:
        return {
            name: pool.submit(
                kill_and_restart, session, job, tmp_path_factory.mktemp(name)
            )
            for name, job in JOBS_BY_NAME.items()
        }


@pytest.mark.parametrize("name", JOBS_BY_NAME)
def test_backfill_resumes_from_storage_after_crash_and_is_idempotent(restarts, name):
    after_restart, after_rerun, uninterrupted = restarts[name].result()
    assert after_restart == after_rerun == uninterrupted and any(uninterrupted.values())


def test_batches_respect_row_limit_and_arrival_order(session, tmp_path):
    feed_df = feed(
        session, *(header(f"PO{n}", src_seq=n) for n in range(24, 0, -1))
    ).coalesce(2)
    batches = []
    job = replace(
        loading.INGEST_ROWS,
        merge=lambda draft, batch_df: batches.append(values(batch_df, STAGING.key)),
    )
    backfill(
        job, str(tmp_path / "warehouse"), feed_df, str(tmp_path / "inbox"), batch_rows=2
    )
    assert batches == [[n, n + 1] for n in range(1, 25, 2)]


def released(backlog, spark):
    chunk_count = 0
    while backlog.release_next():
        chunk_count += 1
    return chunk_count, spark.read.option("recursiveFileLookup", True).parquet(
        backlog.open_outlet()
    )


def test_single_chunk_feed_is_queued_once(spark, warehouse):
    backlog = Backlog(warehouse, "job")
    for _ in range(2):
        backlog.add(feed(spark, *order(1)))
    chunk_count, released_df = released(backlog, spark)
    assert chunk_count == 1 and values(released_df, "src_seq") == [1, 2, 3]


def test_feeds_differing_only_in_null_position_are_both_queued(spark, warehouse):
    backlog = Backlog(warehouse, "job")
    backlog.add(feed(spark, invoiced(invoice_status=None, invoice_hold_reason="Paid")))
    backlog.add(feed(spark, invoiced(invoice_status="Paid", invoice_hold_reason=None)))
    _, released_df = released(backlog, spark)
    assert values(released_df, "invoice_status", "invoice_hold_reason") == [
        (None, "Paid"),
        ("Paid", None),
    ]


@pytest.fixture(scope="module")
def histories(session, tmp_path_factory):
    """Build two warehouse and inbox pairs per job, preloaded with 200 and 2,000 orders."""
    folder = tmp_path_factory.mktemp("histories")

    def load_history(name, order_count):
        warehouse = Warehouse(session, str(folder / f"{name}-{order_count}"))
        inbox = folder / f"{name}-{order_count}-inbox"
        write_table(
            inbox, FEED, [row for number in range(order_count) for row in order(number)]
        )
        process_available_files(JOBS_BY_NAME[name], warehouse, str(inbox))
        return warehouse, inbox

    with ThreadPoolExecutor(max_workers=len(JOBS_BY_NAME)) as pool:
        return {
            name: [
                pool.submit(load_history, name, order_count)
                for order_count in (200, 2000)
            ]
            for name in JOBS_BY_NAME
        }


@pytest.mark.parametrize("name", JOBS_BY_NAME)
@pytest.mark.parametrize(
    "nth, broadcast_limit",
    [(0, joins.BROADCAST_LIMIT_BYTES), (1, 0)],
    ids=["small", "large"],
)
def test_batch_with_existing_key_has_similar_write_and_shuffle_cost_at_10x_history(
    histories, tmp_path, monkeypatch, name, nth, broadcast_limit
):
    for futures in histories.values():
        wait(futures)
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    redelivered_rows = order(nth, "Paid", supp_email="new@acme.example")
    batch = [
        *order(5000 + nth),
        *redelivered_rows,
        header(f"PX{7 + nth}", supplier_name=f"New {nth}"),
    ]
    costs = []
    for warehouse, inbox in (future.result() for future in histories[name]):
        sequenced_rows = [
            {**row, "src_seq": (nth + 1) * 10**6 + n} for n, row in enumerate(batch)
        ]
        write_table(inbox, FEED, sequenced_rows, name=f"batch{nth}")
        with recording(warehouse.spark, tmp_path / inbox.name) as log:
            process_available_files(JOBS_BY_NAME[name], warehouse, str(inbox))
        costs.append((log.rows_written, log.rows_shuffled))
    # Updating a supplier and reprocessing a parked line each rewrite one file, of up to 100 rows here.
    max_rewritten_rows = 200 if name == "load_ledger" else 0
    assert all(
        0 < scaled_cost <= 1.2 * baseline_cost + max_rewritten_rows
        for baseline_cost, scaled_cost in zip(*costs)
    )
