"""Streaming jobs produce the same tables regardless of batch boundaries, arrival order and crashes."""

import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.catalog import equivalent_sql
from orderloom.plans.quarantine import PARKED_LINES, QUARANTINE
from orderloom.plans.staging import STAGING
from orderloom.schema import BRANCH_FEED, FEED, LINE, MIGRATION_LOG, Table, number
from orderloom.session import STREAM_STATE_SETTINGS
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import change_log, loading, monitoring
from orderloom.streaming.runner import process_available_files
from tests.support.awkward_tables import generate_feed_rows, write_empty_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import header, invoiced, line, values, write_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to the inbox, processes them in a new job run and returns the snapshot."""

    def write_and_process(job, rows, warehouse_factory=Warehouse):
        inbox = tmp_path / "inbox"
        write_table(inbox, FEED, rows, name=f"delivery-{len(list(inbox.glob('*')))}")
        warehouse = warehouse_factory(spark, str(tmp_path / "warehouse"))
        process_available_files(job, warehouse, str(inbox))
        return warehouse.current

    return write_and_process


def make_table_reader(table):
    return lambda snapshot: snapshot.read(table)


class CrashAfterCommit(Warehouse):
    """Warehouse that fails after committing a batch but before Spark checkpoints it, forcing a replay."""

    def apply_once(self, *args):
        super().apply_once(*args)
        raise OSError("power cut")


@pytest.mark.parametrize(
    "job, query, result",
    [
        (
            loading.TRACK_SUPPLIERS,
            loading.stream_supplier_upsert,
            loading.CURRENT_SUPPLIERS.current,
        ),
        (
            monitoring.MONITOR_QUALITY,
            monitoring.stream_feed_quality,
            monitoring.DAILY_QUALITY.current,
        ),
        (
            monitoring.FOLLOW_UP_INVOICES,
            monitoring.stream_invoice_follow_up,
            monitoring.FOLLOW_UPS.current,
        ),
        (
            monitoring.MATCH_HEADERS,
            monitoring.stream_line_header_match,
            monitoring.current_matches,
        ),
    ],
    ids=["suppliers", "quality", "follow-ups", "matches"],
)
def test_results_are_independent_of_arrival_order(
    deliver, tmp_path, job, query, result
):
    rng = random.Random(3)
    rows = generate_feed_rows(rng, bad_share=0.04)
    rng.shuffle(rows)
    write_empty_tables(tmp_path)
    for table in (FEED, BRANCH_FEED):
        write_table(tmp_path, table, rows)

    for batch_rows in (rows[:1], rows[1:300], rows[300:]):
        snapshot = deliver(job, batch_rows)
    assert_same_rows(
        result(snapshot).collect(), run_sql(equivalent_sql(query), tmp_path)[1]
    )


@pytest.mark.parametrize(
    "job, result, column, expected",
    [
        (loading.INGEST_ROWS, make_table_reader(STAGING), "src_seq", [1, 2, 5, 6]),
        (
            loading.DEDUPLICATE_LINES,
            make_table_reader(loading.DEDUPLICATED_LINES),
            "src_seq",
            [2, 6],
        ),
        (
            loading.TRACK_SUPPLIERS,
            loading.CURRENT_SUPPLIERS.current,
            "header_count",
            [3],
        ),
        (loading.LOAD_LEDGER, make_table_reader(LINE), "order_line_number", [1, 2]),
        (
            monitoring.AGGREGATE_SUPPLIER_TOTALS,
            monitoring.SUPPLIER_MONTHS.current,
            "order_count",
            [2],
        ),
    ],
    ids=["staging", "lines", "suppliers", "ledger", "totals"],
)
def test_batch_replay_is_idempotent(deliver, job, result, column, expected):
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(job, [header(), line()], CrashAfterCommit)
    snapshot = deliver(
        job,
        [
            header(src_seq=3),
            line(src_seq=4),
            header("PO2", src_seq=5),
            line("PO1-2", src_seq=6),
        ],
    )
    assert values(result(snapshot), column) == expected


def test_state_is_stored_on_disk_without_changing_session_config(
    spark, deliver, tmp_path
):
    deliver(loading.DEDUPLICATE_LINES, [line()])
    assert list(tmp_path.glob("warehouse/_streams/*/state/**/*.changelog"))
    assert not [name for name in STREAM_STATE_SETTINGS if spark.conf.get(name, None)]


def test_deduplication_keeps_new_lines_from_late_file(deliver):
    deliver(loading.DEDUPLICATE_LINES, [line("PO1-1", src_seq=50)])
    snapshot = deliver(
        loading.DEDUPLICATE_LINES, [line("PO1-1", src_seq=1), line("PO1-2", src_seq=2)]
    )
    assert values(snapshot.read(loading.DEDUPLICATED_LINES), "src_seq") == [2, 50]


def test_batch_that_fails_before_commit_is_retried(deliver):
    def merge_then_fail(draft, batch_df):
        loading.DEDUPLICATE_LINES.merge(draft, batch_df)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(replace(loading.DEDUPLICATE_LINES, merge=merge_then_fail), [invoiced()])
    snapshot = deliver(loading.DEDUPLICATE_LINES, [line(src_seq=2)])
    assert values(snapshot.read(loading.DEDUPLICATED_LINES), "src_seq") == [1]


def test_lines_stay_parked_across_restarts_until_order_arrives(deliver):
    snapshot = deliver(loading.LOAD_LEDGER, [invoiced(), line("PO1-x")])
    assert values(snapshot.read(PARKED_LINES), "src_seq") == [1, 2]

    snapshot = deliver(loading.LOAD_LEDGER, [line(src_seq=3), header(src_seq=4)])
    assert snapshot.read(PARKED_LINES).isEmpty() and snapshot.read(LINE).count() == 1
    assert values(snapshot.read(QUARANTINE), "src_seq", "problems") == [
        (2, "line_number:invalid")
    ]
    assert values(snapshot.read(MIGRATION_LOG), "m_log_id", "exception_message") == [
        (1, None),
        (2, "bad rows quarantined: 1"),
    ]


def test_payment_clears_follow_up_and_stale_update_does_not_restore_it(deliver):
    def get_follow_ups_after_update(src_seq, day, status):
        status_update = invoiced(
            src_seq=src_seq, sent_at=datetime(2023, 1, day), invoice_status=status
        )
        return values(
            monitoring.FOLLOW_UPS.current(
                deliver(monitoring.FOLLOW_UP_INVOICES, [status_update])
            )
        )

    assert get_follow_ups_after_update(1, 10, "Pending") == [("INV1", 1, 1, 400)]
    assert get_follow_ups_after_update(2, 20, "Paid") == []
    assert get_follow_ups_after_update(3, 15, "Pending") == []


def test_inbox_is_processed_in_size_limited_batches(spark, warehouse, tmp_path):
    for src_seq in range(3):
        write_table(
            tmp_path / "inbox",
            FEED,
            [header(f"PO{src_seq}", src_seq=src_seq)],
            name=f"file-{src_seq}",
        )
    process_available_files(
        loading.INGEST_ROWS, warehouse, str(tmp_path / "inbox"), batch_bytes=1
    )
    assert (
        len(warehouse.current.folders_of(STAGING))
        == warehouse.read(STAGING).count()
        == 3
    )


@pytest.mark.parametrize(
    "increments, expected", [(False, [(0, 6), (1, 5)]), (True, [(0, 12), (1, 9)])]
)
def test_change_log_compaction_preserves_current_rows(
    spark, warehouse, monkeypatch, increments, expected
):
    monkeypatch.setattr(change_log, "MERGE_FACTOR", 2)
    log = change_log.ChangeLog(
        Table("figure", number("key"), number("value")), ["key"], increments
    )
    with warehouse.change() as draft:
        for batch_no in range(1, 7):
            log.record(
                draft, spark.sql(f"SELECT {batch_no % 2} AS key, {batch_no} AS value")
            )
    assert len(warehouse.current.folders_of(log.stored)) == 2
    assert values(log.current(warehouse.current)) == expected
