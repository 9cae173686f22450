"""Tests for loads that tolerate invalid rows, checked against a row-by-row reference model."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from orderloom.plans.batches import (
    BATCH_LOG,
    QUARTER_STARTS,
    load_batch,
    load_in_batches,
    migrate_in_batches,
)
from orderloom.plans.migration import Stage, migrate
from orderloom.plans.nightly import run_all_failed_load
from orderloom.plans.quarantine import (
    PARKED_LINES,
    QUARANTINE,
    load_with_quarantine,
    migrate_fix_and_resume,
    quarantine_and_retry,
)
from orderloom.plans.staging import REJECTED_RECORDS, STAGING, ingest_to_staging
from orderloom.schema import (
    BRANCH_FEED,
    ERROR_LOG,
    FEED,
    FEED_FILE,
    LEDGER_TABLES,
    LINE,
    LOG_TABLES,
    MIGRATION_LOG,
)
from orderloom.sources.warehouse import Warehouse
from tests.support.awkward_tables import ALL_TABLES, write_edge_case_tables
from tests.support.row_by_row import ReferenceModel
from tests.support.rows import feed, make_dataframe, header, invoiced, line, values


@pytest.fixture(scope="module")
def make_tables(tmp_path_factory):
    def build_tables(main_feed_loads):
        data_dir = tmp_path_factory.mktemp("tables")
        write_edge_case_tables(data_dir, seed=2, main_feed_loads=main_feed_loads)
        return str(data_dir), {
            table: pq.read_table(data_dir / f"{table.name}.parquet")
            .sort_by(table.key)
            .to_pylist()
            for table in ALL_TABLES
        }

    return build_tables


def test_quarantines_raw_invalid_rows_with_reasons_without_masking_valid_rows(
    spark, warehouse
):
    feed_df = feed(
        spark,
        header("PO1", supp_email=""),
        header("PO1", order_date="31-02-2022"),
        header("PO1"),
        header("PO1"),
        header("PO2", order_status=None),
        line("PO2-1"),
        invoiced(invoice_status="Outstanding"),
        invoiced(),
        line(),
        line(None),
    )
    outcomes = [
        outcome for _, outcome in values(load_with_quarantine(warehouse, feed_df))
    ]

    assert outcomes[:5] == [
        "bad_supplier",
        "bad_order",
        "inserted",
        "skipped",
        "bad_order",
    ]
    assert outcomes[5:] == ["bad_line", "bad_line", "inserted", "skipped", "ignored"]
    assert values(warehouse.read(QUARANTINE), "src_seq", "problems") == [
        (1, "email_address:missing"),
        (2, "order_date:invalid"),
        (5, "order_status:missing"),
        (6, "order_ref:unknown"),
        (7, "invoice_status:too_long"),
    ]
    assert warehouse.read(QUARANTINE).select(*FEED.columns).exceptAll(feed_df).isEmpty()
    expected_log_entry = ("Migration Succeeded", "bad rows quarantined: 5")
    assert values(warehouse.read(MIGRATION_LOG), "message", "exception_message") == [
        expected_log_entry
    ]


def test_quarantine_is_idempotent_but_keeps_distinct_rows_with_same_src_seq(
    spark, warehouse
):
    feed_df = feed(spark, header(supp_email=None), line("PO404-1"))
    assert values(load_with_quarantine(warehouse, feed_df)) == values(
        load_with_quarantine(warehouse, feed_df)
    )
    assert values(warehouse.read(QUARANTINE), "src_seq") == [1, 2]
    quarantine_and_retry(
        warehouse, feed(spark, header(supp_email=None), header("PO2", supp_email=None))
    )
    assert values(warehouse.read(QUARANTINE), "src_seq") == [1, 2, 2]


def test_ingest_to_staging_is_idempotent(spark, warehouse):
    raw_records = ["titles", "PO1" + "," * 16, "cut short"]
    for _ in range(2):
        ingest_to_staging(
            warehouse,
            make_dataframe(
                spark,
                FEED_FILE,
                [{"file_name": "a", "record_text": text} for text in raw_records],
            ),
        )
    assert [
        values(warehouse.read(table), "src_seq")
        for table in (STAGING, REJECTED_RECORDS)
    ] == [[2], [3]]


def test_fix_and_resume_matches_reference_model(spark, make_tables):
    data_dir, tables = make_tables(main_feed_loads=True)
    model, rows, expected = ReferenceModel(tables), tables[BRANCH_FEED], []
    for run_no in range(1, 5):
        message, rejected_seqs = model.load_strictly(rows)
        expected.append((run_no, message, len(rejected_seqs), *model.counts()))
        rows = [row for row in rows if row["src_seq"] not in rejected_seqs]

    assert [message == "Migration Succeeded" for _, message, *_ in expected] == [
        False,
        False,
        False,
        True,
    ]
    assert values(migrate_fix_and_resume(spark, data_dir)) == expected


def test_batched_load_matches_reference_model(spark, make_tables):
    data_dir, tables = make_tables(main_feed_loads=False)
    model = ReferenceModel(tables)
    parked_rows = []
    expected = []
    for batch_no in range(1, 5):
        batch_rows = [
            row
            for row in tables[FEED]
            if batch_no
            == 1
            + sum(
                (row["sent_at"] or datetime.max).date() >= cutoff
                for cutoff in QUARTER_STARTS
            )
        ]
        input_rows, counts_before = (
            sorted(batch_rows + parked_rows, key=lambda row: row["src_seq"]),
            model.counts(),
        )
        invalid_rows, parked_rows = model.load_good_rows(input_rows)
        added_counts = [
            after - before for before, after in zip(counts_before, model.counts())
        ]
        expected.append(
            (
                batch_no,
                len(input_rows),
                *added_counts,
                len(invalid_rows) - len(parked_rows),
                len(parked_rows),
            )
        )

    assert values(migrate_in_batches(spark, data_dir)) == expected


def test_restart_resumes_at_next_batch_and_retries_parked_lines(spark, warehouse):
    feed_df = feed(
        spark,
        line(sent_at=datetime(2022, 12, 31)),
        header(sent_at=datetime(2023, 1, 1)),
    )
    load_batch(warehouse, feed_df.filter("src_seq = 1"), batch_no=1)
    assert values(warehouse.read(PARKED_LINES), "src_seq") == [1]

    reopened_warehouse = Warehouse(spark, warehouse.root)
    load_in_batches(reopened_warehouse, feed_df, QUARTER_STARTS[:1])
    assert values(
        reopened_warehouse.read(BATCH_LOG),
        "batch_no",
        "rows_offered",
        "lines_added",
        "lines_parked",
    ) == [(1, 1, 0, 1), (2, 2, 1, 0)]
    assert reopened_warehouse.read(LINE).count() == 1
    assert (
        values(reopened_warehouse.read(MIGRATION_LOG), "message")
        == ["Migration Succeeded"] * 2
    )


def test_order_loaded_by_another_job_releases_only_matching_parked_lines(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    load_batch(
        warehouse, feed(spark, line("PO1-1"), line("PO2-1")).coalesce(1), batch_no=1
    )
    migrate(warehouse, feed(spark, header("PO1")), [Stage.SUPPLIERS, Stage.ORDERS])
    load_batch(warehouse, feed(spark), batch_no=2)
    assert (
        values(warehouse.read(PARKED_LINES), "order_ref") == ["PO2-1"]
        and warehouse.read(LINE).count() == 1
    )


def test_batch_failure_is_logged(spark, warehouse):
    with pytest.raises(Exception, match="supp_email"):
        load_batch(warehouse, feed(spark, header()).drop("supp_email"), batch_no=1)
    assert values(warehouse.read(ERROR_LOG), "error_message") == ["Migration Failed"]


def test_failed_run_adds_one_row_to_each_log(spark, make_tables):
    data_dir, tables = make_tables(main_feed_loads=True)
    message, _ = ReferenceModel(dict.fromkeys(LEDGER_TABLES, [])).load_strictly(
        tables[BRANCH_FEED]
    )
    logs_df = run_all_failed_load(spark, data_dir)

    existing_entries = [
        (log.name, row[log.key], *row.values())
        for log in (ERROR_LOG, MIGRATION_LOG)
        for row in tables[log]
    ]
    assert values(logs_df.filter("stored_id IS NOT NULL")) == existing_entries
    next_migration_id, next_error_id = (
        tables[log][-1][log.key] + 1 for log in LOG_TABLES
    )
    assert values(
        logs_df.filter("stored_id IS NULL"), "log_name", "log_id", "message"
    ) == [
        (
            "error_log",
            next_error_id,
            "Display Error => No data found for the second highest order",
        ),
        ("migration_log", next_migration_id, message),
    ]
