"""Tests for the fail-fast load and its audit logs, using hand-written feeds."""

from datetime import UTC, date, datetime

import pytest

from orderloom.plans.audit_log import log_error
from orderloom.plans.drills import simulate_crash
from orderloom.plans.migration import Stage, migrate
from orderloom.reports.facts import join_billed_lines_to_orders
from orderloom.schema import (
    ERROR_LOG,
    INVOICE,
    INVOICE_LINE,
    LEDGER_TABLES,
    LINE,
    MIGRATION_LOG,
    ORDER,
    SUPPLIER,
)
from orderloom.sources.warehouse import Warehouse
from tests.support.rows import feed, make_dataframe, header, invoiced, line, values

FAILURE_MESSAGE_PREFIX = "Migration Failed, Error occurred at "


def collect_ledger_tables(warehouse):
    return [values(warehouse.read(table)) for table in LEDGER_TABLES]


def test_migrate_cleans_casts_and_links_feed_rows(spark, warehouse):
    feed_df = feed(
        spark,
        invoiced(),
        header(supplier_name=" ACME LTD "),
        line("PO1-2", invoice_status="Paid"),
        line(None),
        line(""),
    )
    assert migrate(warehouse, feed_df).succeeded

    assert list(map(len, collect_ledger_tables(warehouse))) == [1, 1, 2, 1, 1]
    ledger = warehouse.current.ledger
    joined_df = join_billed_lines_to_orders(ledger).join(
        ledger.suppliers, "supplier_id"
    )
    assert values(joined_df, "name", "address", "contact_number_2") == [
        ("ACME LTD", "1, Mill Lane, Upton", "55550199")
    ]
    assert values(joined_df, "order_date", "order_total_amount", "invoice_amount") == [
        (date(2022, 3, 5), 1000, 400)
    ]
    assert values(
        warehouse.read(MIGRATION_LOG), "m_log_id", "message", "exception_message"
    ) == [(1, "Migration Succeeded", None)]


def test_migrate_deduplicates_rows_within_feed(spark, warehouse):
    feed_df = feed(
        spark,
        header(order_status="Open", supp_contact_name="First"),
        header(
            order_status="Closed", supp_contact_name="Last", order_date="never read"
        ),
        *(invoiced("PO1-1"), line("PO1-1")),
        *(line("PO1-2"), invoiced("PO1-2")),
        *(line("PO1-3"), line("PO1-03", order_line_amount="1000", order_status=None)),
        *(
            invoiced("PO1-4", "INV1"),
            invoiced("PO1-4", "INV2"),
            invoiced("PO1-4", "INV1", invoice_status="Pending"),
        ),
    )
    assert migrate(warehouse, feed_df).succeeded

    assert values(warehouse.read(SUPPLIER), "contact_person") == ["Last"]
    assert values(warehouse.read(ORDER), "status") == ["Open"]
    assert values(warehouse.read(LINE), "order_line_number") == [1, 2, 2, 3, 4, 4]
    assert values(warehouse.read(INVOICE), "invoice_status") == ["Paid"] * 4


def test_subsequent_load_updates_only_suppliers(spark, warehouse):
    migrate(warehouse, feed(spark, header(), invoiced(invoice_status="Pending")))
    suppliers, *other_tables = collect_ledger_tables(warehouse)
    migrate(
        warehouse,
        feed(
            spark,
            line(),
            invoiced(),
            header(order_status="Closed", supp_contact_number="555 0111"),
        ),
    )

    assert values(
        warehouse.read(SUPPLIER), "supplier_id", "contact_number_1", "contact_number_2"
    ) == [(suppliers[0][0], "5550111", None)]
    assert collect_ledger_tables(warehouse)[1:] == other_tables
    assert values(warehouse.read(MIGRATION_LOG), "m_log_id") == [1, 2]


def test_result_is_independent_of_row_order_and_partitioning(
    spark, warehouse, tmp_path
):
    feed_df = feed(
        spark,
        header(),
        header(supp_email="b@acme.example"),
        header("PO2"),
        line(),
        invoiced(),
        invoiced("PO2-1"),
    )
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    migrate(warehouse, feed_df)
    migrate(other_warehouse, feed_df.orderBy("src_seq", ascending=False).repartition(3))
    assert collect_ledger_tables(other_warehouse) == collect_ledger_tables(warehouse)


@pytest.mark.parametrize(
    "bad_rows, stage, place, problem, sizes",
    [
        (
            [
                header("PO2", supplier_name="Z" * 60, supp_email=""),
                header("PO3", supplier_name="A", supp_email=None),
            ],
            Stage.SUPPLIERS,
            "Supplier " + "Z" * 50,
            "email_address:missing",
            [0, 0, 0, 0, 0],
        ),
        (
            [header("PO3", order_date="someday"), header("PO2", order_status="é" * 26)],
            Stage.ORDERS,
            "Order with reference PO2",
            "order_status:too_long",
            [1, 0, 0, 0, 0],
        ),
        (
            [line("PO7-1"), invoiced("PO1-2", invoice_date=None)],
            Stage.LINES,
            "Invoice associated to Order with reference PO1",
            "invoice_date:invalid",
            [1, 1, 0, 0, 0],
        ),
        (
            [line("PO1-x"), line("-")],
            Stage.LINES,
            "Invoice associated to Order with reference ",
            "order_ref:unknown,line_number:invalid",
            [1, 1, 0, 0, 0],
        ),
    ],
)
def test_invalid_row_aborts_current_and_downstream_stages(
    spark, warehouse, bad_rows, stage, place, problem, sizes
):
    assert (
        migrate(warehouse, feed(spark, header(), invoiced(), *bad_rows)).failed_stage
        is stage
    )
    assert list(map(len, collect_ledger_tables(warehouse))) == sizes
    log_rows = values(warehouse.read(MIGRATION_LOG), "message", "exception_message")
    assert log_rows == [
        (FAILURE_MESSAGE_PREFIX + place, f"{problem} (bad rows in this stage: 2)")
    ]


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            {
                INVOICE_LINE: make_dataframe(
                    spark, INVOICE_LINE, [{"invoice_id": 2, "order_line_id": 2}]
                )
            }
        )
    migrate(warehouse, feed(spark, header(), invoiced()))
    assert values(
        join_billed_lines_to_orders(warehouse.current.ledger), "invoice_amount"
    ) == [400]


def test_new_ids_exceed_ids_inserted_between_loads(spark, warehouse):
    migrate(warehouse, feed(spark, header(), line()))
    with warehouse.change() as txn:
        txn.append(
            {
                LINE: make_dataframe(
                    spark, LINE, [{"order_line_id": 500, "order_line_number": 2}]
                )
            }
        )
    for line_number in (3, 4):
        migrate(warehouse, feed(spark, line(f"PO1-{line_number}")))
    assert values(warehouse.read(LINE), "order_line_number", "order_line_id") == [
        (1, 2),
        (2, 500),
        (3, 501),
        (4, 502),
    ]


def test_migrate_handles_extreme_src_seq_and_minimum_date(spark, warehouse):
    feed_df = feed(
        spark,
        header(src_seq=-(2**63), order_date="0001-01-01"),
        invoiced(src_seq=2**63 - 1),
    )
    assert migrate(warehouse, feed_df).succeeded
    assert values(
        join_billed_lines_to_orders(warehouse.current.ledger),
        "order_date",
        "invoice_id",
    ) == [(date(1, 1, 1), 2)]


def test_crashed_load_leaves_line_stage_uncommitted_and_can_be_restarted(
    spark, tmp_path
):
    totals_df = simulate_crash(spark, str(tmp_path), feed(spark, header(), invoiced()))

    assert values(totals_df.filter("row_count = 0"), "phase", "table_name") == [
        ("stopped", "po_invoice"),
        ("stopped", "po_invoice_line"),
        ("stopped", "po_line"),
    ]
    restarted = Warehouse(spark, str(tmp_path))
    assert (
        len(list(tmp_path.glob("po_line/*/_SUCCESS"))) == 2
        and restarted.read(LINE).count() == 1
    )
    assert join_billed_lines_to_orders(restarted.current.ledger).count() == 1
    assert values(restarted.read(MIGRATION_LOG), "message") == ["Migration Succeeded"]
    assert restarted.read(ERROR_LOG).isEmpty()


def test_unexpected_error_is_logged_and_reraised(spark, warehouse):
    with pytest.raises(Exception, match="supp_email"):
        migrate(warehouse, feed(spark, header()).drop("supp_email"))
    [(message, details)] = values(
        warehouse.read(ERROR_LOG), "error_message", "exception_message"
    )
    assert message == "Migration Failed" and "supp_email" in details
    assert warehouse.read(MIGRATION_LOG).isEmpty()


def test_log_error_uses_utc_timestamp_and_truncates_details(scattered, tmp_path):
    warehouse = Warehouse(scattered, str(tmp_path))
    start = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    log_error(warehouse, "Trouble", "x" + "é" * 2000)
    [(logged_at, details)] = values(
        warehouse.read(ERROR_LOG), "error_timestamp", "exception_message"
    )
    assert start <= logged_at <= datetime.now(UTC).replace(tzinfo=None)
    assert details == "x" + "é" * 1599


def test_partial_migration_is_not_logged_as_success(spark, warehouse):
    assert migrate(warehouse, feed(spark, header()), [Stage.SUPPLIERS]).succeeded
    assert (
        warehouse.read(SUPPLIER).count() == 1
        and warehouse.read(MIGRATION_LOG).isEmpty()
    )


def test_log_write_failure_does_not_fail_committed_load(spark, tmp_path, caplog):
    class FailingLogWarehouse(Warehouse):
        def write_folder(self, table, *args):
            if table is MIGRATION_LOG:
                raise OSError("disk full")
            return super().write_folder(table, *args)

    warehouse = FailingLogWarehouse(spark, str(tmp_path))
    assert migrate(warehouse, feed(spark, header(), line())).succeeded
    assert (
        warehouse.read(LINE).count() == 1
        and "Migration logging failed: disk full" in caplog.text
    )
