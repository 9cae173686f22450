"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from orderloom.cli import MAINTENANCE_TASKS, main
from orderloom.plans.period_totals import PERIOD_TOTALS
from orderloom.plans.staging import STAGING
from orderloom.schema import (
    FEED,
    FEED_FILE,
    FEED_TEXT_COLUMNS,
    INVOICE_LINE_ENTRY,
    LINE,
    ORDER,
)
from orderloom.sources.delimited import read_feed_files, write_feed_files
from orderloom.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_empty_tables
from tests.support.rows import feed, header, invoiced, line, values, write_table

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    return main(command.split())


def test_run_loads_csv_feed_and_writes_reports(spark, tmp_path, capsys):
    write_feed_files(feed(spark, header(), invoiced()), f"{tmp_path}/feed")
    assert (
        run(
            f"run --feed {tmp_path}/feed --format csv --warehouse {tmp_path}/w --reports {tmp_path}/r"
        )
        == 0
    )
    assert "Migration Succeeded" in capsys.readouterr().out
    assert len(list(tmp_path.glob("r/*/_SUCCESS"))) == 3


@pytest.mark.parametrize(
    "policy, status, lines", [("stop", 1, 0), ("quarantine", 0, 1), ("withdraw", 0, 1)]
)
def test_load_applies_bad_rows_policy(spark, tmp_path, policy, status, lines):
    write_table(tmp_path, FEED, [header(), line(), line("PO404-1")])
    assert (
        run(
            f"load --feed {tmp_path}/po_feed.parquet --warehouse {tmp_path}/w --bad-rows {policy}"
        )
        == status
    )
    assert Warehouse(spark, f"{tmp_path}/w").read(LINE).count() == lines


def test_revoke_rolls_back_load_by_name(spark, tmp_path, capsys):
    write_table(tmp_path, FEED, [header(), line()])
    assert (
        run(
            f"load --feed {tmp_path}/po_feed.parquet --warehouse {tmp_path}/w --revocable-as monday"
        )
        == 0
    )
    assert [
        run(f"revoke {name} --warehouse {tmp_path}/w")
        for name in ("sunday", "monday", "monday")
    ] == [2, 0, 0]
    assert "monday was already backed out" in capsys.readouterr().out
    assert Warehouse(spark, f"{tmp_path}/w").read(LINE).isEmpty()


@pytest.mark.parametrize("position", [1, None])
def test_load_rejects_duplicate_or_null_src_seq(tmp_path, capsys, position):
    write_table(tmp_path, FEED, [header("PO1"), header("PO2", src_seq=position)])
    assert run(f"load --feed {tmp_path}/po_feed.parquet --warehouse {tmp_path}/w") == 2
    assert "src_seq must be unique" in capsys.readouterr().err
    assert not (tmp_path / "w").exists()


def test_report_runs_on_imported_tables(spark, data_root, tmp_path):
    assert run(f"init --warehouse {tmp_path}/w --data {data_root}/sf0.001") == 0
    assert not Warehouse(spark, f"{tmp_path}/w").read(ORDER).isEmpty()
    assert (
        run(
            f"report --warehouse {tmp_path}/w --reports {tmp_path}/r --start 1990-01-01 --end 1990-12-31"
        )
        == 0
    )
    assert spark.read.text(f"{tmp_path}/r/supplier_order_info").count() == 2


def test_init_rejects_duplicate_ids_and_reports_other_violations(tmp_path, capsys):
    write_empty_tables(tmp_path)
    write_table(tmp_path, ORDER, [{}, {"order_id": 1}])
    assert run(f"init --warehouse {tmp_path}/w --data {tmp_path}") == 2
    assert (
        "order_id must be unique" in capsys.readouterr().err
        and not (tmp_path / "w").exists()
    )

    write_table(tmp_path, ORDER, [{"status": None}, {"order_ref": "PO" + "1" * 11}])
    assert run(f"init --warehouse {tmp_path}/w --data {tmp_path}") == 0
    assert capsys.readouterr().out.splitlines() == [
        "po_order.order_ref: too_long on 1 row(s)",
        "po_order.status: missing on 1 row(s)",
        "po_order.supplier_id: orphan on 2 row(s)",
    ]


@pytest.mark.parametrize("command", ["report --reports", "init --data", "load --feed"])
def test_missing_path_fails_without_creating_files(tmp_path, capsys, command):
    assert run(f"{command} {tmp_path}/other --warehouse {tmp_path}/mistyped") == 2
    assert str(tmp_path) in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_sql_registers_tables_and_normalize_date(data_root, tmp_path, capsys):
    run(f"init --warehouse {tmp_path} --data {data_root}/sf0.001")
    statement = "SELECT normalize_date('24.07.22') FROM po_order JOIN po_supplier USING (supplier_id)"
    assert main(["sql", "--warehouse", str(tmp_path), statement]) == 0
    assert "2022-07-24" in capsys.readouterr().out


def test_maintenance_preserves_order_count(spark, data_root, tmp_path):
    run(f"init --warehouse {tmp_path} --data {data_root}/sf0.001")
    order_count = Warehouse(spark, str(tmp_path)).read(ORDER).count()
    assert {
        run(f"maintain {task} --warehouse {tmp_path}") for task in MAINTENANCE_TASKS
    } == {0}
    assert (
        sum(values(Warehouse(spark, str(tmp_path)).read(PERIOD_TOTALS), "order_count"))
        == order_count
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_table(tmp_path / "inbox", FEED, [header(), header()])
    assert (
        run(f"stream land_rows --inbox {tmp_path}/inbox --warehouse {tmp_path}/w") == 0
    )
    assert values(Warehouse(spark, f"{tmp_path}/w").read(STAGING), "src_seq") == [1]


def test_backfilled_stream_resumes_after_compaction(spark, tmp_path):
    stream_command = (
        f"stream land_rows --inbox {tmp_path}/inbox --warehouse {tmp_path}/w"
    )
    write_table(tmp_path, FEED, [header("PO1"), header("PO2"), header("PO1")])
    assert run(f"{stream_command} --backfill {tmp_path}/po_feed.parquet") == 0
    assert run(f"maintain compact --warehouse {tmp_path}/w") == 0
    assert len(Warehouse(spark, f"{tmp_path}/w").current.folders_of(STAGING)) == 1

    write_table(
        tmp_path / "inbox", FEED, [header("PO2", src_seq=4), header("PO3", src_seq=5)]
    )
    assert run(stream_command) == 0
    assert values(Warehouse(spark, f"{tmp_path}/w").read(STAGING), "src_seq") == [
        1,
        2,
        5,
    ]


def test_records_are_staged_loaded_updated_and_exported(spark, tmp_path, capsys):
    rows = [header(), invoiced(invoice_status="Pending")]
    lines = [
        "titles",
        *(
            ",".join(f'"{row.get(name, "")}"' for name in FEED_TEXT_COLUMNS)
            for row in rows
        ),
        "cut short",
    ]
    write_table(
        tmp_path,
        FEED_FILE,
        [{"file_name": "a.csv", "record_text": text} for text in lines],
    )
    write_table(tmp_path, FEED, [invoiced(invoice_status="Paid")])
    write_table(
        tmp_path,
        INVOICE_LINE_ENTRY,
        [{"invoice_id": 2, "order_line_id": 2, "invoice_amount": -50}, {}],
    )
    commands = [
        f"land --records {tmp_path}/feed_file.parquet",
        f"load --feed {tmp_path}/w --format staged",
        f"statuses --feed {tmp_path}/po_feed.parquet",
        f"enter --entries {tmp_path}/invoice_line_entry.parquet",
        f"export --out {tmp_path}/flat",
    ]
    assert [run(f"{command} --warehouse {tmp_path}/w") for command in commands] == [
        0
    ] * len(commands)

    assert "Invoices changed: 1" in capsys.readouterr().out
    exported = values(
        read_feed_files(spark, f"{tmp_path}/flat"),
        "order_ref",
        "invoice_status",
        "invoice_amount",
    )
    assert exported == [
        ("PO1", None, None),
        ("PO1-1", "Paid", "-50"),
        ("PO1-1", "Paid", "400"),
    ]


def test_named_queries_do_not_modify_warehouse(spark, tmp_path):
    write_table(tmp_path, FEED, [header(), invoiced()])
    run(f"load --feed {tmp_path}/po_feed.parquet --warehouse {tmp_path}/w")
    folders_before = Warehouse(spark, f"{tmp_path}/w").current.folders
    for name in ("order_reconciliation", "merge_duplicate_suppliers"):
        assert run(f"query {name} --data {tmp_path}/w --out {tmp_path}/{name}") == 0

    assert values(
        spark.read.parquet(f"{tmp_path}/order_reconciliation"), "verdict"
    ) == ["under_invoiced"]
    assert values(
        spark.read.parquet(f"{tmp_path}/merge_duplicate_suppliers"), "order_count"
    ) == [1]
    assert Warehouse(spark, f"{tmp_path}/w").current.folders == folders_before


def test_named_queries_are_listed_and_run(spark, data_root, tmp_path, capsys):
    assert run("list") == 0
    assert "spend_rollup" in capsys.readouterr().out
    assert (
        run(f"query spend_rollup --data {data_root}/sf0.001 --out {tmp_path}/out") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").filter("grain = 'all'").count() == 1
