"""Tests for the warehouse, CSV feeds and text reports."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.plans.staging import (
    REJECTED_RECORDS,
    STAGING,
    ingest_to_staging,
    partition_by_row_type,
)
from orderloom.schema import FEED_FILE, FEED_TEXT_COLUMNS, ORDER, SUPPLIER
from orderloom.sources import text_report
from orderloom.sources.delimited import read_as_feed, read_feed_files, write_feed_files
from orderloom.sources.text_report import (
    SEPARATOR_LINE,
    Cell,
    Layout,
    read_report,
    write_report,
)
from orderloom.sources.warehouse import Warehouse
from tests.support.event_log import recording
from tests.support.rows import (
    feed,
    make_dataframe,
    header,
    invoiced,
    line,
    values,
    write_table,
)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(ORDER).schema == ORDER.schema
    assert warehouse.read(ORDER).isEmpty()


def test_transaction_is_not_visible_until_committed(spark, warehouse):
    with warehouse.change() as draft:
        draft.append({SUPPLIER: make_dataframe(spark, SUPPLIER, [{}])})
        assert draft.read(SUPPLIER).count() == 1
        assert (
            warehouse.read(SUPPLIER).isEmpty()
            and reopen_warehouse(warehouse).read(SUPPLIER).isEmpty()
        )
    assert reopen_warehouse(warehouse).read(SUPPLIER).count() == 1


def test_failed_transaction_is_rolled_back(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.change() as draft:
        draft.append({SUPPLIER: make_dataframe(spark, SUPPLIER, [{}])})
        raise KeyboardInterrupt
    assert (
        warehouse.read(SUPPLIER).isEmpty()
        and reopen_warehouse(warehouse).read(SUPPLIER).isEmpty()
    )


def test_stale_writer_cannot_commit(warehouse):
    reopen_warehouse(warehouse).create_tables([SUPPLIER])
    with pytest.raises(FileExistsError):
        warehouse.create_tables([ORDER])


def test_batch_is_applied_exactly_once(spark, warehouse):
    def add_supplier(draft):
        draft.append({SUPPLIER: make_dataframe(spark, SUPPLIER, [{}])})

    assert [
        reopen_warehouse(warehouse).apply_once("series", batch_no, add_supplier)
        for batch_no in (0, 0, 1)
    ] == [True, False, True]
    assert reopen_warehouse(warehouse).read(SUPPLIER).count() == 2


def test_append_and_compaction_preserve_external_files_and_old_snapshots(
    spark, warehouse, tmp_path
):
    write_table(tmp_path, SUPPLIER, [{"name": "OLD"}])
    original_bytes = (tmp_path / "po_supplier.parquet").read_bytes()
    warehouse.adopt(str(tmp_path), [SUPPLIER])
    previous_snapshot = warehouse.current
    with warehouse.change() as draft:
        draft.append({SUPPLIER: make_dataframe(spark, SUPPLIER, [{"name": "NEW"}])})
    assert values(
        warehouse.current.read_beyond(previous_snapshot, SUPPLIER), "name"
    ) == ["NEW"]
    warehouse.compact([SUPPLIER])

    assert len(warehouse.current.folders_of(SUPPLIER)) == 1
    assert values(warehouse.read(SUPPLIER), "name") == ["NEW", "OLD"]
    assert values(previous_snapshot.read(SUPPLIER), "name") == ["OLD"]
    assert (tmp_path / "po_supplier.parquet").read_bytes() == original_bytes


def test_ingest_stages_valid_records_and_keeps_raw_rejects(spark, warehouse):
    empty_fields = "," * 15
    # Synthetic invalid records.
    expected_rejects = {
        '"open,x' + empty_fields: "malformed",
        '"a"b,x' + empty_fields: "malformed",
        empty_fields: "malformed",
        "é" * 1001 + "," + empty_fields: "too_long",
    }
    raw_records = [
        "titles",
        '"a,""b""\n", c"d\\ ' + empty_fields,
        '"",' + "é" * 1000 + empty_fields,
        "",
        None,
        *expected_rejects,
    ]
    ingest_to_staging(
        warehouse,
        make_dataframe(
            spark,
            FEED_FILE,
            [{"file_name": "a.csv", "record_text": text} for text in raw_records],
        ),
    )

    assert values(warehouse.read(STAGING), "src_seq", "order_ref", "order_date") == [
        (2, 'a,"b"\n', ' c"d\\ '),
        (3, None, "é" * 1000),
    ]
    assert (
        dict(values(warehouse.read(REJECTED_RECORDS), "record_text", "outcome"))
        == expected_rejects
    )


def test_writes_one_partition_per_row_type(spark, tmp_path):
    partition_by_row_type(
        feed(spark, header(), line(), invoiced(), line("")), str(tmp_path / "routed")
    )
    partition_dirs = sorted(path.name for path in (tmp_path / "routed").glob("kind=*"))
    assert partition_dirs == [
        "kind=header",
        "kind=ignored",
        "kind=invoiced",
        "kind=uninvoiced",
    ]


def test_feed_files_round_trip_exactly(spark, tmp_path):
    field_values = [
        None,
        "",
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "a\r\nb",
        "\n",
        "\r",
        "back\\",
        '\\"',
        "\t",
        "#",
        "null",
        "倉庫 𠮷",
        "order_ref",
    ]
    feed_df = feed(
        spark, *(dict.fromkeys(FEED_TEXT_COLUMNS, value) for value in field_values)
    ).repartition(3)
    write_feed_files(feed_df, str(tmp_path / "feed"))
    assert values(read_feed_files(spark, str(tmp_path / "feed"))) == values(
        feed_df, *FEED_TEXT_COLUMNS
    )


def test_feed_rows_are_numbered_in_file_name_order(spark, tmp_path):
    csv_header = ",".join(FEED_TEXT_COLUMNS)
    empty_fields = "," * 16
    (tmp_path / "2.csv").write_text(
        f"{csv_header}\nPO3{empty_fields}\nPO2{empty_fields}\nPO1{empty_fields}\n"
    )
    (tmp_path / "1.csv").write_bytes(f"{csv_header}\r\nPO9{empty_fields}\r\n".encode())
    rows = values(
        read_as_feed(spark, str(tmp_path)),
        "src_seq",
        "order_ref",
        "invoice_description",
    )
    assert rows == [
        (0, "PO9", None),
        (1, "PO3", None),
        (2, "PO2", None),
        (3, "PO1", None),
    ]


def test_rejects_file_with_reordered_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        f"{','.join(sorted(FEED_TEXT_COLUMNS))}\n{',' * 16}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_as_feed(spark, str(tmp_path))


@pytest.mark.parametrize("max_files", [5, text_report.MAX_FILES])
def test_report_files_sorted_by_name_preserve_line_order(
    spark, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr(text_report, "MAX_FILES", max_files)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    layout = Layout(
        [Cell("id", "Number", 4, right_aligned=True), Cell("note", "Note", 3)],
        "|",
        "¦",
        missing="-",
    )
    path = str(tmp_path / "report")
    write_report(
        session.range(500).withColumn("note", F.when(F.col("id") > 0, "é\ntoo long")),
        layout,
        [F.desc("id")],
        path,
    )

    expected = [
        "Numb¦Not",
        SEPARATOR_LINE,
        *(f"{number:4}|é t" for number in range(499, 0, -1)),
        "   0|-  ",
    ]
    files = sorted(Path(path).glob("part-*"))
    assert 3 < len(files) <= max_files
    assert (
        "".join(file.read_text(encoding="utf-8") for file in files).splitlines()
        == expected
    )
    assert values(read_report(session, path)) == list(enumerate(expected, start=1))


def test_multi_file_report_is_numbered_without_shuffling_lines(
    scattered, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_report, "LINES_PER_FILE", 100)
    path = str(tmp_path / "a report")
    write_report(
        scattered.range(2000),
        Layout([Cell("id", "")], "", "", missing="-"),
        ["id"],
        path,
    )
    with recording(scattered, tmp_path / "events") as event_log:
        assert values(read_report(scattered, path)) == list(
            enumerate(["", SEPARATOR_LINE, *map(str, range(2000))], start=1)
        )
    file_count = len(list(Path(path).glob("part-*")))
    # Each file's size is shuffled twice: once for the aggregation and once for the sort.
    assert file_count > 20 and event_log.rows_shuffled == 2 * file_count
