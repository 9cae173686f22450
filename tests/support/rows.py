"""Test data builders for feed rows and stored rows. All defaults are valid, synthetic values."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schema import FEED, INVOICE, INVOICE_LINE, LINE, MONEY, ORDER, SUPPLIER
from orderloom.sources.tables import Ledger

SENT_AT = datetime(2023, 1, 10, 9, 30)

_STORED_DEFAULTS = {
    SUPPLIER: {
        "name": "ACME LTD",
        "address": "1, Mill Lane",
        "contact_number_1": "5550100",
        "contact_person": "Kim Doe",
        "email_address": "kim@acme.example",
    },
    ORDER: {
        "order_ref": "PO1",
        "order_date": date(2022, 3, 5),
        "order_total_amount": 100,
        "order_description": "Stationery",
        "status": "Open",
        "supplier_id": 1,
    },
    LINE: {
        "order_id": 1,
        "order_line_description": "Pens",
        "order_line_number": 1,
        "order_line_status": "Received",
        "order_line_amount": 100,
    },
    INVOICE: {
        "invoice_reference": "INV1",
        "invoice_date": date(2022, 4, 1),
        "invoice_status": "Paid",
    },
    INVOICE_LINE: {"invoice_id": 1, "invoice_amount": 100, "order_line_id": 1},
}


def header(order_ref="PO1", **overrides):
    return {
        "order_ref": order_ref,
        "order_date": "05-MAR-2022",
        "supplier_name": "ACME LTD",
        "supp_contact_name": "Kim Doe",
        "supp_address": "1, Mill Lane, -, Upton",
        "supp_contact_number": "555 0100, 5555 0199",
        "supp_email": "kim@acme.example",
        "order_total_amount": "1,000",
        "order_description": "Stationery",
        "order_status": "Open",
        "sent_at": SENT_AT,
        **overrides,
    }


def line(order_ref="PO1-1", **overrides):
    return {
        "order_ref": order_ref,
        "order_description": "Pens",
        "order_status": "Received",
        "order_line_amount": "1,000",
        "sent_at": SENT_AT,
        **overrides,
    }


def invoiced(order_ref="PO1-1", invoice_reference="INV1", **overrides):
    invoice_defaults = {
        "invoice_date": "2022-04-01",
        "invoice_status": "Paid",
        "invoice_amount": "400",
    }
    return line(
        order_ref,
        invoice_reference=invoice_reference,
        **{**invoice_defaults, **overrides},
    )


def incompressible_text(seed, length):
    """Generate random text that resists compression, so it shows up in the shuffle size metrics."""
    return random.Random(seed).randbytes(length // 2).hex()


def make_arrow_table(table, rows):
    """Build a typed Arrow table from dictionaries. A missing key defaults to the row's 1-based position."""
    records = [
        {table.key: key, **_STORED_DEFAULTS.get(table, {}), **row}
        for key, row in enumerate(rows, start=1)
    ]
    for name in (field.name for field in table.fields if field.type == MONEY):
        records = [
            {**row, name: None if row.get(name) is None else Decimal(row[name])}
            for row in records
        ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def feed(spark, *rows):
    return make_dataframe(spark, FEED, rows)


def ledger(spark, rows_by_table):
    return Ledger(
        lambda table: make_dataframe(spark, table, rows_by_table.get(table, []))
    )


def seed_warehouse(warehouse, rows_by_table):
    with warehouse.change() as draft:
        draft.append(
            {
                table: make_dataframe(warehouse.spark, table, rows)
                for table, rows in rows_by_table.items()
            }
        )


def write_table(folder, table, rows, name=None):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{name or table.name}.parquet"
    )


def values(df, *columns):
    """Collect the given columns as sorted tuples, nulls first, or as scalars if only one column is given."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
