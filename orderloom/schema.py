"""Table definitions for the purchase ledger: columns, types and integrity constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


@dataclass(frozen=True)
class Field:
    """A column definition with the constraints enforced at load time."""

    name: str
    type: DataType
    required: bool = True
    max_bytes: int | None = None
    parent: Table | None = None


class Table:
    """A table definition. The first field is the primary key."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields
        self.key = fields[0].name
        self.columns = [field.name for field in fields]
        self.schema = StructType(
            [StructField(field.name, field.type) for field in fields]
        )

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def links(self) -> list[Field]:
        """The foreign key fields. Each has the same name as its parent table's primary key."""
        return [field for field in self.fields if field.parent]

    @property
    def money_column(self) -> str | None:
        """The column summed for control totals, if the table has one."""
        return next((field.name for field in self.fields if field.type == MONEY), None)


def text(name: str, max_bytes: int | None = None, required: bool = True) -> Field:
    """Define a string column of at most ``max_bytes`` UTF-8 bytes."""
    return Field(name, StringType(), required, max_bytes)


def number(name: str, required: bool = True) -> Field:
    """Define a 64-bit integer column for an ID, sequence number or count."""
    return Field(name, LongType(), required)


def link(parent: Table) -> Field:
    """Define a required foreign key to ``parent``."""
    return Field(parent.key, LongType(), parent=parent)


FEED_TEXT_BYTES = 2000
FEED_TEXT_COLUMNS = (
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)

# src_seq is a unique sequence number in arrival order, used as the tiebreaker for deduplication.
FEED = Table(
    "po_feed",
    number("src_seq"),
    *(text(name, FEED_TEXT_BYTES, required=False) for name in FEED_TEXT_COLUMNS),
    Field("sent_at", TimestampNTZType(), required=False),
)
BRANCH_FEED = Table("branch_feed", *FEED.fields)
FEED_FILE = Table(
    "feed_file",
    number("src_seq"),
    text("file_name"),
    text("record_text", required=False),
)

SUPPLIER = Table(
    "po_supplier",
    number("supplier_id"),
    text("name", 200),
    text("address", 500),
    text("contact_number_1", 200),
    text("contact_number_2", 200, required=False),
    text("contact_person", 50),
    text("email_address", 100),
)
SUPPLIER_DETAILS = (
    "address",
    "contact_number_1",
    "contact_number_2",
    "contact_person",
    "email_address",
)

ORDER = Table(
    "po_order",
    number("order_id"),
    text("order_ref", 12),
    Field("order_date", DateType()),
    Field("order_total_amount", MONEY),
    text("order_description", 250),
    text("status", 50),
    link(SUPPLIER),
)
LINE = Table(
    "po_line",
    number("order_line_id"),
    link(ORDER),
    text("order_line_description", 200),
    Field("order_line_number", IntegerType()),
    text("order_line_status", 10),
    Field("order_line_amount", MONEY),
)
INVOICE = Table(
    "po_invoice",
    number("invoice_id"),
    text("invoice_reference", 20),
    Field("invoice_date", DateType()),
    text("invoice_status", 10),
    text("invoice_hold_reason", 100, required=False),
)
INVOICE_LINE = Table(
    "po_invoice_line",
    number("invoice_line_id"),
    link(INVOICE),
    Field("invoice_amount", MONEY),
    text("invoice_description", 200, required=False),
    link(LINE),
)
LEDGER_TABLES = (SUPPLIER, ORDER, LINE, INVOICE, INVOICE_LINE)
ARCHIVE = {
    table: Table(f"archived_{table.name}", *table.fields) for table in LEDGER_TABLES
}
# Maps merged supplier IDs to their surviving IDs. Archived orders still reference the old IDs.
SUPPLIER_REDIRECTS = Table(
    "supplier_redirect", number("supplier_id"), number("surviving_id")
)

# Manually entered invoice lines. A new ID is generated when invoice_line_id is null.
INVOICE_LINE_ENTRY = Table(
    "invoice_line_entry",
    number("entry_seq"),
    number("invoice_line_id", required=False),
    *INVOICE_LINE.fields[1:],
)

MIGRATION_LOG = Table(
    "migration_log",
    number("m_log_id"),
    Field("migration_timestamp", TimestampNTZType()),
    text("message", required=False),
    text("exception_message", 3200, required=False),
)
ERROR_LOG = Table(
    "error_log",
    number("e_log_id"),
    Field("error_timestamp", TimestampNTZType()),
    text("error_message", required=False),
    text("exception_message", 3200, required=False),
)
LOG_TABLES = (MIGRATION_LOG, ERROR_LOG)
WAREHOUSE_TABLES = (*LEDGER_TABLES, *LOG_TABLES)
