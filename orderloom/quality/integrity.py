"""Integrity checks for primary keys, foreign keys and order numbering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.references import order_number
from orderloom.operators.constraints import (
    length_rules,
    explode_problems,
    not_null_rules,
    find_orphans,
    validate_rows,
)
from orderloom.operators.joins import union_all
from orderloom.operators.ordered import last_preceding, with_running_aggregates
from orderloom.plans.feed import IS_HEADER
from orderloom.schema import (
    FEED,
    INVOICE_LINE,
    INVOICE_LINE_ENTRY,
    LEDGER_TABLES,
    LINE,
    ORDER,
)
from orderloom.sources.tables import Ledger, read_ledger, read_table

ORDER_PREFIX = "PO"


def find_id_collisions(entries: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Return the IDs that would be duplicated if the entries were appended to the invoice lines."""
    entry_ids = entries.filter("invoice_line_id IS NOT NULL").select(
        "invoice_line_id", "entry_seq"
    )
    return (
        union_all([entry_ids, invoice_lines.select("invoice_line_id")])
        .groupBy("invoice_line_id")
        .agg(
            F.count_if(F.isnull("entry_seq")).alias("stored_rows"),
            F.count("entry_seq").alias("entry_rows"),
            F.min("entry_seq").alias("first_entry_seq"),
        )
        .filter("stored_rows + entry_rows > 1")
    )


def find_foreign_key_violations(ledger: Ledger, entries: DataFrame) -> DataFrame:
    """Return one row per foreign key violation in the stored and manually entered rows."""
    child_tables = {
        ORDER: ledger.orders,
        LINE: ledger.lines,
        INVOICE_LINE: ledger.invoice_lines,
        INVOICE_LINE_ENTRY: entries,
    }
    return union_all(
        find_orphans(
            df, ledger.read(foreign_key.parent), foreign_key.name, table.key
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"'{foreign_key.name}' AS column_name",
            f"{foreign_key.name} AS missing_id",
        )
        for table, df in child_tables.items()
        for foreign_key in table.links
    )


def count_violations(ledger: Ledger) -> DataFrame:
    """Count the stored rows that a load would reject, grouped by ``table_name``, ``column_name`` and ``problem``."""
    violations = []
    for table in LEDGER_TABLES:
        df = ledger.read(table).withColumn("table_name", F.lit(table.name))
        validated = validate_rows(
            df, not_null_rules(table.fields) + length_rules(table.fields)
        )
        violations.append(explode_problems(validated, "table_name"))
        for foreign_key in table.links:
            orphans = find_orphans(
                df, ledger.read(foreign_key.parent), foreign_key.name, table.key
            )
            violations.append(
                orphans.selectExpr(
                    "table_name",
                    f"'{foreign_key.name}' AS column_name",
                    "'orphan' AS problem",
                )
            )
    return (
        union_all(violations)
        .groupBy("table_name", "column_name", "problem")
        .agg(F.count("*").alias("row_count"))
    )


def find_numbering_gaps(*sources: DataFrame) -> DataFrame:
    """Return the ranges of numbers missing from the ``order_ref`` sequence (e.g. ``PO123``) across all sources."""
    numbers = (
        union_all(source.select("order_ref") for source in sources)
        .filter(f"startswith(order_ref, '{ORDER_PREFIX}') AND {IS_HEADER}")
        .select(order_number("order_ref").alias("number"))
        .distinct()
    )
    return (
        with_running_aggregates(
            numbers, order=["number"], previous=last_preceding("number")
        )
        .filter("number - previous > 1")
        .selectExpr(
            "previous + 1 AS gap_start",
            "number - 1 AS gap_end",
            "number - previous - 1 AS missing_count",
        )
    )


@query
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered IDs that collide with stored invoice lines or with each other."""
    return find_id_collisions(
        read_table(spark, data_dir, INVOICE_LINE_ENTRY),
        read_table(spark, data_dir, INVOICE_LINE),
    )


@query
def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and manually entered rows whose parent does not exist."""
    return find_foreign_key_violations(
        read_ledger(spark, data_dir), read_table(spark, data_dir, INVOICE_LINE_ENTRY)
    )


@query
def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order numbers missing from both the stored orders and the feed."""
    return find_numbering_gaps(
        read_table(spark, data_dir, ORDER), read_table(spark, data_dir, FEED)
    )
