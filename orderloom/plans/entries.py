"""Insert manually entered invoice lines, enforcing the table's integrity constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.text import empty_to_null
from orderloom.operators.constraints import Rule, length_rules, not_null_rules
from orderloom.operators.ids import (
    MAX_ID,
    Positions,
    find_widest_unused_range,
    with_new_ids,
)
from orderloom.operators.joins import ForeignKey
from orderloom.plans.archive import read_full_ledger
from orderloom.schema import (
    INVOICE,
    INVOICE_LINE,
    INVOICE_LINE_ENTRY,
    LINE,
    Table,
    text,
)
from orderloom.session import checkpoint
from orderloom.sources.tables import Ledger, read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

REJECTED_ENTRIES = Table("refused_entry", *INVOICE_LINE_ENTRY.fields, text("outcome"))


def _ids_in_use(entries: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    return entries.select("invoice_line_id").union(
        invoice_lines.select("invoice_line_id")
    )


def assign_entry_ids(
    entries: DataFrame, floor: int, ceiling: int = MAX_ID
) -> DataFrame:
    """Add ``assigned_id``: the supplied id if present, otherwise a generated id above ``floor``."""
    with_ids = with_new_ids(
        entries, Positions.measure(entries, "entry_seq"), ceiling, assigned_id=floor
    )
    return with_ids.withColumn(
        "assigned_id", F.coalesce("invoice_line_id", "assigned_id")
    )


def validate_entries(entries: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``assigned_id`` and the first ``outcome`` that applies to each entry.

    The outcomes are ``missing``, ``too_long``, ``orphan``, ``duplicate_id`` and ``inserted``. A supplied
    id goes to the first otherwise valid entry, unless an existing row uses it. New ids are allocated from
    the widest unused range, so a mistyped, very large id cannot exhaust the id space.
    """
    rules = not_null_rules(INVOICE_LINE_ENTRY.fields) + length_rules(
        INVOICE_LINE_ENTRY.fields
    )
    unused_range = find_widest_unused_range(
        _ids_in_use(entries, ledger.invoice_lines), "invoice_line_id"
    )
    validated = assign_entry_ids(entries, *unused_range)
    for fk in INVOICE_LINE_ENTRY.links:
        parents = ledger.read(fk.parent).selectExpr(fk.name, f"true AS has_{fk.name}")
        validated = ForeignKey(entries, fk.name, "entry_seq").join_parents(
            validated, parents, "left"
        )
        rules.append(Rule(fk.name, "orphan", f"has_{fk.name} IS NULL"))
    first_violation = F.coalesce(
        *(F.when(F.expr(rule.broken_when), rule.problem) for rule in rules)
    )
    validated = checkpoint(
        validated.select(
            *entries.columns, "assigned_id", first_violation.alias("problem")
        )
    )

    id_owners = (
        validated.filter("problem IS NULL AND invoice_line_id IS NOT NULL")
        .groupBy("invoice_line_id")
        .agg(F.min("entry_seq").alias("entry_seq"))
        .join(ledger.invoice_lines, "invoice_line_id", "left_anti")
        .selectExpr("entry_seq", "true AS holds_id")
    )
    outcome = F.expr(
        "coalesce(problem, if(invoice_line_id IS NULL OR holds_id, 'inserted', 'duplicate_id'))"
    )
    return validated.join(id_owners, "entry_seq", "left").select(
        *entries.columns, "assigned_id", outcome.alias("outcome")
    )


def insert_entries(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Insert valid entries and record rejected ones in one transaction. Return all entries with their outcomes.

    Foreign keys must reference live rows, but id uniqueness is also checked against archived invoice lines.
    """
    live_ledger = warehouse.current.ledger
    full_ledger = read_full_ledger(warehouse.current)
    ledger = Ledger(
        lambda table: (
            full_ledger.read(table)
            if table is INVOICE_LINE
            else live_ledger.read(table)
        )
    )
    validated = checkpoint(validate_entries(entries, ledger))
    target_columns = {
        "invoice_line_id": F.col("assigned_id"),
        "invoice_description": empty_to_null("invoice_description"),
    }
    with warehouse.change() as draft:
        draft.append(
            {
                INVOICE_LINE: validated.filter("outcome = 'inserted'").withColumns(
                    target_columns
                ),
                REJECTED_ENTRIES: validated.filter("outcome <> 'inserted'"),
            }
        )
    return validated


@query
def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique surrogate key to each manual entry that does not supply an id."""
    entries = read_table(spark, data_dir, INVOICE_LINE_ENTRY)
    used_ids = _ids_in_use(entries, read_table(spark, data_dir, INVOICE_LINE))
    [max_used_id] = used_ids.selectExpr("greatest(max(invoice_line_id), 0)").first()
    return assign_entry_ids(entries, max_used_id).selectExpr(
        "entry_seq",
        "invoice_line_id AS supplied_id",
        "invoice_line_id IS NULL AS is_generated",
        "assigned_id",
    )


@query
def constrained_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the manually entered invoice lines and return each entry's outcome and final id."""
    warehouse = create_scratch_warehouse(spark, data_dir, [LINE, INVOICE, INVOICE_LINE])
    outcomes = insert_entries(
        warehouse, read_table(spark, data_dir, INVOICE_LINE_ENTRY)
    )
    return outcomes.selectExpr(
        "entry_seq",
        "outcome",
        "if(outcome = 'inserted', assigned_id, NULL) AS final_id",
    )
