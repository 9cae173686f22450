"""Atomic import of existing typed tables, validated against the same constraints as any other insert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.text import empty_to_null
from orderloom.operators.constraints import (
    Rule,
    bad_rows,
    find_key_violations,
    length_rules,
    not_null_rules,
    validate_rows,
)
from orderloom.operators.ids import find_widest_unused_range
from orderloom.operators.joins import join_many_to_one, union_all
from orderloom.operators.ordered import count_preceding, with_running_aggregates
from orderloom.plans.control_totals import count_rows
from orderloom.schema import (
    INVOICE_LINE,
    INVOICE_LINE_ENTRY,
    LEDGER_TABLES,
    Table,
    number,
    text,
)
from orderloom.sources.tables import Ledger, conform_to_schema, read_ledger, read_table
from orderloom.sources.warehouse import Warehouse, create_scratch_warehouse

INVALID_ROWS = Table(
    "offending_row",
    text("table_name"),
    number("row_id"),
    text("problems"),
    text("row_json"),
)


def _find_invalid_rows(source: Ledger, table: Table) -> DataFrame:
    # Ids may be null or duplicated here, so hot keys are salted by a hash of the row's content.
    df = source_df = source.read(table).withColumn(
        "content", F.xxhash64(*table.columns)
    )
    rules = [*not_null_rules(table.fields[1:]), *length_rules(table.fields)]
    rules.append(Rule(table.key, "duplicate", f"{table.key}_is_listed"))
    key_lookups = {table.key: find_key_violations(source_df, table.key)}
    for foreign_key in table.links:
        rules.append(
            Rule(
                foreign_key.name,
                "orphan",
                f"{foreign_key.name} IS NOT NULL AND {foreign_key.name}_is_listed IS NULL",
            )
        )
        key_lookups[foreign_key.name] = (
            source.read(foreign_key.parent).select(foreign_key.name).distinct()
        )
    for key, ids in key_lookups.items():
        lookup_df = ids.filter(F.isnotnull(key)).selectExpr(
            key, f"true AS {key}_is_listed"
        )
        df = join_many_to_one(
            df, lookup_df, key, "left", row_id="content", like=source_df
        )
    return bad_rows(validate_rows(df, rules)).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        "problems",
        F.to_json(F.struct(*table.columns)).alias("row_json"),
    )


def _fill_missing_ids(df: DataFrame, table: Table) -> DataFrame:
    missing_id_df = df.filter(F.isnull(table.key))
    if missing_id_df.isEmpty():
        return df
    lower_bound, upper_bound = find_widest_unused_range(df, table.key)
    numbered_df = with_running_aggregates(
        missing_id_df, order=table.columns[1:], earlier=count_preceding()
    )
    if numbered_df.count() > upper_bound - lower_bound:
        raise OverflowError(
            f"Only {upper_bound - lower_bound} ids are left for {table.key}"
        )
    with_id = numbered_df.withColumn(
        table.key, F.col("earlier") + lower_bound + 1
    ).drop("earlier")
    return df.filter(F.isnotnull(table.key)).union(with_id)


def validate_and_import(warehouse: Warehouse, tables: Ledger) -> bool:
    """Import the five ledger tables into a warehouse with no business rows, unless any row fails validation.

    Existing ids are preserved, missing ids are generated, and empty strings become null. Returns whether the tables
    were imported. If not, ``INVALID_ROWS`` lists every invalid row with the rules that it violates.
    """

    def read_normalized(table: Table) -> DataFrame:
        df = conform_to_schema(tables.read(table), table)
        return df.withColumns(
            {
                name: empty_to_null(name)
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )

    if not all(warehouse.read(table).isEmpty() for table in LEDGER_TABLES):
        raise FileExistsError(f"{warehouse.root} already has business rows")
    source = Ledger(read_normalized)
    with warehouse.change() as txn:
        txn.replace(
            {
                INVALID_ROWS: union_all(
                    _find_invalid_rows(source, table) for table in LEDGER_TABLES
                )
            }
        )
        if is_valid := txn.read(INVALID_ROWS).isEmpty():
            txn.replace(
                {
                    table: _fill_missing_ids(source.read(table), table)
                    for table in LEDGER_TABLES
                }
            )
    return is_valid


def _run_trial_import(
    spark: SparkSession, source_name: str, source: Ledger
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    is_imported = validate_and_import(warehouse, source)
    violation_types = ("missing", "too_long", "duplicate", "orphan")
    violation_counts = (
        F.count_if(F.col("problems").contains(f":{violation}")).alias(violation)
        for violation in violation_types
    )
    row_counts = union_all(
        count_rows(offered=source.read(table), stored=warehouse.read(table)).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in LEDGER_TABLES
    )
    return row_counts.join(
        warehouse.read(INVALID_ROWS).groupBy("table_name").agg(*violation_counts),
        "table_name",
        "left",
    ).select(
        F.lit(source_name).alias("offer"),
        "table_name",
        F.col("offered").alias("rows_offered"),
        *(
            F.zeroifnull(violation).alias(f"{violation}_rows")
            for violation in violation_types
        ),
        F.lit(is_imported).alias("adopted"),
        F.col("stored").alias("rows_stored"),
    )


@query
def adopt_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial-import the stored tables into an empty warehouse, with and without manual entries, and count violations."""
    stored_ledger = read_ledger(spark, data_dir)
    combined_invoice_lines = stored_ledger.invoice_lines.union(
        conform_to_schema(read_table(spark, data_dir, INVOICE_LINE_ENTRY), INVOICE_LINE)
    )
    combined_ledger = Ledger(
        lambda table: (
            combined_invoice_lines
            if table is INVOICE_LINE
            else stored_ledger.read(table)
        )
    )
    return _run_trial_import(spark, "stored", stored_ledger).union(
        _run_trial_import(spark, "keyed", combined_ledger)
    )
