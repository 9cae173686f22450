"""Audit the supplier details that a load would overwrite when it upserts each supplier's latest header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.text import empty_to_null, trimmed
from orderloom.operators.joins import join_many_to_one, union_all
from orderloom.operators.ordered import (
    count_preceding,
    last_preceding,
    with_running_aggregates,
)
from orderloom.plans.feed import IS_HEADER, clean_headers
from orderloom.plans.stages import get_latest_suppliers
from orderloom.schema import FEED, SUPPLIER, SUPPLIER_DETAILS
from orderloom.session import checkpoint_to_parquet
from orderloom.sources.tables import read_table

RAW_SUPPLIER_COLUMNS = (
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
)


def count_supplier_variants(feed: DataFrame) -> DataFrame:
    """Group headers by their raw supplier columns and return each variant's ``header_count`` and ``last_seq``."""
    raw_suppliers = feed.filter(IS_HEADER).select(
        "src_seq", *(empty_to_null(name).alias(name) for name in RAW_SUPPLIER_COLUMNS)
    )
    return raw_suppliers.groupBy(*RAW_SUPPLIER_COLUMNS).agg(
        F.count("*").alias("header_count"), F.max("src_seq").alias("last_seq")
    )


def list_supplier_variants(feed: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the raw variants, flagging stored suppliers (``known``) and the variant the load keeps (``wins``)."""
    variants = checkpoint_to_parquet(count_supplier_variants(feed))
    variants_with_name = variants.withColumn("name", trimmed("supplier_name"))
    supplier_lookup = (
        union_all(
            [variants_with_name.select("name", "last_seq"), suppliers.select("name")]
        )
        .groupBy("name")
        .agg(
            F.max("last_seq").alias("winning_seq"),
            F.bool_or(F.isnull("last_seq")).alias("is_stored"),
        )
        .filter("name IS NOT NULL AND winning_seq IS NOT NULL")
    )
    return join_many_to_one(
        variants_with_name, supplier_lookup, "name", "left", row_id="last_seq"
    ).selectExpr(
        *variants.columns,
        "is_stored IS TRUE AS known",
        "last_seq <=> winning_seq AS wins",
    )


def list_supplier_changes(feed: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one row per stored supplier and column that the supplier's latest header would update."""
    incoming = get_latest_suppliers(clean_headers(feed)).select(
        "name", F.struct(*SUPPLIER_DETAILS).alias("sent")
    )
    stack_args = ", ".join(
        f"'{name}', {name}, sent.{name}" for name in SUPPLIER_DETAILS
    )
    return (
        join_many_to_one(suppliers, incoming, "name", row_id="supplier_id")
        .selectExpr(
            "supplier_id",
            f"stack({len(SUPPLIER_DETAILS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def list_supplier_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of supplier details, each version valid from ``from_seq`` to ``to_seq`` (exclusive).

    A version is closed by the header that starts the next one, or by a sentinel row after the supplier's
    last header. Each boundary row takes the closed version's details from the preceding start row.
    """
    headers = (
        clean_headers(feed)
        .filter("name IS NOT NULL")
        .select("name", "src_seq", F.struct(*SUPPLIER_DETAILS).alias("details"))
    )
    numbered = with_running_aggregates(
        headers,
        by=["name"],
        order=["src_seq"],
        position=count_preceding(),
        previous=last_preceding("details"),
    )
    version_starts = numbered.filter("details IS DISTINCT FROM previous").drop(
        "previous"
    )
    end_sentinels = numbered.groupBy("name").agg(F.count("*").alias("position"))
    boundaries = with_running_aggregates(
        union_all([version_starts, end_sentinels]),
        by=["name"],
        order=["position"],
        version_no=count_preceding(),
        start=last_preceding(F.struct("details", "src_seq", "position")),
    )
    return boundaries.filter("version_no > 0").selectExpr(
        "name",
        "version_no",
        "start.details.*",
        "start.src_seq AS from_seq",
        "src_seq AS to_seq",
        "position - start.position AS header_count",
    )


@query
def supplier_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw variants of each supplier's details, and whether the supplier already exists."""
    return list_supplier_variants(
        read_table(spark, data_dir, FEED), read_table(spark, data_dir, SUPPLIER)
    )


@query
def supplier_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored supplier details that the feed would overwrite, with old and new values."""
    return list_supplier_changes(
        read_table(spark, data_dir, FEED), read_table(spark, data_dir, SUPPLIER)
    )


@query
def supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each supplier's details in the feed."""
    return list_supplier_versions(read_table(spark, data_dir, FEED))
