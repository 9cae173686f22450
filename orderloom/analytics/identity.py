"""Supplier entity resolution. The load matches on exact name, so one business may have multiple supplier rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.functions.text import match_key
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_many_to_one
from orderloom.operators.similarity import find_similar_pairs
from orderloom.schema import SUPPLIER
from orderloom.sources.tables import read_table

# Shorter names can be within an edit distance of two by chance.
MIN_NAME_LENGTH = 8

_MATCH_ATTRIBUTES_SQL = """
    stack(4,
        'name', lower(trim(name)),
        'email', lower(trim(email_address)),
        'phone', contact_number_1,
        'phone', contact_number_2
    ) AS (kind, value)
"""


def group_linked_suppliers(suppliers: DataFrame) -> DataFrame:
    """Group suppliers transitively by shared name, email or phone, returning each with its group's lowest ID and size.

    Suppliers that share a value link to the one with the lowest ID, not pairwise, to keep the edge count linear.
    """
    attributes = suppliers.selectExpr("supplier_id AS a", _MATCH_ATTRIBUTES_SQL).filter(
        "value <> ''"
    )
    shared_attributes = (
        attributes.groupBy("kind", "value")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_many_to_one(
        attributes, shared_attributes, ["kind", "value"], row_id="a"
    )
    components = connected_components(edges).toDF("supplier_id", "leader")
    groups = components.groupBy("leader").agg(
        F.min("supplier_id").alias("group_id"), F.count("*").alias("group_size")
    )
    members = join_many_to_one(components, groups, "leader", row_id="supplier_id")
    return suppliers.join(members, "supplier_id", "left").selectExpr(
        "supplier_id",
        "coalesce(group_id, supplier_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_similar_names(
    suppliers: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return all supplier pairs whose names are within an edit distance of two, ignoring case and punctuation."""
    normalized_names = suppliers.select(
        F.col("supplier_id").alias("id"), match_key("name").alias("text")
    )
    return find_similar_pairs(
        normalized_names.filter(F.length("text") >= min_length)
    ).toDF("supplier_a", "supplier_b", "distance")


@query
def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the supplier rows that are linked by shared names, emails or phones."""
    return group_linked_suppliers(read_table(spark, data_dir, SUPPLIER))


@query
def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier names that differ by a likely typo."""
    return find_similar_names(read_table(spark, data_dir, SUPPLIER))
