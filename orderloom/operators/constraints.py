"""Integrity constraints for tables that have no database to enforce them.

Row-level rules produce one string column, ``problems``, such as ``name:missing,address:too_long``. It is null
for valid rows, cheap to carry through a pipeline, and human-readable in logs and quarantine tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import ForeignKey
from orderloom.schema import Field


@dataclass(frozen=True)
class Rule:
    """Validation rule that reports ``problem`` for ``column_name`` when the SQL condition ``broken_when`` is true."""

    column_name: str
    problem: str
    broken_when: str


def not_null_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build rules that flag nulls in required columns as ``missing``."""
    return [
        Rule(field.name, "missing", f"{field.name} IS NULL")
        for field in fields
        if field.required
    ]


def length_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build rules that flag strings exceeding their field's UTF-8 byte limit as ``too_long``."""
    bounded_fields = [field for field in fields if field.max_bytes]
    return [
        Rule(field.name, "too_long", f"octet_length({field.name}) > {field.max_bytes}")
        for field in bounded_fields
    ]


def text_rules(field: Field, reported_as: str | None = None) -> list[Rule]:
    """Build the not-null and length rules for a field, optionally reported under its name in the source."""
    rules = not_null_rules([field]) + length_rules([field])
    return [
        Rule(reported_as or field.name, rule.problem, rule.broken_when)
        for rule in rules
    ]


def parseable_rule(column: str, reported_as: str | None = None) -> Rule:
    """Build a rule that flags a column as ``invalid`` when parsing it from a string returned null."""
    return Rule(reported_as or column, "invalid", f"{column} IS NULL")


def lookup_rules(reported_as: str) -> list[Rule]:
    """Build rules for ``resolve_natural_key`` output: ``unknown`` for no match, ``ambiguous`` for multiple."""
    return [
        Rule(reported_as, "unknown", "match_count = 0"),
        Rule(reported_as, "ambiguous", "match_count > 1"),
    ]


def conditional_rules(condition: str, rules: Iterable[Rule]) -> list[Rule]:
    """Restrict the rules to rows that satisfy a SQL condition."""
    return [
        Rule(rule.column_name, rule.problem, f"({condition}) AND ({rule.broken_when})")
        for rule in rules
    ]


def validate_rows(rows: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Evaluate all rules in one pass and set the ``problems`` column."""
    violation_exprs = ", ".join(
        f"if({rule.broken_when}, '{rule.column_name}:{rule.problem}', NULL)"
        for rule in rules
    )
    return rows.withColumn(
        "problems", F.expr(f"nullif(concat_ws(',', {violation_exprs}), '')")
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``problems`` column."""
    return validated_df.filter("problems IS NULL").drop("problems")


def bad_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that violate at least one rule."""
    return validated_df.filter("problems IS NOT NULL")


def explode_problems(validated_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per rule violation, with the key columns, ``column_name`` and ``problem``."""
    violations = validated_df.select(
        *keys, F.explode(F.split("problems", ",")).alias("found")
    )
    return violations.select(
        *keys,
        F.substring_index("found", ":", 1).alias("column_name"),
        F.substring_index("found", ":", -1).alias("problem"),
    )


@dataclass(frozen=True)
class ValidationFailure:
    """Reason a load was rejected: the invalid row count, and the first invalid row's business key and problems."""

    bad_row_count: int
    key: str
    problems: str


def summarise_invalid_rows(
    validated_df: DataFrame, business_key: str, order: str | None = None
) -> DataFrame:
    """Return one row of ``ValidationFailure`` fields. The first invalid row is chosen by ``order``, or else by key."""
    row_details = F.struct(F.coalesce(business_key, F.lit("")).alias("key"), "problems")
    summary = bad_rows(validated_df).agg(
        F.count("*").alias("bad_row_count"),
        F.min_by(row_details, order or row_details).alias("first"),
    )
    return summary.select("bad_row_count", "first.*")


def find_validation_failure(
    validated_df: DataFrame, business_key: str, order: str | None = None
) -> ValidationFailure | None:
    """Return a ``ValidationFailure`` describing the invalid rows, or None if all rows are valid."""
    failure = ValidationFailure(
        *summarise_invalid_rows(validated_df, business_key, order).first()
    )
    return failure if failure.bad_row_count else None


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, each with its ``count``."""
    return rows.groupBy(key).count().filter(F.isnull(key) | (F.col("count") > 1))


class BrokenKeyError(ValueError):
    """Raised when an input's key column contains a null or duplicate value."""


def require_unique_key(rows: DataFrame, key: str) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``BrokenKeyError`` if ``key`` has null or duplicate values."""
    if violation := find_key_violations(rows, key).first():
        raise BrokenKeyError(
            f"{key} must be unique and not null, but is {violation[key]} on {violation['count']} row(s)"
        )
    return rows


def find_orphans(
    children: DataFrame, parents: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent."""
    return ForeignKey(children, key, row_id).join_parents(
        children.filter(F.isnotnull(key)), parents.select(key), "left_anti"
    )
