"""Analyze load history using the migration and error logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.joins import union_all
from orderloom.operators.ordered import (
    last_preceding,
    with_running_aggregates,
    total_before,
)
from orderloom.plans.audit_log import LOAD_FAILED, LOAD_SUCCEEDED
from orderloom.schema import ERROR_LOG, MIGRATION_LOG
from orderloom.sources.tables import read_table


def find_outages(migration_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed loads and the time until the next success.

    Runs are grouped by the count of preceding successes, which a streak's failures share with the success that ends it.
    """
    succeeded = F.col("message") == LOAD_SUCCEEDED
    timestamp = F.col("migration_timestamp")
    runs = migration_log.filter(
        succeeded | F.col("message").startswith(LOAD_FAILED)
    ).drop("exception_message")
    return (
        with_running_aggregates(
            runs,
            order=["migration_timestamp", "m_log_id"],
            streak=total_before(succeeded.cast("int")),
        )
        .groupBy("streak")
        .agg(
            F.min(F.struct(timestamp, "m_log_id", "message")).alias("first"),
            F.count_if(~succeeded).alias("failure_count"),
            F.max(F.when(succeeded, timestamp)).alias("recovered_at"),
        )
        .filter("failure_count > 0")
        .selectExpr(
            "first.m_log_id AS first_log_id",
            "first.migration_timestamp AS started_at",
            "first.message AS first_message",
            "failure_count",
            "recovered_at",
            "CAST(recovered_at - first.migration_timestamp AS BIGINT) AS outage_seconds",
        )
    )


def match_errors_to_runs(
    error_log: DataFrame,
    migration_log: DataFrame,
    tolerance: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Match each error to the latest load that ended at or before it, if there is one within ``tolerance``.

    This left as-of join unions both logs into one timeline, so each error is compared with at most one run.
    """
    runs = migration_log.selectExpr(
        "migration_timestamp AS at",
        "false AS is_error",
        "m_log_id AS id",
        "struct(migration_timestamp, m_log_id, message) AS run",
    )
    errors = error_log.selectExpr(
        "error_timestamp AS at", "true AS is_error", "e_log_id AS id", "error_message"
    )
    timeline = with_running_aggregates(
        union_all([runs, errors]),
        order=["at", "is_error", "id"],
        latest=last_preceding("run"),
    )
    is_recent = F.expr("at - latest.migration_timestamp") <= F.lit(tolerance)
    return (
        timeline.filter("is_error")
        .withColumn("run", F.when(is_recent, F.col("latest")))
        .selectExpr(
            "id AS e_log_id",
            "error_message",
            "run.m_log_id",
            "run.message AS run_message",
            "CAST(at - run.migration_timestamp AS BIGINT) AS seconds_after",
        )
    )


@query
def migration_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of failed loads and how long recovery took."""
    return find_outages(read_table(spark, data_dir, MIGRATION_LOG))


@query
def errors_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged error to the latest load that ended up to an hour before it."""
    return match_errors_to_runs(
        read_table(spark, data_dir, ERROR_LOG),
        read_table(spark, data_dir, MIGRATION_LOG),
    )
