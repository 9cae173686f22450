"""Append-only audit tables: the migration log (one row per load) and the error log (one per unexpected error).

Write failures go to the Python logger, so that they neither fail a completed load nor mask the original error.
"""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from orderloom.schema import ERROR_LOG, MIGRATION_LOG, Table
from orderloom.sources.warehouse import Warehouse

# Monitoring matches on the exact text of these messages, including trailing spaces.
LOAD_SUCCEEDED = "Migration Succeeded"
LOAD_FAILED = "Migration Failed"
STAGE_FAILED = "Migration Failed, Error occurred at {place} {key:.50}"
REPORT_FAILED = "Display Error "
NO_SECOND_HIGHEST_ORDER = "Display Error => No data found for the second highest order"
LOGGING_FAILED = {
    MIGRATION_LOG: "Migration logging failed: ",
    ERROR_LOG: "Error logging failed: ",
}

_logger = logging.getLogger(__name__)


def log_migration(
    warehouse: Warehouse, message: str, details: str | None = None
) -> None:
    """Record the outcome of a load in the migration log."""
    _append(warehouse, MIGRATION_LOG, message, details)


def log_error(
    warehouse: Warehouse, message: str, cause: Exception | str | None = None
) -> None:
    """Record an error in the error log."""
    details = (
        f"{type(cause).__name__}: {cause}" if isinstance(cause, Exception) else cause
    )
    _append(warehouse, ERROR_LOG, message, details)


def _append(
    warehouse: Warehouse, log_table: Table, message: str, details: str | None
) -> None:
    if details is not None:
        details = details.encode(errors="replace")[
            : log_table["exception_message"].max_bytes
        ].decode(errors="ignore")
    next_id = F.greatest(F.max(log_table.key), F.lit(0)) + 1
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    try:
        with warehouse.change() as txn:
            entry_df = txn.read(log_table).agg(
                next_id, now_utc, F.lit(message), F.lit(details)
            )
            txn.append({log_table: entry_df.toDF(*log_table.columns)})
    except Exception as exc:
        _logger.warning(
            "%s%s (the lost entry: %r)", LOGGING_FAILED[log_table], exc, message
        )
