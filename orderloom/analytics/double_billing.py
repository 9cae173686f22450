"""Detect possible duplicate billing: a supplier billing the same goods and amount on another invoice.

Duplicates are counted without generating pairs. A line's duplicate count is the number of earlier matching
lines in the lookback window, minus those on its own invoice. Matching lines are aggregated per *cell*: one
day within one block of the sorted rows. Each window partition holds either the rows of one cell (bounded by
the block size) or the cells of one charge (bounded by the number of days plus the number of blocks).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.catalog import query
from orderloom.operators.joins import filter_multi_value_groups
from orderloom.operators.ordered import BLOCK_COLUMN, range_partition
from orderloom.reports.facts import join_billed_lines_to_orders
from orderloom.session import checkpoint
from orderloom.sources.tables import Ledger, read_ledger

DUPLICATE_WINDOW_DAYS = 30

# Lines that match on these columns belong to the same *charge*.
_DUPLICATE_MATCH_COLUMNS = ("supplier_id", "invoice_amount", "order_line_description")
_CELL_KEY = ("charge", "day", BLOCK_COLUMN)


def _count_lines_in_earlier_cells(
    partition_cols: Sequence[str], lookback_days: int
) -> Column:
    """Sum ``lines`` over the preceding cells in the window partition that are at most ``lookback_days`` old."""
    window = Window.partitionBy(*partition_cols)
    preceding_window = window.orderBy("day", BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expired_window = window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, -lookback_days - 1
    )
    return F.zeroifnull(F.sum("lines").over(preceding_window)) - F.zeroifnull(
        F.sum("lines").over(expired_window)
    )


def _first_duplicate_candidates(
    invoice_cells: DataFrame, lookback_days: int
) -> DataFrame:
    """Collect the sorted candidates (``openers``) for a line's earliest duplicate, per charge and day.

    Each day in the lookback window adds at most two: its first line, and its first line on a different invoice.
    """
    lookback_window = (
        Window.partitionBy("charge").orderBy("day").rangeBetween(-lookback_days, 0)
    )
    return (
        invoice_cells.groupBy("charge", "day", "invoice")
        .agg(F.min("id").alias("id"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("charge", "day").orderBy("id")),
        )
        .filter("place <= 2")
        .withColumn(
            "openers",
            F.collect_list(F.struct("day", "id", "invoice")).over(lookback_window),
        )
        .filter("place = 1")
        .select("charge", "day", F.sort_array("openers").alias("openers"))
    )


def find_double_billing(
    ledger: Ledger, lookback_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Return invoice lines that have earlier duplicates within ``lookback_days``, with the count and earliest match."""
    positive_lines = join_billed_lines_to_orders(ledger).filter("invoice_amount > 0")
    lines = positive_lines.selectExpr(
        *_DUPLICATE_MATCH_COLUMNS,
        "unix_date(invoice_date) AS day",
        "invoice_line_id AS id",
        "invoice_reference AS invoice"
    )
    lines = filter_multi_value_groups(
        lines, _DUPLICATE_MATCH_COLUMNS, "invoice", row_id="id"
    ).withColumnRenamed("group_id", "charge")
    lines = checkpoint(
        range_partition(lines.drop("order_line_description"), "charge", "day", "id")
    )

    invoice_cells = lines.groupBy(*_CELL_KEY, "invoice").agg(
        F.count("*").alias("lines"), F.min("id").alias("id")
    )
    cells = (
        invoice_cells.groupBy(*_CELL_KEY)
        .agg(F.sum("lines").alias("lines"))
        .select(
            *_CELL_KEY,
            _count_lines_in_earlier_cells(["charge"], lookback_days).alias("all_before")
        )
        .join(
            _first_duplicate_candidates(invoice_cells, lookback_days), ["charge", "day"]
        )
    )
    same_invoice_count = _count_lines_in_earlier_cells(
        ["charge", "invoice"], lookback_days
    ).alias("own_before")
    row_numbers = {
        "place": F.row_number().over(Window.partitionBy(*_CELL_KEY).orderBy("id")),
        "own_place": F.row_number().over(
            Window.partitionBy(*_CELL_KEY, "invoice").orderBy("id")
        ),
    }
    return (
        lines.withColumns(row_numbers)
        .join(cells, list(_CELL_KEY))
        .join(
            invoice_cells.select(*_CELL_KEY, "invoice", same_invoice_count),
            [*_CELL_KEY, "invoice"],
        )
        .selectExpr(
            "id AS invoice_line_id",
            "supplier_id",
            "invoice_amount",
            "(all_before + place) - (own_before + own_place) AS earlier_twins",
            "get(filter(openers, opener -> opener.invoice <> invoice), 0).id AS first_twin_id",
        )
        .filter("earlier_twins > 0")
    )


@query
def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag goods and amounts that a supplier already billed on another invoice in the previous 30 days."""
    return find_double_billing(read_ledger(spark, data_dir))
