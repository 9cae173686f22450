"""Fixed-width text reports, written in parallel as part files whose names preserve the line order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.parallelism import shuffle_partitions

# The separator below every report's header row.
SEPARATOR_LINE = "-" * 149
# Spark pads part numbers to five digits. Beyond this limit, file names no longer sort in partition order.
MAX_FILES = 100_000
# Tasks roll over to a new file after this many lines, so each file is small enough to read with wholetext.
LINES_PER_FILE = 200_000


@dataclass(frozen=True)
class Cell:
    """A report field, padded or truncated to ``width`` characters. Without a width, the full value is shown."""

    column: str
    title: str
    width: int | None = None
    right_aligned: bool = False


@dataclass(frozen=True)
class Layout:
    """A report's fields, separators and null placeholder."""

    cells: Sequence[Cell]
    separator: str
    title_separator: str
    missing: str

    @property
    def title(self) -> str:
        """The report's header row."""
        headers = (
            cell.title.ljust(cell.width or 0)[: cell.width] for cell in self.cells
        )
        return self.title_separator.join(headers)

    def line(self, **overrides: Column) -> Column:
        """Format a row as one line of text, converting line breaks to spaces. ``overrides`` replace columns by name."""
        fields = (
            self._field(cell, overrides.get(cell.column, cell.column))
            for cell in self.cells
        )
        return F.concat_ws(self.separator, *fields)

    def split_at(self, column: str) -> tuple[Layout, Layout]:
        """Split into two layouts, with the second starting at ``column``."""
        split_index = [cell.column for cell in self.cells].index(column)
        return replace(self, cells=self.cells[:split_index]), replace(
            self, cells=self.cells[split_index:]
        )

    def text_of(self, value: Column | str) -> Column:
        """Cast a value to string, replacing null with the ``missing`` placeholder."""
        return F.coalesce(
            (F.col(value) if isinstance(value, str) else value).cast("string"),
            F.lit(self.missing),
        )

    def _field(self, cell: Cell, value: Column | str) -> Column:
        text = F.replace(
            F.replace(self.text_of(value), F.lit("\r"), F.lit(" ")),
            F.lit("\n"),
            F.lit(" "),
        )
        if cell.width is None:
            return text
        # Use a full-width pad string, since a single space would be copied once per padding character.
        return (F.lpad if cell.right_aligned else F.rpad)(
            text, cell.width, " " * cell.width
        )


def write_report(
    rows: DataFrame,
    layout: Layout,
    order: Sequence[Column | str],
    path: str,
    *,
    line: Column | None = None,
    section: Column | int = 0,
) -> None:
    """Write the header, a separator line and the sorted rows to a new folder.

    Rows that tie on ``order`` go to the same partition, so its last key should be nearly unique to avoid skew.

    Spark evaluates the final stage of ``rows`` twice, first to sample the range partition boundaries. Put expensive
    formatting in ``line``, which overrides ``layout.line()`` and is evaluated once, after the sort.

    ``section`` is a non-negative sort prefix that must be non-decreasing when rows are sorted by ``order``. Higher
    cardinality speeds up the sort, since the remaining keys are compared only when prefixes tie.
    """
    header_df = rows.sparkSession.range(2, numPartitions=1).select(
        F.expr("id - 2 AS _section"),
        F.when(F.col("id") == 0, layout.title)
        .otherwise(SEPARATOR_LINE)
        .alias("_heading"),
    )
    report_df = rows.withColumn("_section", F.lit(section)).unionByName(
        header_df, allowMissingColumns=True
    )
    sort_keys = ["_section", *order]
    num_partitions_args = [MAX_FILES] if shuffle_partitions(rows) > MAX_FILES else []
    sorted_df = report_df.repartitionByRange(
        *num_partitions_args, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    line_text = F.coalesce("_heading", layout.line() if line is None else line)
    sorted_df.select(line_text).write.option("maxRecordsPerFile", LINES_PER_FILE).text(
        path
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``line_no`` (1-based) and ``line_text``.

    Lines are numbered within each file, then offset by the cumulative line count of the preceding files. Only
    the line counts are shuffled, and the offsets are broadcast if there are at most ``MAX_FILES`` files.
    """
    line_counts = (
        spark.read.text(path, lineSep="\n").groupBy("_metadata.file_name").count()
    )
    # File names contain the partition number, the job ID and a per-task file counter that can exceed three digits.
    file_order_window = Window.orderBy(
        F.substring_index("file_name", "-", 2), F.length("file_name"), "file_name"
    )
    offsets = line_counts.withColumn(
        "offset", F.sum("count").over(file_order_window) - F.col("count")
    )
    files = spark.read.text(path, wholetext=True).select("value", "_metadata.file_name")
    return (
        files.join(
            F.broadcast(offsets) if len(files.inputFiles()) <= MAX_FILES else offsets,
            "file_name",
        )
        .select(
            "offset",
            "count",
            F.posexplode(F.split("value", "\n")).alias("position", "line_text"),
        )
        .filter("position < count")
        .selectExpr("offset + position + 1 AS line_no", "line_text")
    )
