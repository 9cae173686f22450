"""Aggregation of a group's values into a delimited string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_list_agg(
    rows: DataFrame,
    by: Sequence[str],
    value_column: str,
    output_column: str,
    separator: str = "|",
) -> DataFrame:
    """Concatenate each group's sorted non-null values, keeping duplicates. The result is null if there are none.

    Duplicates are counted first and expanded at the end. Each group therefore collects only its distinct
    values, which never take more space than the output string.
    """
    value_counts = rows.groupBy(*by, value_column).count()
    entry_struct = F.when(
        F.isnotnull(value_column),
        F.struct(
            F.col(value_column).alias("text"),
            F.col("count").cast("int").alias("copies"),
        ),
    )
    segments = F.transform(
        F.sort_array(F.collect_list(entry_struct)),
        lambda entry: F.concat(
            entry.text,
            F.repeat(F.concat(F.lit(separator), entry.text), entry.copies - 1),
        ),
    )
    return value_counts.groupBy(*by).agg(
        F.when(F.count(value_column) > 0, F.array_join(segments, separator)).alias(
            output_column
        )
    )
