"""CSV feeds: strict parsing of raw records, and reading and writing of feed files."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null
from orderloom.operators.ordered import count_preceding, with_running_aggregates
from orderloom.schema import FEED, FEED_TEXT_BYTES, FEED_TEXT_COLUMNS
from orderloom.sources.tables import conform_to_schema

# Matches one field and its trailing comma, anchored at the end of the previous match. A field is
# quoted (with embedded quotes doubled), unquoted (not starting with a quote), or empty.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so limit their size.
_RECORDS_PER_FILE = 1_000_000
# With the default nullValue, Spark's reader also converts a quoted empty string to null.
_UNUSED_NULL_MARKER = uuid.uuid4().hex


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``record_text`` into the 17 feed columns and add an ``outcome`` column.

    The outcome is ``malformed`` for invalid quoting or a wrong field count, ``too_long`` for a field
    that exceeds the staging table's limit, and otherwise ``landed``. The feed columns are null unless
    the outcome is ``landed``. Spark's CSV parser is not used because it silently repairs invalid quoting.
    """
    raw_fields = F.col("_raw_fields")
    fields = F.col("_fields")
    is_fully_parsed = F.octet_length(F.array_join(raw_fields, ",")) == F.octet_length(
        "record_text"
    )
    outcome = (
        F.when(
            (F.size(raw_fields) != len(FEED_TEXT_COLUMNS)) | ~is_fully_parsed,
            "malformed",
        )
        .when(F.octet_length("record_text") <= FEED_TEXT_BYTES, "landed")
        .when(
            F.exists(fields, lambda field: F.octet_length(field) > FEED_TEXT_BYTES),
            "too_long",
        )
        .otherwise("landed")
    )
    return (
        records.withColumn(
            "_raw_fields",
            F.regexp_extract_all(
                F.concat("record_text", F.lit(",")), F.lit(_FIELD_PATTERN)
            ),
        )
        .withColumn("_fields", F.transform(raw_fields, _unquote))
        .withColumn("outcome", outcome)
        .withColumn("_fields", F.when(F.col("outcome") == "landed", fields))
        .withColumns(
            {
                name: empty_to_null(F.get(fields, index))
                for index, name in enumerate(FEED_TEXT_COLUMNS)
            }
        )
        .drop("_raw_fields", "_fields")
    )


def write_feed_files(feed: DataFrame, path: str) -> None:
    """Write the 17 feed columns to a new folder of CSV files, each with a header row.

    Values are quoted only when needed. Null is written as an empty field and an empty string as ``""``.
    """
    writer = feed.select(*FEED_TEXT_COLUMNS).write
    writer.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_feed_files(
    spark: SparkSession, path: str, line_separator: str | None = "\n"
) -> DataFrame:
    """Read the 17 feed columns from CSV files, failing on a header mismatch or a malformed record.

    With ``line_separator=None`` the line ending is detected per file.
    """
    return (
        spark.read.schema(", ".join(f"{name} string" for name in FEED_TEXT_COLUMNS))
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=_UNUSED_NULL_MARKER)
        .csv(path, mode="FAILFAST", enforceSchema=False, lineSep=line_separator)
    )


def read_as_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into the feed schema, assigning ``src_seq`` by file path, then by position within the file."""
    records = read_feed_files(spark, path, line_separator=None)
    indexed_df = records.select(
        "*", "_metadata.file_path", F.monotonically_increasing_id().alias("position")
    )
    sequenced_df = with_running_aggregates(
        indexed_df, order=["file_path", "position"], src_seq=count_preceding()
    )
    return conform_to_schema(sequenced_df.withColumn("sent_at", F.lit(None)), FEED)
