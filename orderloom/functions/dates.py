"""Column expressions for parsing mixed-format dates from feed text.

Trying ``to_date`` with a dozen patterns incurs an exception for each failed parse. Instead, the formats are compiled
into one regular expression that matches only valid dates and rewrites them to a canonical format. This is also compact
enough to stay within whole-stage code generation.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted formats in order of precedence, as Spark datetime patterns. "-" matches any separator.
DATE_FORMATS = (
    "yyyy-M-d",
    "M-d-yyyy",
    "d-MMM-yyyy",
    "d-MMMM-yyyy",
    "d-M-yyyy",
    "M-d-yy",
    "d-MMM-yy",
    "d-M-yy",
    "yyyyMMdd",
    "MMddyyyy",
    "ddMMMyyyy",
    "ddMMyyyy",
)
MONTH_FIRST_FORMATS = ("M-d-yyyy", "M-d-yy", "MMddyyyy")
DAY_FIRST_FORMATS = ("d-M-yyyy", "d-M-yy", "ddMMyyyy")

_PRIMARY_FORMAT = "d-MMM-yyyy"
_FIELD = re.compile("y+|M+|d+")
_MONTHS = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()
_SEPARATOR = "[^0-9A-Z]++"
# Century for two-digit years. It is prepended to every input so that "yy" formats can capture it.
_CENTURY = "20"
_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = {
    "yyyy": f"(?:..(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)",
    "yy": _MULTIPLE_OF_FOUR,
}


def _months_pattern(field: str, months: Sequence[int]) -> str:
    if len(field) > 2:
        return "|".join(
            _MONTHS[month - 1][: 3 if field == "MMM" else None] for month in months
        )
    return "|".join(
        f"0?{month}" if field == "M" and month < 10 else f"{month:02}"
        for month in months
    )


def _capture_pattern(field: str) -> str:
    """Build a regex with one capture group for a date field. For month names, it captures the first three letters."""
    if len(field) > 2 and field[0] == "M":
        return f"(?=(?:{_months_pattern(field, range(1, 13))})(?![A-Z]))(...)[A-Z]*+"
    single_digit = "0?[1-9]" if len(field) == 1 else "0[1-9]"
    year = "(?!0000)[0-9]{4}" if field == "yyyy" else "[0-9]{2}"
    return (
        "("
        + {
            "y": year,
            "M": f"1[0-2]|{single_digit}",
            "d": f"[12][0-9]|3[01]|{single_digit}",
        }[field[0]]
        + ")"
    )


def _format_pattern(date_format: str) -> str:
    """Build a regex matching the century prefix and a valid date in this format, with a capture group per field."""
    fields = {field[0]: field for field in _FIELD.findall(date_format)}

    def build_pattern(**patterns: str) -> str:
        parts = date_format.split("-")
        return _SEPARATOR.join(
            _FIELD.sub(lambda match: f"(?:{patterns[match[0][0]]})", part)
            for part in parts
        )

    year = f"[0-9]{{{len(fields['y'])}}}"
    february = _months_pattern(fields["M"], [2])
    invalid_patterns = (
        build_pattern(y=year, M=_months_pattern(fields["M"], [4, 6, 9, 11]), d="31"),
        build_pattern(y=year, M=february, d="3[01]"),
        build_pattern(y=f"(?!{_LEAP_YEAR[fields['y']]}){year}", M=february, d="29"),
    )
    century = f"({_CENTURY})" if fields["y"] == "yy" else _CENTURY
    date_pattern = build_pattern(
        **{letter: _capture_pattern(field) for letter, field in fields.items()}
    )
    return rf"{century} *+(?!(?:{'|'.join(invalid_patterns)}) *+\z){date_pattern} *+\z"


def _build_rewrite_rule(formats: Sequence[str]) -> tuple[str, str]:
    """Return a regex that tries the formats in order, and a replacement that rewrites the match as year-month-day."""
    group_letters = []
    for date_format in formats:
        fields = _FIELD.findall(date_format)
        group_letters += ["y"] * ("yy" in fields) + [field[0] for field in fields]
    # Capture groups of unmatched formats are empty, so all backreferences for a field can be concatenated.
    parts = (
        "".join(
            f"${group}"
            for group, group_letter in enumerate(group_letters, 1)
            if group_letter == letter
        )
        for letter in "yMd"
    )
    return rf"(?is)\A(?:{'|'.join(map(_format_pattern, formats))})", "-".join(parts)


def _parse_primary_format_sql(text_sql: str) -> str:
    """Build SQL that parses dates exactly like ``14-MAR-2023``, else null. No other format matches such text."""
    day, month_name, year = (
        f"substr({text_sql}, {span})" for span in ("1, 2", "4, 3", "8, 4")
    )
    month = f"find_in_set({month_name}, '{','.join(month[:3] for month in _MONTHS)}')"
    is_primary_format = (
        rf"{text_sql} RLIKE r'\A[0-9]{{2}}-[A-Z]{{3}}-(?!0000)[0-9]{{4}}\z'"
    )
    return f"if({is_primary_format}, try_cast(concat_ws('-', {year}, string({month}), {day}) AS DATE), NULL)"


def _parse_formats_sql(text_sql: str, formats: Sequence[str]) -> str:
    """Build SQL that parses a date with the first matching format. Numeric and month-name formats never overlap."""
    prefixed = f"concat('{_CENTURY}', {text_sql})"
    parse_exprs = (
        [_parse_primary_format_sql(text_sql)] if _PRIMARY_FORMAT in formats else []
    )
    if numeric_formats := [fmt for fmt in formats if "MMM" not in fmt]:
        pattern, replacement = _build_rewrite_rule(numeric_formats)
        parse_exprs.append(
            f"try_cast(regexp_replace({prefixed}, r'{pattern}?.*', '{replacement}') AS DATE)"
        )
    if month_name_formats := [fmt for fmt in formats if "MMM" in fmt]:
        pattern, replacement = _build_rewrite_rule(month_name_formats)
        parsed = f"date(to_timestamp_ntz(regexp_replace({prefixed}, r'{pattern}.*', '{replacement}'), 'yyyy-MMM-d'))"
        parse_exprs.append(f"if({prefixed} RLIKE r'{pattern}', {parsed}, NULL)")
    return f"coalesce({', '.join(parse_exprs)})"


def normalize_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the column with the first format that fully matches and yields a valid date, or return null.

    Leading and trailing spaces are ignored. Any other run of characters that are not ASCII letters or digits
    counts as one separator.
    """
    return F.expr(_parse_formats_sql(f"`{column}`", formats))


def create_sql_function(spark: SparkSession) -> None:
    """Register ``normalize_date(text)`` as a temporary Spark SQL function in this session."""
    body = _parse_formats_sql("raw_text", DATE_FORMATS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION normalize_date(raw_text STRING) RETURNS DATE RETURN {body}"
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ISO date such as ``2022-03-09``, or return null."""
    return F.try_to_date(
        F.regexp_substr(text, F.lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")),
        "yyyy-MM-dd",
    )


def day_first_date(column: str) -> Column:
    """Parse the column as a date, excluding the month-first formats.

    Where the result differs from ``normalize_date``, the text is ambiguous and was parsed month-first there.
    """
    return normalize_date(
        column, [fmt for fmt in DATE_FORMATS if fmt not in MONTH_FIRST_FORMATS]
    )


def month_of(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def epoch_micros(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to microseconds since the Unix epoch, regardless of session time zone."""
    elapsed = F.col(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")
