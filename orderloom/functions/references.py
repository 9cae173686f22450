"""Order reference parsing: ``PO123`` is an order's header and ``PO123-4`` is its fourth line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null


def parent_ref(order_ref: Column | str) -> Column:
    """Extract the parent order reference: the first non-empty hyphen-delimited segment."""
    return empty_to_null(F.substring_index(F.ltrim(order_ref, F.lit("-")), "-", 1))


def line_number(order_ref: Column | str) -> Column:
    """Extract the line number (1 to 9 digits after the last hyphen) as an int, or return null."""
    return empty_to_null(F.regexp_extract(order_ref, r"- *([0-9]{1,9}) *\z", 1)).cast(
        "int"
    )


def whole_number(text: Column | str) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a long, or return null."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,18}\z")).cast("long")


def order_number(order_ref: Column | str) -> Column:
    """Extract the number after a reference's two-character prefix: ``PO007`` becomes 7."""
    return whole_number(F.substr(order_ref, F.lit(3)))
