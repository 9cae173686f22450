"""Report formatting for dates, amounts, phones and counts. Numbers that overflow their field are shown as ``#``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null

AMOUNT_WIDTH = 14
AMOUNT_LIMIT = 100_000_000
PHONE_WIDTH = 10
PHONE_DIGITS = 8


def format_period(date: Column | str) -> Column:
    """Format a date like ``JAN-2022``."""
    return F.upper(F.date_format(date, "MMM-yyyy"))


def format_long_date(date: Column | str) -> Column:
    """Format a date like ``March     05, 2022``, padding the month to the length of the longest month name."""
    return F.concat(
        F.rpad(F.date_format(date, "MMMM"), len("September"), " "),
        F.date_format(date, " dd, yyyy"),
    )


def format_amount(amount: Column | str) -> Column:
    """Format an amount like ``1,234.50``, right-aligned."""
    formatted = F.lpad(F.format_number(amount, 2), AMOUNT_WIDTH, " ")
    return F.when(F.abs(amount) >= AMOUNT_LIMIT, "#" * AMOUNT_WIDTH).otherwise(
        formatted
    )


def format_plain_amount(amount: Column | str) -> Column:
    """Format an amount like ``1234`` or ``-0.50``, with no thousands separators and no decimals for whole amounts."""
    return F.replace(F.concat(amount, F.lit("")), F.lit(".00"))


def format_phone(phone: Column | str) -> Column:
    """Format a phone number like ``555-0123``, right-aligned without leading zeros. Return null unless all digits."""
    digits = empty_to_null(F.regexp_extract(phone, r"\A(?=[0-9]+\z)0*([0-9]+)", 1))
    formatted = F.lpad(
        F.regexp_replace(digits, r"(?<=[0-9])(?=[0-9]{4}\z)", "-"), PHONE_WIDTH, " "
    )
    return F.when(F.length(digits) > PHONE_DIGITS, "#" * PHONE_WIDTH).otherwise(
        formatted
    )


def format_count(count: Column, width: int) -> Column:
    """Format a count as an unpadded string of at most ``width`` characters."""
    return F.when(count >= 10**width, "#" * width).otherwise(count.cast("string"))


def action_for(invoice_status: Column) -> Column:
    """Map a line's invoice status to an action label for the accounts team."""
    return (
        F.when(F.isnull(invoice_status), "To verify")
        .when(invoice_status == "Pending", "To follow up")
        .otherwise("OK")
    )
