"""Column expressions for parsing monetary amounts from feed text and casting totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schema import MONEY, MONEY_TOTAL

# Non-ASCII decimal digits, such as full-width and Arabic-Indic digits.
_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x10000))))


def clean_amount(text: Column | str) -> Column:
    """Parse the text's ASCII digits as a whole number. This is the amount that a load stores.

    Signs, decimal points and letters are dropped, not repaired, so ``-12.50`` becomes 1250. Returns 0
    if the text has no digits, and null if the number overflows the money type.
    """
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.concat_ws("", F.lit("0"), digits).try_cast("long").try_cast(MONEY)


def likely_amount(text: Column | str) -> Column:
    """Infer the intended amount, preserving sign and decimals and correcting o, I and S to 0, 1 and 5."""
    repaired = F.translate(text, "oIS, ", "015")
    return F.regexp_substr(repaired, F.lit(r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z")).cast(
        MONEY
    )


def in_plain_notation(text: Column | str) -> Column:
    """Strip currency symbols and Unicode spaces from amount text, and convert its digits to ASCII."""
    stripped = F.regexp_replace(text, r"[\p{Sc}\p{Z}]+", "")
    return F.translate(
        stripped,
        _NON_ASCII_DIGITS,
        "".join(str(int(digit)) for digit in _NON_ASCII_DIGITS),
    )


def is_damaged_amount(text: Column | str) -> Column:
    """Check for characters other than digits, commas and spaces, in which case cleaning may distort the amount."""
    return F.regexp_like(text, F.lit("[^0-9, ]"))


def as_total(amount: Column | str) -> Column:
    """Cast a monetary sum to ``MONEY_TOTAL``, replacing null (an empty sum) with 0."""
    return F.zeroifnull(amount).cast(MONEY_TOTAL)
