"""Column expressions for cleaning supplier addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null

# The feed's placeholder for a missing address component.
_ADDRESS_PLACEHOLDER = " -,"
# Matches one phone number in a list delimited by commas, periods or backslashes.
_PHONE_PATTERN = r"[^,.\\]+"


def clean_address(address: Column | str) -> Column:
    """Remove placeholders for missing address components, returning null if the result is empty."""
    return empty_to_null(F.replace(address, F.lit(_ADDRESS_PLACEHOLDER)))


def phone_numbers(text: Column | str) -> tuple[Column, Column]:
    """Extract the first two phone numbers from a delimited list, removing spaces but keeping mistyped letters."""
    numbers = F.regexp_extract_all(
        F.replace(text, F.lit(" ")), F.lit(_PHONE_PATTERN), 0
    )
    return F.get(numbers, 0), F.get(numbers, 1)
