"""String normalization helpers. Empty strings are treated as missing values throughout the ledger."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"\p{L}\p{N}"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters and digits: ``CO.LTD`` becomes ``Co.Ltd``.

    Spark's ``initcap`` only treats spaces as word boundaries.
    """
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+"), 0
    )

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(f"^[{_WORD_CHARACTERS}]"), capitalized).otherwise(
            token
        )

    return F.array_join(F.transform(tokens, capitalize), "")


def match_key(name: Column | str) -> Column:
    """Uppercase a name and keep only letters and digits, so that formatting variants compare equal."""
    return F.regexp_replace(F.upper(name), f"[^{_WORD_CHARACTERS}]+", "")


def value_shape(text: Column | str) -> Column:
    """Return a value's format mask: ``9`` for each ASCII digit and ``A`` for each ASCII letter."""
    return F.translate(
        text, digits + ascii_letters, "9" * len(digits) + "A" * len(ascii_letters)
    )
