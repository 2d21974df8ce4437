"""Text parsing and normalization for counterparty labels, manually entered dates and amounts, and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import to_column
from ledgerloom.functions.money import MONEY

UNKNOWN = "Unknown"

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Turkish letters and their ASCII equivalents, used to normalize names for comparison.
TURKISH_LETTERS = "çğıİöşüÇĞÖŞÜ"
ASCII_EQUIVALENTS = "cgiiosucgosu"


def counterparty() -> Column:
    """Return a ledger line's counterparty: the first non-empty of customer name and description, or null."""
    return F.expr("coalesce(nullif(customer_name, ''), nullif(description, ''))")


def counterparty_label() -> Column:
    """Return the counterparty, defaulting to ``UNKNOWN`` for lines without one."""
    return F.coalesce(counterparty(), F.lit(UNKNOWN))


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def coalesce_text(text: Column | str, default: str = "") -> Column:
    return F.coalesce(text, F.lit(default))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(to_column(text), F.lit(""))


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    # A plain cast would also accept a bare year, padding, trailing text and year 0.
    return F.when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("date"))


def parse_date(text: Column | str) -> Column:
    """Parse the year-month-day before any ``T``, ignoring time and time zone. Invalid dates yield null."""
    return _parse_date_if_matches(
        F.substring_index(text, "T", 1), r"\d{4}-\d{1,2}-\d{1,2}"
    )


def parse_month(text: Column | str) -> Column:
    """Parse ``YYYY-MM`` or ``YYYY-MM-DD`` to the first day of the month. Any other input yields null."""
    return F.trunc(
        _parse_date_if_matches(to_column(text), r"\d{4}-\d{2}(-\d{2})?"), "month"
    )


def parse_amount(text: Column | str) -> Column:
    """Parse text as ``MONEY``, rounding half away from zero. Non-numeric or out-of-range input yields null."""
    trimmed = strip(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    # Handle extreme exponents as doubles: expanding 1e-999999999 as a decimal would stall the task.
    amount = F.when(magnitude < 1e-3, F.lit(0).cast(MONEY)).when(
        magnitude < 1e17, trimmed.try_cast(MONEY)
    )
    return F.when(
        trimmed.rlike(r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"), amount
    )


def file_slug(name: Column | str) -> Column:
    """Lowercase a name and replace each character other than a letter, number, underscore or hyphen with ``_``."""
    # Lowercase dotted and dotless capital I explicitly because `lower` treats them differently in a Turkish locale.
    normalized = F.regexp_replace(
        F.translate(name, "I", "i"), "İ", "i\N{COMBINING DOT ABOVE}"
    )
    return F.regexp_replace(F.lower(normalized), r"[^\p{L}\p{N}_-]", "_")


def name_form(name: Column | str) -> Column:
    """Normalize a name to lowercase ASCII letters and digits so that most spelling variants match."""
    return F.lower(
        F.regexp_replace(
            F.translate(name, TURKISH_LETTERS, ASCII_EQUIVALENTS), "[^A-Za-z0-9]", ""
        )
    )
