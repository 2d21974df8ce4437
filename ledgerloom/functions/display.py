"""Display formatting for numbers and dates. All rounding is half to even."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import to_column
from ledgerloom.functions.money import decimal_literal
from ledgerloom.functions.text import coalesce_text

LANGUAGES = ("tr", "en")
NOT_AVAILABLE = "N/A"
TIE_TOLERANCE = 1e-14

# Turkish month names in calendar order.
TURKISH_MONTHS = (
    "Ocak Şubat Mart Nisan Mayıs Haziran Temmuz Ağustos Eylül Ekim Kasım Aralık"
)


def fill(template: str, **values: Column | str) -> Column:
    """Substitute columns into the ``{name}`` fields of a ``str.format`` template. Nulls render as empty strings."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(values[field])
    return F.concat_ws("", *parts)


def month_label_tr(day: Column | str) -> Column:
    """Format a date as its Turkish month name and year, e.g. ``Eylül 2022``."""
    return F.concat_ws(
        " ",
        F.element_at(F.split(F.lit(TURKISH_MONTHS), " "), F.month(day)),
        F.year(day),
    )


def format_amount(amount: Column | str) -> Column:
    """Format the absolute amount as ``1.5M TL``, ``82k TL`` or ``500 TL``. The unit is chosen before rounding."""
    abs_amount = F.abs(amount)
    return (
        F.when(
            abs_amount >= 1_000_000,
            F.concat(
                F.bround(abs_amount * decimal_literal(0.000001), 1), F.lit("M TL")
            ),
        )
        .when(
            abs_amount >= 1_000,
            F.concat(F.bround(abs_amount * decimal_literal(0.001), 0), F.lit("k TL")),
        )
        .otherwise(F.concat(F.bround(abs_amount, 0), F.lit(" TL")))
    )


def format_value(value: Column | str) -> Column:
    """Format a KPI value for a table cell, using a dash for null or 0."""
    return F.when(to_column(value) != 0, format_amount(value)).otherwise("-")


def round_half_even(number: Column | str, places: int) -> Column:
    """Round a double half to even, compensating for floating-point error and normalizing negative zero.

    A computed value may be a few bits off an exact tie. Rounding it with a small upward and a small downward offset,
    then averaging, restores the tie and leaves every other scaled value at its nearest integer.
    """
    number, scale = to_column(number), 10.0**places
    upper, lower = (
        F.rint(number * (scale + sign * scale * TIE_TOLERANCE)) for sign in (1, -1)
    )
    return F.rint((upper + lower) / 2) / scale + 0.0


def round_for_display(number: Column | str, places: int = 1) -> Column:
    """Round a percentage or score for display, returning null if the input is exactly 0."""
    return F.when(to_column(number) != 0, round_half_even(number, places))


def share_percent(share: Column | str) -> Column:
    """Convert a share between 0 and 1 to a percentage with one decimal place."""
    return round_half_even(to_column(share) * 100, 1)


def format_fixed_point(
    number: Column | str, places: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a double with exactly ``places`` decimals and no exponent. Null renders as ``N/A``."""
    rounded = round_half_even(number, places).cast(f"decimal(38,{places})")
    return coalesce_text(F.concat(F.lit(prefix), rounded, F.lit(suffix)), NOT_AVAILABLE)
