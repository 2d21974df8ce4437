"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import to_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
"""Type for report and ledger totals, wide enough not to overflow regardless of line count."""


def decimal_literal(number: float) -> Column:
    """Convert a float such as 0.8 to an exact decimal literal rather than its binary approximation."""
    return F.expr(f"{Decimal(str(number)):f}BD")


def total(amount: Column | str) -> Column:
    """Sum amounts as ``MONEY``. Overflow yields null so that one out-of-range ledger does not fail the others."""
    return F.sum(amount).try_cast(MONEY)


def to_money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY``, returning 0 for null input and null on overflow."""
    return F.coalesce(amount, F.lit(0)).try_cast(MONEY)


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (to_column(amount) * 100).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts, returning a double, or null if ``denominator`` is 0.

    Integer cents are exactly representable as doubles, so a single division gives the double nearest to the true
    quotient. This preserves quotients that fall exactly on a rounding tie.
    """
    return F.try_divide(
        (to_column(numerator) * 100).cast("double"),
        (to_column(denominator) * 100).cast("double"),
    )


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the change as a percentage of ``abs(base)``, so an increase is positive even from a negative base."""
    return ratio((to_column(value) - to_column(base)) * 100, F.abs(base))
