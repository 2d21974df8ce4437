"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT = ["fingerprint_high", "fingerprint_low"]


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for use as a top-level column that downstream filters read without recomputing it.

    Predicate pushdown inlines a column's full expression into every filter on it. For an expensive or long expression
    that duplicates work and can make the generated code too large for the JVM to compile. A generator blocks this.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. Inside a lambda, Spark would re-evaluate it per reference."""
    return F.transform(F.array(expr), func)[0]


def fingerprint(*col_names: str) -> list[Column]:
    """Return the two ``FINGERPRINT`` columns, which form a fixed-size 128-bit hash of the given columns.

    The hash is null-safe: null equals null and differs from every other value. Even among a trillion distinct values,
    the probability of any collision is about one in 10^15.
    """
    hash_inputs = [expr for name in col_names for expr in (f"{name} IS NULL", name)]
    orderings = (hash_inputs, hash_inputs[::-1])
    return [
        F.expr(f"xxhash64({', '.join(ordering)}) AS {name}")
        for ordering, name in zip(orderings, FINGERPRINT)
    ]
