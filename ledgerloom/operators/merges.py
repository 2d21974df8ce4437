"""Delete, replace and upsert operations. Each takes the target table's rows and returns its full new contents.

Key comparison is not null-safe, so a key containing a null never matches. Keys are passed as a ``Scope`` of known
size. A small key set is broadcast, so the merge does not shuffle the target. For a large key set, only the target
rows that pass its Bloom filter are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.scope import Scope


def delete_rows(
    target: DataFrame,
    scope: Scope | None,
    on: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return ``target`` without the rows that satisfy ``where`` and match a key in ``scope``.

    The join key ``on`` defaults to all columns of ``scope``. A ``scope`` or ``where`` of ``None`` matches every row.
    """
    predicate = F.lit(True) if where is None else where.eqNullSafe(True)
    if scope is None:
        return target.where(~predicate)
    on = on or scope.keys.columns
    delete_keys = scope.keys.selectExpr(*(f"{name} AS named_{name}" for name in on))
    keys_match = F.expr(" AND ".join(f"{name} = named_{name}" for name in on))
    if bloom := scope.bloom_filter(on):
        return bloom.others(target).unionByName(
            bloom.held(target).join(delete_keys, keys_match & predicate, "left_anti")
        )
    return target.join(
        F.broadcast(delete_keys) if scope.is_small else delete_keys,
        keys_match & predicate,
        "left_anti",
    )


def replace_rows(
    target: DataFrame,
    source: DataFrame,
    scope: Scope | None,
    on: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Apply ``delete_rows`` to ``target`` and append ``source``. A matched key with no source rows is just deleted."""
    return delete_rows(target, scope, on, where).unionByName(source)


def upsert_rows(target: DataFrame, source: Scope, on: list[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all rows that match on the key ``on`` and keeping the rest."""
    return replace_rows(target, source.keys, source, on)
