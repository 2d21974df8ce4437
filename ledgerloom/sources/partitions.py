"""Map a set of keys to table partitions and build a filter for partition pruning."""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from ledgerloom.operators.scope import Scope
from ledgerloom.tables import Table

MIN_BUCKETS, MAX_BUCKETS = 8, 4096
BUCKET_BYTES = 1 << 30


def compute_bucket_count(ledger_bytes: int) -> int:
    """Return the company bucket count that gives about 1 GiB of ledger per bucket, clamped to the allowed range."""
    return min(max(ledger_bytes // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)


class PartitionFilter(NamedTuple):
    """A filter for partitions whose ``names`` columns equal a tuple in ``values``. Empty ``names`` matches all."""

    names: list[str]
    values: set[tuple[int, ...]]

    @classmethod
    def of(cls, table: Table, scope: Scope | None, num_buckets: int) -> PartitionFilter:
        """Filter on the partition columns derivable from ``scope``. Bucket count and date range bound its size."""
        partition_cols = [
            column
            for column in table.partitions
            if scope and column.source in scope.keys.columns
        ]
        values = (
            scope.distinct_values(
                *(column.sql(num_buckets) for column in partition_cols)
            )
            if partition_cols
            else {()}
        )
        return cls([column.name for column in partition_cols], values)

    @property
    def condition(self) -> str:
        """The filter as a SQL predicate, such as ``year = 2024 AND bucket IN (3, 5)``."""
        if not self.names:
            return "true"
        predicates = []
        for prefix, group in groupby(sorted(self.values), lambda values: values[:-1]):
            in_clause = f"{self.names[-1]} IN ({', '.join(str(values[-1]) for values in group)})"
            predicates.append(
                " AND ".join(
                    [
                        *(
                            f"{name} = {value}"
                            for name, value in zip(self.names, prefix)
                        ),
                        in_clause,
                    ]
                )
            )
        return " OR ".join(predicates) or "false"

    def include(self, partition_path: str) -> bool:
        """Return whether a Spark partition path, such as ``year=2024/bucket=3``, matches this filter."""
        partition_spec = dict(
            segment.split("=") for segment in partition_path.split("/")
        )
        return tuple(int(partition_spec[name]) for name in self.names) in self.values
