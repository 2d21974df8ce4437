"""Partitioned, copy-on-write Parquet tables, committed atomically by publishing a single pointer file.

Tables are partitioned by a hash bucket of the company, so a job for a few companies reads and writes only their
buckets. Each change applies a merge from ``operators.merges`` to the partitions containing its keys and rewrites them.
The pointer is a manifest of every table's folders: readers never see a partial write, and a failed job leaves the
tables unchanged.

Files are never overwritten or deleted, so a DataFrame always reflects the snapshot it was read from. Each table must
have only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import merges
from ledgerloom.operators.scope import Scope
from ledgerloom.session import (
    COMPRESSION,
    TASK_BYTES,
    configure_task_size,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from ledgerloom.sources.partitions import PartitionFilter, compute_bucket_count
from ledgerloom.sources.storage import Folder
from ledgerloom.tables import BUCKET, LEDGER_LINES, Table, all_tables

MAX_FILES_PER_TASK = 16
"""Above this bucket count, writing one file per bucket from every task costs readers more than a one-time shuffle."""

_publish_lock = threading.Lock()


class Store(ABC):
    """Read access to tables: a ``Warehouse`` at its latest commit, or a ``Transaction`` with its staged writes."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark, self.warehouse = spark, warehouse

    @abstractmethod
    def folders(self, table: Table) -> list[str] | None:
        """Return the seed's full path and the written folders' relative paths, or ``None`` if the table is missing."""

    @abstractmethod
    def mark(self, name: str, default: int | None = None) -> int | None:
        """Return a high-water mark committed with the tables, such as a stream's last batch id."""

    def has(self, table: Table) -> bool:
        return self.folders(table) is not None

    def is_seeded(self, table: Table) -> bool:
        """Return whether any of the table's rows are still in the seed rather than in its partitions."""
        return not all(map(_is_write_folder, self.folders(table) or []))

    def read(self, table: Table, scope: Scope | None = None) -> DataFrame:
        """Read the whole table, or only the partitions containing the keys of ``scope``."""
        return self._scan(table, self.folders(table) or [], scope)

    def lookup(
        self, table: Table, scope: Scope | None, on: list[str] | None = None
    ) -> DataFrame:
        """Return only the rows matching ``scope`` on the join keys ``on`` (default: all). No scope matches all rows."""
        return (
            scope.keep(self.read(table, scope), on)
            if scope and self.folders(table)
            else self.read(table)
        )

    def _scan(
        self, table: Table, folders: list[str], scope: Scope | None = None
    ) -> DataFrame:
        scans = [
            self.spark.read.schema(table.schema).parquet(seed)
            for seed in folders
            if not _is_write_folder(seed)
        ]
        if write_folders := list(filter(_is_write_folder, folders)):
            root = self.warehouse.path(f"tables/{table.name}")
            reader = self.spark.read.schema(table.schema).option("basePath", root)
            partition_filter = PartitionFilter.of(table, scope, self.warehouse.buckets)
            scans.append(
                reader.parquet(*(f"{root}/{folder}" for folder in write_folders)).where(
                    partition_filter.condition
                )
            )
        if not scans:
            return self.spark.range(1).select().to(table.schema).limit(0)
        return reduce(
            DataFrame.union, (scan.selectExpr(*table.columns) for scan in scans)
        )


class Warehouse(Store):
    """Tables stored under ``root``, or in a lazily allocated scratch folder if no root is given.

    A table that has never been written is read from ``<seed>/<name>.parquet`` if that exists, and is empty otherwise.
    The seed is read-only. It is treated as a single partition covering all keys, so the first merge copies it.

    The number of company ``buckets`` is fixed at the first commit, and by default is derived from the size of the seed
    ledger. Use ``rebucketed`` to change it as the warehouse grows.

    Opening a large ledger reduces the session's task size; see ``session.configure_task_size``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        seed: str | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, self)
        self._root = Folder(spark, root) if root else None
        self._seed = Folder(spark, seed) if seed else None
        self._last_pointer = {
            "number": 0,
            "buckets": buckets,
            "tables": {},
            "marks": {},
        }
        if self._seed and not self._seed.exists():
            raise FileNotFoundError(f"No folder of tables at {seed}")
        if buckets is not None and (buckets < 1 or buckets != self.buckets):
            raise ValueError(
                f"Cannot use {buckets} buckets: it must be positive and only rebucketing changes it"
            )
        configure_task_size(spark, self.ledger_bytes)

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> Warehouse:
        """Open a warehouse seeded from ``data_dir``. Writes go to ``out_dir``, or else to temporary scratch storage."""
        return cls(spark, out_dir, seed=data_dir)

    @cached_property
    def buckets(self) -> int:
        return self._pointer()["buckets"] or compute_bucket_count(self.ledger_bytes)

    @cached_property
    def ledger_bytes(self) -> int:
        """Approximate ledger size in bytes: the seed plus every write folder that still holds current lines."""
        paths = {
            (
                self.path(f"tables/{LEDGER_LINES.name}/{folder.partition('/')[0]}")
                if _is_write_folder(folder)
                else folder
            )
            for folder in self.folders(LEDGER_LINES) or []
        }
        return sum(Folder(self.spark, path).size() for path in paths)

    def path(self, name: str) -> str:
        """Return a path under the warehouse root. Also used for non-table artifacts such as exports and models."""
        return f"{self._writable_root().path}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique folder path under ``path(name)``."""
        return self.path(f"{name}/{uuid.uuid4().hex}")

    def folders(self, table: Table) -> list[str] | None:
        committed_folders = self._pointer()["tables"]
        return (
            committed_folders[table.name]
            if table.name in committed_folders
            else self._seeds(table) or None
        )

    def mark(self, name: str, default: int | None = None) -> int | None:
        return self._pointer()["marks"].get(name, default)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them atomically when the block exits. Nothing is committed if it raises."""
        self._writable_root()
        transaction = Transaction(self)
        yield transaction
        if transaction.new_folders or transaction.new_marks:
            self._publish(transaction.new_folders, transaction.new_marks)

    def rebucketed(self, buckets: int) -> Warehouse:
        """Repartition all bucketed tables with a new bucket count and return the warehouse to use afterwards.

        Row contents are unchanged. Rebucketing fails if another job commits concurrently, and instances opened with
        the old count fail on their next use, so no data is lost or looked up in the wrong bucket.
        """
        if buckets < 1:
            raise ValueError("The number of buckets must be positive")
        self._writable_root()
        self._pointer()
        new_warehouse = copy.copy(self)
        new_warehouse.buckets = buckets
        tx = Transaction(new_warehouse)
        bucketed_tables = [
            table
            for table in all_tables()
            if BUCKET in table.partitions and tx.folders(table)
        ]
        run_concurrently(
            self.spark,
            *(partial(tx.replace, table, tx.read(table)) for table in bucketed_tables),
        )
        new_warehouse._publish(tx.new_folders, tx.new_marks)
        return new_warehouse

    def write_folder(self, table: Table, df: DataFrame, path: str) -> None:
        """Write rows of ``table`` to a new folder, with each file sorted by company.

        Rows are first rebalanced by partition, which splits large partitions across tasks. This shuffle only serves to
        avoid small files, so it is skipped for a large ledger with few buckets. Each task then writes one file per
        partition it has rows for, so rewriting a partition does not multiply its file count.
        """
        partition_cols = [column.name for column in table.partitions]
        if partition_cols:
            df = df.selectExpr(
                "*", *(column.sql(self.buckets) for column in table.partitions)
            )
            sort_cols = [
                name for name in ("company_id", "month") if name in table.columns
            ]
            has_few_buckets = (
                BUCKET in table.partitions and self.buckets <= MAX_FILES_PER_TASK
            )
            if not (has_few_buckets and self.ledger_bytes > TASK_BYTES):
                df = df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        df.write.parquet(path, partitionBy=partition_cols, compression=COMPRESSION)

    def _seeds(self, table: Table) -> list[str]:
        name = f"{table.name}.parquet"
        return (
            [f"{self._seed.path}/{name}"]
            if self._seed and self._seed.exists(name)
            else []
        )

    def _writable_root(self) -> Folder:
        self._root = self._root or Folder(
            self.spark, new_scratch_path(self.spark, "warehouse")
        )
        return self._root

    def _pointer(self) -> dict:
        """Return the latest pointer. Versions are contiguous, so after the first listing only the next is probed."""
        if not self._root:
            return self._last_pointer
        pointer = self._last_pointer
        version = pointer["number"] or len(self._root.find("pointers", "*.json"))
        while self._root.exists(_pointer_name(version + 1)):
            version += 1
        if version != pointer["number"]:
            pointer = json.loads(self._root.read_text(_pointer_name(version)))
            if "buckets" in vars(self) and pointer["buckets"] != self.buckets:
                raise RuntimeError(
                    f"Another job has published with {pointer['buckets']} buckets; start again"
                )
            self._last_pointer = pointer
        return pointer

    def _publish(self, tables: dict[str, list[str]], marks: dict[str, int]) -> None:
        with _publish_lock:
            previous = self._pointer()
            pointer = {"number": previous["number"] + 1, "buckets": self.buckets}
            payload = json.dumps(
                pointer
                | {
                    "tables": previous["tables"] | tables,
                    "marks": previous["marks"] | marks,
                }
            )
            self._root.publish_text(
                _pointer_name(pointer["number"]),
                payload,
                f"drafts/{uuid.uuid4().hex}.json",
            )


class Transaction(Store):
    """Staged writes to any number of tables, committed atomically by a single pointer.

    Writes are synchronous. Appends, and merges into different tables, may run in parallel via ``run_concurrently``.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse)
        self.new_folders: dict[str, list[str]] = {}
        self.new_marks: dict[str, int] = {}
        self._written: dict[Table, DataFrame] = {}
        self._listing = threading.Lock()

    def folders(self, table: Table) -> list[str] | None:
        return (
            self.new_folders[table.name]
            if table.name in self.new_folders
            else self.warehouse.folders(table)
        )

    def mark(self, name: str, default: int | None = None) -> int | None:
        return (
            self.new_marks[name]
            if name in self.new_marks
            else self.warehouse.mark(name, default)
        )

    def written(self, table: Table) -> DataFrame:
        """Return only the rows written to ``table`` by this transaction's last append or upsert."""
        return self._written[table] if table in self._written else self._scan(table, [])

    def highest(self, table: Table, id_column: str) -> int:
        """Return the high-water mark of one of the table's ``ids``, or 0. Only seed data ever requires a scan."""
        if self.mark(f"{table.name}.{id_column}") is None and self.has(table):
            self._mark_ids(table, self.read(table))
        return self.mark(f"{table.name}.{id_column}", 0)

    def append(self, table: Table, df: DataFrame) -> None:
        self._written[table] = self._scan(
            table, self._write(table, _conform_to_schema(table, df), set())
        )

    def upsert(self, table: Table, df: DataFrame, on: list[str] | None = None) -> None:
        """Upsert ``df``, replacing existing rows that match on the merge keys ``on`` (default: the table's key).

        Rows are matched only within their own partition. To move a row between partitions, delete it and append it.
        """
        if not self.folders(table):
            self.append(table, df)
            return
        source = self._written[table] = materialize(
            _conform_to_schema(table, df), table.name
        )
        scope = Scope(source)
        if (
            PartitionFilter.of(table, scope, self.warehouse.buckets).values
            and scope.size
        ):
            self.merge(
                table,
                lambda target: merges.upsert_rows(target, scope, on or table.key),
                scope,
            )

    def delete(
        self, table: Table, keys: Scope | DataFrame, on: list[str] | None = None
    ) -> None:
        """Delete the rows matching ``keys`` on the join keys ``on`` (default: all columns of ``keys``)."""
        if self.folders(table):
            scope = _as_scope(keys)
            if self._touched(table, scope) and scope.size:
                self.merge(
                    table, lambda target: merges.delete_rows(target, scope, on), scope
                )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        scope: Scope | DataFrame | None = None,
        on: list[str] | None = None,
        where: Column | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, or only the rows that match ``scope`` and satisfy ``where``."""
        source = _conform_to_schema(table, df)
        scope = _as_scope(scope) if scope is not None and self.folders(table) else None
        self.merge(
            table,
            lambda target: merges.replace_rows(target, source, scope, on, where),
            scope,
        )

    def clear(self, table: Table) -> None:
        self.new_folders[table.name] = []

    def merge(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        scope: Scope | None = None,
    ) -> None:
        """Apply ``transform`` to the partitions containing the keys of ``scope`` (default: all) and rewrite them."""
        self._write(
            table, transform(self.read(table, scope)), self._touched(table, scope)
        )

    def _touched(self, table: Table, scope: Scope | None) -> set[str]:
        partition_filter = PartitionFilter.of(table, scope, self.warehouse.buckets)
        return {
            folder
            for folder in self.folders(table) or []
            if not _is_write_folder(folder) or partition_filter.include(folder)
        }

    def _write(
        self, table: Table, df: DataFrame, replaced_folders: set[str]
    ) -> list[str]:
        """Write ``df`` to new folders that supersede ``replaced_folders``, and return the new folders."""
        root = Folder(self.spark, self.warehouse.path(f"tables/{table.name}"))
        name = f"write=w{uuid.uuid4().hex}"
        self.warehouse.write_folder(table, df, f"{root.path}/{name}")
        added_folders = root.find(
            name, *(f"{column.name}=*" for column in table.partitions)
        )
        with self._listing:
            self.new_folders[table.name] = (
                sorted(set(self.folders(table) or []) - replaced_folders)
                + added_folders
            )
        if table.ids and added_folders:
            has_high_water_mark = self.mark(f"{table.name}.{table.ids[0]}") is not None
            self._mark_ids(
                table,
                (
                    self._scan(table, added_folders)
                    if has_high_water_mark
                    else self.read(table)
                ),
            )
        return added_folders

    def _mark_ids(self, table: Table, df: DataFrame) -> None:
        for id_column, max_id in zip(table.ids, df.agg(*map(F.max, table.ids)).first()):
            name = f"{table.name}.{id_column}"
            self.new_marks[name] = max(max_id or 0, self.mark(name, 0))


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    if missing := set(table.columns) - set(df.columns):
        raise ValueError(f"Rows for {table.name} lack the columns {sorted(missing)}")
    return df.to(table.schema)


def _as_scope(keys: Scope | DataFrame) -> Scope:
    return keys if isinstance(keys, Scope) else Scope.of(keys, keys.columns)


def _pointer_name(version: int) -> str:
    return f"pointers/{version:012d}.json"


def _is_write_folder(folder: str) -> bool:
    return folder.startswith("write=")
