"""A durable journal that holds responses from paid services from arrival until they are committed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.sources.storage import Folder
from ledgerloom.sources.warehouse import Transaction, Warehouse

# Make each task's output visible on task commit instead of job commit.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class Journal:
    """An append-only Parquet directory in the warehouse that is not tracked by any commit pointer.

    A restarted job resumes the same journal by ``name``. The transaction that commits the processed entries also
    closes the journal, so the next job with that name starts with an empty one.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._mark = f"journals.{name}"
        self._number = warehouse.mark(self._mark, 0)
        self._folder = Folder(
            warehouse.spark, warehouse.path(f"journals/{name}/{self._number}")
        )
        self._folder.create()

    def append(self, df: DataFrame) -> None:
        """Append one file per partition of ``df``. Output from completed tasks is kept even if the job fails."""
        df.write.options(**_TASK_COMMIT_OPTIONS).parquet(
            self._folder.path, mode="append"
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read all entries written so far. Retried tasks may have written duplicates."""
        return self._spark.read.schema(schema).parquet(self._folder.path)

    def close(self, tx: Transaction) -> None:
        tx.new_marks[self._mark] = self._number + 1
