"""Export documents as named text files or JSON Lines for consumers outside Spark."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

FILES_PER_TASK = 1000
"""Each small file costs a storage request, so tasks are sized by file count rather than bytes."""


def write_json_lines(df: DataFrame, json_col: str, output_dir: str) -> None:
    """Write the JSON strings in ``json_col``, one per line, to ``output_dir``, which must not exist yet."""
    df.select(json_col).write.text(output_dir)


def _to_arrow_path(path: str) -> str:
    path = re.sub("^s3a:", "s3:", re.sub("^file:(//)?", "", path))
    return path if "://" in path else os.path.abspath(path)


def write_text_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's ``text`` as a UTF-8 file at its relative ``path`` under ``output_dir``, from the executors.

    Spark's writers do not support custom file names, so this uses Arrow file systems (local or mounted paths, HDFS,
    S3, GCS, Azure). Each write is atomic and overwrites any existing file, so task retries are idempotent. A failed
    write does not affect other files; its ``path`` and ``error`` are returned.
    """
    output_uri = _to_arrow_path(output_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(output_uri)
        for batch in batches:
            failures = []
            for path, text in zip(batch["path"].to_pylist(), batch["text"]):
                target_path = f"{root}/{path}"
                parent_dir = target_path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
                try:
                    file_system.create_dir(parent_dir)
                    with file_system.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(text.as_buffer())
                    file_system.move(temp_path, target_path)
                except (OSError, pa.ArrowException) as exc:
                    failures.append({"path": path, "error": str(exc)})
                    with suppress(OSError, pa.ArrowException):
                        file_system.delete_file(temp_path)
            if failures:
                yield pa.RecordBatch.from_pylist(failures)

    return materialize(
        files.select("path", "text").mapInArrow(
            write_batches, "path string, error string"
        ),
        "unwritten-files",
    )


def report_path() -> Column:
    """Build a report's ``path``. Each company gets its own directory, as same-named companies share file names."""
    parts = (F.url_encode("company_id"), "edition", "file_name")
    return F.format_string("company_id=%s/edition=%d/%s", *parts).alias("path")


def export_markdown(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write each report's ``markdown`` to its ``report_path`` under ``output_dir`` and return the failed writes."""
    files = reports.select(report_path(), F.col("markdown").alias("text"))
    return write_text_files(
        files.repartition(reports.count() // FILES_PER_TASK + 1, "path"), output_dir
    )
