"""Landing zone for report files: one JSON payload per file, with the delivery metadata encoded in the file name.

The name format is ``<delivery id>_<period start>_<period end>_<received>_<company id>.json``, for example
``17_2025-02-01_2025-02-28_1740993300000000_acme.json``. The received timestamp is in microseconds since the Unix epoch,
and the company id is URL-encoded. Subdirectories are read recursively and may have any layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_file_name() -> Column:
    """Build the landing file name that a sender uses for a ``report_deliveries`` row."""
    received_micros = F.unix_micros("received_at")
    stem = F.concat_ws(
        "_",
        "delivery_id",
        "period_start",
        "period_end",
        received_micros,
        F.url_encode("company_id"),
    )
    return F.concat(stem, F.lit(".json"))


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each ``.json`` file under ``landing_dir`` as one ``report_deliveries`` row, with its ``size_bytes``.

    Malformed files never fail the scan. Unparseable name fields and non-UTF-8 bodies become null, so these files are
    rejected downstream like any other invalid delivery. A file without an id gets a negative one hashed from its path.
    """
    files = (
        spark.read.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(recursiveFileLookup="true", pathGlobFilter="*.json")
        .load(landing_dir)
        .withColumn(
            "parts", F.split(F.regexp_extract("path", r"([^/]*)\.json$", 1), "_", 5)
        )
    )
    delivery_id, period_start, period_end, received_micros, company_id = (
        F.get("parts", index) for index in range(5)
    )
    fallback_id = F.xxhash64("path").bitwiseOR(F.lit(-(2**63)))
    return files.select(
        F.coalesce(delivery_id.try_cast("bigint"), fallback_id).alias("delivery_id"),
        F.try_url_decode(company_id).alias("company_id"),
        period_start.try_cast("date").alias("period_start"),
        period_end.try_cast("date").alias("period_end"),
        F.lit(False).alias("force_refresh"),
        F.lit("file").alias("channel"),
        F.coalesce(
            F.timestamp_micros(received_micros.try_cast("bigint")), "modificationTime"
        ).alias("received_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        F.col("length").alias("size_bytes"),
    )
