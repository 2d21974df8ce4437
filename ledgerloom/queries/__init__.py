"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``<table>.parquet`` for the tables in ``ledgerloom.tables`` and is never written to. Queries that
persist results write to the warehouse at ``out_dir``, by default a new directory under ``spark.checkpoint.dir``.
Reusing an ``out_dir`` resumes from its stored state.
"""

from datetime import datetime, timezone

AS_OF = datetime(2025, 4, 30, tzinfo=timezone.utc)
"""Default ``run_time`` for these queries, fixed so that results are reproducible."""
