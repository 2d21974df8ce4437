"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ke li mo nu ra se ti vo wen dar fel gor han".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "İÇ ÉÈ ß 😀 中文",
    "x" * 70_000,
]


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    generated_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(generated_words))


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns or need quoting."""
    names = "key salt row words entry _key _salt _entry _Words _class _plan _leak _found _sums _results a.b".split()
    return df.withColumns({name: F.lit("mine") for name in (*names, *extra_names)})


def preserves_clashing_columns(result_df: DataFrame, source_df: DataFrame) -> bool:
    """Return whether all columns added by ``with_clashing_columns`` keep their values and positions."""
    clashing_cols = [
        F.col(f"`{name}`") for name in with_clashing_columns(source_df.select()).columns
    ]
    distinct_rows = (
        result_df.select(F.array_distinct(F.array(*clashing_cols))).distinct().collect()
    )
    return result_df.columns[: len(source_df.columns)] == source_df.columns and [
        row[0] for row in distinct_rows
    ] == [["mine"]]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
