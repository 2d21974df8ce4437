"""Training corpus pipeline: quality filtering, near-duplicate removal, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has ``doc_id``, ``text`` and ``source`` and ``sf_dir`` is
the directory of input tables. Every stage but the last preserves its input columns, regardless of their names, and
every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.mixing import resample_sources
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.quality import drop_low_quality
from ledgerloom.llm.queries import SHARDS, read_table
from ledgerloom.llm.sharding import shuffle_into_shards
from ledgerloom.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (80% similarity on five-word shingles).

    Null or blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus at the same total size by downsampling large sources and upsampling small ones.

    Rows without a source are grouped as one source. Null texts have no tokens; sources with no tokens are not sampled.
    """
    return resample_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``shard``, ``slot`` and ``byte_offset`` columns. Null text is treated as empty.

    Rows are ordered by a seeded shuffle, which interleaves sources and spreads out copies of upsampled documents.
    """
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
