"""Predefined corpus queries. Each runs one operator as in production, on tables read from a folder or passed in."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import quality
from ledgerloom.llm.decontamination import find_benchmark_leaks
from ledgerloom.llm.frames import text_of
from ledgerloom.llm.language_id import identify_languages, train_prototypes
from ledgerloom.llm.language_model import train_and_score
from ledgerloom.llm.main_text import extract_main_text
from ledgerloom.llm.manifest import LEAF_FIELDS, build_manifest, leaf_digest
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.multiproof import build_proofs, verify
from ledgerloom.llm.near_duplicates import find_near_duplicates
from ledgerloom.llm.periodic_runs import find_periodic_runs
from ledgerloom.llm.sharding import assign_shards, stored_size
from ledgerloom.llm.similarity import SimilarityConfig
from ledgerloom.llm.token_counts import apply_edits, count_tokens, load_vocabulary
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerloom.llm.url_lists import flag_blocked_urls
from ledgerloom.llm.words import ALNUM_TOKEN_PATTERN, count_words
from ledgerloom.sources.storage import Folder

SQL_FOLDER = Path(__file__).parent / "sql"
"""DuckDB equivalents of the queries that can be expressed in plain SQL."""

SHARDS = 16

_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. Small tables with few files are repartitioned to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    table = spark.read.parquet(path)
    is_small = (
        Folder(spark, path).size() < cores * _BYTES_PER_CORE
        and len(table.inputFiles()) < cores
    )
    return table.repartition(cores) if is_small else table


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether the checksum of ``doc_id`` assigns the row to ``fold``. Rows with a null id are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and whether it passes all standard rules."""
    counts = [
        quality.N_WORDS,
        quality.WORD_CHARS,
        quality.N_SYMBOLS,
        quality.N_DUP_LINES,
        quality.N_REPEAT_WORDS,
    ]
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.judge_quality(
        docs, report=[*counts, quality.TOO_SHORT, quality.REPETITIVE]
    )
    base_failed = F.expr("too_short OR repetitive AS base_failed")
    return evaluated.select(
        "doc_id", *(count.name for count in counts), base_failed, "kept"
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context-mixing models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(2, 7).alias("held_out")
    )
    return train_and_score(docs, ~F.col("held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_word"
    )


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with more balanced sources, repeating each at most four times."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_words", count_words(text_of("text"), ALNUM_TOKEN_PATTERN)
    )
    return find_benchmark_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(leaked_spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(leaked_items)) AS n_items",
        "sha2(array_join(leaked_items, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and an 85% similarity threshold."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition documents by id into sixteen shards of nearly equal byte size and return their positions."""
    checksum = F.crc32(text_of("text").cast("binary")).alias("text_crc32")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id", stored_size("text").alias("size"), checksum
    )
    sharded = assign_shards(
        manifest,
        SHARDS,
        order=[F.col("doc_id"), F.col("text_crc32")],
        size=F.col("size"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def classify_captured_urls(captures: DataFrame, history: DataFrame) -> DataFrame:
    """Check each captured page against the URL blocklist as of its fetch time."""
    return flag_blocked_urls(captures.select("page_id", "url", "fetched_at"), history)


def count_tokens_before_and_after_edits(
    docs: DataFrame, edits: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count before and after its edits, and the number of re-encoded characters."""
    vocabulary = load_vocabulary(vocabulary_path)
    counted = count_tokens(docs.select("doc_id", "text"), vocabulary).withColumnRenamed(
        "n_tokens", "n_tokens_before"
    )
    return apply_edits(counted, edits, vocabulary).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "reencoded_chars",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, 3)
    predictions = identify_languages(docs, train_prototypes(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its run with the most periods, and digests of its runs and collapsed text."""
    best_run_expr = "if(best IS NULL OR run.length * best.period > best.length * run.period, run, best)"
    lines = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    summary = find_periodic_runs(docs).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        f"aggregate(runs, get(runs, 0), (best, run) -> {best_run_expr}) AS most_periodic",
        f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )
    exponent = "1000 * most_periodic.length div most_periodic.period AS exponent_milli"
    return summary.selectExpr(
        "doc_id",
        "n_runs",
        "most_periodic.*",
        exponent,
        "runs_sha256",
        "collapsed_sha256",
    )


def audit_proofs(docs: DataFrame, presented_col: str) -> DataFrame:
    """Build a Merkle manifest of ``docs`` and verify each row's proof, using ``presented_col`` in place of its text."""
    presented_leaf = leaf_digest(
        *(presented_col if name == "text" else name for name in LEAF_FIELDS)
    )
    manifest = build_manifest(
        docs.withColumn("presented_leaf", presented_leaf), keep=["presented_leaf"]
    )
    siblings = F.flatten(
        F.transform("proof", lambda step: F.concat(step.left, step.right))
    )
    return verify(build_proofs(manifest), manifest.root, leaf="presented_leaf").select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
