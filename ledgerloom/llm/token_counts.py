"""Maintain exact token counts incrementally as a corpus is edited, without re-tokenizing it in full.

``count_tokens`` builds a small segment tree per document to store alongside its text. ``apply_edits`` takes that
table and a log of edits, such as redactions or corrections, and returns it with updated texts, trees and counts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import Lookup, unused_column_name, text_of
from ledgerloom.llm.segment_tree import PRE_TOKEN, SegmentTree
from ledgerloom.session import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256

_SPARSE_FRACTION = 0.1
"""An edit log affecting more than this fraction of documents scales with the corpus, so always use a shuffle join."""

_MAX_SPLIT_LENGTH = 100_000
_TREE_FIELDS = {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}


def load_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    lines = (
        (Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _make_token_counter(ranks: Broadcast) -> Callable[[str], int]:
    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
        )
        return encoding.encode_ordinary

    def count_segment_tokens(segment: str) -> int:
        if len(segment) <= _MAX_SPLIT_LENGTH:
            return len(get_encoder(PRE_TOKEN)(segment))
        # Pre-tokenize here because tiktoken's splitter overflows its stack on very long runs of whitespace.
        return sum(
            len(get_encoder("(?s).+")(pre_token[0]))
            for pre_token in regex.finditer(PRE_TOKEN, segment)
        )

    return count_segment_tokens


def _decoded(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace")


def _segment_tree_struct(sums: Column, text: Column) -> Column:
    return F.struct(
        sums.chars.alias("chars"),
        sums.tokens.alias("tokens"),
        F.xxhash64(text).alias("text_hash"),
    )


def _tree_columns(tree: Column) -> dict[str, Column]:
    return {"segment_tree": tree, "n_tokens": tree.tokens[1].cast("long")}


def count_tokens(
    docs: DataFrame,
    vocabulary: dict[bytes, int],
    *,
    segment_chars: int = SEGMENT_CHARS,
    text: str = "text",
) -> DataFrame:
    """Add a ``segment_tree`` column and its root token count, ``n_tokens``. Special tokens count as ordinary text."""
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("chars array<int>, tokens array<int>")
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = _make_token_counter(ranks)
        for texts in batches:
            trees = (
                SegmentTree.of(_decoded(raw_text), token_counter, segment_chars)
                for raw_text in texts
            )
            yield pa.array(
                [(tree.chars, tree.tokens) for tree in trees], pa.struct(_TREE_FIELDS)
            )

    sums_col = unused_column_name(docs, "sums")
    counted_df = docs.withColumn(sums_col, build_trees(text_of(text).cast("binary")))
    return counted_df.withColumns(
        _tree_columns(_segment_tree_struct(F.col(sums_col), text_of(text)))
    ).drop(sums_col)


def _apply_edit_scripts(
    docs: DataFrame,
    scripts: Lookup,
    ranks: Broadcast,
    segment_chars: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Join each document to its edit script (the ``edits`` array) by ID and apply it.

    Only texts with edits or a missing or stale tree are sent to Python workers.
    """

    @F.arrow_udf("text string, encoded long, chars array<int>, tokens array<int>")
    def edit_documents(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        token_counter = _make_token_counter(ranks)

        def apply_script(
            raw_text: pa.Scalar, stored_tree: pa.Scalar, script: pa.Scalar
        ) -> tuple | None:
            if not raw_text.is_valid:
                return None
            if stored_tree.is_valid:
                sums = stored_tree["chars"].as_py(), stored_tree["tokens"].as_py()
                tree = SegmentTree(
                    _decoded(raw_text), *sums, token_counter, segment_chars
                )
            else:
                tree = SegmentTree.of(_decoded(raw_text), token_counter, segment_chars)
            for edit in script.as_py() or ():
                tree.replace(edit["start"], edit["deleted"], edit["inserted"])
            return tree.text, tree.encoded, tree.chars, tree.tokens

        result_type = pa.struct(
            {"text": pa.string(), "encoded": pa.int64(), **_TREE_FIELDS}
        )
        return (
            pa.array(list(map(apply_script, *columns)), result_type)
            for columns in batches
        )

    script_col = unused_column_name(docs, "script")
    result_col = unused_column_name(docs, "edited")
    script = F.col(script_col)
    result = F.col(result_col)
    valid_tree = F.when(
        F.col("segment_tree.text_hash") == F.xxhash64(text_of(text)),
        F.col("segment_tree"),
    )
    joined_df = scripts.attach(docs, F.col(doc_id), script_col, F.col(text))
    needs_update = script.isNotNull() | valid_tree.isNull()
    inputs = (
        F.when(needs_update, text_of(text).cast("binary")),
        F.when(script.isNotNull(), valid_tree),
        script.edits,
    )
    joined_df = joined_df.withColumn(result_col, edit_documents(*inputs))
    output_cols = {
        text: F.when(script.isNull(), F.col(text)).otherwise(result.text),
        "reencoded_chars": F.col("reencoded_chars") + F.zeroifnull(result.encoded),
        **_tree_columns(
            F.when(result.isNull(), F.col("segment_tree")).otherwise(
                _segment_tree_struct(result, result.text)
            )
        ),
    }
    return joined_df.withColumns(output_cols).drop(script_col, result_col)


def apply_edits(
    counted_df: DataFrame,
    edits_df: DataFrame,
    vocabulary: dict[bytes, int],
    *,
    segment_chars: int = SEGMENT_CHARS,
    edits_per_pass: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply ``edits_df (doc_id, sequence, start, deleted, inserted)`` to documents that have a ``segment_tree``.

    Each edit replaces ``deleted`` code points at the zero-based offset ``start`` with ``inserted``. Offsets refer to
    the text after all preceding edits. Edits are ordered by ``sequence`` (nulls first), with ties broken by the other
    columns. Ranges are clamped to the text. A null ``start`` means the end of the text, a null ``deleted`` means 0, and
    a null ``inserted`` means an empty string. Edits are deduplicated and applied to all rows with a matching ID; those
    with a null or unmatched ID are ignored.

    ``reencoded_chars`` reports how many characters were re-tokenized, which covers the full text if its tree is null or
    stale. Only those texts and edited ones are sent to Python workers, so a sparse log is cheap when trees are stored.
    Each pass loads at most ``edits_per_pass`` edits per document, so longer histories take more passes.
    """
    normalized_df = edits_df.select(
        F.col(doc_id).alias("key"),
        "sequence",
        F.coalesce(F.col("start").cast("long"), F.lit(1 << 62)).alias("start"),
        F.zeroifnull(F.col("deleted").cast("long")).alias("deleted"),
        text_of("inserted").alias("inserted"),
    )
    edit = F.struct("sequence", "start", "deleted", "inserted")
    index = F.row_number().over(Window.partitionBy("key").orderBy(edit)) - 1
    batched_df = (
        normalized_df.where("key IS NOT NULL")
        .distinct()
        .withColumn("turn", F.floor(index / edits_per_pass))
    )
    sorted_edits = F.sort_array(F.collect_list(edit)).alias("edits")
    scripts_df = materialize(
        batched_df.groupBy("key", "turn").agg(sorted_edits), "edits"
    )

    ranks = counted_df.sparkSession.sparkContext.broadcast(vocabulary)
    docs = counted_df.withColumn("reencoded_chars", F.lit(0).cast("long"))
    doc_count = counted_df.count()
    for batch_id in range(1 + (scripts_df.agg(F.max("turn")).first()[0] or 0)):
        batch = scripts_df.where(F.col("turn") == batch_id).drop("turn")
        batch = Lookup(
            batch,
            is_stored=True,
            may_broadcast=batch.count() <= _SPARSE_FRACTION * doc_count,
        )
        docs = _apply_edit_scripts(
            materialize(docs, "edited") if batch_id else docs,
            batch,
            ranks,
            segment_chars,
            doc_id,
            text,
        )
    return docs
