"""Finding benchmark passages in training documents by winnowing, in built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every run of k words and keeps the least hash of each w hashes
in a row. Two texts that share k + w - 1 words therefore share a fingerprint, though only about 2 / (w + 1) of the
positions are kept. Documents' fingerprints are joined to the benchmark's. Each hit is extended to the benchmark windows
that could lie around it, and those are compared word for word, so the result is exact.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A benchmark item has a window at
every ``window`` words in a row. A shorter item is one window, and an item without words has none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import evaluate_once, bind_once
from ledgerloom.llm.frames import Lookup, content_key, unused_column_name, text_of
from ledgerloom.llm.words import (
    ALNUM_TOKEN_PATTERN,
    find_words,
    lower_ascii,
    ngram_hash,
    ngram_first_elements,
)
from ledgerloom.session import materialize

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints of ``gram`` words, chosen so that every run of ``guarantee`` words holds one.

    A fingerprint is one long, the hash above the position, so the least of several is the leftmost least hash.
    """

    guarantee: int
    gram: int

    def picks(self, words: Column) -> Column:
        """The fingerprint of each run of ``guarantee`` words, in the order of the runs."""
        choices = self.guarantee - self.gram + 1

        def placed_hash(_: Column, start: Column) -> Column:
            return (
                ngram_hash(words, start, self.gram)
                .bitwiseAND(~_POSITION_MASK)
                .bitwiseOR(start.cast("long"))
            )

        def least_of_runs(grams: Column) -> Column:
            def least(first: Column, start: Column) -> Column:
                return F.least(
                    first, *(grams[start + step] for step in range(1, choices))
                )

            return F.transform(ngram_first_elements(grams, choices), least)

        grams = F.transform(ngram_first_elements(words, self.gram), placed_hash)
        return grams if choices == 1 else bind_once(grams, least_of_runs)


def extract_bare_words(text: str) -> Column:
    return find_words(lower_ascii(text_of(text)), ALNUM_TOKEN_PATTERN)


def _unpack_fingerprint(pick: Column) -> dict[str, Column]:
    return {
        "hash": F.shiftright(pick, _POSITION_BITS),
        "position": pick.bitwiseAND(_POSITION_MASK).cast("int"),
    }


def _prepare_benchmark_items(
    benchmark: DataFrame, window: int, item_id: str, text: str
) -> DataFrame:
    """Items with the ``length`` of their windows and the ``guarantee`` that finds those.

    Short items are winnowed at the power of two below their length, so they add only a few passes over the documents.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item_id"),
        extract_bare_words(text).alias("words"),
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).where(
        "length > 0"
    )
    guarantee = F.expr(
        f"if(length = {window}, length, shiftleft(1, length(bin(length)) - 1))"
    )
    return materialize(items.withColumn("guarantee", guarantee), "benchmark-items")


def _build_benchmark_windows(items: DataFrame, scheme: Winnowing) -> DataFrame:
    """Each window as its ``passage``, with the ``hash`` of its fingerprint and that one's ``offset`` in it."""
    picks = F.slice(
        scheme.picks(F.col("words")), 1, F.size("words") - F.col("length") + 1
    )
    windows = items.where(F.col("guarantee") == scheme.guarantee).withColumn(
        "picks", picks
    )
    windows = windows.select("*", F.posexplode_outer("picks").alias("start", "pick"))
    return windows.withColumns(_unpack_fingerprint(F.col("pick"))).selectExpr(
        "item_id",
        "hash",
        "position - start AS offset",
        "length",
        "array_join(slice(words, start + 1, length), ' ') AS passage",
    )


def _match_fingerprints(
    docs: DataFrame, schemes: list[Winnowing], anchors: Lookup
) -> DataFrame:
    """Each fingerprint of ``docs (key, text)`` that has an ``anchor``, with its ``position`` among the ``words``."""
    picks = F.concat(
        *(F.array_distinct(scheme.picks(F.col("words"))) for scheme in schemes)
    )
    fingerprints = docs.select(
        "key", extract_bare_words("text").alias("words")
    ).withColumn("picks", picks)
    fingerprints = fingerprints.withColumn(
        "pick", F.explode_outer("picks")
    ).withColumns(_unpack_fingerprint(F.col("pick")))
    hits = anchors.attach(
        fingerprints, F.col("hash"), "anchor", F.struct("key", "position"), "inner"
    )
    if anchors.is_broadcast:
        return hits
    # Fingerprints that are shuffled travel without their words, and the hits are brought back to their text.
    by_text = Lookup(
        hits.groupBy("key").agg(
            F.collect_set(F.struct("position", "anchor")).alias("hits")
        )
    )
    texts = by_text.attach(
        docs, F.col("key"), "found", F.col("key"), "inner"
    ).dropDuplicates(["key"])
    return texts.withColumn("words", extract_bare_words("text")).select(
        "key", "words", F.inline_outer("found.hits")
    )


def _extract_candidate_passages(hits: DataFrame) -> DataFrame:
    """The passages around each hit that have the shape of a window with its fingerprint."""
    shaped = hits.selectExpr("*", "inline(anchor.shapes)").withColumn(
        "start", F.expr("position - offset")
    )
    return shaped.where("start >= 0 AND start + length <= size(words)").selectExpr(
        "key",
        "start",
        "length",
        "array_join(slice(words, start + 1, length), ' ') AS passage",
    )


def _merge_spans(occurrences: Column) -> Column:
    """Overlapping or touching ``(start, length)`` as sorted, disjoint ``(start, end)``, the end being exclusive."""

    def runs(hit: Column) -> Column:
        firsts = F.filter(hit, lambda word, n: ~F.get(hit, n - 1).eqNullSafe(word - 1))
        lasts = F.filter(hit, lambda word, n: ~F.get(hit, n + 1).eqNullSafe(word + 1))
        return F.zip_with(
            firsts,
            lasts,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    covered = F.flatten(
        F.transform(
            occurrences, lambda at: F.sequence(at.start, at.start + at["length"] - 1)
        )
    )
    return bind_once(F.sort_array(F.array_distinct(covered)), runs)


def _build_leak_lookup(
    docs: DataFrame, items: DataFrame, window: int, gram: int
) -> Lookup:
    """For each ``key`` of the documents ``(key, text)`` in which a window occurs, its ``spans`` and ``item_ids``."""
    guarantees = items.agg(F.collect_set("guarantee")).first()[0] or [window]
    schemes = [
        Winnowing(guarantee, min(gram, guarantee)) for guarantee in sorted(guarantees)
    ]
    windows = materialize(
        reduce(
            DataFrame.union,
            (_build_benchmark_windows(items, scheme) for scheme in schemes),
        ),
        "benchmark-windows",
    )
    # A hit is extended once per shape, of which there are under window², however many items share its fingerprint.
    shapes = F.collect_set(F.struct("offset", "length")).alias("shapes")
    anchors = Lookup(windows.groupBy(F.col("hash").alias("key")).agg(shapes))
    passages = Lookup(
        windows.select(F.col("passage").alias("key"), "item_id").distinct()
    )

    candidates = _extract_candidate_passages(
        _match_fingerprints(docs, schemes, anchors)
    )
    occurring = passages.attach(
        candidates, F.col("passage"), "window", F.struct("key", "start"), "inner"
    )
    found = occurring.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("occurrences"),
        F.sort_array(F.collect_set("window.item_id")).alias("item_ids"),
    )
    return Lookup(
        found.select(
            "key", _merge_spans(F.col("occurrences")).alias("spans"), "item_ids"
        )
    )


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    gram: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add to each document the benchmark windows that occur in it.

    ``leaked_spans`` holds the zero-based word ranges ``[start, end)`` that they cover, ``leaked_items`` their items'
    distinct ids as sorted strings, and ``contaminated`` whether there is any. An item without an id contaminates but
    is not listed. An empty benchmark contaminates nothing. ``gram``, the words per fingerprint, changes only the cost.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    key = content_key(doc_id, text)
    leak = unused_column_name(docs, "leak")
    keyed = docs.select(evaluate_once(key).alias("key"), F.col(text).alias("text"))
    leaks = _build_leak_lookup(
        keyed,
        _prepare_benchmark_items(benchmark, window, item_id, item_text),
        window,
        gram,
    )
    results = {
        "leaked_spans": F.coalesce(F.col(leak).spans, F.array()),
        "leaked_items": F.coalesce(F.col(leak).item_ids, F.array()),
        "contaminated": F.col(leak).isNotNull(),
    }
    return leaks.attach(docs, key, leak, F.col(doc_id)).withColumns(results).drop(leak)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows of ``docs`` in which no window of ``benchmark (item_id, text)`` occurs, with their columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"))
    marked = find_benchmark_leaks(
        wrapped,
        benchmark,
        window=window,
        gram=window // 2 + 1,
        doc_id=f"row.{doc_id}",
        text=f"row.{text}",
    )
    return marked.where("NOT contaminated").select("row.*")
