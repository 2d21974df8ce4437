"""Rule-based quality filtering as a short-circuit cascade, in built-in functions only.

``plan_cascade`` times each rule on a sample and sees which documents it rejects, then puts first the rules that reject
most for their cost. ``apply_cascade`` runs them in that order and computes a rule's measures only for documents that
are still alive. The order changes the cost and the rule that is blamed, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import evaluate_once, bind_once
from ledgerloom.llm.frames import unused_column_name, text_of
from ledgerloom.llm.words import (
    WHITESPACE_TOKEN_PATTERN,
    find_words,
    ngram_hash,
    ngram_first_elements,
)
from ledgerloom.session import materialize

REPEAT_WINDOW = 5

_MIN_TIMING_SECONDS = 0.005


@dataclass(frozen=True)
class Measure:
    """A value of a document, which ``compute`` derives from the columns of the measures in ``inputs``."""

    name: str
    inputs: tuple[Measure, ...]
    compute: Callable[..., Column]


class Rule(Measure):
    """A boolean measure that rejects a document where it is true."""


def _count_characters(text: Column, character_class: str) -> Column:
    return (
        F.length(text) - F.length(F.regexp_replace(text, f"[{character_class}]+", ""))
    ).cast("long")


def _count_duplicates(items: Column) -> Column:
    return (F.size(items) - F.size(F.array_distinct(items))).cast("long")


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs again. Only texts that have one pay for the sort."""

    def repeated_starts(by_hash: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window.hash.isin(
                F.get(by_hash, place - 1).hash, F.get(by_hash, place + 1).hash
            )

        return F.sort_array(F.filter(by_hash, has_twin).start)

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts,
            lambda start, n: F.least(
                F.get(starts, n + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            reach, F.lit(0).cast("long"), lambda total, words: total + words
        )

    placed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    count = bind_once(bind_once(F.sort_array(placed), repeated_starts), covered)
    return F.when(_count_duplicates(windows) > 0, count).otherwise(0)


def _window_hashes(words: Column) -> Column:
    return F.transform(
        ngram_first_elements(words, REPEAT_WINDOW),
        lambda _, start: ngram_hash(words, start, REPEAT_WINDOW),
    )


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(
        F.filter(words, lambda word, place: word == F.get(words, place - 1))
    ).cast("long")


TEXT = Measure("text", (), text_of)
WORDS = Measure("words", (TEXT,), find_words)
LINES = Measure(
    "lines",
    (TEXT,),
    lambda text: F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    ),
)
WINDOWS = Measure("windows", (WORDS,), _window_hashes)
N_WORDS = Measure("n_words", (WORDS,), lambda words: F.size(words).cast("long"))
WORD_CHARS = Measure(
    "word_chars", (WORDS,), lambda words: F.length(F.array_join(words, "")).cast("long")
)
N_SYMBOLS = Measure(
    "n_symbols", (TEXT,), lambda text: _count_characters(text, "#*$%&|<>")
)
N_CAPITALS = Measure(
    "n_capitals", (TEXT,), lambda text: _count_characters(text, r"\p{Lu}")
)
N_DIGITS = Measure("n_digits", (TEXT,), lambda text: _count_characters(text, "0-9"))
N_DUP_LINES = Measure("n_dup_lines", (LINES,), _count_duplicates)
N_REPEAT_WORDS = Measure("n_repeat_words", (WINDOWS,), _count_words_in_repeated_windows)
N_CONSECUTIVE_REPEATS = Measure("n_stutters", (WORDS,), _count_consecutive_repeats)

TOO_SHORT = Rule("too_short", (N_WORDS,), lambda words: words < 10)
REPETITIVE = Rule(
    "repetitive",
    (N_REPEAT_WORDS, N_WORDS),
    lambda repeated, words: 100 * repeated > 20 * words,
)
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbol_heavy",
        (N_SYMBOLS, N_WORDS),
        lambda symbols, words: symbols > 0.1 * words,
    ),
    Rule(
        "shouting",
        (N_CAPITALS, TEXT),
        lambda capitals, text: capitals > 0.25 * F.length(text),
    ),
    Rule(
        "mostly_digits",
        (N_DIGITS, TEXT),
        lambda digits, text: digits > 0.5 * F.length(text),
    ),
    Rule(
        "repeated_lines",
        (N_DUP_LINES, LINES),
        lambda repeated, lines: repeated > 0.5 * F.size(lines),
    ),
    Rule(
        "stuttering",
        (N_CONSECUTIVE_REPEATS, N_WORDS),
        lambda stutters, words: stutters > 0.3 * words,
    ),
    Rule(
        "odd_word_length",
        (WORD_CHARS, N_WORDS),
        lambda chars, words: ~chars.between(2 * words, 20 * words),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule's place in a cascade: what it took on the sample, and the share it rejected that no earlier step did."""

    rule: Rule
    seconds: float
    rejected_share: float


class _MeasureFrame:
    """Documents with one working column for each measure that has been asked for so far."""

    def __init__(self, docs: DataFrame, text: str):
        self.rows = docs
        self._added: list[str] = []
        self._measures = {TEXT: TEXT.compute(text)}

    def add(self, stem: str, value: Column) -> Column:
        self._added.append(unused_column_name(self.rows, stem))
        self.rows = self.rows.withColumn(self._added[-1], value)
        return F.col(self._added[-1])

    def measure(self, measure: Measure, only_where: Column | None = None) -> Column:
        if measure not in self._measures:
            value = measure.compute(
                *(self.measure(needed, only_where) for needed in measure.inputs)
            )
            self._measures[measure] = self.add(
                measure.name, value if only_where is None else F.when(only_where, value)
            )
        return self._measures[measure]

    def finish(self, results: dict[str, Column]) -> DataFrame:
        packed = self.add(
            "results",
            evaluate_once(
                F.struct(*(value.alias(name) for name, value in results.items()))
            ),
        )
        return self.rows.withColumns({name: packed[name] for name in results}).drop(
            *self._added
        )


def _profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> tuple[Counter, float]:
    """How many sample documents there are of each combination of verdicts, and the seconds that took to find."""
    sheet = _MeasureFrame(sample, "text")
    verdicts = F.array(*(sheet.measure(rule) for rule in rules))
    counts = sheet.rows.groupBy(verdicts).count()
    started = time.perf_counter()
    outcomes = Counter(
        {tuple(combination): count for combination, count in counts.collect()}
    )
    return outcomes, time.perf_counter() - started


def order_rules(
    rules: Sequence[Rule], seconds: Sequence[float], outcomes: Counter
) -> list[CascadeStep]:
    """Greedily take the rule that rejects most of the surviving sample per second; of equals, the cheaper.

    ``outcomes`` counts documents by their tuple of verdicts, so a rule gets no credit for what an earlier one rejects.
    """
    total = max(outcomes.total(), 1)
    waiting = list(range(len(rules)))
    steps = []
    while waiting:
        rejected = {
            n: sum(count for verdicts, count in outcomes.items() if verdicts[n])
            for n in waiting
        }
        best = min(waiting, key=lambda n: (-rejected[n] / seconds[n], seconds[n]))
        steps.append(CascadeStep(rules[best], seconds[best], rejected[best] / total))
        waiting.remove(best)
        outcomes = Counter(
            {
                verdicts: count
                for verdicts, count in outcomes.items()
                if not verdicts[best]
            }
        )
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    *,
    sample_rows: int = 500,
    text: str = "text",
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per cost, both measured on about ``sample_rows`` random documents.

    A rule's cost is the time that one task takes to run it by itself, less the time to read the sample.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    drawn = docs.select(text_of(text).alias("text")).sample(fraction=fraction, seed=0)
    sample = materialize(drawn.repartition(1), "rule-sample").coalesce(1)
    outcomes, _ = _profile_rules(sample, rules)
    _, reading = _profile_rules(
        sample, [Rule("empty", (TEXT,), lambda whole: whole == "")]
    )
    seconds = [
        max(_profile_rules(sample, [rule])[1] - reading, _MIN_TIMING_SECONDS)
        for rule in rules
    ]
    return order_rules(rules, seconds, outcomes)


def apply_cascade(
    docs: DataFrame,
    rules: Iterable[Rule],
    *,
    report: Sequence[Measure] = (),
    text: str = "text",
) -> DataFrame:
    """Run ``rules`` in the given order, adding ``kept`` and ``rejected_by``, the first rule to reject (else null).

    The measures in ``report`` are computed for every document and added under their names. There is no shuffle. A
    null or empty text has no words and zero for all counts, so the standard rules find it too short.
    """
    sheet = _MeasureFrame(docs, text)
    reported = {measure.name: sheet.measure(measure) for measure in report}
    rejected_by = F.lit(None).cast("string")
    for rule in rules:
        rejects = sheet.measure(rule, only_where=rejected_by.isNull())
        rejected_by = sheet.add(
            f"after_{rule.name}", F.coalesce(rejected_by, F.when(rejects, rule.name))
        )
    return sheet.finish(
        {**reported, "kept": rejected_by.isNull(), "rejected_by": rejected_by}
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    *,
    report: Sequence[Measure] = (),
    text: str = "text",
) -> DataFrame:
    """``apply_cascade`` in the order that ``plan_cascade`` finds.

    That order rests on timings, so a document that breaks several rules may name another of them in the next run.
    """
    steps = plan_cascade(docs, rules, text=text)
    return apply_cascade(docs, [step.rule for step in steps], report=report, text=text)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, *, text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns as they were."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return judge_quality(wrapped, rules).where("kept").select("row.*")
