"""Temperature mixing of sources, in built-in functions only.

A source's weight is its share of the tokens raised to an exponent and normalised: 1 keeps the corpus as it is and 0
weighs all sources alike. The exponent is found by bisection. Each source then fills its part of the token budget with
whole passes over its documents and one partial pass. A pass visits the source's blocks in a seeded permutation, and
the partial one stops where the budget ends. That place is one row per source, so no text is sorted or shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import Lookup, unused_column_name, text_of
from ledgerloom.llm.words import count_words
from ledgerloom.session import materialize

_HALVINGS_PER_JOB = 8
_BISECTION_JOBS = 3
_DEFAULT_FLATTENING = 0.75
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixTarget:
    """How even a mixture should be, and how large.

    ``entropy_bits`` is that of the weights, by default three quarters of the way from the corpus's own to that of
    equal weights. A corpus that is more even already is left alone. ``max_epochs`` limits how often any source is gone
    through, and wins over the entropy. ``budget_tokens`` is the size of the mixture, by default that of the corpus.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or (self.budget_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and budget_tokens not negative"
            )


def _bisect_exponent(
    sources: DataFrame, totals: Row, budget: int, target: MixTarget
) -> tuple[float, float]:
    """The least exponent at which neither the entropy nor any source's epochs are too high, and its sum of powers.

    Both fall as the exponent rises. One job weighs all the midpoints that the next few halvings could ask for, so the
    sources, which may be millions of sites, stay on the executors.
    """
    if target.entropy_bits is None:
        wanted = totals.entropy + _DEFAULT_FLATTENING * (
            math.log(totals.sources) - totals.entropy
        )
    else:
        wanted = target.entropy_bits * math.log(2)
    log_share = F.log(F.col("tokens") / totals.tokens)
    power = F.exp(F.col("exponent") * log_share)

    def is_too_flat(trial: Row) -> bool:
        entropy = math.log(trial.mass) - trial.exponent * trial.log_mass / trial.mass
        epochs = (
            (totals.least / totals.tokens) ** trial.exponent
            / trial.mass
            * budget
            / totals.least
        )
        return entropy > wanted + _TOLERANCE or epochs > target.max_epochs

    low = 0.0
    high = 1.0
    steps = 1 << _HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        grid = sources.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        sums = grid.withColumn(
            "exponent", low + F.col("step") * ((high - low) / steps)
        ).groupBy("exponent")
        weighed = sums.agg(
            F.sum(power).alias("mass"), F.sum(power * log_share).alias("log_mass")
        ).collect()
        trials = {trial.exponent: trial for trial in weighed}
        for _ in range(_HALVINGS_PER_JOB):
            middle = (low + high) / 2
            low, high = (middle, high) if is_too_flat(trials[middle]) else (low, middle)
    return high, trials[high].mass


def compute_temperature_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add the ``exponent``, ``weight`` and token ``budget`` to a table with each source's ``tokens``.

    Sources without tokens are left out. A budget beyond ``max_epochs`` times the corpus raises ``ValueError``.
    """
    sources = materialize(sources.where("tokens > 0"), "sources")
    entropy = "ln(sum(tokens)) - sum(tokens * ln(tokens)) / sum(tokens) AS entropy"
    totals = sources.selectExpr(
        "count(*) AS sources", "sum(tokens) AS tokens", "min(tokens) AS least", entropy
    ).first()
    exponent, mass, budget = 1.0, 1.0, 0
    if totals.sources:
        budget = totals.tokens if target.budget_tokens is None else target.budget_tokens
        if budget > target.max_epochs * totals.tokens:
            raise ValueError(
                f"{budget} tokens take more than {target.max_epochs} epochs of {totals.tokens}"
            )
        exponent, mass = _bisect_exponent(sources, totals, budget, target)
    weight = F.pow(F.col("tokens") / (totals.tokens or 1), exponent) / mass
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": F.round(weight, 12),
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _block_position(
    source: Column, draw: Column, blocks: Column, epoch: Column, seed: int
) -> Column:
    """Where a document's block comes in one pass over its source, from 0 to 1."""
    block = F.pmod(draw, blocks)
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), source, epoch.cast("long"), block), 11
    ) / float(1 << 53)


def _find_partial_epoch_cutoffs(
    draws: DataFrame, plans: Lookup, seed: int
) -> DataFrame:
    """For each source, the ``cut``: the first ``(place, draw)`` that its partial pass no longer takes.

    Running totals go over a source's blocks and then over the one block in which the budget ends. Either is about
    the square root of its documents. A document is taken if more than half of it is within the budget.
    """
    planned = plans.attach(draws, F.col("key"), "plan", F.col("draw"), "inner")
    place = _block_position(
        F.col("key"), F.col("draw"), F.col("plan.blocks"), F.col("plan.passes"), seed
    )
    placed = planned.select("key", "plan.rest", place.alias("place"), "draw", "tokens")

    blocks = placed.groupBy("key", "rest", "place").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("key").orderBy("place")) - F.col(
        "tokens"
    )
    last_blocks = blocks.withColumn("room", F.col("rest") - before).where(
        "room >= 0 AND room < tokens"
    )
    block_key = F.struct("key", "place")
    edges = Lookup(last_blocks.select(block_key.alias("key"), "room"))

    inside = edges.attach(placed, block_key, "edge", F.col("draw"), "inner")
    inside = inside.groupBy("key", "place", "edge.room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    middle = (
        F.sum("tokens").over(Window.partitionBy("key").orderBy("draw"))
        - F.col("tokens") / 2
    )
    first_left = F.coalesce(
        F.min(F.expr("if(middle >= room, draw, NULL)")), F.lit((1 << 63) - 1)
    )
    cuts = (
        inside.withColumn("middle", middle)
        .groupBy("key", "place")
        .agg(first_left.alias("draw"))
    )
    return cuts.select("key", F.struct("place", "draw").alias("cut"))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mixture: each document once for every time it is drawn, which may be never.

    Adds ``n_tokens``, the ``exponent``, the ``source_weight``, the ``epoch`` of the copy (from 0) and its ``position``
    from 0 to about 1. Sorting by position interleaves the sources evenly, block by block. Every source meets its
    budget to within half a document, and its documents are drawn equally often to within one.

    ``tokens`` is a document's size, by default its words; null or less than zero counts as zero. Documents without a
    source form one source, and a source without tokens is not drawn. Rows alike in id and text are drawn together.
    """
    size = (
        count_words(text_of(text))
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(0))
    )
    key = F.struct(F.col(source).alias("source"))
    draw = F.xxhash64(F.lit(target.seed), doc_id, text)
    draws = materialize(
        docs.select(key.alias("key"), draw.alias("draw"), size.alias("tokens")), "draws"
    )
    sources = draws.groupBy("key").agg(
        F.sum("tokens").alias("tokens"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    )
    weighted = compute_temperature_weights(sources, target)
    plans = Lookup(
        weighted.selectExpr(
            "*", "budget div tokens AS passes", "budget % tokens AS rest"
        )
    )
    plans = Lookup(
        plans.table.join(_find_partial_epoch_cutoffs(draws, plans, target.seed), "key")
    )

    working = [unused_column_name(docs, stem) for stem in ("plan", "document", "epoch")]
    plan, document, epoch = map(F.col, working)
    in_last_pass = F.struct(
        _block_position(key, draw, plan.blocks, plan.passes, target.seed).alias(
            "place"
        ),
        draw.alias("draw"),
    )
    copies = plan.passes + (in_last_pass < plan.cut).cast("long")
    drawn = plans.attach(docs, key, working[0], draw, "inner").where(copies > 0)
    drawn = drawn.withColumn(
        working[1],
        F.struct(size.alias("tokens"), draw.alias("draw"), copies.alias("copies")),
    )
    drawn = drawn.withColumn(
        working[2], F.explode(F.sequence(F.lit(0), document.copies - 1))
    )
    progress = epoch + _block_position(
        key, document.draw, plan.blocks, epoch, target.seed
    )
    results = {
        "n_tokens": document.tokens,
        "exponent": plan.exponent,
        "source_weight": plan.weight,
        "epoch": epoch.cast("int"),
        "position": progress * plan.tokens / F.greatest(plan.budget, F.lit(1)),
    }
    return drawn.withColumns(results).drop(*working)


def resample_sources(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """The rows that ``mix_sources`` draws from ``docs (doc_id, text, source)``, with their columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"))
    return mix_sources(
        wrapped, target, doc_id="row.doc_id", text="row.text", source="row.source"
    ).select("row.*")
