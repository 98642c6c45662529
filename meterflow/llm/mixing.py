"""Temperature mixing of sources: target weights, repeats and training blocks.

A source with a share ``s`` of all tokens gets a weight in proportion to
``s ** exponent``.  An exponent of 1 keeps the corpus as it is, 0 gives every
source the same weight.  The exponent is found by bisection: the lowest one
whose repeats stay within a limit, or the highest one that reaches an entropy.

The weights are then realised block by block.  Every source is permuted by
hash and laid out over the blocks from start to end, as often as its weight
asks for, so that each block has the target weights within the token budget.
How far a document lies in its source's permutation comes from token counts of
``SLICES`` slices a source, a small table; no source is sorted as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.sources.store import stage

SLICES = 64
STEPS = 20
WORD = r"[^\x20\x09-\x0D]+"


def token_count(text: Column) -> Column:
    """Words of a text, at least 1, so that blank documents have a place in the mix too."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)), F.lit(1)).cast("long")


def _drawn(docs: DataFrame) -> DataFrame:
    """``docs`` with the slice of the source's permutation they fall in, and the place within it, 0 to 1."""
    draw = F.xxhash64("doc_id", "text")
    return docs.withColumns(
        {
            "mix_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "mix_slice": F.pmod(draw, F.lit(SLICES)),
            "mix_place": F.shiftrightunsigned(draw, 24) / F.lit(2.0**40),
        }
    )


def exponent_for(sources: DataFrame, max_repeats: float, min_entropy: float | None = None) -> float:
    """The exponent for the ``share`` of each source, by bisection between 0 and 1.

    The lowest one at which no source is seen more than ``max_repeats`` times as
    often as another; or, given ``min_entropy`` in nats, the highest one whose
    weights reach it.
    """
    low, high = 0.0, 1.0
    if min_entropy is None:
        # The smallest source is repeated most and the largest least, so these two decide.
        smallest, largest = sources.agg(F.min("share"), F.max("share")).first()
        for _ in range(STEPS):
            middle = (low + high) / 2
            repeats = (largest / smallest) ** (1 - middle)
            low, high = (low, middle) if repeats <= max_repeats else (middle, high)
        return high
    for _ in range(STEPS):
        middle = (low + high) / 2
        weight = F.pow("share", F.lit(middle))
        total, logs = sources.agg(F.sum(weight), F.sum(weight * F.log(weight))).first()
        low, high = (middle, high) if math.log(total) - logs / total >= min_entropy else (low, middle)
    return low


def mixing_plan(drawn: DataFrame, max_repeats: float, min_entropy: float | None, budget: int | None) -> DataFrame:
    """Weight, repeats and slices of every source: a row for each source and slice.

    ``start`` and ``span`` say which part of the source's tokens a slice holds,
    ``repeats`` how often the budget goes through the source, and ``least`` how
    often each document is used at least.  Without a budget it is the smallest
    that uses every document once.
    """
    slices = stage(drawn.groupBy("mix_source", "mix_slice").agg(F.sum("tokens").alias("tokens")), "slices")
    everything = slices.agg(F.sum("tokens")).first()[0]
    if not everything:
        return slices.select("mix_source", "mix_slice", *(F.lit(0.0).alias(c) for c in ("start", "span", "weight", "repeats", "least", "budget")))
    sources = slices.groupBy("mix_source").agg(F.sum("tokens").alias("total")).withColumn("share", F.col("total") / everything)
    weight = F.pow("share", F.lit(exponent_for(sources, max_repeats, min_entropy)))
    sources = sources.withColumn("weight", weight / sources.agg(F.sum(weight)).first()[0])
    least = 0 if budget else 1
    budget = budget or sources.agg(F.max(F.col("total") / F.col("weight"))).first()[0]
    before = Window.partitionBy("mix_source").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    return slices.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).join(sources, "mix_source").select(
        "mix_source",
        "mix_slice",
        (F.col("before") / F.col("total")).alias("start"),
        (F.col("tokens") / F.col("total")).alias("span"),
        "weight",
        (F.col("weight") * budget / F.col("total")).alias("repeats"),
        F.lit(least).alias("least"),
        F.lit(float(budget)).alias("budget"),
    )


def _repeated(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document once for every pass of its source that reaches it, with ``progress`` from 0 to 1."""
    place = F.col("start") + F.col("mix_place") * F.col("span")
    # A source that is used a whole number of times is used to its last document.
    passes = F.greatest(F.ceil(F.col("repeats") - F.least(place, F.lit(1 - 1e-9)) - 1e-9), F.col("least"))
    return (
        drawn.join(plan, ["mix_source", "mix_slice"])
        .where(passes > 0)
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int"))))
        .withColumn("progress", F.least((F.col("mix_pass") + place) / F.col("repeats"), F.lit(1 - 1e-9)))
    )


def mix_schedule(
    docs: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None, budget: int | None = None, block_tokens: int = 1_000_000
) -> DataFrame:
    """Training order of a mix: which document is read in which block, and where.

    Returns ``doc_id``, ``source``, ``tokens``, ``pass`` (0 for the first time a
    document is read), ``weight`` (of its source), ``block`` and ``position``
    (from 0 within the block).  Blocks have about ``block_tokens`` tokens and
    each the target weights.  Documents without a source are a source of their
    own; a null or blank text counts as one token.
    """
    slim = _drawn(docs).select("doc_id", "source", token_count(F.col("text")).alias("tokens"), "mix_source", "mix_slice", "mix_place")
    slim = stage(slim, "drawn")
    plan = mixing_plan(slim, max_repeats, min_entropy, budget)
    block = F.floor(F.col("progress") * F.ceil(F.col("budget") / block_tokens)).alias("block")
    order = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "pass"), "doc_id", "mix_place")
    return (
        _repeated(slim, plan)
        .select("doc_id", "source", "tokens", F.col("mix_pass").alias("pass"), "weight", block, "mix_place")
        .withColumn("position", F.row_number().over(order) - 1)
        .drop("mix_place")
    )


def mix_documents(docs: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None) -> DataFrame:
    """The documents in target proportions: each at least once, those of small sources more often."""
    plan = mixing_plan(
        _drawn(docs).select("mix_source", "mix_slice", token_count(F.col("text")).alias("tokens")), max_repeats, min_entropy, None
    )
    # Packed, so that no column of the documents gets in the way of the plan's.
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))
    drawn = _drawn(packed).select("document", "mix_source", "mix_slice", "mix_place")
    return _repeated(drawn, plan).select("document.*")
