"""Mix the sources of a corpus to target weights within a token budget.

Temperature mixing: a source's weight is its share of all tokens raised to an
exponent, and normalised. Exponent 1 keeps the natural shares, 0 makes all
sources equal. The exponent is found by narrowing an interval until the
weights reach a target entropy, but no source is repeated more often than
allowed. Each source then fills its part of the budget with whole passes over
its documents, each pass in an order of its own, and a last pass that stops
where the budget is used up.

Everything here is DataFrame operations. A source can hold most of the corpus:
its running token sums are taken in slots of its order, not in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from cartflow.session import shared_root

#: Shares of the highest possible entropy that the weights aim at, and passes over a source at most.
EVENNESS = 0.95
MAX_PASSES = 4.0

SLOTS = 4096
#: Parts that the documents of each source are dealt into when they meet its plan.
SHARDS = 64
_SECTIONS = 32


def _place(pass_number: F.Column, doc_id: str = "doc_id") -> F.Column:
    """Place of a document in one pass over its source, from 0 to 1: another order for each pass."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, pass_number), 11) / F.lit(float(1 << 53))


def find_exponent(sources: DataFrame, growth: float, evenness: float, max_passes: float) -> float:
    """The exponent for ``sources`` (source, tokens > 0): the lowest in 0 to 1 at which the weights'
    entropy is no more than ``evenness`` of its maximum and no source gets over ``max_passes`` passes.

    ``growth`` is the budget as a multiple of all tokens. If no exponent keeps
    the limit on passes, the natural shares do best and 1 is returned. Each
    round cuts the interval into sections and needs one small aggregate.
    """
    shares = sources.crossJoin(sources.agg(F.sum("tokens").alias("all"), F.count("*").alias("sources"))).select(
        (F.col("tokens") / F.col("all")).alias("p"), "sources")
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        step = (high - low) / _SECTIONS
        grid = F.explode(F.array(*(F.lit(low + i * step) for i in range(_SECTIONS)))).alias("a")
        rows = (shares.select("p", "sources", grid)
                .groupBy("a").agg(F.sum(F.pow("p", "a")).alias("z"), F.sum(F.pow("p", "a") * F.log("p")).alias("l"),
                                  F.max(F.pow("p", F.col("a") - 1)).alias("most"), F.max("sources").alias("n"))
                .orderBy("a").collect())
        fits = [r["a"] for r in rows
                if math.log(r["z"]) - r["a"] * r["l"] / r["z"] <= evenness * math.log(r["n"]) + 1e-12
                and growth * r["most"] / r["z"] <= max_passes]
        if not rows or (fits and fits[0] == low):
            return low
        low, high = (fits[0] - step, fits[0]) if fits else (high - step, high)
    return high


def source_plan(docs: DataFrame, budget: int | None = None, evenness: float = EVENNESS,
                max_passes: float = MAX_PASSES, text: str = "text") -> DataFrame:
    """What each source contributes: (source, tokens, weight, passes, whole_passes, last_place).

    Tokens are words between white space. The budget is all tokens of ``docs``
    unless given. A document belongs to the last, partial pass if its place in
    that pass is at most ``last_place``. Sources without any token are left
    out; null and empty names are one source.
    """
    shared_root(docs.sparkSession)
    sized = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                         F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens"))
             .checkpoint())
    sources = sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0").checkpoint()
    every = sources.agg(F.sum("tokens").alias("n")).first()["n"] or 0
    budget = every if budget is None else budget
    exponent = find_exponent(sources, budget / max(every, 1), evenness, max_passes)
    weighed = sources.withColumn("raw", F.pow(F.col("tokens") / F.lit(float(max(every, 1))), F.lit(exponent)))
    plan = (weighed.crossJoin(weighed.agg(F.sum("raw").alias("sum")))
            .withColumn("weight", F.col("raw") / F.col("sum"))
            .withColumn("passes", F.col("weight") * F.lit(float(budget)) / F.col("tokens"))
            .withColumn("whole_passes", F.floor(F.col("passes") + 1e-9))
            .withColumn("rest", F.greatest(F.lit(0.0), (F.col("passes") - F.col("whole_passes")) * F.col("tokens")))
            .select("source", F.col("tokens").alias("source_tokens"), "weight", "passes", "whole_passes", "rest"))
    placed = (sized.join(plan.select("source", "whole_passes", "rest"), "source")
              .withColumn("place", _place(F.col("whole_passes")))
              # One key for both, or rows already dealt by source would stay together.
              .withColumn("slot", F.struct("source", F.floor(F.col("place") * SLOTS).alias("number"))))
    slots = placed.groupBy("slot").agg(F.sum("tokens").alias("in_slot"))
    before = slots.select("slot", (F.sum("in_slot").over(
        Window.partitionBy("slot.source").orderBy("slot.number")) - F.col("in_slot")).alias("before"), "in_slot")
    inside = Window.partitionBy("slot").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (placed.join(before, "slot")
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("in_slot") > F.col("rest")))
            .withColumn("used", F.col("before") + F.sum("tokens").over(inside))
            .groupBy("source").agg(F.max(F.when(F.col("used") <= F.col("rest"), F.col("place"))).alias("inside"),
                                   F.min(F.col("slot.number") / SLOTS).alias("slot_start")))
    return (plan.join(last, "source", "left")
            .select("source", F.col("source_tokens").alias("tokens"), "weight", "passes", "whole_passes",
                    F.coalesce("inside", "slot_start", F.lit(0.0)).alias("last_place")))


def mix_sources(docs: DataFrame, budget: int | None = None, evenness: float = EVENNESS,
                max_passes: float = MAX_PASSES, text: str = "text") -> DataFrame:
    """``docs`` (doc_id, source, text and more) as often as the mix takes each, with ``pass`` and ``position``.

    Sorting by ``position`` (0 to 1) gives the mix in training order, in which
    every stretch holds the sources by their weights. Sources without tokens
    do not appear. Input columns called pass or position are replaced; any
    other name is free. Documents without a doc_id share one place in each pass.
    """
    plan = source_plan(docs, budget, evenness, max_passes, text).select(
        "passes", "whole_passes", "last_place", F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))).alias("_shard"),
        F.col("source").alias("_source")).withColumn("_part", F.struct("_source", "_shard")).drop("_source", "_shard")
    # The documents stay one column until the end, so that their names cannot clash with those of the plan.
    doc = F.struct(*(c for c in docs.columns if c not in ("pass", "position"))).alias("doc")
    part = F.struct(F.coalesce("source", F.lit("")).alias("_source"),
                    F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int").alias("_shard"))
    rows = docs.select(doc, part.alias("_own")).join(plan, F.col("_own") == F.col("_part"))
    partial = (_place(F.col("whole_passes"), "doc.doc_id") <= F.col("last_place")) & (F.col("last_place") > 0)
    taken = (F.col("whole_passes") + partial.cast("long")).alias("taken")
    position = (F.col("pass") + _place(F.col("pass"), "doc.doc_id")) / F.col("passes")
    return (rows.select("doc", "passes", taken).where("taken > 0")
            .select("doc", "passes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1)).alias("pass"))
            .select("doc.*", "pass", position.alias("position")))
