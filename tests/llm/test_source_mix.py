"""The source mix against a plain calculation, on documents that the test makes up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cartflow.llm import source_mix

EVENNESS, MAX_PASSES = 0.9, 3.0


def documents(spark):
    draw = np.random.default_rng(3)
    sizes = {"web": 300, "books": 60, "code": 15, None: 8}
    rows = [(source, " ".join(["w"] * int(draw.integers(0, 40)))) for source, n in sizes.items() for _ in range(n)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")


def plain_passes(tokens):
    """Passes over each source: the lowest exponent that keeps both limits, found by halving."""
    every = sum(tokens.values())

    def weights(exponent):
        raw = {s: (t / every) ** exponent for s, t in tokens.items()}
        return {s: r / sum(raw.values()) for s, r in raw.items()}

    def fits(exponent):
        w = weights(exponent)
        return (-sum(x * math.log(x) for x in w.values()) <= EVENNESS * math.log(len(w))
                and max(w[s] * every / tokens[s] for s in w) <= MAX_PASSES)

    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return {s: w * every / tokens[s] for s, w in weights(high).items()}


def test_mix_equals_a_plain_calculation(spark):
    docs = documents(spark)
    rows = docs.collect()
    tokens = defaultdict(int)
    for r in rows:
        tokens[r.source or ""] += len(r.text.split())
    expected = Counter()
    for source, passes in plain_passes(tokens).items():
        whole = math.floor(passes)
        own = docs.where(F.coalesce("source", F.lit("")) == source)
        used = 0
        for r in own.withColumn("place", source_mix._place(F.lit(whole).cast("long"))).orderBy("place").collect():
            used += len(r.text.split())
            expected[r.doc_id] = whole + (used <= (passes - whole) * tokens[source])
    found = source_mix.mix_sources(docs, evenness=EVENNESS, max_passes=MAX_PASSES)
    assert Counter(r.doc_id for r in found.select("doc_id").collect()) == +expected


def test_names_of_the_plan_are_free_for_documents(spark):
    docs = documents(spark)
    names = ["passes", "taken", "last_place", "whole_passes", "doc", "_own", "_part", "weight"]
    named = docs.select("*", *(F.lit(n).alias(n) for n in names))
    found = source_mix.mix_sources(named)
    assert found.columns == [*named.columns, "pass", "position"]
    assert {tuple(r[n] for n in names) for r in found.collect()} == {tuple(names)}
    columns = ["doc_id", "pass", "position"]
    assert sorted(found.select(columns).collect()) == sorted(source_mix.mix_sources(docs).select(columns).collect())
