"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain_negatives(rows, every):
    """(anchor, positive, rank, negative, scores) by multiplying every pair."""
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    found = []
    for a, vector, label in (r for r in rows if r[0] % every == 0):
        scored = sorted((-int(vector @ v), i, other) for i, v, other in rows if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found += [(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("width, spread, block", [(64, 1.0, 2048), (70, 0.1, 7), (3, 1.0, 2048)])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, width, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(3, width))
    rows = [(i, (centres[i % 3] + spread * rng.normal(size=width)).tolist(), int(rng.integers(4))) for i in range(900)]
    rows[5] = (5, rows[20][1], rows[20][2])  # ties
    rows[6] = (6, rows[20][1], rows[20][2] + 1)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_negatives(spark, df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 20)


def test_intervals_hold_every_product():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(scale=90, size=(400, 100))).astype(np.int64)
    vectors[::7] *= 1000
    vectors[3] = 0
    coded = hard_negatives.code_vectors(vectors, hard_negatives.rotation(100))
    estimate, off = hard_negatives.intervals(coded, coded)
    assert (np.abs(vectors @ vectors.T - estimate) <= off).all()


def test_odd_rows_take_no_part(spark):
    good = [(i, [1.0 + i % 2, i / 50], i % 2) for i in range(1, 12)]
    odd = [(0, None, 1), (20, [math.nan, 1.0], 1), (40, [1.0, None], 0), (60, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    run = lambda rows: sorted(map(tuple, hard_negatives.mine_negatives(
        spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()))
    assert run(good + odd) == run(good) == plain_negatives(good, 5)
    assert run(good + good[4:5]) == run(good) != []
    assert run(odd) == []
