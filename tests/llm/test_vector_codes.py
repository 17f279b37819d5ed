"""Vector codes against plain Lloyd rounds over all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cartflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    points = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    points = points.reshape(len(points), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def assign():
        distance = ((points.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        return distance.argmin(2), distance.min(2)

    for _ in range(rounds):
        nearest, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (nearest[p] == e).any():
                    books[p, e] = points[nearest[p] == e, p].sum(0) // (nearest[p] == e).sum()
    nearest, errors = assign()
    return books, ["".join(f"{e:02x}" for e in column) for column in nearest.T], errors.sum(0)


@pytest.mark.parametrize("rows, width, parts, entries, spread", [
    (3000, 32, 8, 64, 1.0), (500, 6, 3, 16, 0.01), (200, 4, 4, 40, 0.02), (5, 8, 2, 64, 1.0), (300, 80, 2, 7, 1.0)])
def test_codes_equal_a_search_over_all_entries(spark, rows, width, parts, entries, spread):
    rng = np.random.default_rng(rows)
    vectors = rng.normal(scale=spread, size=(rows, width)).astype(np.float32)
    vectors[rows // 2:] += np.float32(3 * spread)
    vectors[-1] = vectors[0]  # equal vectors
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    books = vector_codes.fit_codebooks(df, parts=parts, entries=entries)
    found = vector_codes.encode_vectors(df, books).orderBy("vec_id").collect()
    expected, codes, errors = plain_codes(vectors, parts, entries, vector_codes.ROUNDS)
    assert (books.entries == expected).all()
    assert [r.code for r in found] == codes and [r.error for r in found] == errors.tolist()


def test_odd_vectors_are_left_out_and_short_ones_filled_up(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0], ""), (2, None, ""), (3, [math.nan, 1.0], ""), (4, [1.0, None], ""), (5, [1.0], ""),
            (6, [math.inf], ""), (7, [], ""), (7, [], ""), (8, [1e30, 0.0, 0.0, -1e30], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    books = vector_codes.fit_codebooks(df, parts=2, entries=3)
    found = vector_codes.encode_vectors(df, books).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == [1, 5, 7, 7, 8]
    assert found[2].code == found[3].code and books.width == 4


def test_no_vectors_no_codebooks(spark):
    assert vector_codes.fit_codebooks(spark.createDataFrame([(1, None, "")], SCHEMA)) is None
