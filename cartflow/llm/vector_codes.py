"""Compress vectors into short codes: one byte for each part of a vector.

Vectors are cut into equal parts, and each part position has a codebook that
Lloyd's algorithm fits to the parts of all rows. The nearest entry of a part is
found for many parts at once: a tree over the parts of a batch meets a tree
over the codebook, bounds on the distances between their boxes rule out
entries, and a box with one entry left is assigned whole, its sum read from
running totals. Only parts in boxes that stay uncertain are compared one by one.
All of it is exact integer arithmetic; of equally near entries the first wins.

Every round is one pass over the rows. Tasks return a sum for each codebook
entry, so neither a shuffle nor the Spark driver sees more than those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from cartflow.llm.vectors import integer_matrix, longest, usable

PARTS, ENTRIES, ROUNDS = 16, 64, 2
LEAF, FANOUT = 8, 4  # points in a leaf of the tree; children of a node


def _curve_order(points: np.ndarray) -> np.ndarray:
    """An order of points in which neighbours are mostly near each other: their cells along a Z-shaped curve."""
    used = min(points.shape[1], 31)
    bits = min(62 // used, 12)
    low, high = points.min(0)[:used], points.max(0)[:used]
    cell = (points[:, :used] - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
    place = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(used):
            place = (place << 1) | ((cell[:, axis] >> bit) & 1)
    return np.argsort(place, kind="stable")


class PartTree:
    """Boxes around runs of neighbouring points, from the widest level to the leaves."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = _curve_order(points)
        self.points = points[self.order]
        self.sums = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0)))
        starts = np.arange(0, len(points), LEAF)
        low, high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.insert(0, (low, high))

    def reach(self, level: int) -> int:
        """Number of points below a node of a level."""
        return LEAF * FANOUT ** (len(self.levels) - 1 - level)


def _first_of_group(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))


def _nearest_in_group(groups: np.ndarray, entry: np.ndarray, distance: np.ndarray, entries: int) -> np.ndarray:
    """For each group the entry at the smallest distance, the first of equals."""
    return np.minimum.reduceat(distance * entries + entry, _first_of_group(groups)) % entries


def _likely_entries(tree: PartTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, entry) for the widest nodes, without boxes of entries that lie too far away."""
    low, high = tree.levels[0]
    order = _curve_order(book)
    starts = np.arange(0, len(book), LEAF)
    book_low, book_high = np.minimum.reduceat(book[order], starts), np.maximum.reduceat(book[order], starts)
    least = (np.maximum(0, np.maximum(book_low - high[:, None], low[:, None] - book_high)) ** 2).sum(2)
    most = (np.maximum(book_high - low[:, None], high[:, None] - book_low) ** 2).sum(2)
    node, box = np.nonzero(least <= most.min(1, keepdims=True))
    slot = box[:, None] * LEAF + np.arange(LEAF)
    there = slot < len(book)
    return np.broadcast_to(node[:, None], slot.shape)[there], order[slot[there]]


def nearest_entries(tree: PartTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (start, end, entry) of the tree's points that share their nearest codebook entry."""
    squares, found = (book ** 2).sum(1), []
    node, entry = _likely_entries(tree, book)
    for level, (low, high) in enumerate(tree.levels):
        # Rule out entries that lie behind the one nearest to the middle, wherever in the box a point is.
        middle = (low + high) // 2
        first = _first_of_group(node)
        best = _nearest_in_group(node, entry, ((middle[node] - book[entry]) ** 2).sum(1), len(book))
        rival = np.repeat(best, np.diff(np.append(first, len(node))))
        ahead = book[entry] - book[rival]
        worst = squares[rival] - squares[entry] + 2 * np.maximum(low[node] * ahead, high[node] * ahead).sum(1)
        node, entry = node[worst >= 0], entry[worst >= 0]

        alone = np.bincount(node, minlength=len(low))[node] == 1
        start = node[alone] * tree.reach(level)
        found.append((start, np.minimum(start + tree.reach(level), len(tree.points)), entry[alone]))
        node, entry = node[~alone], entry[~alone]
        if not len(node):
            break
        fanout = FANOUT if level + 1 < len(tree.levels) else LEAF
        below = len(tree.levels[level + 1][0]) if fanout == FANOUT else len(tree.points)
        child = (node[:, None] * fanout + np.arange(fanout)).ravel()
        entry = np.repeat(entry, fanout)[child < below]
        child = child[child < below]
        order = np.argsort(child, kind="stable")
        node, entry = child[order], entry[order]
    else:
        distance = ((tree.points[node] - book[entry]) ** 2).sum(1)
        point = node[_first_of_group(node)]
        found.append((point, point + 1, _nearest_in_group(node, entry, distance, len(book))))
    return tuple(np.concatenate(column) for column in zip(*found))


@dataclass(frozen=True)
class Codebooks:
    """Entries of each part position: an array (parts, entries, components of a part)."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def text(self) -> str:
        """All components by part, entry and position, with commas between them."""
        return ",".join(map(str, self.entries.ravel().tolist()))

    def parts(self, column: pa.Array) -> Iterator[np.ndarray]:
        matrix = integer_matrix(column, self.width)
        return (np.ascontiguousarray(part) for part in np.split(matrix, self.entries.shape[0], axis=1))


def _sums(books: Codebooks):
    """An Arrow function giving, for each part and entry, the number and sum of the parts nearest to it."""
    parts, entries, size = books.entries.shape

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            for p, points in enumerate(books.parts(batch.column(0))):
                tree = PartTree(points)
                start, end, entry = nearest_entries(tree, books.entries[p])
                np.add.at(counts[p], entry, end - start)
                np.add.at(sums[p], entry, tree.sums[end] - tree.sums[start])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "n": pa.array(counts[part, entry], pa.int64()),
            "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return apply


def fit_codebooks(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks fitted to all usable ``vectors``; None without any.

    They start as the vectors with the smallest ids (repeated ids in order of
    their vectors); an entry to which no part is nearest stays as it is.
    """
    kept = vectors.where(usable(F.col(column))).select(id_column, column)
    seeds = kept.orderBy(id_column, column).limit(entries).select(column).toArrow().column(0)
    if not len(seeds):
        return None
    size = -(-longest(kept, column) // parts)
    books = integer_matrix(seeds, parts * size).reshape(-1, parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        partial = kept.select(column).mapInArrow(_sums(Codebooks(books)), "part int, entry int, n long, total array<long>")
        sums = partial.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total"))
        books = books.copy()
        for row in sums.collect():
            books[row.part, row.entry] = np.array(row.total, np.int64) // row.n
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """The usable ``vectors`` with their ``code`` (two hex digits a part) and ``error`` (squared distance).

    Rows without a usable vector are left out. Columns of these two names are
    replaced, all others kept. Equal vectors have equal codes.
    """
    fields = T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def apply(batch: pa.Array) -> pa.Array:
        codes, error = np.zeros((len(batch), books.entries.shape[0]), np.uint8), np.zeros(len(batch), np.int64)
        for p, points in enumerate(books.parts(batch) if len(batch) else ()):
            tree = PartTree(points)
            start, end, entry = nearest_entries(tree, books.entries[p])
            order = np.argsort(start)
            nearest = np.repeat(entry[order], (end - start)[order])
            codes[tree.order, p] = nearest
            error[tree.order] += ((tree.points - books.entries[p][nearest]) ** 2).sum(1)
        text = codes.tobytes().hex()
        digits = 2 * codes.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array([text[i * digits: (i + 1) * digits] for i in range(len(batch))], pa.string()), pa.array(error)],
            names=["code", "error"])

    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in ("code", "error")]
    coded = F.arrow_udf(apply, fields)(F.col(f"`{column}`")).alias("_coded")
    return vectors.where(usable(F.col(f"`{column}`"))).select(*kept, coded).select(*kept, "_coded.code", "_coded.error")
