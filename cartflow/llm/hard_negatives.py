"""Mine hard negatives: near rows of another label, but not as near as a positive.

Rows are compared by the inner product of their integer vectors. A random
rotation spreads each vector over its components, whose signs and mean size
make a one-bit code; what a code leaves over is coded again. Counting equal
bits gives an estimate of a product, and by the Cauchy-Schwarz inequality it
is off by no more than the lengths left over allow. Only pairs whose interval
can still reach the best ones found so far are multiplied out, as integers, so
the result is that of comparing everything.

Anchors go through all rows in blocks of a bounded size, each sent to every
task. A task keeps only the best rows of each anchor. How good a row must be
at least is first learnt from a small part of the rows, so that tasks return
little however many they are; the rows of that part are searched again with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cartflow.llm.vectors import integer_matrix, longest, usable
from cartflow.session import run_dir

POSITIVES, NEGATIVES = 5, 10
BLOCK_ANCHORS = 2048  # anchors sent to each task at once, on average
CHUNK_ROWS = 1024  # rows compared with a block of anchors at once
PAIRS_AT_ONCE = 50_000  # pairs multiplied out at once
CODES = 4  # one-bit codes of each vector
PROBE_PART = 64  # one row in so many is searched first, for a lower bound
#: A negative has at least 30% and at most 90% of its positive's score.
LEAST, MOST = 30, 90


@dataclass
class Coded:
    """Vectors with their one-bit codes, and the lengths of the coded and the left-over part."""

    vectors: np.ndarray
    bits: np.ndarray  # (codes, rows, words of 64 bits)
    scale: np.ndarray  # (codes, rows)
    coded: np.ndarray
    left: np.ndarray

    def __getitem__(self, rows) -> Coded:
        return Coded(self.vectors[rows], self.bits[:, rows], self.scale[:, rows], self.coded[rows], self.left[rows])


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same for each width."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def code_vectors(vectors: np.ndarray, rotate: np.ndarray) -> Coded:
    turned = vectors @ rotate
    rest, bits, scales = turned.copy(), [], []
    words = -(-vectors.shape[1] // 64)
    for _ in range(CODES):
        positive = rest >= 0
        scale = np.abs(rest).mean(1)
        rest -= np.where(positive, scale[:, None], -scale[:, None])
        packed = np.zeros((len(vectors), words * 8), np.uint8)
        packed[:, : -(-vectors.shape[1] // 8)] = np.packbits(positive, axis=1)
        bits.append(packed.view(np.uint64))
        scales.append(scale)
    return Coded(vectors, np.stack(bits), np.stack(scales), np.linalg.norm(turned - rest, axis=1), np.linalg.norm(rest, axis=1))


def intervals(one: Coded, other: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all rows of ``one`` with all of ``other``, and how far off each can be."""
    width = one.vectors.shape[1]
    estimate = np.zeros((len(one.vectors), len(other.vectors)), np.float32)
    for bits, scale in zip(one.bits, one.scale):
        part = np.zeros_like(estimate)
        for other_bits, other_scale in zip(other.bits, other.scale):
            unequal = np.bitwise_count(bits[:, None, 0] ^ other_bits[None, :, 0]).astype(np.float32)
            for word in range(1, bits.shape[1]):
                unequal += np.bitwise_count(bits[:, None, word] ^ other_bits[None, :, word])
            unequal *= -2 * other_scale.astype(np.float32)
            part += unequal
        part += np.float32(width) * other.scale.sum(0).astype(np.float32)
        part *= scale[:, None].astype(np.float32)
        estimate += part
    off = np.outer(one.left, other.coded + other.left) + np.outer(one.coded, other.left)
    rounding = 1e-5 * np.outer(one.coded + one.left, other.coded + other.left) + 1
    return estimate, (off + rounding).astype(np.float32)


def products(one: np.ndarray, i: np.ndarray, other: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows ``i`` of one matrix with the rows ``j`` of another."""
    steps = range(0, len(i), PAIRS_AT_ONCE) or [0]
    return np.concatenate([np.einsum("ij,ij->i", one[i[at: at + PAIRS_AT_ONCE]], other[j[at: at + PAIRS_AT_ONCE]])
                           for at in steps])


@dataclass
class Search:
    """What each anchor looks for: its ``slots`` have a range of scores each, of which the best ``keep`` count."""

    ids: np.ndarray
    labels: np.ndarray
    anchors: Coded
    rotate: np.ndarray
    same_label: bool
    keep: int
    least: np.ndarray  # (anchors, slots): lowest score, raised as better rows are found
    most: np.ndarray

    def best(self, anchor: np.ndarray, slot: np.ndarray, row_id: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Places of the best rows of each anchor's slot; ties go to the smaller id."""
        order = np.lexsort((row_id, -score, slot, anchor))
        group = anchor[order] * self.least.shape[1] + slot[order]
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, int)
        rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        return order[rank < self.keep]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Best rows of (id, label, vector) batches for every anchor and slot."""
        least = self.least.copy()
        found = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            ids, labels = (np.asarray(batch.column(i), np.int64) for i in (0, 1))
            matrix = integer_matrix(batch.column(2), self.rotate.shape[0])
            for at in range(0, len(ids), CHUNK_ROWS):
                chunk = slice(at, at + CHUNK_ROWS)
                rows = code_vectors(matrix[chunk], self.rotate)
                estimate, off = intervals(self.anchors, rows)
                fits = (self.labels[:, None] == labels[chunk]) == self.same_label
                fits &= (estimate + off >= least.min(1)[:, None]) & (estimate - off <= self.most.max(1)[:, None])
                fits &= self.ids[:, None] != ids[chunk]
                anchor, row = np.nonzero(fits)
                score = products(self.anchors.vectors, anchor, rows.vectors, row)
                hit, slot = np.nonzero((least[anchor] <= score[:, None]) & (score[:, None] <= self.most[anchor]))
                new = [anchor[hit], slot, ids[chunk][row[hit]], score[hit]]
                found = [np.concatenate(pair) for pair in zip(found, new)]
                chosen = self.best(*found)
                found = [column[chosen] for column in found]
                # A full slot needs no row below its last one.
                slots = found[0] * least.shape[1] + found[1]
                last = np.flatnonzero(np.append(slots[1:] != slots[:-1], True)) if len(slots) else np.zeros(0, int)
                full = last[np.diff(np.append(-1, last)) == self.keep]
                least[found[0][full], found[1][full]] = found[3][full]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found],
                                         names=["anchor", "slot", "row_id", "score"])


def _searched(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows over all tasks: (anchor, slot, rank, row_id, score)."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    partial = rows.select("id", "label", "vector").mapInArrow(
        lambda batches: shared.value.run(batches), "anchor long, slot long, row_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "row_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.keep)


def _search_all(rows: DataFrame, search: Search) -> DataFrame:
    """Search a small part of the rows for a lower bound, then all of them."""
    probe = _searched(rows.where(F.pmod(F.xxhash64("id"), F.lit(PROBE_PART)) == 0), search)
    for row in probe.where(F.col("rank") == search.keep).collect():
        search.least[row.anchor, row.slot] = row.score
    return _searched(rows, search)


def mine_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id",
                   column: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor's nearest rows of its label, the best rows of other labels that score a bit lower.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); a positive without negatives has no row. Rows without an
    id, a label or a usable vector take no part. Higher scores come first, then
    smaller ids. Rows that repeat an id are rows of their own, but never
    partners of an anchor with that id, and of repeated anchors one counts.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & usable(F.col(column))).select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(column).alias("vector"), is_anchor.alias("is_anchor"))
    width = longest(rows, "vector")
    rotate = rotation(width)
    anchors = rows.where("is_anchor")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    out = f"{run_dir(spark, 'hard-negatives')}/pairs"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for block in range(blocks):
        chosen = (anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
                  .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*").toArrow())
        if not chosen.num_rows:
            continue
        ids, labels = (np.asarray(chosen.column(i), np.int64) for i in (0, 1))
        coded = code_vectors(integer_matrix(chosen.column(2), width), rotate)
        lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        near = _search_all(rows, Search(ids, labels, coded, rotate, True, POSITIVES, np.full((len(ids), 1), lowest),
                                        np.full((len(ids), 1), highest))).collect()
        if not near:
            continue
        # An unused slot has an empty range.
        least, most = np.full((len(ids), POSITIVES), highest), np.full((len(ids), POSITIVES), lowest)
        for row in near:
            least[row.anchor, row.rank - 1] = -(-LEAST * row.score // 100)
            most[row.anchor, row.rank - 1] = MOST * row.score // 100
        positives = spark.createDataFrame([(int(ids[r.anchor]), r.anchor, r.rank - 1, r.row_id, r.score) for r in near],
                                          "anchor_id long, anchor long, slot long, positive_id long, positive_score long")
        negatives = _search_all(rows, Search(ids, labels, coded, rotate, False, NEGATIVES, least, most))
        (negatives.join(F.broadcast(positives), ["anchor", "slot"])
         .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(out))
    return spark.read.schema(schema).parquet(out)
