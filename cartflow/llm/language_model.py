"""A hashed maximum-entropy language model over the words of a corpus.

The chance of a word is the chance of its class, given the words before it,
times the chance of the word within the class. Both are softmax models whose
features are the previous word, the one before that (a skip) and the pair of
their classes, hashed to rows of two weight tables. The most frequent words
have their own places; all others fall into classes by their last letter, and
within such a class by their smoothed count.

Word counts cover all training texts and can be as many as the corpus has
distinct words. Only words above a fixed share of all tokens, of which there
can be at most 1 / COUNTED_SHARE, are sent to the tasks; the counts of the
others are joined by word.

Training runs over all texts: each task improves the shared weights by
gradient steps over its own texts, and the changes are averaged over the tasks
that made them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from cartflow.llm.spans import Slice, mix, slices
from cartflow.session import shared_root

SMOOTHING = 0.1
COUNTED_SHARE = 5e-7

CLASSES, CLASS_WORDS, FORMS = 32, 32, 32
OUTPUTS = CLASSES + FORMS
CLASS_ROWS, WORD_ROWS = 1 << 13, 1 << 12
#: Columns of the two weight tables.
WIDTHS = {"class_weights": OUTPUTS, "word_weights": CLASS_WORDS}
RATE = 0.15
ROUNDS = 1
BATCH_TOKENS = 4096
BLOCK_ROWS = 256

#: Stands for the end of a text, which is a token like a word.
END = np.uint64(0x5EED0E4D)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


@dataclass
class Tokens:
    """Tokens of a slice, each text followed by an end; ``first`` is where each row begins."""

    hash: np.ndarray
    form: np.ndarray
    first: np.ndarray


def tokens(part: Slice) -> Tokens:
    """Words with A to Z in lower case, and the ends of texts."""
    lowered = Slice(_LOWER[part.data], part.offsets)
    words = lowered.words()
    place = np.arange(len(words.hash)) + words.row
    hashes = np.full(len(words.hash) + part.rows, END, np.uint64)
    forms = np.zeros(len(hashes), np.int64)
    hashes[place] = words.hash
    forms[place] = lowered.data[words.end - 1] % FORMS
    return Tokens(hashes, forms, words.first + np.arange(part.rows + 1))


@dataclass
class WordCounts:
    """Counts of frequent words in ascending order of hash, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    forms: np.ndarray
    total: int
    distinct: int
    form_tokens: np.ndarray
    form_words: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among the frequent words, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def count_words(texts: DataFrame) -> tuple[DataFrame, WordCounts]:
    """All words of ``texts`` (text) as a stored table (word, form, n), and the frequent ones with the totals."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(part) for part in slices(batch.column(0))]
            if parts:
                words, at, n = np.unique(np.concatenate([p.hash for p in parts]), return_index=True, return_counts=True)
                forms = np.concatenate([p.form for p in parts])[at]
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(forms), pa.array(n)],
                                                 names=["word", "form", "n"])

    shared_root(texts.sparkSession)
    counts = (texts.select("text").mapInArrow(tally, "word long, form long, n long")
              .groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n")).checkpoint())
    by_form = counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    total = int(by_form["n"].sum())
    head = counts.where(F.col("n") >= COUNTED_SHARE * total).toPandas()
    words = head["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    spread = lambda name: np.bincount(by_form["form"].to_numpy(np.int64), by_form[name].to_numpy(float), FORMS)
    return counts, WordCounts(words[order], head["n"].to_numpy(np.int64)[order], head["form"].to_numpy(np.int64)[order],
                              total, int(by_form["words"].sum()), spread("n"), spread("words"))


class MaxEnt:
    """The two weight tables with the fixed shares that they start from."""

    def __init__(self, counts: WordCounts):
        self.counts = counts
        top = np.lexsort((counts.words, -counts.counts))[: CLASSES * CLASS_WORDS]
        rank = np.arange(len(top))
        self.output = np.concatenate((CLASSES + counts.forms, [0]))
        self.output[top] = rank % CLASSES
        self.place = np.full(len(counts.words) + 1, -1)
        self.place[top] = rank // CLASSES
        kept = np.bincount(counts.forms[top], counts.counts[top], FORMS), np.bincount(counts.forms[top], minlength=FORMS)
        #: Smoothed size of the classes by last letter, without the words that have places.
        self.form_size = counts.form_tokens - kept[0] + SMOOTHING * (counts.form_words - kept[1] + 1)
        inside = np.zeros((CLASSES, CLASS_WORDS))
        inside[rank % CLASSES, rank // CLASSES] = counts.counts[top]
        sizes = np.concatenate((inside.sum(axis=1), self.form_size))
        with np.errstate(divide="ignore"):
            self.class_bias = np.log(sizes / max(sizes.sum(), 1)).astype(np.float32)
            self.word_bias = np.log(inside / np.maximum(inside.sum(axis=1, keepdims=True), 1)).astype(np.float32)
        self.class_bias = np.maximum(self.class_bias, -60)
        self.word_bias = np.maximum(self.word_bias, -60)
        self.class_weights = np.zeros((CLASS_ROWS, OUTPUTS), np.float32)
        self.word_weights = np.zeros((WORD_ROWS, CLASS_WORDS), np.float32)

    def describe(self, text: Tokens) -> tuple[np.ndarray, ...]:
        """Per token: its place among frequent words, output class, place in it, and rows of both tables."""
        found = self.counts.find(text.hash)
        output = np.where(found >= 0, self.output[found], CLASSES + text.form)
        place = self.place[found]
        word = np.where(place >= 0, place * CLASSES + output, CLASSES * CLASS_WORDS + output) + 1
        kind = output + 1
        back = []
        for distance in (1, 2):
            # Zero stands for what lies before a text.
            inside = np.arange(len(word)) - distance >= np.repeat(text.first[:-1], np.diff(text.first))
            back.append([np.where(inside, np.concatenate((np.zeros(distance, np.int64), x[:-distance]))[: len(x)], 0)
                         for x in (word, kind)])
        (word_1, kind_1), (word_2, kind_2) = back
        hashed = lambda key, size: (mix(key.astype(np.uint64)) % np.uint64(size)).astype(np.int64)
        features = np.stack([hashed(word_1 * 4, CLASS_ROWS), hashed(word_2 * 4 + 1, CLASS_ROWS),
                             hashed((kind_1 * 128 + kind_2) * 4 + 2, CLASS_ROWS)], axis=1)
        inner = np.stack([hashed((output * 128 + kind_1) * 2, WORD_ROWS),
                          hashed((output * 128 + kind_2) * 2 + 1, WORD_ROWS)], axis=1)
        return found, output, place, features, inner

    def class_logs(self, rows: np.ndarray) -> np.ndarray:
        return _log_softmax(self.class_bias + sum(self.class_weights[r] for r in rows.T))

    def word_logs(self, rows: np.ndarray, output: np.ndarray) -> np.ndarray:
        return _log_softmax(self.word_bias[output] + sum(self.word_weights[r] for r in rows.T))

    def learn(self, text: Tokens) -> None:
        """Gradient steps over the tokens of a slice, in batches."""
        _, output, place, features, inner = self.describe(text)
        for at in range(0, len(output), BATCH_TOKENS):
            some = slice(at, at + BATCH_TOKENS)
            own = output[some]
            _step(self.class_weights, features[some], self.class_logs(features[some]), own)
            placed = np.flatnonzero(place[some] >= 0)
            if len(placed):
                rows = inner[some][placed]
                _step(self.word_weights, rows, self.word_logs(rows, own[placed]), place[some][placed])

    def log10(self, text: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Log10-probability of each token, for words outside the frequent ones without their count's part."""
        found, output, place, features, inner = self.describe(text)
        out = np.zeros(len(output))
        for at in range(0, len(output), BATCH_TOKENS):
            some = slice(at, at + BATCH_TOKENS)
            own = output[some]
            logs = self.class_logs(features[some])[np.arange(len(own)), own].astype(float)
            placed = np.flatnonzero(place[some] >= 0)
            logs[placed] += self.word_logs(inner[some][placed], own[placed])[np.arange(len(placed)), place[some][placed]]
            out[some] = logs / np.log(10)
        rare = place < 0
        out[rare] -= np.log10(self.form_size[output[rare] - CLASSES])
        counted = rare & (found >= 0)
        out[counted] += np.log10(self.counts.counts[found[counted]] + SMOOTHING)
        return out, found


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _step(weights: np.ndarray, rows: np.ndarray, logs: np.ndarray, truth: np.ndarray) -> None:
    """Move the rows of ``weights`` along the gradient of the log-probability of ``truth``."""
    slope = -np.exp(logs)
    slope[np.arange(len(truth)), truth] += 1
    flat = rows.ravel()
    order = np.argsort(flat)
    starts = np.flatnonzero(np.concatenate(([True], flat[order][1:] != flat[order][:-1])))
    sums = np.add.reduceat(slope[order // rows.shape[1]], starts, axis=0)
    often = np.sqrt(np.diff(np.append(starts, len(flat)))).astype(np.float32)
    weights[flat[order][starts]] += RATE * sums / often[:, None]


def _by_block(changes: np.ndarray, touched: np.ndarray) -> dict[int, np.ndarray]:
    """Changed rows by block: row in the block, tasks that changed it, and the change."""
    rows = np.flatnonzero(touched)
    both = np.column_stack((rows % BLOCK_ROWS, touched[rows], changes[rows])).astype(np.float32)
    return {int(b): both[rows // BLOCK_ROWS == b] for b in np.unique(rows // BLOCK_ROWS)}


def train(texts: DataFrame, counts: WordCounts, rounds: int = ROUNDS) -> MaxEnt:
    """Fit the weights on all of ``texts`` (text).

    The changes of the tasks are summed in three levels of 64 tasks each, so
    that no task receives more than 64 pieces of a block for up to 262,144 of them.
    """
    model = MaxEnt(counts)
    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, own = shared.value, MaxEnt(shared.value.counts)
            own.class_weights, own.word_weights = start.class_weights.copy(), start.word_weights.copy()
            for batch in batches:
                for part in slices(batch.column(0)):
                    own.learn(tokens(part))
            task = TaskContext.get().partitionId()
            for table in ("class_weights", "word_weights"):
                change = getattr(own, table) - getattr(start, table)
                for block, rows in _by_block(change, change.any(axis=1)).items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([table]), pa.array([block]), pa.array([task], pa.int64()), pa.array([rows.tobytes()], pa.binary())],
                        names=["name", "block", "task", "rows"])

        def add(pieces: pa.Table) -> pa.Table:
            name = pieces["name"][0].as_py()
            width = WIDTHS[name] + 2
            rows = np.concatenate([np.frombuffer(p.as_py(), np.float32).reshape(-1, width) for p in pieces["rows"]])
            sums = np.zeros((BLOCK_ROWS, width), np.float32)
            np.add.at(sums[:, 1:], rows[:, 0].astype(np.int64), rows[:, 1:])
            sums[:, 0] = np.arange(BLOCK_ROWS)
            return pa.table({"name": [name], "block": pieces["block"][:1], "task": pieces["task"][:1],
                             "rows": pa.array([sums[sums[:, 1] > 0].tobytes()], pa.binary())})

        fields = "name string, block long, task long, rows binary"
        changes = texts.select("text").mapInArrow(improve, fields)
        for _ in range(3):
            changes = changes.withColumn("task", F.floor(F.col("task") / 64)).groupBy("name", "block", "task").applyInArrow(add, fields)
        for row in changes.toLocalIterator():
            table = getattr(model, row["name"])
            found = np.frombuffer(row["rows"], np.float32).reshape(-1, table.shape[1] + 2)
            table[row["block"] * BLOCK_ROWS + found[:, 0].astype(np.int64)] += found[:, 2:] / found[:, 1:2]
    return model


def score_texts(docs: DataFrame, table: DataFrame, model: MaxEnt) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, n_tokens, n_known, base_score, score), one row a document.

    ``base_score`` is the log10-probability under smoothed word counts alone,
    ``score`` under the model. ``table`` has the counts of all words. A null or
    empty text is its end alone. Equal ids stay separate rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                text = tokens(part)
                logs, found = model.log10(text)
                sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[text.first])
                known = found >= 0
                counted = np.zeros(len(found))
                counted[known] = np.log10(model.counts.counts[found[known]] + SMOOTHING)
                row = np.repeat(np.arange(part.rows), np.diff(text.first))[~known]
                rare = text.hash[~known]
                rows = batch.slice(done, part.rows)
                done += part.rows
                ids = rows.column("row").to_numpy()
                whole = pa.StructArray.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(text.first)), pa.array(sums(known)),
                     pa.array(sums(counted)), pa.array(sums(logs))], names=["doc_id", "n_tokens", "n_known", "counted", "score"])
                # A row for each text, whose word is a number that no word shares, then one for each rare word.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((ids, ids[row]))),
                     pa.array(np.concatenate((ids, rare.view(np.int64)))),
                     pa.concat_arrays([whole, pa.nulls(len(rare), whole.type)])], names=["row", "word", "whole"])

    fields = ("row long, word long, whole struct<doc_id: long, n_tokens: long, n_known: long, counted: double, score: double>")
    rows = (docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, fields))
    count = F.when(F.col("whole").isNull(), F.coalesce("n", F.lit(0)))
    summed = (rows.join(table.select("word", "n"), "word", "left").groupBy("row")
              .agg(F.max("whole").alias("w"), F.sum(F.log10(count + SMOOTHING)).alias("rare"),
                   F.sum((count > 0).cast("long")).alias("known")))
    rare = F.coalesce("rare", F.lit(0.0))
    size = float(np.log10(model.counts.total + SMOOTHING * (model.counts.distinct + 1)))
    return summed.select("w.doc_id", "w.n_tokens", (F.col("w.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                         (F.col("w.counted") + rare - F.col("w.n_tokens") * F.lit(size)).alias("base_score"),
                         (F.col("w.score") + rare).alias("score"))
