"""Quality classifier learnt from trusted good texts and unlabelled text.

Positive-unlabelled learning: the classifier minimises the non-negative
unbiased risk of Kiryo et al. (2017), which needs examples of good texts, a
sample of all texts and the share of good texts among them, but no bad
examples. The features are figures of form (lengths, shares of character
classes, repetition), each cut into bins with one weight a bin, so that the
model is additive but not linear in them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from cartflow.llm.quality_rules import CLASSES, class_counts, repeated_lines, repeated_words
from cartflow.llm.spans import Slice, per_text, with_columns_of

#: The fit reads at most this many good texts, and twice as many unlabelled ones.
SAMPLE_ROWS = 10_000
BINS = 16
#: From this score on a text counts as good.
GOOD_SCORE = 0.7

FEATURES = ("log_words", "word_bytes", "repeat_share", "dup_line_share", "stutter_share", "bare_share",
            *(f"{c}_share" for c in CLASSES))


def form_features(part: Slice) -> np.ndarray:
    """The figures of ``FEATURES`` for each row of a slice; 0 where a text has no words."""
    words = part.words()
    n = words.counts
    per_word = np.maximum(n, 1)

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[words.first]) / per_word

    row = words.row
    stutter = np.zeros(len(row), bool)
    stutter[1:] = (words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1])
    classes = class_counts(part)
    lines = np.maximum(part.lines().counts, 1)
    return np.stack([
        np.log1p(n), of_words(words.end - words.start), repeated_words(words) / per_word,
        repeated_lines(part) / lines, of_words(stutter), of_words(words.end - words.start == 1),
        *(classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)).T,
    ], axis=1)


@dataclass
class PuModel:
    """One weight for each feature and bin, and a bias; the score is the chance that a text is good."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)], axis=1)

    def logits(self, bins: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[np.arange(bins.shape[1]), bins].sum(axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.bins(features)), -30, 30)))


def fit_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
           rate: float = 0.05, decay: float = 1e-4) -> PuModel:
    """Minimise the non-negative risk with logistic loss by gradient steps (Adam).

    The risk is ``prior * loss(P, +1) + max(0, loss(U, -1) - prior * loss(P, -1))``.
    Where the second part is negative, which means over-fitting, a step
    raises it instead. Without positive or unlabelled rows every score is the prior.
    """
    prior = float(np.clip(prior, 0.01, 0.99))
    width = len(FEATURES)
    model = PuModel(np.zeros((width, BINS - 1)), np.zeros((width, BINS)), float(np.log(prior / (1 - prior))))
    if not len(positive) or not len(unlabelled):
        return model
    both = np.concatenate((positive, unlabelled))
    model.edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    flat = [model.bins(x) + np.arange(width) * BINS for x in (positive, unlabelled)]
    means, squares = np.zeros(width * BINS + 1), np.zeros(width * BINS + 1)

    def gradient(bins: np.ndarray, slope: np.ndarray) -> np.ndarray:
        slope = slope / len(slope)
        return np.append(np.bincount(bins.ravel(), np.repeat(slope, width), width * BINS), slope.sum())

    for step in range(1, steps + 1):
        z_p, z_u = (np.clip(model.logits(b - np.arange(width) * BINS), -30, 30) for b in flat)
        p_p, p_u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        negative = np.mean(np.logaddexp(0, z_u)) - prior * np.mean(np.logaddexp(0, z_p))
        of_negative = gradient(flat[1], p_u) - prior * gradient(flat[0], p_p)
        g = prior * gradient(flat[0], p_p - 1) + of_negative if negative >= 0 else -of_negative
        g[:-1] += decay * model.weights.ravel()
        means, squares = 0.9 * means + 0.1 * g, 0.999 * squares + 0.001 * g * g
        move = rate * (means / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.999**step)) + 1e-8)
        model.weights -= move[:-1].reshape(width, BINS)
        model.bias -= move[-1]
    return model


def _features(text: F.Column) -> F.Column:
    fields = T.StructType([T.StructField(n, T.DoubleType()) for n in FEATURES])
    return per_text(fields, lambda part: list(form_features(part).T))(text)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> PuModel:
    """Fit on the texts of ``docs`` (doc_id, text) and the ``quality`` of ``labels`` (doc_id, quality).

    Reads ``sample_rows`` rows labelled 1 and twice as many rows of ``docs``,
    fixed samples by the hash of doc_id. The prior is the share of 1 among all
    labels. Labels of documents that ``docs`` lacks, and null labels, add
    nothing to the texts.
    """
    rated = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = rated.agg(F.avg((F.col("quality") == 1).cast("double")).alias("prior")).first()["prior"]
    order = F.xxhash64("doc_id"), F.col("doc_id")
    good = rated.where("quality = 1").select("doc_id").orderBy(*order).limit(sample_rows)
    some = docs.select("doc_id").orderBy(*order).limit(2 * sample_rows)
    chosen = good.withColumn("good", F.lit(True)).unionByName(some.withColumn("good", F.lit(False)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("good", _features(F.col("text")).alias("f")).select("good", "f.*").toPandas())
    features, is_good = rows[list(FEATURES)].to_numpy(float), rows["good"].to_numpy(bool)
    return fit_pu(features[is_good], features[~is_good], 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, model: PuModel, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is good; a null text scores as an empty one.

    An input column of the same name is replaced.
    """
    fields = T.StructType([T.StructField(column, T.DoubleType())])
    score = per_text(fields, lambda part: [model.score(form_features(part))])
    return with_columns_of(docs, score(F.col(text)), [column])
