"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of character n-grams. The
models share sorted arrays of n-gram keys, with one column of log-probabilities
a language, so that a text's n-grams are looked up once for all languages. A
text gets the language whose model needs the fewest bits a character. How far
ahead of the second that language must be for the answer to count as reliable
is calibrated on texts that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from cartflow.llm.spans import with_columns_of

ORDER = 4
DISCOUNT = 0.75
#: The models are fit on about this many texts of each language, or all if there are fewer.
TEXTS_PER_LANGUAGE = 4_000
#: One in so many of these texts calibrates the rejection instead.
CALIBRATION_PART = 8
#: Share of right answers that rejection may lose.
LOST_ANSWERS = 0.01
UNDETERMINED = "und"
WORKED_CHARS = 1 << 19

_EDGE = 0x20


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased characters of all texts as 16-bit numbers, each text between spaces, and where each begins.

    Runs of characters that are not letters count as one space; a character
    beyond the basic plane is the last number of that plane.
    """
    joined = " ".join(texts).lower()
    lengths = np.array([len(t.lower()) for t in texts], np.int64) + 1
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTERS[codes]
    codes = np.where(letter, np.minimum(codes, 0xFFFF), _EDGE).astype(np.uint64)
    first = np.concatenate(([0], np.cumsum(lengths)))
    first[-1] = len(codes)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[first[:-1][first[:-1] < len(codes)]] = True
    place = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep], place[first]


_LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(codes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each character, as one number; spaces stand before the first."""
    padded = np.concatenate((np.full(order - 1, _EDGE, np.uint64), codes))
    keys = np.zeros(len(codes), np.uint64)
    for i in range(order):
        keys = (keys << np.uint64(16)) | padded[i: len(codes) + i]
    return keys


@dataclass
class LanguageModels:
    """For each n-gram length, sorted keys with log-probabilities, and sorted contexts with backing-off weights."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: float
    margin: float = 0.0

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log-probability of each n-gram's last character in each language."""
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            own = grams[left] & np.uint64((1 << 16 * n) - 1)
            at = np.minimum(np.searchsorted(self.keys[n - 1], own), len(self.keys[n - 1]) - 1)
            known = self.keys[n - 1][at] == own
            out[left[known]] += self.logs[n - 1][at[known]]
            left, own = left[~known], own[~known]
            if not len(left):
                return out
            context = own >> np.uint64(16)
            at = np.minimum(np.searchsorted(self.contexts[n - 1], context), len(self.contexts[n - 1]) - 1)
            out[left] += np.where((self.contexts[n - 1][at] == context)[:, None], self.backoff[n - 1][at], 0)
        out[left] += self.unseen
        return out

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Nats a character that each language's model needs for each text; NaN for a text without letters."""
        codes, first = characters(texts)
        sums = np.zeros((len(codes) + 1, len(self.languages)))
        np.cumsum(self.log_probabilities(ngrams(codes)), axis=0, out=sums[1:], dtype=np.float64)
        letters = np.concatenate(([0], np.cumsum(codes != _EDGE)))
        has = (letters[first[1:]] > letters[first[:-1]])[:, None]
        return np.where(has, -(sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None], np.nan)


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from the n-grams of the longest length and their counts, by language.

    A shorter n-gram counts how many characters it was seen after. The
    probability of a character unseen in any language is one in 65,536.
    """
    languages = sorted(counts)
    by_order: list[list[tuple]] = [[] for _ in range(ORDER)]
    for language in languages:
        grams, n = counts[language]
        order = np.argsort(grams)
        grams, n = grams[order], n[order].astype(float)
        for length in range(ORDER, 0, -1):
            by_order[length - 1].append((grams, n))
            shorter = grams & np.uint64((1 << 16 * (length - 1)) - 1)
            grams, n = (x.astype(t) for x, t in zip(np.unique(shorter, return_counts=True), (np.uint64, float)))
    models = LanguageModels(languages, [], [], [], [], float(-16 * np.log(2)))
    for length in range(1, ORDER + 1):
        every = np.unique(np.concatenate([g for g, _ in by_order[length - 1]]))
        contexts = np.unique(every >> np.uint64(16))
        context_of = np.searchsorted(contexts, every >> np.uint64(16))
        logs = np.zeros((len(every), len(languages)), np.float32)
        backoff = np.zeros((len(contexts), len(languages)), np.float32)
        if length == 1:
            lower = np.full((len(every), len(languages)), np.exp(models.unseen))
        else:
            lower = np.exp(_shorter(models, every, length - 1))
        for i, (grams, n) in enumerate(by_order[length - 1]):
            own = np.zeros(len(every))
            own[np.searchsorted(every, grams)] = n
            total = np.bincount(context_of, own, len(contexts))
            kinds = np.bincount(context_of, own > 0, len(contexts))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            share = np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1)[context_of]
            logs[:, i] = np.log(share + weight[context_of] * lower[:, i])
            backoff[:, i] = np.log(weight)
        models.keys.append(every)
        models.logs.append(logs)
        models.contexts.append(contexts)
        models.backoff.append(backoff)
    return models


def _shorter(models: LanguageModels, grams: np.ndarray, length: int) -> np.ndarray:
    """Log-probabilities of the last ``length`` characters; every suffix of a seen n-gram was seen."""
    own = grams & np.uint64((1 << 16 * length) - 1)
    return models.logs[length - 1][np.searchsorted(models.keys[length - 1], own)]


def _batches(texts: list[str]) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size > WORKED_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


def train_language_models(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Fit on ``docs`` (text, lang, and doc_id to choose by); null when no row has a language.

    Languages are the distinct values of ``lang``. Of a language with more than
    ``texts_per_language`` texts about so many, drawn by doc_id, are learnt from.
    The n-grams are counted in
    the tasks that read the texts; only their distinct values are collected.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = known.join(F.broadcast(sizes), "lang").where(draw * F.col("texts") < texts_per_language)
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_PART)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text").to_pylist()
                for some in _batches(texts):
                    grams, n = np.unique(ngrams(characters(some)[0]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    rows = (chosen.where(~apart).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(rows):
        return None
    models = kneser_ney({lang: (own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy())
                         for lang, own in rows.groupby("lang")})
    tested = predict_language(chosen.where(apart).select("text", F.col("lang").alias("truth")), models)
    right = tested.where("lang_pred = truth").select("margin").toPandas()["margin"]
    if len(right):
        models.margin = float(np.quantile(right, LOST_ANSWERS))
    return models


FIELDS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("margin", T.DoubleType()), T.StructField("reliable", T.BooleanType())])


def predict_language(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """``docs`` with the language of each whole text and how sure that is.

    ``margin`` is how many nats a character the second language needs more,
    ``score`` the chance that this gives the language for eight characters,
    and ``reliable`` whether the margin reaches the calibrated one. A text that
    is null or has no letter is ``und`` with score 0. Input columns that bear
    the name of an added column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for column in columns:
            names, scores, margins = [], [], []
            for some in _batches([value.as_py() or "" for value in column]):
                if known is None:
                    names, scores, margins = (x + [y] * len(some) for x, y in
                                              ((names, UNDETERMINED), (scores, 0.0), (margins, 0.0)))
                    continue
                needs = known.entropies(some)
                judged = ~np.isnan(needs[:, 0])
                needs = np.where(judged[:, None], needs, 0)
                best = needs.argmin(axis=1)
                ordered = np.sort(needs, axis=1)
                ahead = ordered[:, 1] - ordered[:, 0] if needs.shape[1] > 1 else np.full(len(some), np.inf)
                chance = 1 / np.exp(8 * (ordered[:, :1] - needs)).sum(axis=1)
                names += [known.languages[i] if ok else UNDETERMINED for i, ok in zip(best, judged)]
                scores += np.where(judged, chance, 0.0).tolist()
                margins += np.where(judged, np.minimum(ahead, 99.0), 0.0).tolist()
            sure = [n != UNDETERMINED and m >= known.margin for n, m in zip(names, margins)] if known else [False] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64()),
                 pa.array(sure, pa.bool_())], names=FIELDS.fieldNames())

    return with_columns_of(docs, F.arrow_udf(predict, FIELDS)(F.col(text)), FIELDS.fieldNames())
