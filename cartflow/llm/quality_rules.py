"""Reject documents whose characters or words are distributed unlike their language.

Each language's reference is the mean histogram of its documents: the shares
of character classes, and the shares of its common words. A document is
compared with the nearest reference by Jensen-Shannon distance (0 to 1). Texts
too short for a stable histogram are not judged by it; counted rules on length
and repetition hold for every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from cartflow.llm.spans import IS_LEAD, IS_SPACE, Slice, Spans, mix, per_text, runs, slices, with_columns_of
from cartflow.session import shared_root

MIN_WORDS = 50
#: A text fails when more than this percentage of its words lie in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: Histograms are compared from these lengths on.
MIN_CLASS_CHARS = 200
MIN_COMMON_WORDS = 100
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.42

#: A word is common if it makes up this share of its language; counts may miss a tenth of that.
COMMON_SHARE = 0.002
#: Languages with fewer words have no reference, and their texts are not judged by distance.
MIN_LANGUAGE_WORDS = 10_000

CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other", "beyond_ascii")
_CLASS = np.full(256, CLASSES.index("other"), np.int8)
_CLASS[ord("a"): ord("z") + 1] = CLASSES.index("lower")
_CLASS[ord("A"): ord("Z") + 1] = CLASSES.index("upper")
_CLASS[ord("0"): ord("9") + 1] = CLASSES.index("digit")
_CLASS[IS_SPACE] = CLASSES.index("space")
_CLASS[list(b".,;:?'\"-()")] = CLASSES.index("stop")
_CLASS[list(b"#*$%&|<>")] = CLASSES.index("symbol")
_CLASS[0xC0:] = CLASSES.index("beyond_ascii")
_CLASS[~IS_LEAD] = -1

FIELDS = T.StructType([
    *(T.StructField(n, T.LongType()) for n in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("class_distance", T.DoubleType()),
    T.StructField("word_distance", T.DoubleType()),
])


def class_counts(part: Slice) -> np.ndarray:
    """Code points of each class in each row."""
    kind = _CLASS[part.data]
    return np.stack([part.totals(kind == i) for i in range(len(CLASSES))], axis=1)


def _sorted_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, and for each but the first in it whether it equals the one before."""
    order = np.argsort(keys)
    found = keys[order]
    return order, found[1:] == found[:-1]


def repeated_lines(part: Slice) -> np.ndarray:
    """Per row, lines holding a word that equal an earlier line."""
    lines = part.lines()
    solid = np.concatenate(([0], np.cumsum(~IS_SPACE[part.data])))
    keep = solid[lines.end] > solid[lines.start]
    row = lines.row[keep]
    order, same = _sorted_repeats(mix(lines.hash[keep] + mix(row.astype(np.uint64))))
    return np.bincount(row[order[1:]][same], minlength=part.rows) if len(row) else np.zeros(part.rows, np.int64)


def repeated_words(words: Spans, size: int = 3) -> np.ndarray:
    """Per row, words inside windows of ``size`` words that occur more than once in the row."""
    windows, begin = runs(words, size)
    row = words.row
    order, same = _sorted_repeats(mix(windows + mix(row[begin].astype(np.uint64))))
    again = np.concatenate((begin[order[1:]][same], begin[order[:-1]][same])) if len(begin) else begin
    inside = np.zeros(len(row), bool)
    for i in range(size):
        inside[again + i] = True
    return np.diff(np.concatenate(([0], np.cumsum(inside)))[words.first])


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -np.sum(shares * np.log2(np.where(shares > 0, shares, 1)), axis=-1)


def js_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from one distribution; 0 for a row without counts."""
    total = counts.sum(axis=1, keepdims=True)
    own = np.where(total > 0, counts / np.maximum(total, 1), shares)
    divergence = _entropy((own + shares) / 2) - (_entropy(own) + _entropy(shares)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, kind, key, n) of one batch: class totals, all words, and every word frequent within it."""
    for batch in batches:
        codes = pc.dictionary_encode(batch.column("lang"))
        langs, row_lang = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False)
        at, totals, held = 0, np.zeros((len(langs), len(CLASSES)), np.int64), [[] for _ in langs]
        for part in slices(batch.column("text")):
            own = row_lang[at: at + part.rows].astype(np.int64)
            at += part.rows
            np.add.at(totals, own, class_counts(part))
            words = part.words()
            of_word = own[words.row]
            for i in range(len(langs)):
                held[i].append(np.unique(words.hash[of_word == i], return_counts=True))
        rows = {"lang": [], "kind": [], "key": [], "n": []}

        def add(lang: str, kind: str, keys: list[int], counts: list[int]) -> None:
            rows["lang"] += [lang] * len(keys)
            rows["kind"] += [kind] * len(keys)
            rows["key"] += keys
            rows["n"] += counts

        for i, lang in enumerate(langs):
            keys, inverse = np.unique(np.concatenate([k for k, _ in held[i]]), return_inverse=True)
            n = np.bincount(inverse, np.concatenate([c for _, c in held[i]]), len(keys)).astype(np.int64)
            often = n >= COMMON_SHARE / 10 * n.sum()
            add(lang, "class", list(range(len(CLASSES))), totals[i].tolist())
            add(lang, "all", [0], [int(n.sum())])
            add(lang, "word", keys[often].view(np.int64).tolist(), n[often].tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["lang"], pa.string()), pa.array(rows["kind"], pa.string()),
             pa.array(rows["key"], pa.int64()), pa.array(rows["n"], pa.int64())], names=list(rows))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple]:
    """Class shares, common-word hashes and their shares, by language, over all of ``docs``.

    Every batch of documents reports its words above a tenth of the common
    share, so a common word's count is short by at most that tenth. Each
    language of ``MIN_LANGUAGE_WORDS`` has at most 1 / COMMON_SHARE words here.
    Rows without a language or text add nothing.
    """
    shared_root(docs.sparkSession)
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    tallies = known.mapInArrow(_tally, "lang string, kind string, key long, n long").checkpoint()
    sums = tallies.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    every = tallies.where("kind = 'all'")
    large = (every.groupBy("lang").agg(F.sum("n").alias("words"))
             .where(F.col("words") >= MIN_LANGUAGE_WORDS))
    rows = (sums.join(large, "lang")
            .where((F.col("kind") == "class")
                   | ((F.col("kind") == "word") & (F.col("n") >= COMMON_SHARE * F.col("words"))))
            .orderBy("lang", "kind", "key").collect())
    references = {}
    for name in dict.fromkeys(r["lang"] for r in rows):
        own = [r for r in rows if r["lang"] == name]
        classes = np.array([r["n"] for r in own if r["kind"] == "class"], float)
        if not classes.sum():
            continue
        words = np.array([r["key"] for r in own if r["kind"] == "word"], np.int64).view(np.uint64)
        shares = np.array([r["n"] / r["words"] for r in own if r["kind"] == "word"])
        order = np.argsort(words)
        references[name] = (classes / classes.sum(), words[order], np.append(shares[order], 1 - shares.sum()))
    return references


def _common_counts(words: Spans, common: np.ndarray) -> np.ndarray:
    """Per row, how often each common word occurs, and last all other words."""
    at = np.searchsorted(common, words.hash)
    at[at == len(common)] = 0
    at = np.where(common[at] == words.hash, at, len(common)) if len(common) else at
    width, rows = len(common) + 1, len(words.first) - 1
    return np.bincount(words.row * width + at, minlength=rows * width).reshape(rows, width)


def measure(part: Slice, references: dict[str, tuple]) -> list[np.ndarray]:
    """The columns of ``FIELDS`` for the rows of a slice."""
    words = part.words()
    classes = class_counts(part)
    class_distance, word_distance = np.zeros(part.rows), np.zeros(part.rows)
    if references:
        class_distance = np.min([js_distance(classes, shares) for shares, _, _ in references.values()], axis=0)
        class_distance[classes.sum(axis=1) < MIN_CLASS_CHARS] = 0
        long = np.flatnonzero(words.counts >= MIN_COMMON_WORDS)
        if len(long):
            of = np.repeat(np.isin(np.arange(part.rows), long), words.counts)
            some = Spans(words.start[of], words.end[of],
                         np.concatenate(([0], np.cumsum(words.counts[long]))), words.hash[of])
            word_distance[long] = np.min([js_distance(_common_counts(some, common), shares)
                                          for _, common, shares in references.values()], axis=0)
    return [words.counts, part.totals(IS_LEAD[part.data] & ~IS_SPACE[part.data]),
            classes[:, CLASSES.index("symbol")], repeated_lines(part), repeated_words(words),
            class_distance, word_distance]


def judge_quality(docs: DataFrame, references: dict[str, tuple] | None = None, text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """``docs`` with rule counts, distances, ``base_failed`` and ``kept``.

    References come from ``docs`` itself unless given. A null or empty text has
    no words and is rejected, as is every text of under ``MIN_WORDS`` words.
    Distances do not count against a text whose language has no reference; one
    of unknown language is held to the nearest. An empty table gives an empty result. Input columns that bear the name of
    an added column are replaced.
    """
    references = language_references(docs, text, lang) if references is None else references
    names = FIELDS.fieldNames()
    measured = with_columns_of(docs, per_text(FIELDS, lambda part: measure(part, references))(F.col(text)), names)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    usual = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    if lang in docs.columns:
        usual = usual | ~F.coalesce(F.col(lang).isin(list(references)), F.lit(True))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & usual)
