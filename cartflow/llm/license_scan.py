"""Find licence notices in texts by ordered signatures.

A text is reduced to lower-case words with one space between them. The key
phrases that occur in it select the signatures worth trying, and these become
one regular expression, tried from left to right. Where several signatures
match at a word, the first in order of priority wins, and the search goes on
behind it; so a match inside another ("MIT License" in a longer notice) or one
that begins within it is suppressed, in one pass and however many there are.

Everything is column expressions, evaluated row by row without a shuffle. A
null text is an empty one; a text without words has no matches. Repeated rows
stay, and columns besides those that are returned are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from cartflow.llm.license_rules import ROOTS, SIGNATURES, Signature

#: Phrases that always give their label, wherever their words stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASE_CERTAINTY = 0.7

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
OPEN, CLOSE = "\x01", "\x02"  # never part of a word


def spaced_words(text: Column) -> Column:
    """The lower-case words of a text, with one space before, between and after them."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def word_count(words: Column) -> Column:
    """Number of words in a text that ``spaced_words`` made."""
    return F.when(words == "  ", F.lit(0)).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) - 1)


def mark_places(words: Column, pattern: Column) -> Column:
    """The words, with marks around each place where ``pattern`` matches whole words."""
    return F.regexp_replace(words, F.concat(F.lit(" ("), pattern, F.lit(")(?= )")), F.lit(f" {OPEN}$1{CLOSE}"))


def marked_places(marked: Column) -> Column:
    """Array of (start, end, found) for the marked places: word numbers from 0, and their text."""
    split = F.split(F.trim(marked), " ")

    def numbers(test) -> Column:
        return F.filter(F.transform(split, lambda w, i: F.when(test(w), i)), lambda i: i.isNotNull())

    found = F.regexp_extract_all(marked, F.lit(f"{OPEN}([^{CLOSE}]*){CLOSE}"), F.lit(1))
    zipped = F.arrays_zip(numbers(lambda w: F.startswith(w, F.lit(OPEN))).alias("start"),
                          numbers(lambda w: F.endswith(w, F.lit(CLOSE))).alias("end"), found.alias("found"))
    return F.when(F.contains(marked, F.lit(OPEN)), zipped).otherwise(F.slice(zipped, 1, 0))


def signature_table(signatures: Sequence[Signature]) -> Column:
    """The signatures as an array of structs, in their order."""
    return F.array(*(F.struct(F.lit(s.label).alias("label"), F.lit(s.keyword).alias("keyword"),
                              F.lit(s.pattern).alias("pattern"), F.lit(s.certainty).alias("certainty"))
                     for s in signatures))


def scan_licenses(docs: DataFrame, text: str = "text", signatures: Sequence[Signature] = SIGNATURES,
                  phrases: dict[str, str] = PHRASES, roots: Sequence[str] = ROOTS) -> DataFrame:
    """Add what ``docs`` say about licences; columns of the new names are replaced.

    ``n_words``: words of the text. ``phrases``: array of (start, end, found)
    for every place of a plain phrase. ``notices``: array of (label, certainty,
    start, end, found) for every match of a signature that no other suppresses.
    Words are numbered from 0. ``phrase_labels`` and ``labels``: distinct and
    sorted, the latter of phrases and notices. ``score``: the highest certainty
    among them, 0 without any. Each phrase and each signature's key phrase must
    hold one of ``roots``.
    """
    added = ["n_words", "phrases", "notices", "phrase_labels", "labels", "score"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    row = F.struct(*kept).alias("_row")
    words = docs.select(row, spaced_words(F.col(f"`{text}`")).alias("words"))

    keywords = F.array(*(F.lit(k) for k in dict.fromkeys([*phrases, *(s.keyword for s in signatures)])))
    worth_it = reduce(Column.__or__, (F.contains(F.col("words"), F.lit(root)) for root in roots))
    hits = F.when(worth_it, F.filter(keywords, lambda k: F.contains(F.col("words"), k)))
    gated = words.select("_row", "words", word_count(F.col("words")).alias("n_words"), hits.alias("hits"))

    tried = F.when(F.size("hits") > 0, F.filter(signature_table(signatures),
                                                lambda s: F.array_contains("hits", s["keyword"])))
    rules = gated.select("_row", "words", "n_words", tried.alias("rules"))

    pattern = F.array_join(F.transform("rules", lambda s: s["pattern"]), "|")
    plain = F.lit("|".join(phrases))
    marked = rules.select(
        "_row", "n_words", "rules",
        F.when(F.size("rules") >= 0, mark_places(F.col("words"), plain)).otherwise("").alias("plain"),
        F.when(F.size("rules") > 0, mark_places(F.col("words"), pattern)).otherwise("").alias("signed"))

    placed = marked.select("_row", "n_words", "rules", marked_places(F.col("plain")).alias("phrases"),
                           marked_places(F.col("signed")).alias("places"))

    # Each different text of a match is traced to its signature once.
    def signature_of(found: Column) -> Column:
        return F.filter("rules", lambda s: F.regexp_like(found, F.concat(F.lit("^("), s["pattern"], F.lit(")$"))))[0]

    sources = F.transform(F.array_distinct(F.transform("places", lambda p: p["found"])),
                          lambda found: F.struct(found.alias("found"), signature_of(found).alias("rule")))
    traced = placed.select("_row", "n_words", "phrases", "places", F.map_from_entries(sources).alias("sources"))

    notices = F.transform("places", lambda p: F.struct(
        F.col("sources")[p["found"]]["label"].alias("label"), F.col("sources")[p["found"]]["certainty"].alias("certainty"),
        p["start"].alias("start"), p["end"].alias("end"), p["found"].alias("found")))
    label_of = F.create_map(*(F.lit(x) for pair in phrases.items() for x in pair))
    phrase_labels = F.array_distinct(F.transform("phrases", lambda p: label_of[p["found"]]))
    named = traced.select("_row", "n_words", "phrases", notices.alias("notices"),
                          F.array_sort(phrase_labels).alias("phrase_labels"))

    labels = F.array_sort(F.array_union("phrase_labels", F.transform("notices", lambda n: n["label"])))
    certain = F.array_max(F.transform("notices", lambda n: n["certainty"]))
    phrased = F.when(F.size("phrases") > 0, F.lit(PHRASE_CERTAINTY))
    result = named.select("_row", "n_words", "phrases", "notices", "phrase_labels", labels.alias("labels"),
                          F.coalesce(F.greatest(certain, phrased), F.lit(0.0)).alias("score"))
    back = [F.col("_row")[c].alias(c) for c in docs.columns if c not in added]
    return result.select(*back, F.col("n_words").cast("long").alias("n_words"), *added[1:])
