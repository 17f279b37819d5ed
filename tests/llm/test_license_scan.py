"""Licence scan: plain phrases against a search in Python, and signatures on made-up notices."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cartflow.llm.license_rules import ROOTS, SIGNATURES
from cartflow.llm.license_scan import PHRASES, scan_licenses


def plain_places(text: str | None) -> tuple[int, list[int], list[str]]:
    """Words, starts of phrases and their labels, looked up word by word."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
             if words[i: i + phrase.count(" ") + 1] == phrase.split()]
    return len(words), [i for i, _ in found], sorted({label for _, label in found})


def scanned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return scan_licenses(docs).orderBy("doc_id").collect()


def test_phrases_equal_a_search_word_by_word(spark):
    rng = random.Random(5)
    pieces = ["MIT", "License", "license", "CC", "BY", "by", "gnu", "General", "Public", "apache", "É", "日本", "x1", "mitlicense"]
    gaps = [" ", "\n", ", ", "-", ".\t", "__", "\x00"]
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " \n", "GNU General Public License" * 2, "CC BY CC BY", "mit license mit license", "no notice at all"]
    for text, row in zip(texts, scanned(spark, texts)):
        words, starts, labels = plain_places(text)
        assert (row.n_words, [p.start for p in row.phrases], row.phrase_labels) == (words, starts, labels), text
        assert set(labels) <= set(row.labels)


@pytest.mark.parametrize("text, label", [
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0-or-later"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");", "apache-2.0"),
    ("Released under the BSD 3-Clause License.", "bsd-3-clause"),
    ("See https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"),
    ("Text is CC BY-NC-ND 3.0.", "cc-by-nc-nd-3.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("GNU Lesser General Public License v2.1", "lgpl-2.1"),
])
def test_signatures_name_the_licence(spark, text, label):
    (row,) = scanned(spark, [text])
    assert [n.label for n in row.notices] == [label]
    words = re.findall(r"[0-9a-z]+", text.lower())
    assert " ".join(words[row.notices[0].start: row.notices[0].end + 1]) == row.notices[0].found


def test_contained_matches_are_suppressed(spark):
    (row,) = scanned(spark, ["Under the Apache License, Version 2.0. Also the MIT License, or the Apache License."])
    assert [n.label for n in row.notices] == ["apache-2.0", "mit", "apache"]
    assert [(p.start, p.end) for p in row.phrases] == [(2, 3), (9, 10), (13, 14)]


def test_texts_without_notices_stay_clean(spark):
    texts = ["Er kam mit dem Zug.", "A license to drive a car costs money.", "By the by, cc the bsd team", None]
    assert [(r.labels, r.score) for r in scanned(spark, texts)] == [([], 0.0)] * 4


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.data())
def test_key_phrases_stand_in_every_match(data):
    for signature in SIGNATURES:
        found = data.draw(st.from_regex(signature.pattern, fullmatch=True))
        assert signature.keyword in f" {found} ", signature


def test_roots_stand_in_every_key_phrase():
    for phrase in [*PHRASES, *(s.keyword for s in SIGNATURES)]:
        assert any(root in f" {phrase} " for root in ROOTS), phrase


def test_long_text_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "MIT License " * 50_000, 7, "a"), (1, "MIT License " * 50_000, 7, "a"), (None, "w", 1, "b")],
                                 "doc_id long, text string, score int, words string")
    rows = scan_licenses(docs).select("doc_id", "n_words", F.size("phrases").alias("n"), "labels", "words").collect()
    assert sorted((r.n_words, r.n, r.words) for r in rows) == [(1, 0, "b"), (100_000, 50_000, "a"), (100_000, 50_000, "a")]
    assert scan_licenses(docs.limit(0)).count() == 0
