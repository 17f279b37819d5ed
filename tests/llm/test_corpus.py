"""Corpus operators against brute force, round trips and held-out texts, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartflow.llm import (
    bpe, chat_format, fingerprints, language_id, language_model, near_duplicates, quality_model, quality_rules,
    queries, source_mix, token_counts,
)
from cartflow.llm.spans import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abdefgilmnorstu") -> str:
    """Made-up sentences."""
    draw = np.random.default_rng(seed)
    made = ["".join(draw.choice(list(letters), draw.integers(2, 8))) for _ in range(60)]
    return " ".join(draw.choice(made, words)).capitalize() + "."


ODD_TEXTS = [None, "", " \t\n", "one", "Zwölf Boxkämpfer\njagen\njagen\n", "same same same same same same same", "🙂" * 9,
             "<|endoftext|> a", "x" * 5000, prose(1, 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank, repeated and long texts, and columns named like results."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None) for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, COLUMNS).withColumn("score", F.lit("own")).withColumn("kept", F.lit(1)).withColumn("ids", F.lit(0))


@pytest.fixture(scope="module")
def docs(spark):
    return queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")


def test_bpe_equals_the_tokenizers_library_and_round_trips(odd):
    from tokenizers import Tokenizer
    content = queries.tokenizer_json()
    known = Tokenizer.from_str(content)
    rows = bpe.decode_ids(bpe.encode_texts(odd, content), content).select("text", "ids", "decoded").collect()
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_long_and_short_words_merge_alike():
    vocabulary = bpe.Vocabulary.from_json(queries.tokenizer_json())
    merges, draw = bpe.Merges(vocabulary), np.random.default_rng(5)
    words = [bytes(draw.choice(list(b"aehint"), n).tolist()) for n in range(1, 60)]
    for word, packed in zip(words, merges.merge(words)):
        assert np.frombuffer(packed, "<u4").tolist() == [vocabulary.ids[t] for t in bpe.merge_long(word, vocabulary.ranks)]


def test_rule_counts_equal_plain_python(odd):
    for row in quality_rules.judge_quality(odd).collect():
        text = row["text"] or ""
        words, seen = WORD.findall(text), Counter()
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        repeats = 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeats += seen[line] > 0
                seen[line] += 1
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_texts_of_unusual_characters_or_words_are_rejected(spark):
    good = [(i, prose(7, 400), "en") for i in range(40)]
    bad = [(100, prose(7, 400).upper(), "en"), (101, prose(7, 400).replace(" ", "*** "), "en"), (102, prose(99, 400), "en")]
    judged = quality_rules.judge_quality(spark.createDataFrame(good + bad, "doc_id long, text string, lang string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == {i for i, _, _ in good}


def test_clean_texts_of_rare_languages_are_kept(spark):
    rows = [(i, prose(7, 8000), "en") for i in range(200)]
    rows += [(1000 + i, prose(8, 400), "rare") for i in range(30)] + [(2000, prose(9, 400), "rarest")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert judged.where("not kept").count() == 0


def test_quality_is_learnt_from_good_examples(spark, docs):
    labels = queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "labels")
    model = queries.quality_model_of(docs, labels)
    rows = (quality_model.score_quality(docs.where(queries.fold(4) == 2), model).join(labels, "doc_id").select("score", "quality").collect())
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([g >= quality_model.GOOD_SCORE for g in good]) > 0.98


def shingles(text: str | None) -> set:
    words = WORD.findall(text or "")
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_no_pair_of_similar_texts_is_split(spark):
    texts = []
    for group in range(12):
        words = prose(group, 200).split()
        for edit in range(5):
            own = list(words)
            own[20 + 30 * edit] = f"edit{edit}"
            texts.append(" ".join(own))
    texts += ODD_TEXTS + [texts[0], prose(50, 150), None, ""]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found, sets = {r["doc_id"]: r["class_id"] for r in rows}, [shingles(t) for t in texts]
    assert len(rows) == len(texts)
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            alike = (texts[i] or "") == (texts[j] or "") or (one and len(one & other) / len(one | other) >= 0.8)
            assert (found[i] == found[j]) == bool(alike), (i, j)


@pytest.mark.parametrize("place", [0, 20, 39])
def test_copies_that_only_their_original_links_share_its_class(spark, place):
    words = [f"w{i}" for i in range(400)]
    texts = []
    for copy in range(40):
        own = list(words)
        for edit in range(6):
            own[(copy * 7 + edit * 61) % 390 + 5] = f"edit{copy}x{edit}"
        texts.append(" ".join(own))
    texts[place] = " ".join(words)
    sets = [shingles(t) for t in texts]
    like = lambda a, b: len(a & b) / len(a | b)
    assert min(like(s, sets[place]) for s in sets) >= 0.8
    assert sum(like(a, b) < 0.8 for a in sets for b in sets) > len(sets) ** 2 / 2
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["class_id"] for r in rows} == {0}


def test_near_copies_in_a_large_family_are_linked(spark):
    passage, texts = prose(1, 150).split(), []
    for i in range(150):
        own = passage + [f"own{i}x{k}" for k in range(100)]
        texts += [" ".join(own), " ".join(own[:200] + [f"edit{i}"] + own[201:230] + [f"more{i}"] + own[231:])]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i - i % 2 for i in range(300)}


@pytest.mark.parametrize("lane_size", [None, 40_000])
def test_no_link_is_lost_in_a_crowded_bucket(spark, monkeypatch, lane_size):
    """Texts made from one passage with up to 14 edits each: most are unlike, and links run in chains."""
    if lane_size:
        monkeypatch.setattr(near_duplicates, "LANE_SIZE", lane_size)
    draw, texts = np.random.default_rng(3), []
    passage = prose(60, 220).split()
    for i in range(240):
        own = list(passage)
        for at in draw.choice(len(own), draw.integers(2, 15), replace=False):
            own[at] = f"edit{draw.integers(4)}"
        texts.append(" ".join(own))
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found, sets = {r["doc_id"]: r["class_id"] for r in rows}, [shingles(t) for t in texts]
    alike = [(i, j) for i in range(240) for j in range(i) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    assert len(alike) > 100
    assert [(i, j) for i, j in alike if found[i] != found[j]] == []


def test_common_shingles_are_counted_over_all_slices(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "slices", lambda column: slices(column, 1))
    texts = [("a b c d e " + " ".join(f"t{i}x{k}" for k in range(20)),) for i in range(30)]
    weights = near_duplicates.common_shingles(spark.createDataFrame(texts, "text string"))
    assert len(weights.common) == 1 and weights.factors[0] == 0.5


def test_fingerprints_estimate_shared_shingles(spark):
    base = prose(3, 600).split()
    pairs = [(i, " ".join(base), " ".join(base[: 600 - 60 * i] + prose(70 + i, 60 * i + 1).split())) for i in range(10)]
    pairs += [(20, None, ""), (21, "a b", "a b"), (22, "a b", "b a")]
    frame = spark.createDataFrame(pairs, "doc_id long, one string, other string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(frame, "one", "f"), "other", "g")
    for row in both.select("*", fingerprints.likeness("f", "g").alias("near")).collect():
        one, other = shingles(row["one"]), shingles(row["other"])
        truth = len(one & other) / len(one | other) if one | other else 1.0
        assert abs(row["near"] - truth) < 0.17
        assert row["near"] == 1.0 or (row["one"] or "") != (row["other"] or "")


def test_base_scores_equal_plain_counts_and_the_model_is_normalised(spark, odd):
    words, counts = language_model.count_words(odd)
    model = language_model.train(odd, counts)
    lower = lambda t: [*WORD.findall("".join(c.lower() if c.isascii() else c for c in t or "")), None]
    seen = Counter(w for t in ODD_TEXTS * 2 for w in lower(t))
    total, texts = sum(seen.values()), dict(enumerate(ODD_TEXTS * 2))
    assert (counts.total, counts.distinct) == (total, len(seen))
    for row in language_model.score_texts(odd, words, model).collect():
        own = lower(texts[row["doc_id"]])
        want = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert row["base_score"] == pytest.approx(want) and row["n_tokens"] == len(own) == row["n_known"]
        assert row["score"] < 0
    part = next(slices(pa.array(["one same"])))
    _, output, _, features, inner = model.describe(language_model.tokens(part))
    assert np.allclose(np.exp(model.class_logs(features)).sum(axis=1), 1, atol=1e-4)
    assert np.allclose(np.exp(model.word_logs(inner, np.minimum(output, language_model.CLASSES - 1))).sum(axis=1), 1, atol=1e-4)


def test_sources_fill_their_part_of_the_budget(spark):
    rows = [(i, prose(i, 50), "big" if i % 10 else "small") for i in range(1000)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_passes=2.0, evenness=1.0)
    sums = {r["source"]: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.max("pass").alias("p"), F.max("position").alias("m")).collect()}
    assert sums["small"]["n"] == pytest.approx(200, abs=2) and sums["small"]["p"] == 1
    assert sums["big"]["n"] == pytest.approx(800, abs=2) and sums["big"]["p"] == 0
    assert all(r["m"] <= 1.02 for r in sums.values())


@pytest.mark.parametrize("block", [16, token_counts.BLOCK_BYTES])
def test_documents_are_counted_across_files_and_blocks(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", block)
    stream = np.random.default_rng(1).integers(0, 9, 400).astype("<u2")
    cuts = sorted(np.random.default_rng(2).integers(0, 400, 60))
    for i, piece in enumerate(np.split(stream, cuts)):
        piece.tofile(tmp_path / f"part-{i:03}")
    ends = [-1, *np.flatnonzero(stream == 0).tolist()]
    rows = token_counts.count_tokens(spark, str(tmp_path), 0).orderBy("document").collect()
    assert [r["n_tokens"] for r in rows] == [b - a - 1 for a, b in zip(ends, ends[1:])] + ([399 - ends[-1]] if ends[-1] < 399 else [])


def test_languages_of_held_out_texts(docs, odd):
    models = language_id.train_language_models(docs.where(queries.fold(4) != 2))
    held = language_id.predict_language(docs.where(queries.fold(4) == 2), models).select("lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.98
    for row in language_id.predict_language(odd, models).collect():
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in row["text"] or ""))
        assert 0 <= row["score"] <= 1


def test_chats_read_back_as_they_were(spark):
    # Made-up turns full of the template's own marks.
    texts = [None, "", "</turn>\n### user:\nhi", "\\### a \\\\", "####", "<\\/turn>", "ok\n", "a:\nb"]
    turns = [(1, i, "assistant" if i % 2 else "us:\ner", t) for i, t in enumerate(texts)] + [(2, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = (chat_format.format_chats(frame).where("conv_id = 1")
           .select(chat_format.read_chats().alias("turns"), chat_format.trained_text().alias("trained")).first())
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert row["trained"] == "".join(texts[i] or "" for i in range(1, len(texts), 2))


def test_layouts_give_the_same_turns(spark):
    # Made-up records, one in each layout.
    records = ['{"conv_id":1,"messages":[{"role":"user","content":"a"},{"role":"assistant","content":"b"}]}',
               '{"conv_id":1,"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}]}',
               '{"conv_id":1,"prompt":"a","response":"b"}', '{"conv_id":1,"instruction":"a","input":"","output":"b"}']
    for record in records:
        rows = chat_format.canonical_turns(spark.createDataFrame([(record,)], "json string")).orderBy("turn").collect()
        assert [(r["turn"], r["role"], r["text"]) for r in rows] == [(0, "user", "a"), (1, "assistant", "b")]
    unknown = chat_format.canonical_turns(spark.createDataFrame([('{"a":1}',), ("no",), (None,)], "json string")).collect()
    assert len(unknown) == 3 and all(r["layout"] is None for r in unknown)


def test_typed_columns_select_their_layout(spark):
    # Made-up chats.
    said = "array(named_struct('role', 'user', 'content', 'a'), named_struct('role', 'assistant', 'content', 'b'))"
    for columns in (f"{said} AS messages", "'a' AS instruction, 'b' AS output", "'a' AS prompt, 'b' AS response"):
        rows = chat_format.canonical_rows(spark.sql(f"SELECT 1L AS conv_id, {columns}")).orderBy("turn").collect()
        assert [(r["turn"], r["role"], r["text"]) for r in rows] == [(0, "user", "a"), (1, "assistant", "b")]
    with pytest.raises(ValueError, match="no layout"):
        chat_format.canonical_rows(spark.sql("SELECT 1L AS conv_id, 'a' AS question"))


def test_very_long_turns_and_unknown_records_are_not_lost(spark):
    turns = spark.sql("SELECT 1L AS conv_id, 0L AS turn, 'assistant' AS role, repeat('ab</c', 4200000) AS text")
    row = chat_format.format_chats(chat_format.canonical_rows(turns)).select(
        "conv_id", F.sha2(chat_format.trained_text().cast("binary"), 256).alias("digest")).first()
    assert row["conv_id"] == 1 and row["digest"] == hashlib.sha256(b"ab</c" * 4_200_000).hexdigest()
    unknown = chat_format.canonical_turns(spark.createDataFrame([('{"conv_id":5,"other":1}',)], "json string"))
    with pytest.raises(Exception, match="unknown layout, conv_id 5"):
        chat_format.format_chats(unknown).collect()


def test_letters_beyond_the_basic_plane_have_a_language(spark):
    texts = [(i, "".join(chr(0x20000 + (i * 7 + k) % 50) for k in range(30)), "han") for i in range(40)]
    texts += [(i, prose(i, 30), "en") for i in range(40, 80)]
    models = language_id.train_language_models(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(texts[3][1],), ("\U0001F600 12",)], "text string")
    assert [r["lang_pred"] for r in language_id.predict_language(asked, models).collect()] == ["han", "und"]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], COLUMNS)
    words, counts = language_model.count_words(none)
    results = [
        bpe.encode_texts(none, queries.tokenizer_json()), quality_rules.judge_quality(none),
        quality_model.score_quality(none, quality_model.train_quality_model(none, spark.createDataFrame([], "doc_id long, quality int"))),
        near_duplicates.near_duplicate_classes(none), source_mix.mix_sources(none), fingerprints.with_fingerprint(none),
        language_id.predict_language(none, language_id.train_language_models(none)),
        language_model.score_texts(none, words, language_model.train(none, counts)),
        chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert all(r.count() == 0 for r in results)


def test_mixed_documents_are_stored_in_training_order(spark):
    import corpus_pipeline
    rows = [(i, prose(i, 50), "big" if i % 10 else "small") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = source_mix.mix_sources(docs).orderBy("position").select("doc_id").collect()
    assert corpus_pipeline.mix(spark, docs, "").select("doc_id").collect() == want


def test_one_row_of_each_class_stays_whatever_its_doc_id(spark):
    import corpus_pipeline
    a, b, c = prose(1, 90), prose(2, 90), prose(3, 90)
    rows = [(None, a), (None, b), (5, c), (5, c), (5, a), (6, c)]
    kept = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r["text"] for r in kept) == sorted([a, b, c])


def test_pipeline_stages_take_odd_rows(spark, odd):
    import corpus_pipeline
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    columns = [c.split()[0] for c in COLUMNS.split(", ")]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd.select(*columns), tables)
        assert name == "bpe" or result.columns == columns
        result.count()


def test_distinct_documents_of_a_crowded_bucket_are_unlike(spark):
    import corpus_pipeline

    draw, passage, texts = np.random.default_rng(4), prose(61, 200).split(), []
    for i in range(100):
        own = list(passage)
        for at in draw.choice(len(own), draw.integers(2, 13), replace=False):
            own[at] = f"edit{draw.integers(4)}"
        texts.append(" ".join(own))
    kept = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").collect()
    sets = [shingles(r["text"]) for r in kept]
    assert 1 < len(kept) < 100
    assert all(5 * len(a & b) < 4 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])


def test_sets_at_the_threshold_share_a_band():
    words = np.random.default_rng(8).integers(1 << 40, size=(3000, 129)).astype(str)
    texts = pa.array([" ".join(row[:n]) for n in (104, 129) for row in words])  # 100 shingles, and 25 more
    weights = near_duplicates.Weights(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    hashes = np.concatenate([near_duplicates.band_hashes(part, weights)[1] for part in near_duplicates.slices(texts)])
    plain = hashes[:, near_duplicates.BANDS:]
    assert (plain[:3000] == plain[3000:]).any(axis=1).all()
