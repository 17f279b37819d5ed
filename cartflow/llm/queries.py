"""Named corpus queries: each applies one operator to its whole table.

Each is ``fn(spark, tables_dir) -> DataFrame`` over a folder that holds
``documents.parquet`` (doc_id, text, lang, source, n_chars) and the tables
that a query names besides.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.llm import (
    bpe, language_id, language_model, license_scan, near_duplicates, quality_model, quality_rules, source_mix, vector_codes,
)
from cartflow.session import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(parts: int) -> F.Column:
    """A fixed part of the documents, 0 to ``parts`` - 1, by the checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its packed ids and of their decoded text."""
    tokenizer = tokenizer_json()
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    decoded = bpe.decode_ids(encoded.select("doc_id", "ids"), tokenizer)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_model_of(docs: DataFrame, labels: DataFrame) -> quality_model.PuModel:
    """The quality model learnt from the documents and labels of three of four folds."""
    return quality_model.train_quality_model(docs.where(fold(4) != 2), labels.where(fold(4) != 2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learnt from three quarters of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model_of(docs, table(spark, tables_dir, "labels"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= quality_model.GOOD_SCORE).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, distances from the language references and the verdict for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs).drop("text", "lang")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents"))


def source_mix_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in the mix of evened-out sources: one row each time a document is used, and where."""
    return source_mix.mix_sources(table(spark, tables_dir, "documents")).select("doc_id", "source", "pass", "position")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document's text, learnt from three quarters of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = language_id.train_language_models(docs.where(fold(4) != 2))
    return language_id.predict_language(docs.select("doc_id", "text"), models).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "margin", "reliable")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10-probability of every document under word counts and under a model, both from nine tenths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    training = docs.where(fold(10) != 0)
    words, counts = language_model.count_words(training)
    scored = language_model.score_texts(docs, words, language_model.train(training, counts))
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(counts.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names: places of plain phrases, and labels by all signatures."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    starts = F.transform("phrases", lambda p: p["start"])
    return license_scan.scan_licenses(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
        "notices")


#: Labels whose error totals are sent to every task; more than these are joined by a shuffle.
BROADCAST_LABELS = 100_000


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable vector, with the error of its label's vectors together."""
    vectors = table(spark, tables_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    if books is None:
        return spark.createDataFrame([], schema)
    coded = vector_codes.encode_vectors(vectors.select("vec_id", "label", "embedding"), books)
    stored = f"{run_dir(spark, 'vector-codes')}/codes"
    coded.select("vec_id", "label", "code", "error").write.parquet(stored)
    rows = spark.read.parquet(stored)
    totals = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    digest = hashlib.sha256(books.text().encode()).hexdigest()
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
