"""From raw documents to packed token ids, in stages that are each stored.

Every stage takes (spark, docs, tables_dir) and returns the documents that the
next one reads; the last returns token ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.llm import bpe, near_duplicates, quality_model, quality_rules, queries, source_mix
from cartflow.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier learnt from ``labels`` finds good."""
    model = queries.quality_model_of(docs, queries.table(spark, tables_dir, "labels"))
    scored = quality_model.score_quality(docs, model, column="_score")
    return scored.where(F.col("_score") >= quality_model.GOOD_SCORE).select(*docs.columns)


def keep_usual(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and distribution."""
    return quality_rules.judge_quality(docs).where("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each class of near duplicates, also where a doc_id is missing or occurs twice."""
    keyed = f"{run_dir(spark, 'numbered-documents')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(keyed)
    rows = spark.read.parquet(keyed)
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    firsts = classes.where("doc_id = class_id").select(F.col("doc_id").alias("_row"))
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the evened-out mix of sources uses them, in training order."""
    return source_mix.mix_sources(docs).orderBy("position").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of each document, with their number."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "lang", "text"), queries.tokenizer_json())
    return encoded.select("doc_id", "source", "lang", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_usual),
    ("near_duplicates", keep_distinct),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored as Parquet in the cluster's shared folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
