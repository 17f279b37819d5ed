"""Erasure of customers from every stored layer of a lake."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartflow.operators import cleaning, quality
from cartflow.plans import incremental, jobs
from cartflow.schemas import BRONZE_SCHEMA
from cartflow.sources.files import overwrite_partitions, overwrite_table, path_exists, read_table, remove_own
from cartflow.streaming.sinks import BATCH_COLUMN

DAY = "ingestion_date"
REPORT_SCHEMA = "table_name string, rows_before long, rows_after long, lines_before long, lines_after long"


def _replace_bronze(spark: SparkSession, path: str, staging: str) -> None:
    """Put the staged rows in place of those that they were taken from."""
    kept = spark.read.parquet(f"{staging}/rows")
    if DAY in kept.columns:
        days = [r[0] for r in spark.read.parquet(f"{staging}/days").collect()]
        overwrite_partitions(kept, path, DAY, days)
    else:
        overwrite_table(kept, path)


def erase_from_bronze(spark: SparkSession, path: str, user_ids: list[int], counts_path: str | None = None) -> bool:
    """Rewrite bronze without the rows of ``user_ids``; whether there were any.

    In a table laid out by ``ingestion_date`` only days with such rows are
    written. The rows that stay are first stored beside bronze
    (``<path>.erasing``), and a run that died while replacing bronze is
    finished from there by the next one, so let nothing be appended meanwhile.
    Folders that a stream writes keep a log of their files, which a rewrite
    would contradict; they are refused.
    """
    if path_exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(f"{path} belongs to a stream; copy it to a table of its own first")
    staging = f"{path.rstrip('/')}.erasing"
    if path_exists(spark, f"{staging}/rows/_SUCCESS"):
        _replace_bronze(spark, path, staging)
    bronze = spark.read.parquet(path)
    theirs = bronze.where(F.col("user_id").isin(user_ids))
    if theirs.isEmpty():
        return False
    touched = bronze
    if DAY in bronze.columns:
        overwrite_table(theirs.select(DAY).distinct(), f"{staging}/days")
        touched = bronze.where(F.col(DAY).isin([r[0] for r in spark.read.parquet(f"{staging}/days").collect()]))
    if counts_path and path_exists(spark, counts_path):
        # The rewritten files will be counted as new ones; take their old counts back.
        counts = quality.bronze_counts(touched)
        overwrite_table(counts.select(*((-F.col(c)).alias(c) for c in counts.columns)),
                        f"{counts_path}/{BATCH_COLUMN}=-{uuid.uuid4().int % 10**15}")
    overwrite_table(touched.where(F.col("user_id").isNull() | ~F.col("user_id").isin(user_ids)), f"{staging}/rows")
    _replace_bronze(spark, path, staging)
    remove_own(spark, staging)
    return True


def _erase_from_silver(spark: SparkSession, lake, user_ids: list[int], folder: str, clock: Column | None) -> None:
    """Silver lines of the customers go, or return with their next valid twin; gold moves by the difference."""
    stored = spark.read.parquet(lake.silver)
    bucket = incremental.bucket_column(stored)
    overwrite_table(stored.where(F.col("user_id").isin(user_ids)).select("order_id", bucket).distinct(), f"{folder}/erased")
    orders = spark.read.parquet(f"{folder}/erased")
    old = stored.join(orders, ["order_id", bucket], "left_semi")
    bronze = read_table(spark, lake.bronze, schema=BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())
    new = cleaning.silver_orders(bronze.join(orders, "order_id"), clock)
    both = new.withColumn("now", F.lit(True)).unionByName(old.withColumn("now", F.lit(False)))
    change = incremental.replace_orders(spark, lake.silver, both, folder)
    if change:
        incremental.update_gold(spark, lake.silver, lake.gold_paths(), *change, f"{folder}/changes", folder)
        named = (F.col("table_name") == "customer_metrics") & F.col("entity_id").isin(user_ids)
        overwrite_table(spark.read.parquet(f"{folder}/changes").where(~named), lake.gold_changes)


def erase_customers_job(spark: SparkSession, lake, user_ids: list[int], clock: Column | None = None) -> DataFrame:
    """Remove all order events of ``user_ids`` from bronze, silver, gold, quality, rejects and exports.

    Rows without a customer stay. Afterwards every table equals one built from
    the bronze rows that are left. Silver in order buckets and its gold tables
    change only where the customers had orders; others are rebuilt. Repeating
    the job changes nothing and makes up for a run that stopped midway.
    Returns the rows of each table, and the order lines they stand for, before
    and after.
    """
    tables = {"bronze": lake.bronze, "silver": lake.silver, **lake.gold_paths()}
    before = {r.stage: r for r in jobs.stage_counts(spark, tables).collect()}
    erase_from_bronze(spark, lake.bronze, user_ids, lake.bronze_counts)
    if path_exists(spark, lake.bronze_days):
        erase_from_bronze(spark, lake.bronze_days, user_ids)
    mark = incremental.UpdateMark(spark, lake.silver)
    silver = read_table(spark, lake.silver)
    bucket = incremental.bucket_column(silver)
    if mark.is_set() or not bucket:
        mark.set(True)
        if bucket:
            incremental.write_bucketed_silver(read_table(spark, lake.bronze, schema=BRONZE_SCHEMA), lake.silver,
                                              int(bucket.removeprefix(incremental.BUCKET_PREFIX)), clock)
        else:
            jobs.silver_refresh_job(spark, lake.bronze, lake.silver, clock)
        jobs.gold_refresh_job(spark, lake.silver, lake.gold_paths())
        mark.set(False)
    elif not silver.where(F.col("user_id").isin(user_ids)).isEmpty():
        mark.set(True)
        with incremental.work_folder(spark) as folder:
            _erase_from_silver(spark, lake, user_ids, folder, clock)
        mark.set(False)
    if path_exists(spark, lake.rejects):
        jobs.silver_rejects_job(spark, lake.bronze, lake.rejects)
    jobs.quality_refresh_job(spark, lake.bronze, lake.silver, lake.quality, clock=clock,
                             counts_path=lake.bronze_counts if path_exists(spark, lake.bronze_counts) else None)
    jobs.export_job(spark, jobs.export_tables(lake), lake.exports)
    after = {r.stage: r for r in jobs.stage_counts(spark, tables).collect()}
    return spark.createDataFrame(
        [(name, before[name].row_count, after[name].row_count, before[name].line_count, after[name].line_count)
         for name in tables], REPORT_SCHEMA)
