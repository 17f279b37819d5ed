"""Bronze in large files while ingestion goes on, and quality counts that grow with it."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cartflow.operators import quality
from cartflow.plans import compaction, inputs, jobs
from cartflow.plans.lake import Lake
from cartflow.schemas import BRONZE_SCHEMA
from cartflow.sources.files import read_table
from cartflow.sources.topic import stream_topic
from cartflow.streaming.ingest import drain, start_bronze_ingest
from tests.compare import normalized_rows


def rows(df):
    return normalized_rows([tuple(r) for r in df.select(*BRONZE_SCHEMA.fieldNames()).collect()])


@pytest.fixture
def view():
    return f"bronze_{uuid.uuid4().hex[:8]}"


def append(bronze, path):
    (bronze.withColumn("ingestion_date", F.to_date("ingestion_timestamp")).repartition(3)
     .write.mode("append").partitionBy("ingestion_date").parquet(path))


def test_closed_days_move_into_large_files(spark, sf001, scratch, view):
    lake, bronze = Lake(scratch), inputs.bronze(spark, sf001)
    early = F.col("ingestion_timestamp") < "2026-03-12 12:00:00"
    append(bronze.where(early), lake.bronze)
    first = {r.ingestion_date: r for r in compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view).collect()}
    last = datetime.date(2026, 3, 12)
    assert max(first) == last and not first[last].closed and first[last].files_after == first[last].files_before == 3
    assert all(r.closed and r.files_after == 1 for day, r in first.items() if day < last)
    # Rows that arrive afterwards are seen at once, before any further run.
    append(bronze.where(~early), lake.bronze)
    assert rows(spark.table(view)) == rows(bronze)
    compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view)
    files = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(lake.bronze_days) for f in names}
    again = compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view).collect()
    assert rows(spark.table(view)) == rows(bronze)
    assert all(r.files_before == r.files_after for r in again) and sum(r.row_count for r in again) == bronze.count()
    assert files == {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(lake.bronze_days) for f in names}


def test_large_days_get_several_files(spark, sf001, scratch, view):
    lake, bronze = Lake(scratch), inputs.bronze(spark, sf001)
    append(bronze, lake.bronze)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        report = compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view, file_bytes=4000).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert max(r.files_after for r in report if r.closed) > 1
    assert rows(spark.table(view)) == rows(bronze)


def test_a_run_that_died_changes_nothing_for_readers(spark, sf001, scratch, view, monkeypatch):
    lake, bronze = Lake(scratch), inputs.bronze(spark, sf001)
    append(bronze.where("ingestion_timestamp < '2026-03-10'"), lake.bronze)
    compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view)
    append(bronze.where("ingestion_timestamp >= '2026-03-10'"), lake.bronze)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "_switch_view", stop)
        with pytest.raises(RuntimeError):
            compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view)
    assert rows(spark.table(view)) == rows(bronze)
    compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view)
    assert rows(spark.table(view)) == rows(bronze)


def test_ingestion_goes_on_from_its_checkpoint(spark, sf001, scratch, view):
    lake, messages = Lake(scratch), inputs.messages(spark, sf001)

    def ingest(part):
        messages.where(part).write.mode("append").parquet(lake.topic)
        drain(start_bronze_ingest(stream_topic(spark, lake.topic), lake.bronze, lake.checkpoint("bronze"),
                                  available_now=True, partition_by_date=True))

    ingest("offset % 2 = 0")
    compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, view)
    ingest("offset % 2 = 1")
    assert spark.table(view).count() == messages.count()


def test_counts_by_batch_equal_a_full_count(spark, sf001, scratch):
    lake, bronze = Lake(scratch), inputs.bronze(spark, sf001)
    bronze.limit(0).write.parquet(lake.bronze)
    assert tuple(jobs.count_new_bronze(spark, lake.bronze, lake.bronze_counts).first()) == (0, 0, 0, 0)
    for part in ("product_id % 2 = 0", "product_id % 2 = 1 OR product_id IS NULL"):
        bronze.where(part).write.mode("append").parquet(lake.bronze)
        for _ in range(2):
            counted = jobs.count_new_bronze(spark, lake.bronze, lake.bronze_counts).first()
            assert counted == quality.bronze_counts(read_table(spark, lake.bronze, schema=BRONZE_SCHEMA)).first()
