"""Customers erased from every layer, against tables built without them."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from cartflow.operators import quality
from cartflow.plans import compaction, erasure, inputs, jobs
from cartflow.plans.lake import Lake
from cartflow.schemas import BRONZE_SCHEMA
from cartflow.sources.files import read_table
from tests.test_incremental import assert_equals_rebuild, data_files, frame, line, rows


def holding(spark, root, user):
    """Data files below ``root`` with a row of ``user``."""
    found = []
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        df = spark.read.parquet(path)
        if "user_id" in df.columns and not df.where(F.col("user_id") == user).isEmpty():
            found.append(path)
    return found


@pytest.mark.parametrize("by_day,incremental", [(True, True), (False, False)])
def test_every_layer_forgets_a_customer(spark, scratch, by_day, incremental):
    lake = Lake(scratch)
    bronze = frame(spark, [
        line(1, 7, 10), line(1, 9, 10),  # 7 survives as the lower id; 9's twin returns
        line(2, 7, 11, when="2026-03-03 10:00:00"), line(3, 8, 11, hour=6, when="2026-03-04 10:00:00"),
        line(4, None, 12), line(5, 7, None)])
    if by_day:
        (bronze.withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
         .write.partitionBy("ingestion_date").parquet(lake.bronze))
        compaction.compact_bronze_job(spark, lake.bronze, lake.bronze_days, "bronze_before_erasure")
    else:
        bronze.write.parquet(lake.bronze)
    jobs.nightly_refresh(spark, lake, incremental=incremental)
    jobs.silver_rejects_job(spark, lake.bronze, lake.rejects)
    untouched = {f: t for f, t in data_files(lake.bronze).items() if "2026-03-04" in f}
    found = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers_job(spark, lake, [7]).collect()}
    assert found == {"bronze": (6, 3, 6, 3), "silver": (3, 2, 3, 2), "product_metrics": (2, 2, 3, 2),
                     "customer_metrics": (2, 2, 3, 2), "hourly_metrics": (2, 2, 3, 2)}
    left = bronze.where("user_id IS NULL OR user_id <> 7")
    names = BRONZE_SCHEMA.fieldNames()
    assert rows(read_table(spark, lake.bronze).select(*names)) == rows(left.select(*names))
    assert_equals_rebuild(spark, lake)
    assert holding(spark, scratch, 7) == []
    assert untouched.items() <= data_files(lake.bronze).items()
    stored = {r.metric_name: r.metric_value for r in read_table(spark, lake.quality).collect()}
    assert stored["bronze_record_count"] == 3 and stored["null_user_id_count"] == 1 and stored["null_product_id_count"] == 0
    if incremental:
        counted = jobs.count_new_bronze(spark, lake.bronze, lake.bronze_counts).first()
        assert counted == quality.bronze_counts(left).first()
    exported = spark.read.option("header", "true").csv(f"{lake.exports}/customer_metrics")
    assert {r.user_id for r in exported.collect()} == {"8", "9"}
    before = data_files(lake.bronze) | data_files(lake.silver) | data_files(lake.path("gold"))
    again = erasure.erase_customers_job(spark, lake, [7, 12345]).collect()
    assert all(r.rows_before == r.rows_after and r.lines_before == r.lines_after for r in again)
    if incremental:
        assert data_files(lake.bronze) | data_files(lake.silver) | data_files(lake.path("gold")) == before


def test_a_run_that_died_while_replacing_bronze_is_finished(spark, sf001, scratch, monkeypatch):
    lake, bronze = Lake(scratch), inputs.bronze(spark, sf001)
    bronze.write.parquet(lake.bronze)

    def die(session, path, staging):
        bronze.limit(3).write.mode("overwrite").parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "_replace_bronze", die)
        with pytest.raises(RuntimeError):
            erasure.erase_from_bronze(spark, lake.bronze, [7])
    erasure.erase_from_bronze(spark, lake.bronze, [7])
    assert rows(spark.read.parquet(lake.bronze)) == rows(bronze.where("user_id IS NULL OR user_id <> 7"))
