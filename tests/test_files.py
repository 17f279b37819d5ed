"""Folder scans, part unions, CSV reads and exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.plans import inputs
from cartflow.schemas import ORDERS_SCHEMA, QUALITY_SCHEMA
from cartflow.sources.files import csv_export, csv_scan, folder_scan, union_parts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_parts_win_and_align_by_name(spark, sf001, scratch):
    log = inputs.quality_log(spark, sf001)
    folder = f"{scratch}/report"
    first, second = log.where(F.col("metric_value") % 2 == 0), log.where(F.col("metric_value") % 2 == 1)
    first.coalesce(1).write.option("header", "true").csv(folder)
    second.select(*reversed(log.columns)).coalesce(1).write.mode("append").option("header", "true").csv(folder)
    log.write.mode("append").parquet(folder)
    got = folder_scan(spark, folder, QUALITY_SCHEMA)
    assert got.columns == QUALITY_SCHEMA.fieldNames()
    assert _rows(got) == _rows(log)


def test_parquet_only_folder(spark, sf001, scratch):
    log = inputs.quality_log(spark, sf001)
    log.write.parquet(f"{scratch}/pq")
    assert _rows(folder_scan(spark, f"{scratch}/pq", QUALITY_SCHEMA)) == _rows(log)


def test_missing_or_empty_folder_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        folder_scan(spark, f"{scratch}/missing")
    spark.createDataFrame([("x",)], "a string").write.text(f"{scratch}/text")
    with pytest.raises(FileNotFoundError):
        folder_scan(spark, f"{scratch}/text")


def test_union_parts_by_name(spark):
    a = spark.createDataFrame([(1, "x", 1.5)], "id long, name string, w double")
    b = spark.createDataFrame([("y", 2)], "name string, id long")
    got = union_parts([a, b], ["id", "name", "w"])
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(1, "x", 1.5), (2, "y", None)]


def test_csv_scan_refuses_reordered_header(spark, sf001, scratch):
    orders = inputs.orders(spark, sf001)
    orders.select(*reversed(orders.columns)).write.option("header", "true").csv(f"{scratch}/orders")
    with pytest.raises(Exception):
        csv_scan(spark, f"{scratch}/orders", ORDERS_SCHEMA).collect()
    orders.write.option("header", "true").csv(f"{scratch}/good")
    assert csv_scan(spark, f"{scratch}/good", ORDERS_SCHEMA).count() == orders.count()


def test_csv_export_round_trip(spark, sf001, scratch):
    log = inputs.quality_log(spark, sf001)
    path = csv_export(log, f"{scratch}/export", single_file=True)
    csv_export(log, path, single_file=True)
    back = spark.read.option("header", "true").schema(QUALITY_SCHEMA).csv(path)
    assert _rows(back) == _rows(log)
    assert len([f for f in spark.read.text(path).inputFiles()]) == 1


def test_quoted_header_names(spark, scratch):
    folder = f"{scratch}/quoted"
    import os
    os.makedirs(folder)
    # Made-up report part whose header quotes a name holding a comma.
    with open(f"{folder}/part-1.csv", "w") as fh:
        fh.write('"a,b",c\n1,x\n')
    with open(f"{folder}/part-2.csv", "w") as fh:
        fh.write('c,"a,b"\ny,2\n')
    got = sorted(tuple(r) for r in folder_scan(spark, folder).select("a,b", "c").collect())
    assert got == [("1", "x"), ("2", "y")]
