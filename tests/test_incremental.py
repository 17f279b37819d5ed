"""Silver and gold updated in place, against rebuilds from all of bronze."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartflow.functions.clock import utc_instant
from cartflow.operators import cleaning
from cartflow.plans import incremental, inputs, jobs
from cartflow.plans.lake import Lake
from cartflow.schemas import BRONZE_SCHEMA, EVENT_FIELDS
from cartflow.sources.files import read_table
from tests.compare import normalized_rows

COLS = EVENT_FIELDS + ["ingestion_timestamp"]


def rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def update(spark, lake, arriving=None):
    if arriving is not None:
        arriving.write.mode("append").parquet(lake.bronze)
    return jobs.silver_incremental_job(spark, lake.bronze, lake.silver, gold_paths=lake.gold_paths(),
                                       report_path=lake.gold_changes, order_buckets=8)


def assert_equals_rebuild(spark, lake):
    silver = cleaning.silver_set(read_table(spark, lake.bronze, schema=BRONZE_SCHEMA))
    assert rows(incremental.read_silver(spark, lake.silver).select(*COLS)) == rows(silver.select(*COLS))
    for name, table in jobs.gold_tables(silver).items():
        stored = read_table(spark, lake.gold_paths()[name])
        assert stored.schema.names == table.schema.names and rows(stored) == rows(table), name


def data_files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_gold_and_silver_follow_late_rows(spark, sf01, scratch):
    bronze, lake = inputs.bronze(spark, sf01), Lake(scratch)
    cuts = ["2026-03-10 00:00:00", "2026-03-28 00:00:00", "2026-04-10 00:00:00"]
    since = F.lit(True)
    for cut in cuts:
        update(spark, lake, bronze.where(since & (F.col("ingestion_timestamp") < utc_instant(cut))))
        since = F.col("ingestion_timestamp") >= utc_instant(cut)
        assert_equals_rebuild(spark, lake)
    before = data_files(lake.silver) | data_files(lake.path("gold"))
    update(spark, lake)
    update(spark, lake, bronze.limit(50))  # rows that silver knows already
    assert data_files(lake.silver) | data_files(lake.path("gold")) == before


def line(order, user, product, hour=5, reordered=0, cart=1, number=1, when="2026-03-02 10:00:00"):
    return (order, user, product, number, 1, hour, 2.0, cart, reordered, when)


def frame(spark, lines):
    names = BRONZE_SCHEMA.fieldNames()
    df = spark.createDataFrame(lines, "order_id long, user_id long, product_id long, order_number int, order_dow int, "
                                      "order_hour_of_day int, days_since_prior_order double, add_to_cart_order int, "
                                      "reordered int, ingestion_timestamp string")
    return df.withColumn("ingestion_timestamp", F.to_timestamp("ingestion_timestamp")).select(*names)


def test_replaced_lines_move_and_remove_gold_rows(spark, scratch):
    lake = Lake(scratch)
    update(spark, lake, frame(spark, [line(1, 9, 10), line(1, 9, 11, cart=2), line(2, 9, 10), line(3, 8, 10, hour=7)]))
    # Order 1's first line gets another customer; order 3 another customer and hour, which leaves 8 and hour 7 bare.
    update(spark, lake, frame(spark, [line(1, 4, 10), line(3, 5, 10, hour=6), line(4, 5, 12)]))
    assert_equals_rebuild(spark, lake)
    changes = {(r.table_name, r.entity_id): (r.change, r.total_orders, r.line_count, r.lines_added)
               for r in read_table(spark, lake.gold_changes).collect()}
    assert changes == {
        ("product_metrics", 10): ("updated", 3, 3, 0), ("product_metrics", 12): ("added", 1, 1, 1),
        ("customer_metrics", 9): ("updated", 2, 2, -1), ("customer_metrics", 8): ("removed", 0, 0, -1),
        ("customer_metrics", 4): ("added", 1, 1, 1), ("customer_metrics", 5): ("added", 2, 2, 2),
        ("hourly_metrics", 5): ("updated", 3, 4, 1), ("hourly_metrics", 7): ("removed", 0, 0, -1),
        ("hourly_metrics", 6): ("added", 1, 1, 1)}


def test_untouched_buckets_keep_their_files(spark, scratch):
    lake = Lake(scratch)
    update(spark, lake, frame(spark, [line(order, 1, 10) for order in range(100)]))
    before = data_files(lake.silver)
    update(spark, lake, frame(spark, [line(7, 1, 11, cart=2)]))
    after = data_files(lake.silver)
    kept = [path for path in before if after.get(path) == before[path]]
    assert len(before) == len(after) == 8 and len(kept) == 7
    assert_equals_rebuild(spark, lake)


def test_a_cut_off_update_is_made_good(spark, scratch, monkeypatch):
    lake = Lake(scratch)
    update(spark, lake, frame(spark, [line(1, 9, 10), line(2, 9, 10)]))

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "update_gold", fail)
        with pytest.raises(Exception, match="stopped"):
            update(spark, lake, frame(spark, [line(1, 4, 10), line(3, 5, 10)]))
    update(spark, lake)
    assert_equals_rebuild(spark, lake)
