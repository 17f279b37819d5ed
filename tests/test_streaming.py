"""Streaming jobs against the batch operators on the same records."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from cartflow.functions.clock import utc_instant
from cartflow.operators import cleaning, events, metrics
from cartflow.plans import inputs, streams
from cartflow.schemas import EVENT_FIELDS
from cartflow.sources.files import read_table
from cartflow.sources.topic import stream_topic
from cartflow.streaming.ingest import drain, start_bronze_ingest


def _multiset(df, cols):
    return Counter(
        tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
        for r in df.select(*cols).collect())


def _batch_silver(spark, tables_dir):
    decoded = events.decode_order_messages(inputs.messages(spark, tables_dir))
    return cleaning.silver_set(decoded)


def test_ingest_equals_batch_decode(spark, sf001):
    bronze = streams.bronze_stream_ingest(spark, sf001)
    assert bronze.where(F.col("ingestion_timestamp").isNull()).count() == 0
    want = events.decode_order_messages(inputs.messages(spark, sf001))
    assert _multiset(bronze, EVENT_FIELDS) == _multiset(want, EVENT_FIELDS)


def test_stream_silver_equals_batch_silver(spark, sf001):
    got = streams.stream_silver_dedup(spark, sf001)
    assert _multiset(got, EVENT_FIELDS) == _multiset(_batch_silver(spark, sf001), EVENT_FIELDS)


def test_stream_product_counts_and_hourly(spark, sf001):
    silver = _batch_silver(spark, sf001)
    counts = streams.stream_product_counts(spark, sf001)
    want = silver.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_product_events"),
        F.sum("reordered").cast("long").alias("total_reorders"))
    assert _multiset(counts, counts.columns) == _multiset(want, counts.columns)
    hourly = streams.stream_hourly_metrics(spark, sf001)
    want_hourly = metrics.hourly_metrics(silver).orderBy("order_hour_of_day")
    assert [tuple(r) for r in hourly.collect()] == [tuple(r) for r in want_hourly.collect()]


def test_stream_quality_counts(spark, sf001):
    row = streams.stream_quality_counts(spark, sf001).first()
    decoded = events.decode_order_messages(inputs.messages(spark, sf001))
    assert row.bronze_record_count == decoded.count()
    assert row.null_order_id_count == decoded.where(F.col("order_id").isNull()).count()
    assert row.null_product_id_count == decoded.where(F.col("product_id").isNull()).count()


def test_restart_appends_each_record_once(spark, sf001, scratch):
    messages = inputs.messages(spark, sf001)
    landing, bronze_path, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    cutoff = utc_instant("2026-03-16 00:00:00")
    messages.where(F.col("timestamp") < cutoff).write.parquet(landing)

    def run():
        drain(start_bronze_ingest(stream_topic(spark, landing), bronze_path, ckpt, available_now=True))
        return read_table(spark, bronze_path).count()

    first = run()
    assert run() == first
    messages.where(F.col("timestamp") >= cutoff).write.mode("append").parquet(landing)
    assert run() == messages.count()
    assert run() == messages.count()
    got = read_table(spark, bronze_path)
    want = events.decode_order_messages(messages)
    assert _multiset(got, EVENT_FIELDS) == _multiset(want, EVENT_FIELDS)


def test_message_rate_counts_every_record(spark, sf001):
    rate = streams.message_rate_per_minute(spark, sf001)
    total = rate.agg(F.sum("records")).first()[0]
    assert total == inputs.messages(spark, sf001).count()


def test_streams_over_an_empty_topic(spark, scratch):
    from cartflow.schemas import MESSAGE_SCHEMA
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch}/order_messages.parquet")
    assert tuple(streams.stream_quality_counts(spark, scratch).first()) == (0, 0, 0, 0)
    assert streams.stream_product_counts(spark, scratch).count() == 0
    assert streams.stream_silver_dedup(spark, scratch).count() == 0
    assert streams.message_rate_per_minute(spark, scratch).count() == 0


def test_survivor_columns_are_the_non_key_fields():
    from cartflow.operators.cleaning import SURVIVOR_ORDER
    from cartflow.schemas import LINE_KEY
    assert sorted(SURVIVOR_ORDER) == sorted(c for c in EVENT_FIELDS if c not in LINE_KEY)


def test_throttled_refresh_still_ends_exact(spark, sf001):
    from cartflow.plans.streams import _derived_stream
    from cartflow.streaming.silver import product_counts
    got = _derived_stream(spark, sf001, "throttled_counts", product_counts, min_interval_seconds=3600)
    want = product_counts(_batch_silver(spark, sf001))
    assert _multiset(got, got.columns) == _multiset(want, got.columns)


def test_stream_hourly_metrics_at_larger_scale(spark, sf01):
    got = streams.stream_hourly_metrics(spark, sf01)
    want = metrics.hourly_metrics(_batch_silver(spark, sf01)).orderBy("order_hour_of_day")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_streams_read_a_topic_stored_as_part_files(spark, sf001, scratch):
    from cartflow.plans import inputs, streams
    inputs.messages(spark, sf001).repartition(5).write.parquet(f"{scratch}/order_messages.parquet")
    for query in (streams.message_rate_per_minute, streams.stream_product_counts, streams.stream_silver_dedup):
        assert query(spark, scratch).count() == query(spark, sf001).count() > 0
