"""Jobs over stored tables, the command line, topic options and invariants."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cartflow import cli
from cartflow.operators import cleaning
from cartflow.plans import inputs, jobs
from cartflow.plans.lake import Lake
from cartflow.schemas import EVENT_FIELDS
from cartflow.sources.files import input_path, overwrite_table, read_table
from cartflow.sources.topic import kafka_options, publish_records
from tests.compare import normalized_rows


def test_publishing_twice_leaves_silver_unchanged(spark, sf001):
    bronze = inputs.bronze(spark, sf001)
    later = bronze.withColumn("ingestion_timestamp", F.col("ingestion_timestamp") + F.expr("INTERVAL 1 DAY"))
    once = cleaning.silver_set(bronze).select(*EVENT_FIELDS)
    twice = cleaning.silver_set(bronze.unionByName(later)).select(*EVENT_FIELDS)
    assert normalized_rows([tuple(r) for r in twice.collect()]) == normalized_rows(
        [tuple(r) for r in once.collect()])


def test_nightly_job_writes_every_layer(spark, sf001, scratch):
    lake = Lake(scratch, input_path(sf001, "bronze_events"))
    rows = {r.metric_name: r.metric_value for r in jobs.nightly_refresh(spark, lake).collect()}
    assert rows["bronze_record_count"] == inputs.bronze(spark, sf001).count()
    assert rows["silver_record_count"] == read_table(spark, lake.silver).count()
    for name in ("product_metrics", "customer_metrics", "hourly_metrics", "pipeline_quality_metrics"):
        back = spark.read.option("header", "true").csv(f"{lake.exports}/{name}")
        assert back.count() > 0
    hours = [r.order_hour_of_day for r in read_table(spark, lake.hourly_metrics).collect()]
    assert hours == sorted(hours)
    assert jobs.quality_refresh_job(spark, lake.bronze, lake.silver, lake.quality) == "FAILED"


def test_command_line_runs_jobs(spark, sf001, scratch, capsys):
    bronze = input_path(sf001, "bronze_events")
    cli.main(["silver", "--bronze", bronze, "--silver", f"{scratch}/silver_orders"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["silver_rows"] > 0
    cli.main(["gold", "--lake", scratch])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(out) == {"product_metrics", "customer_metrics", "hourly_metrics"}


def test_kafka_options_and_record_folder(spark, scratch):
    opts = kafka_options("broker:9092", "order_events", max_offsets_per_trigger=500)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "order_events",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    records = spark.createDataFrame([("1", '{"order_id":1}')], "key string, value string")
    publish_records(records, f"{scratch}/topic")
    back = spark.read.parquet(f"{scratch}/topic")
    assert dict(back.dtypes) == {"key": "binary", "value": "binary"}
    assert bytes(back.first().value) == b'{"order_id":1}'


def test_overwrite_replaces_a_table(spark, scratch):
    path = f"{scratch}/t"
    overwrite_table(spark.range(5), path)
    overwrite_table(spark.range(3), path)
    assert read_table(spark, path).count() == 3


def test_validation_fails_on_an_unreadable_table(spark, sf001, scratch):
    import pytest
    lake = Lake(scratch, input_path(sf001, "bronze_events"))
    with pytest.raises(Exception):
        jobs.validate_layers(spark, jobs.layer_paths(lake))


def test_command_line_replay_publishes_the_first_events(spark, sf001, scratch, capsys):
    topic = f"{scratch}/topic"
    cli.main(["replay", "--orders", input_path(sf001, "shop_orders"),
              "--lines", input_path(sf001, "order_lines"), "--topic-path", topic, "--limit", "500"])
    capsys.readouterr()
    published = spark.read.parquet(topic)
    assert published.count() == 500
    keys = {bytes(r.key).decode() for r in published.select("key").collect()}
    firsts = inputs.lines(spark, sf001).join(inputs.orders(spark, sf001), "order_id")
    smallest = {str(r.order_id) for r in firsts.orderBy("order_id").limit(500).select("order_id").collect()}
    assert keys == smallest


def test_command_line_runs_a_named_query(spark, sf001, scratch, capsys):
    cli.main(["query", "top_products_5", "--tables", sf001, "--out", f"{scratch}/top"])
    capsys.readouterr()
    assert spark.read.parquet(f"{scratch}/top").count() == 5


def test_overview_from_stored_tables_equals_overview_from_bronze(spark, sf001, scratch):
    from cartflow.operators import quality as quality_ops, reports as report_ops
    from cartflow.plans import reports as named
    lake = Lake(scratch, input_path(sf001, "bronze_events"))
    jobs.nightly_refresh(spark, lake)
    stored = report_ops.executive_summary(
        read_table(spark, lake.hourly_metrics), read_table(spark, lake.customer_metrics),
        quality_ops.quality_lookup(read_table(spark, lake.quality)),
    ).first()
    direct = named.executive_summary(spark, sf001).first()
    assert stored.asDict() == direct.asDict()


def _run_until(spark, argv, done, timeout=120.0):
    """Run a long-running command in a thread until ``done()``, then stop its stream."""
    import threading
    import time
    errors = []

    def target():
        try:
            cli.main(argv)
        except Exception as err:
            errors.append(err)

    thread = threading.Thread(target=target, daemon=True)
    thread.start()
    deadline = time.monotonic() + timeout
    while time.monotonic() < deadline and not done():
        time.sleep(0.5)
    for query in spark.streams.active:
        query.stop()
    thread.join(timeout=60)
    assert not errors and not thread.is_alive()


def test_command_line_streams_run_until_stopped(spark, sf001, scratch):
    from cartflow.sources.files import path_exists
    topic = f"{scratch}/topic"
    inputs.messages(spark, sf001).write.parquet(topic)
    total = inputs.messages(spark, sf001).count()

    from cartflow.schemas import BRONZE_SCHEMA
    from cartflow.streaming.silver import read_stream_silver

    def bronze_full():
        return path_exists(spark, f"{scratch}/bronze_orders/_spark_metadata") and \
            read_table(spark, f"{scratch}/bronze_orders", schema=BRONZE_SCHEMA).count() == total

    _run_until(spark, ["ingest", "--topic-path", topic, "--lake", scratch, "--trigger", "1 second"], bronze_full)
    assert read_table(spark, f"{scratch}/bronze_orders", schema=BRONZE_SCHEMA).count() == total

    def live_ready():
        return path_exists(spark, f"{scratch}/live/product_counts/_SUCCESS")

    _run_until(spark, ["live", "--topic-path", topic, "--lake", scratch, "--trigger", "1 second",
                       "--refresh-seconds", "0"], live_ready)
    counts = read_table(spark, f"{scratch}/live/product_counts")
    lines = read_stream_silver(spark, f"{scratch}/live/silver_orders").count()
    assert lines > 0 and counts.agg(F.sum("total_product_events")).first()[0] == lines
    assert path_exists(spark, f"{scratch}/live/hourly_metrics/_SUCCESS")


def test_backfill_from_csv_exports_equals_parquet(spark, sf001, scratch):
    orders, lines = inputs.orders(spark, sf001), inputs.lines(spark, sf001)
    orders.write.option("header", "true").csv(f"{scratch}/orders_csv")
    lines.write.option("header", "true").csv(f"{scratch}/lines_csv")
    n_csv = jobs.csv_backfill_job(spark, f"{scratch}/orders_csv", f"{scratch}/lines_csv",
                                  f"{scratch}/silver_csv", input_fmt="csv")
    n_pq = jobs.csv_backfill_job(spark, input_path(sf001, "shop_orders"), input_path(sf001, "order_lines"),
                                 f"{scratch}/silver_pq")
    assert n_csv == n_pq
    a = normalized_rows([tuple(r) for r in read_table(spark, f"{scratch}/silver_csv").collect()])
    b = normalized_rows([tuple(r) for r in read_table(spark, f"{scratch}/silver_pq").collect()])
    assert a == b


def test_single_part_exports_only_when_asked(spark, sf001, scratch):
    import glob
    lake = Lake(scratch, input_path(sf001, "bronze_events"))
    jobs.silver_refresh_job(spark, lake.bronze, lake.silver)
    jobs.gold_refresh_job(spark, lake.silver, lake.gold_paths())
    tables = {"product_metrics": lake.product_metrics}
    jobs.export_job(spark, tables, f"{scratch}/one", single_file=True)
    jobs.export_job(spark, tables, f"{scratch}/many")
    assert len(glob.glob(f"{scratch}/one/product_metrics/*.csv")) == 1
    assert len(glob.glob(f"{scratch}/many/product_metrics/*.csv")) >= 1
    one = spark.read.option("header", "true").csv(f"{scratch}/one/product_metrics").count()
    many = spark.read.option("header", "true").csv(f"{scratch}/many/product_metrics").count()
    assert one == many == read_table(spark, lake.product_metrics).count()


def test_readers_see_the_old_or_the_new_table(spark, scratch):
    import threading

    from cartflow.sources.files import publish_table
    table, seen, done = "default.published_orders", set(), threading.Event()
    publish_table(spark.range(0, 5000, 1, 8).withColumn("version", F.lit(0)), table, scratch)

    def read():
        while not done.is_set():
            seen.add(tuple(spark.table(table).agg(F.min("version"), F.max("version"), F.count("*")).first()))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for version in range(1, 6):
            publish_table(spark.range(0, 5000, 1, 8).withColumn("version", F.lit(version)), table, scratch)
    finally:
        done.set()
        reader.join()
        spark.sql(f"DROP TABLE {table}")
    assert seen <= {(v, v, 5000) for v in range(6)} and len(seen) > 1


def test_gold_is_published_by_name(spark, sf001, scratch):
    lake = Lake(scratch, input_path(sf001, "bronze_events"))
    jobs.silver_refresh_job(spark, lake.bronze, lake.silver)
    for _ in range(2):
        jobs.publish_gold_job(spark, lake.silver, lake.path("published"))
    for name, df in jobs.gold_tables(read_table(spark, lake.silver)).items():
        assert normalized_rows([tuple(r) for r in spark.table(name).collect()]) == normalized_rows([tuple(r) for r in df.collect()])
        spark.sql(f"DROP TABLE {name}")
