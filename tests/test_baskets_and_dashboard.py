"""Products bought again, the first full run of a lake and the dashboard from stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartflow.operators.baskets import reorder_probabilities
from cartflow.operators.topic_health import topic_health
from cartflow.plans import gold, inputs, jobs, producer, reports, silver
from cartflow.plans.lake import Lake
from cartflow.schemas import ORDER_LINES_SCHEMA, ORDERS_SCHEMA, RECORD_LOG_SCHEMA
from cartflow.sources.files import input_path


def test_predicted_reorders_beat_the_overall_share(spark, sf01):
    held = inputs.lines(spark, sf01).select("order_id", "product_id").distinct().withColumn("held", F.lit(1.0))
    rows = producer.reorder_prediction(spark, sf01).join(held, ["order_id", "product_id"], "left").fillna(0.0, ["held"])
    share = rows.agg(F.avg("held")).first()[0]
    error, constant = rows.agg(F.avg(F.pow(F.col("reorder_probability") - F.col("held"), 2)),
                               F.avg(F.pow(F.lit(share) - F.col("held"), 2))).first()
    assert error <= 0.95 * constant
    assert rows.where("reorder_probability < 0 OR reorder_probability > 1 OR reorder_probability IS NULL").count() == 0
    assert rows.count() == rows.select("order_id", "user_id", "product_id").distinct().count()


def test_lines_of_test_orders_change_no_prediction(spark, sf001):
    orders, lines = inputs.orders(spark, sf001), inputs.lines(spark, sf001)
    tested = orders.where("lower(trim(eval_set)) = 'test'").select("order_id")
    with_lines = reorder_probabilities(orders, lines)
    without = reorder_probabilities(orders, lines.join(tested, "order_id", "left_anti"))
    assert with_lines.exceptAll(without).count() == 0 and without.exceptAll(with_lines).count() == 0


def test_no_orders_give_no_predictions(spark):
    assert reorder_probabilities(spark.createDataFrame([], ORDERS_SCHEMA),
                                 spark.createDataFrame([], ORDER_LINES_SCHEMA)).count() == 0


def test_first_full_run_keeps_every_line(spark, sf001):
    stages = {r["stage"]: r for r in producer.exports_to_gold(spark, sf001).collect()}
    joined = producer.join_order_lines(spark, sf001).count()
    kept = silver.csv_backfill_silver(spark, sf001)
    assert stages["topic"]["row_count"] == stages["bronze"]["row_count"] == joined
    assert stages["silver"]["row_count"] == kept.count()
    assert {stages[s]["line_count"] for s in ("silver", *Lake("").gold_paths())} == {kept.count()}
    assert stages["product_metrics"]["row_count"] == kept.select("product_id").distinct().count()


def test_dashboard_reads_only_stored_gold_and_quality(spark, sf001, scratch):
    lake = Lake(os.path.join(scratch, "lake"), bronze_source=input_path(sf001, "bronze_events"))
    jobs.nightly_refresh(spark, lake)
    shown = jobs.dashboard_job(spark, lake)
    read = " ".join(shown.inputFiles())
    assert "bronze" not in read and "silver" not in read
    figures = {(r["report"], r["label"]): r["text"] if r["report"] == "headline" else r["value"] for r in shown.collect()}
    assert len(figures) == shown.count()
    for report, direct in (("overview", reports.executive_summary), ("headline", reports.formatted_kpis)):
        row = direct(spark, sf001).first().asDict()
        assert {label: v for (name, label), v in figures.items() if name == report} == row
    hours = {str(r["order_hour_of_day"]): r["total_products"] for r in gold.hourly_metrics(spark, sf001).collect()}
    assert {label: v for (name, label), v in figures.items() if name == "hourly_volume"} == hours


def test_topic_health_of_a_few_records(spark):
    """Made-up records: an offset gap, a late record across two offset blocks, and equal silences."""
    at = "to_timestamp('2026-01-01 00:00:00') + make_dt_interval(0, 0, 0, {})"
    rows = [(0, 99_998, 0.0, 5), (0, 99_999, 200.0, 5), (0, 100_001, 100.0, 0), (0, 100_002, 300.5, 1), (1, 7, 0.0, 3)]
    log = (spark.createDataFrame(rows, "partition int, offset long, seconds double, value_bytes int")
           .select("partition", "offset", F.expr(at.format("seconds")).alias("timestamp"), "value_bytes"))
    busy, single = topic_health(log).orderBy("partition").collect()
    assert (busy["records"], busy["value_bytes"], busy["missing_offsets"]) == (4, 11, 1)
    assert (busy["late_records"], busy["max_lateness_seconds"]) == (1, 100.0)
    assert busy["longest_silence_seconds"] == 100.5 and busy["silence_start"].minute == 3
    assert (single["late_records"], single["max_lateness_seconds"], single["longest_silence_seconds"]) == (0, 0.0, 0.0)
    assert topic_health(spark.createDataFrame([], RECORD_LOG_SCHEMA)).count() == 0
