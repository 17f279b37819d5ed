"""Each named query against its DuckDB SQL on the shared tables."""

from __future__ import annotations

import pytest

from cartflow.plans import gold, producer, quality, reports, silver, streams, topic, validation
from tests.compare import diff, duckdb_over

CASES = {
    "product_metrics": (gold.product_metrics, gold.PRODUCT_METRICS_SQL),
    "customer_metrics": (gold.customer_metrics, gold.CUSTOMER_METRICS_SQL),
    "hourly_metrics": (gold.hourly_metrics, gold.HOURLY_METRICS_SQL),
    "gold_refresh": (gold.gold_refresh, gold.GOLD_REFRESH_SQL),
    "gold_reconciliation": (gold.gold_reconciliation, gold.GOLD_RECONCILIATION_SQL),
    "message_rate_per_minute": (streams.message_rate_per_minute, streams.MESSAGE_RATE_PER_MINUTE_SQL),
    "topic_health": (streams.topic_health, streams.TOPIC_HEALTH_SQL),
    "department_sales": (reports.department_sales, reports.DEPARTMENT_SALES_SQL),
    "bought_together": (reports.bought_together, reports.BOUGHT_TOGETHER_SQL),
    "nightly_refresh": (validation.nightly_refresh, validation.NIGHTLY_REFRESH_SQL),
    "join_order_lines": (producer.join_order_lines, producer.JOIN_ORDER_LINES_SQL),
    "first_order_events": (producer.first_order_events, producer.FIRST_ORDER_EVENTS_SQL),
    "orphan_order_lines": (producer.orphan_order_lines, producer.ORPHAN_ORDER_LINES_SQL),
    "topic_peek": (topic.topic_peek, topic.TOPIC_PEEK_SQL),
    "republished_messages": (topic.republished_messages, topic.REPUBLISHED_MESSAGES_SQL),
    "hourly_revenue": (reports.hourly_revenue, reports.HOURLY_REVENUE_SQL),
    "product_revenue": (reports.product_revenue, reports.PRODUCT_REVENUE_SQL),
    "kpi_totals": (reports.kpi_totals, reports.KPI_TOTALS_SQL),
    "unique_customers": (reports.unique_customers, reports.UNIQUE_CUSTOMERS_SQL),
    "revenue_and_order_value": (reports.revenue_and_order_value, reports.REVENUE_AND_ORDER_VALUE_SQL),
    "overall_reorder_rate": (reports.overall_reorder_rate, reports.OVERALL_REORDER_RATE_SQL),
    "product_flow_rates": (reports.product_flow_rates, reports.PRODUCT_FLOW_RATES_SQL),
    "reorder_mix": (reports.reorder_mix, reports.REORDER_MIX_SQL),
    "hourly_volume": (reports.hourly_volume, reports.HOURLY_VOLUME_SQL),
    "cart_size_vs_reorder": (reports.cart_size_vs_reorder, reports.CART_SIZE_VS_REORDER_SQL),
    "top_products_5": (reports.top_products_5, reports.TOP_PRODUCTS_5_SQL),
    "top_products_25": (reports.top_products_25, reports.TOP_PRODUCTS_25_SQL),
    "top_customers": (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    "peak_hour": (reports.peak_hour, reports.PEAK_HOUR_SQL),
    "executive_summary": (reports.executive_summary, reports.EXECUTIVE_SUMMARY_SQL),
    "entity_labels": (reports.entity_labels, reports.ENTITY_LABELS_SQL),
    "layer_validation_report": (validation.layer_validation_report, validation.LAYER_VALIDATION_REPORT_SQL),
    "layer_sample": (validation.layer_sample, validation.LAYER_SAMPLE_SQL),
    "gold_csv_export": (validation.gold_csv_export, validation.GOLD_CSV_EXPORT_SQL),
    "layer_reconciliation": (quality.layer_reconciliation, quality.LAYER_RECONCILIATION_SQL),
    "null_key_counts": (quality.null_key_counts, quality.NULL_KEY_COUNTS_SQL),
    "quality_status": (quality.quality_status, quality.QUALITY_STATUS_SQL),
    "quality_history": (quality.quality_history, quality.QUALITY_HISTORY_SQL),
    "quality_lookup": (quality.quality_lookup, quality.QUALITY_LOOKUP_SQL),
    "null_records": (quality.null_records, quality.NULL_RECORDS_SQL),
    "quality_score": (quality.quality_score, quality.QUALITY_SCORE_SQL),
    "quality_failure_alerts": (quality.quality_failure_alerts, quality.QUALITY_FAILURE_ALERTS_SQL),
    "table_row_counts": (quality.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    "filter_required_keys": (silver.filter_required_keys, silver.FILTER_REQUIRED_KEYS_SQL),
    "filter_positive": (silver.filter_positive, silver.FILTER_POSITIVE_SQL),
    "filter_ranges": (silver.filter_ranges, silver.FILTER_RANGES_SQL),
    "filter_domain": (silver.filter_domain, silver.FILTER_DOMAIN_SQL),
    "dedup_order_lines": (silver.dedup_order_lines, silver.DEDUP_ORDER_LINES_SQL),
    "silver_rejects": (silver.silver_rejects, silver.SILVER_REJECTS_SQL),
    "csv_backfill_silver": (silver.csv_backfill_silver, silver.CSV_BACKFILL_SILVER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_sql(spark, sf01, name):
    query, sql = CASES[name]
    assert diff(query(spark, sf01), duckdb_over(sf01), sql) is None


@pytest.mark.parametrize("name", ["product_metrics", "executive_summary", "silver_rejects", "top_customers"])
def test_smallest_tables(spark, sf001, name):
    query, sql = CASES[name]
    assert diff(query(spark, sf001), duckdb_over(sf001), sql) is None


def test_silver_refresh_without_its_stamp(spark, sf01):
    out = silver.silver_refresh(spark, sf01)
    assert out.select("silver_processed_timestamp").distinct().count() == 1
    sql = f"WITH {silver.SILVER_CTE_SQL} SELECT * FROM silver"
    assert diff(out.drop("silver_processed_timestamp"), duckdb_over(sf01), sql) is None


def test_quality_refresh_rows(spark, sf01):
    out = quality.quality_refresh(spark, sf01)
    assert diff(out.select("metric_name", "metric_value"), duckdb_over(sf01),
                validation.NIGHTLY_REFRESH_SQL) is None
    meta = out.select("pipeline_name", "pipeline_layer", "quality_status", "created_at").distinct().collect()
    assert len(meta) == 1 and meta[0].pipeline_layer == "bronze_to_silver"
    assert meta[0].quality_status == duckdb_over(sf01).sql(quality.QUALITY_STATUS_SQL).fetchall()[0][0]
    assert len(meta[0].created_at) == 19 and meta[0].created_at[10] == " "


def test_layer_schema_rows(spark, sf01):
    out = validation.layer_schema(spark, sf01)
    rows = [(r.table_name, r.position, r.column_name, r.data_type) for r in out.collect()]
    assert len(rows) == 39
    assert rows[:3] == [("bronze_orders", 1, "order_id", "bigint"), ("bronze_orders", 2, "user_id", "bigint"),
                        ("bronze_orders", 3, "product_id", "bigint")]
    assert ("silver_orders", 11, "silver_processed_timestamp", "timestamp") in rows
    assert ("hourly_metrics", 1, "order_hour_of_day", "int") in rows
    assert ("customer_metrics", 5, "avg_cart_size", "double") in rows


def test_replay_values_are_the_joined_events(spark, sf001):
    import json
    import math
    from collections import Counter
    records = producer.replay_order_events(spark, sf001).collect()
    got = Counter(tuple(json.loads(r.value).values()) for r in records)
    assert all(r.key == str(json.loads(r.value)["order_id"]) for r in records)
    joined = duckdb_over(sf001).sql(producer.JOIN_ORDER_LINES_SQL).fetchall()
    want = Counter(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row) for row in joined)
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_root, name):
    """The same queries on a small copy of the tables with extra nulls and repeats."""
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    query, sql = CASES[name]
    assert diff(query(spark, odd), duckdb_over(odd), sql) is None
