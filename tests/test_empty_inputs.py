"""Every named query over empty input tables."""

from __future__ import annotations

import pytest

from cartflow.plans.catalog import named_queries
from cartflow.schemas import INPUT_SCHEMAS, ORDER_HISTORY_SCHEMA, PART_SCHEMA

ONE_ROW = {
    "approx_unique_customers", "layer_reconciliation", "null_key_counts", "quality_status",
    "quality_lookup", "null_records", "quality_score", "kpi_totals", "unique_customers",
    "revenue_and_order_value", "overall_reorder_rate", "product_flow_rates", "executive_summary",
    "formatted_kpis", "stream_quality_counts", "quality_history",
}
FIXED = {
    "gold_refresh": 3, "gold_reconciliation": 3, "table_row_counts": 5, "reorder_mix": 2,
    "layer_validation_report": 5, "gold_csv_export": 4, "nightly_refresh": 6, "quality_refresh": 6,
    "layer_schema": 39, "exports_to_gold": 6,
}
QUERIES = named_queries()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in (INPUT_SCHEMAS | {"part": PART_SCHEMA, "order_history": ORDER_HISTORY_SCHEMA}).items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    expected = 1 if name in ONE_ROW else FIXED.get(name, 0)
    assert len(rows) == expected
