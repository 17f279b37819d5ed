"""Silver, gold, quality and KPIs on the nineteen hand-written bronze rows."""

from __future__ import annotations

import pytest

from cartflow.operators import cleaning, metrics, quality, reports
from tests.fixture_rows import bronze_fixture, empty_bronze


@pytest.fixture
def bronze(spark):
    return bronze_fixture(spark)


@pytest.fixture
def silver(bronze):
    return cleaning.silver_set(bronze)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def rows_of(*tuples):
    return sorted(tuples, key=repr)


def test_rules_and_dedup(bronze, silver):
    assert bronze.where(cleaning.silver_rule()).count() == 9
    assert silver.count() == 7
    kept = {(r.order_id, r.product_id, r.add_to_cart_order): r for r in silver.collect()}
    assert kept[(4, 200, 1)].reordered == 0
    assert kept[(3, 100, 1)].user_id == 20


def test_gold_tables(silver):
    assert rows(metrics.product_metrics(silver)) == rows_of(
        (100, 3, 2, 2, 4, 0.5), (200, 2, 2, 0, 2, 0.0), (300, 1, 1, 0, 1, 0.0))
    assert rows(metrics.customer_metrics(silver)) == rows_of(
        (10, 2, 5, 2, 2.5, 0.4), (20, 2, 2, 0, 1.0, 0.0))
    assert [tuple(r) for r in metrics.hourly_metrics(silver).orderBy("order_hour_of_day").collect()] == [
        (0, 1, 2, 0, 1, 0.0), (9, 1, 1, 0, 1, 0.0), (23, 2, 4, 2, 2, 0.5)]


def test_quality(bronze, silver):
    fig = quality.run_figures(bronze, silver).first()
    assert (fig.bronze_record_count, fig.silver_record_count, fig.duplicate_record_count) == (19, 7, 12)
    assert (fig.null_order_id_count, fig.null_user_id_count, fig.null_product_id_count) == (2, 2, 2)
    assert fig.quality_status == "FAILED"
    metric_rows = quality.quality_metrics(bronze, silver, "nightly").collect()
    assert [r.metric_name for r in metric_rows] == [
        "bronze_record_count", "silver_record_count", "duplicate_record_count",
        "null_order_id_count", "null_user_id_count", "null_product_id_count"]
    assert {r.created_at for r in metric_rows} and len({r.created_at for r in metric_rows}) == 1
    assert {r.pipeline_layer for r in metric_rows} == {"bronze_to_silver"}


def test_kpis(bronze, silver):
    hourly = metrics.hourly_metrics(silver)
    customer = metrics.customer_metrics(silver)
    s = reports.executive_summary(hourly, customer, quality.run_figures(bronze, silver)).first()
    assert (s.total_orders, s.total_products, s.total_reorders, s.unique_customers) == (4, 7, 2, 2)
    assert s.estimated_revenue == pytest.approx(174.93)
    assert s.avg_order_value == pytest.approx(43.7325)
    assert s.reorder_rate == pytest.approx(2 / 7)
    assert s.peak_hour == 23
    assert s.null_records == 6
    assert s.valid_rate == pytest.approx(7 / 19)
    assert rows(reports.reorder_mix(hourly)) == [("First-Time", 5), ("Reordered", 2)]
    text = reports.formatted_kpis(reports.executive_summary(
        hourly, customer, quality.run_figures(bronze, silver))).first()
    assert (text.total_orders_text, text.revenue_text, text.reorder_rate_text) == ("4", "$175", "28.57%")


def test_rejects_partition_bronze(bronze):
    rejects = cleaning.silver_rejects(bronze)
    assert rejects.count() + bronze.where(cleaning.silver_rule()).count() == bronze.count()
    reasons = sorted(r.reject_reason for r in rejects.collect())
    assert reasons == sorted([
        "null_user_id", "null_order_id", "null_product_id", "order_number", "order_dow",
        "order_hour_of_day", "add_to_cart_order", "reordered", "order_dow", "null_order_id"])


def test_rules_are_idempotent(bronze):
    for rule in (cleaning.filter_required_keys, cleaning.filter_positive,
                 cleaning.filter_ranges, cleaning.filter_domain):
        once = rule(bronze)
        assert rows(rule(once)) == rows(once)


def test_cleaning_independent_of_partitioning(bronze):
    a = rows(cleaning.silver_set(bronze))
    b = rows(cleaning.silver_set(bronze.repartition(7)))
    assert a == b
    assert rows(cleaning.silver_set(cleaning.silver_set(bronze))) == a


def test_empty_bronze(spark):
    bronze = empty_bronze(spark)
    silver = cleaning.silver_set(bronze)
    hourly = metrics.hourly_metrics(silver)
    assert silver.count() == 0 and hourly.count() == 0
    assert metrics.product_metrics(silver).count() == 0
    fig = quality.run_figures(bronze, silver).first()
    assert tuple(fig)[:6] == (0, 0, 0, 0, 0, 0) and fig.quality_status == "FAILED"
    assert tuple(reports.kpi_totals(hourly).first()) == (0, 0, 0)
    assert reports.peak_hour(hourly).count() == 0
    rv = reports.revenue_and_order_value(hourly).first()
    assert (rv.estimated_revenue, rv.avg_order_value) == (0.0, 0.0)
    assert reports.overall_reorder_rate(hourly).first().reorder_rate == 0.0
    s = reports.executive_summary(hourly, metrics.customer_metrics(silver), fig_df(spark, bronze, silver)).first()
    assert s.peak_hour is None and s.valid_rate == 0.0 and s.unique_customers == 0
    assert rows(reports.reorder_mix(hourly)) == [("First-Time", 0), ("Reordered", 0)]


def fig_df(spark, bronze, silver):
    return quality.run_figures(bronze, silver)


def test_null_user_alone_does_not_fail(spark):
    from cartflow.schemas import BRONZE_SCHEMA
    from tests.fixture_rows import STAMP
    df = spark.createDataFrame(
        [(1, 10, 100, 1, 0, 0, None, 1, 0, STAMP), (1, None, 100, 1, 0, 0, None, 2, 0, STAMP)],
        BRONZE_SCHEMA)
    assert quality.quality_status(df, cleaning.silver_set(df)).first()[0] == "SUCCESS"


def test_order_under_two_hours_counts_twice(spark):
    from cartflow.schemas import BRONZE_SCHEMA
    from tests.fixture_rows import STAMP
    df = spark.createDataFrame(
        [(1, 10, 100, 1, 0, 5, None, 1, 0, STAMP), (1, 10, 200, 1, 0, 6, None, 2, 0, STAMP)],
        BRONZE_SCHEMA)
    hourly = metrics.hourly_metrics(cleaning.silver_set(df))
    assert reports.kpi_totals(hourly).first().total_orders == 2


def test_half_up_cart_size(spark):
    from cartflow.schemas import BRONZE_SCHEMA
    from tests.fixture_rows import STAMP
    lines = [(o, 10, 100 + i, 1, 0, 0, None, 1, 0, STAMP) for i, o in enumerate(range(40))]
    lines.append((0, 10, 999, 1, 0, 0, None, 2, 0, STAMP))
    df = spark.createDataFrame(lines, BRONZE_SCHEMA)
    row = metrics.customer_metrics(cleaning.silver_set(df)).first()
    assert (row.total_orders, row.total_products, row.avg_cart_size) == (40, 41, 1.03)


def test_nan_gap_sorts_after_numbers_and_before_null(spark):
    from cartflow.schemas import BRONZE_SCHEMA
    from tests.fixture_rows import STAMP
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, 10, 100, 1, 0, 0, None, 1, 0, STAMP), (1, 10, 100, 1, 0, 0, nan, 1, 0, STAMP),
         (2, 10, 100, 1, 0, 0, nan, 1, 0, STAMP), (2, 10, 100, 1, 0, 0, 30.0, 1, 0, STAMP)],
        BRONZE_SCHEMA)
    kept = {r.order_id: r.days_since_prior_order for r in cleaning.silver_set(df).collect()}
    assert kept[2] == 30.0
    assert kept[1] != kept[1]


def test_query_parameters(spark, sf001):
    from cartflow.plans import reports as named
    assert named.top_customers(spark, sf001, k=3).count() == 3
    one, two = (named.product_flow_rates(spark, sf001, days=d).first() for d in (1.0, 2.0))
    assert two.products_per_day == one.products_per_day / 2
