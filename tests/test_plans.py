"""Shape of the physical plans: no Python in the hot path, pushdown, top-k."""

from __future__ import annotations

from cartflow.plans import gold, producer, reports, silver, topic, validation


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_no_python_evaluation(spark, sf001):
    for query in (gold.approx_product_reach, reports.executive_summary, topic.decode_order_messages,
                  topic.republished_messages, producer.join_order_lines, silver.dedup_order_lines):
        plan = _plan(query(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_silver_rules_reach_the_scan(spark, sf001):
    from cartflow.plans import inputs
    plan = _plan(inputs.silver(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_number)" in plan or "GreaterThan(order_number,0)" in plan
    assert "WindowGroupLimit" in plan


def test_top_k_without_full_sort(spark, sf001):
    plan = _plan(reports.top_products_5(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_projection_is_pruned(spark, sf001):
    plan = _plan(reports.hourly_volume(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,product_id:bigint" in plan


def test_overview_sorts_silver_once(spark, sf001):
    plan = reports.executive_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [row_number") == 1 and plan.count("FileScan parquet") == 2


def test_layer_schemas_read_no_data(spark, sf001):
    assert "FileScan" not in _plan(validation.layer_schema(spark, sf001))


def test_department_sales_count_a_fixed_share_of_lines_in_a_task(spark, sf001):
    assert "REPARTITION_BY_NUM" in _plan(reports.department_sales(spark, sf001))


def test_joined_order_lines_are_dealt_to_a_fixed_number_of_tasks(spark, sf001):
    assert "REPARTITION_BY_NUM" in _plan(producer.join_order_lines(spark, sf001))


def test_pairs_of_products_are_formed_in_a_fixed_number_of_tasks(spark, sf001):
    assert "REPARTITION_BY_NUM" in _plan(reports.bought_together(spark, sf001))


def test_gold_tables_count_a_fixed_share_of_lines_in_a_task(spark, sf001):
    from cartflow.plans import inputs, jobs
    assert all("REPARTITION_BY_NUM" in _plan(table) for table in jobs.gold_tables(inputs.silver(spark, sf001)).values())
