"""Named gold queries: the three metric tables and checks on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.operators import metrics
from cartflow.plans import inputs, jobs
from cartflow.plans.lake import fresh_lake
from cartflow.schemas import (
    CUSTOMER_METRICS_SCHEMA, HOURLY_METRICS_SCHEMA, PRODUCT_METRICS_SCHEMA, SILVER_SCHEMA,
)
from cartflow.plans.silver import SILVER_CTE_SQL
from cartflow.sources.files import input_path, read_table


def _stored_gold(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    lake = fresh_lake(spark, name)
    df = jobs.gold_tables(inputs.silver(spark, tables_dir))[name]
    jobs.write_counted(df, lake.gold_paths()[name], name)
    return read_table(spark, lake.gold_paths()[name], schema=schema)


def product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and overwrite the gold product table; return it."""
    return _stored_gold(spark, tables_dir, "product_metrics", PRODUCT_METRICS_SCHEMA)


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and overwrite the gold customer table; return it."""
    return _stored_gold(spark, tables_dir, "customer_metrics", CUSTOMER_METRICS_SCHEMA)


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and overwrite the gold hourly table, sorted by hour; return it."""
    stored = _stored_gold(spark, tables_dir, "hourly_metrics", HOURLY_METRICS_SCHEMA)
    return stored.orderBy("order_hour_of_day")


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, then the gold job over the stored silver; rows per gold table."""
    lake = fresh_lake(spark, "gold_refresh")
    jobs.silver_refresh_job(spark, input_path(tables_dir, "bronze_events"), lake.silver)
    jobs.gold_refresh_job(spark, lake.silver, lake.gold_paths())
    tables = [read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, path in lake.gold_paths().items()]
    return reduce(DataFrame.unionByName, tables)


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals of the gold tables against the silver row count."""
    lake = fresh_lake(spark, "gold_reconciliation")
    jobs.silver_refresh_job(spark, input_path(tables_dir, "bronze_events"), lake.silver)
    jobs.gold_refresh_job(spark, lake.silver, lake.gold_paths())
    silver = read_table(spark, lake.silver, schema=SILVER_SCHEMA)
    return metrics.gold_reconciliation(
        silver,
        read_table(spark, lake.product_metrics),
        read_table(spark, lake.customer_metrics),
        read_table(spark, lake.hourly_metrics),
    )


def approx_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers and exact lines per product of silver."""
    return metrics.approx_product_reach(inputs.silver(spark, tables_dir))


def approx_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers of silver and its exact row count."""
    return metrics.approx_unique_customers(inputs.silver(spark, tables_dir))


def half_up_sql(num: str, den: str, scale: int) -> str:
    """DuckDB SQL rounding ``num / den`` half up to ``log10(scale)`` places, exactly."""
    return f"((2 * ({num}) * {scale} + ({den})) // (2 * ({den})))::DOUBLE / {scale}"


# DuckDB SQL of the gold product table.
PRODUCT_METRICS_SQL = f"""WITH {SILVER_CTE_SQL},
g AS (
  SELECT product_id, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(DISTINCT user_id)::BIGINT AS unique_users,
         sum(reordered)::BIGINT AS total_reorders, count(*)::BIGINT AS total_product_events
  FROM silver GROUP BY product_id
)
SELECT *, {half_up_sql('total_reorders', 'total_product_events', 10000)} AS reorder_rate FROM g"""

# DuckDB SQL of the gold customer table.
CUSTOMER_METRICS_SQL = f"""WITH {SILVER_CTE_SQL},
g AS (
  SELECT user_id, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(*)::BIGINT AS total_products, sum(reordered)::BIGINT AS total_reorders
  FROM silver GROUP BY user_id
)
SELECT *, {half_up_sql('total_products', 'total_orders', 100)} AS avg_cart_size,
       {half_up_sql('total_reorders', 'total_products', 10000)} AS reorder_rate FROM g"""

# DuckDB SQL of the gold hourly table.
HOURLY_METRICS_SQL = f"""WITH {SILVER_CTE_SQL},
g AS (
  SELECT order_hour_of_day, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(*)::BIGINT AS total_products, sum(reordered)::BIGINT AS total_reorders,
         count(DISTINCT user_id)::BIGINT AS unique_users
  FROM silver GROUP BY order_hour_of_day
)
SELECT *, {half_up_sql('total_reorders', 'total_products', 10000)} AS reorder_rate
FROM g ORDER BY order_hour_of_day"""

GOLD_REFRESH_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT 'product_metrics' AS table_name, count(DISTINCT product_id)::BIGINT AS row_count FROM silver
UNION ALL SELECT 'customer_metrics', count(DISTINCT user_id)::BIGINT FROM silver
UNION ALL SELECT 'hourly_metrics', count(DISTINCT order_hour_of_day)::BIGINT FROM silver"""

GOLD_RECONCILIATION_SQL = f"""WITH {SILVER_CTE_SQL},
n AS (SELECT count(*)::BIGINT AS silver_rows FROM silver)
SELECT t.table_name, n.silver_rows AS line_total, n.silver_rows, true AS matches
FROM (VALUES ('product_metrics'), ('customer_metrics'), ('hourly_metrics')) t(table_name), n"""
