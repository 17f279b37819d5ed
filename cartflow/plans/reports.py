"""Named report queries: KPIs, rankings and display text of the overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.operators import baskets, departments, forecast, metrics, quality, reports
from cartflow.plans import inputs
from cartflow.plans.gold import half_up_sql
from cartflow.plans.silver import SILVER_CTE_SQL
from cartflow.schemas import ORDER_HISTORY_SCHEMA, PART_SCHEMA
from cartflow.session import shared_root
from cartflow.sources.files import input_path


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue per hour of day."""
    return reports.hourly_revenue(inputs.hourly(spark, tables_dir))


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue per product."""
    return reports.product_revenue(inputs.product(spark, tables_dir))


def kpi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and reorders summed over the hourly table."""
    return reports.kpi_totals(inputs.hourly(spark, tables_dir))


def unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of the customer table."""
    return reports.unique_customers(inputs.customer(spark, tables_dir))


def revenue_and_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total estimated revenue and average order value."""
    return reports.revenue_and_order_value(inputs.hourly(spark, tables_dir))


def overall_reorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reorders over all lines."""
    return reports.overall_reorder_rate(inputs.hourly(spark, tables_dir))


def product_flow_rates(spark: SparkSession, tables_dir: str, days: float = 1.0) -> DataFrame:
    """Lines per second, minute, hour and day over ``days`` days."""
    return reports.product_flow_rates(inputs.hourly(spark, tables_dir), days)


def reorder_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reordered and first-time line counts."""
    return reports.reorder_mix(inputs.hourly(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour of day, in hour order."""
    return reports.hourly_volume(inputs.hourly(spark, tables_dir))


def cart_size_vs_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart size, reorder rate and lines of every customer."""
    return reports.cart_size_vs_reorder(inputs.customer(spark, tables_dir))


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour of day with the most lines."""
    return reports.peak_hour(inputs.hourly(spark, tables_dir))


def top_products_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the most lines."""
    return reports.top_products(inputs.product(spark, tables_dir), 5)


def top_products_25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty-five products with the most lines."""
    return reports.top_products(inputs.product(spark, tables_dir), 25)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` customers with the most lines."""
    return reports.top_customers(inputs.customer(spark, tables_dir), k)


def entity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names of every product and customer in silver."""
    silver = inputs.silver(spark, tables_dir)
    return reports.entity_labels(
        silver.select("product_id").distinct(), silver.select("user_id").distinct()
    )


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview figures: one pass over silver, and one over bronze for its quality."""
    counts = reports.headline_counts_of_lines(inputs.silver(spark, tables_dir))
    return reports.summary_of_counts(counts, quality.bronze_counts(inputs.bronze(spark, tables_dir)))


def department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by department and aisle: product types and brands of the ``part`` table, at its prices."""
    part = spark.read.schema(PART_SCHEMA).parquet(input_path(tables_dir, "part"))
    catalogue = part.select(F.col("p_partkey").alias("product_id"), F.col("p_type").alias("department"),
                            F.col("p_brand").alias("aisle"), F.col("p_retailprice").alias("price"))
    return departments.department_sales(inputs.silver(spark, tables_dir), catalogue)


def formatted_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of the executive summary's headline figures."""
    return reports.formatted_kpis(executive_summary(spark, tables_dir))


# DuckDB SQL: the gold tables of bronze_events as CTEs ``hourly``, ``product``
# and ``customer``.
GOLD_CTE_SQL = f"""{SILVER_CTE_SQL},
hourly AS (
  SELECT order_hour_of_day, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(*)::BIGINT AS total_products, sum(reordered)::BIGINT AS total_reorders
  FROM silver GROUP BY order_hour_of_day
),
product AS (
  SELECT product_id, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(DISTINCT user_id)::BIGINT AS unique_users, sum(reordered)::BIGINT AS total_reorders,
         count(*)::BIGINT AS total_product_events
  FROM silver GROUP BY product_id
),
customer AS (
  SELECT user_id, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(*)::BIGINT AS total_products, sum(reordered)::BIGINT AS total_reorders
  FROM silver GROUP BY user_id
),
totals AS (
  SELECT coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
         coalesce(sum(total_products), 0)::BIGINT AS total_products,
         coalesce(sum(total_reorders), 0)::BIGINT AS total_reorders
  FROM hourly
)"""

HOURLY_REVENUE_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT order_hour_of_day, total_products, total_products * 24.99::DOUBLE AS estimated_revenue FROM hourly"""

PRODUCT_REVENUE_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT product_id, total_product_events, total_product_events * 24.99::DOUBLE AS estimated_revenue FROM product"""

KPI_TOTALS_SQL = f"""WITH {GOLD_CTE_SQL} SELECT * FROM totals"""

UNIQUE_CUSTOMERS_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT count(DISTINCT user_id)::BIGINT AS unique_customers FROM customer"""

REVENUE_AND_ORDER_VALUE_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT total_products * 24.99::DOUBLE AS estimated_revenue,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE total_products * 24.99::DOUBLE / total_orders END
         AS avg_order_value
FROM totals"""

OVERALL_REORDER_RATE_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT CASE WHEN total_products = 0 THEN 0.0 ELSE total_reorders::DOUBLE / total_products END
  AS reorder_rate FROM totals"""

PRODUCT_FLOW_RATES_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT total_products / 86400.0::DOUBLE AS products_per_second,
       total_products / 1440.0::DOUBLE AS products_per_minute,
       total_products / 24.0::DOUBLE AS products_per_hour,
       total_products::DOUBLE AS products_per_day
FROM totals"""

REORDER_MIX_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT 'Reordered' AS "Type", total_reorders AS "Count" FROM totals
UNION ALL SELECT 'First-Time', total_products - total_reorders FROM totals"""

HOURLY_VOLUME_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT order_hour_of_day, total_products FROM hourly ORDER BY order_hour_of_day"""

CART_SIZE_VS_REORDER_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT user_id, {half_up_sql('total_products', 'total_orders', 100)} AS avg_cart_size,
       {half_up_sql('total_reorders', 'total_products', 10000)} AS reorder_rate, total_products
FROM customer"""

PEAK_HOUR_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT order_hour_of_day, total_products FROM hourly
ORDER BY total_products DESC, order_hour_of_day ASC LIMIT 1"""


def _top_products_sql(k: int) -> str:
    return f"""WITH {GOLD_CTE_SQL}
SELECT product_id, total_orders, unique_users, total_reorders, total_product_events,
       {half_up_sql('total_reorders', 'total_product_events', 10000)} AS reorder_rate,
       total_product_events * 24.99::DOUBLE AS estimated_revenue,
       'Product ' || product_id::VARCHAR AS product_name,
       row_number() OVER (ORDER BY total_product_events DESC, product_id ASC)::INTEGER AS rank
FROM product ORDER BY total_product_events DESC, product_id ASC LIMIT {k}"""


TOP_PRODUCTS_5_SQL = _top_products_sql(5)
TOP_PRODUCTS_25_SQL = _top_products_sql(25)

TOP_CUSTOMERS_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT user_id, total_orders, total_products, total_reorders,
       {half_up_sql('total_products', 'total_orders', 100)} AS avg_cart_size,
       {half_up_sql('total_reorders', 'total_products', 10000)} AS reorder_rate,
       'Customer ' || user_id::VARCHAR AS customer_name,
       row_number() OVER (ORDER BY total_products DESC, user_id ASC)::INTEGER AS rank
FROM customer ORDER BY total_products DESC, user_id ASC LIMIT 25"""

ENTITY_LABELS_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT DISTINCT 'product' AS entity, product_id AS id, 'Product ' || product_id::VARCHAR AS label FROM silver
UNION ALL
SELECT DISTINCT 'customer', user_id, 'Customer ' || user_id::VARCHAR FROM silver"""

EXECUTIVE_SUMMARY_SQL = f"""WITH {GOLD_CTE_SQL},
fig AS (
  SELECT (SELECT count(*) FROM bronze_events)::BIGINT AS b, (SELECT count(*) FROM silver)::BIGINT AS s,
         (SELECT count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE user_id IS NULL)
                 + count(*) FILTER (WHERE product_id IS NULL) FROM bronze_events)::BIGINT AS nulls
)
SELECT t.total_orders, t.total_products, t.total_reorders,
       (SELECT count(DISTINCT user_id) FROM customer)::BIGINT AS unique_customers,
       t.total_products * 24.99::DOUBLE AS estimated_revenue,
       CASE WHEN t.total_orders = 0 THEN 0.0 ELSE t.total_products * 24.99::DOUBLE / t.total_orders END
         AS avg_order_value,
       CASE WHEN t.total_products = 0 THEN 0.0 ELSE t.total_reorders::DOUBLE / t.total_products END
         AS reorder_rate,
       t.total_products / 86400.0::DOUBLE AS products_per_second,
       t.total_products::DOUBLE AS products_per_day,
       (SELECT order_hour_of_day FROM hourly ORDER BY total_products DESC, order_hour_of_day LIMIT 1)
         AS peak_hour,
       fig.b AS bronze_record_count, fig.s AS silver_record_count,
       (fig.b - fig.s)::BIGINT AS duplicate_record_count, fig.nulls AS null_records,
       CASE WHEN fig.b = 0 THEN 0.0 ELSE fig.s::DOUBLE / fig.b END AS valid_rate
FROM totals t, fig"""


def demand_forecast_backtest(spark: SparkSession, tables_dir: str, holdout_days: int = 7) -> DataFrame:
    """Per-product error of the trend forecast on the last ``holdout_days`` days."""
    return forecast.forecast_backtest(inputs.silver(spark, tables_dir), holdout_days)


def demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Forecast lines per product for the next days; the last days of the history tell how much trend to trust."""
    shared_root(spark)
    daily = forecast.daily_demand(inputs.silver(spark, tables_dir)).checkpoint()
    return forecast.forecast_from_daily(daily, horizon, forecast.best_damping(daily))


def weekly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each product on each of the next seven days, from half a year of dated order lines."""
    history = spark.read.schema(ORDER_HISTORY_SCHEMA).parquet(input_path(tables_dir, "order_history"))
    return forecast.weekday_forecast(forecast.dated_demand(history))


def bought_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every product the ``k`` products most often bought in the same order."""
    return baskets.bought_together(inputs.silver(spark, tables_dir), k)


BOUGHT_TOGETHER_SQL = f"""WITH {SILVER_CTE_SQL},
i AS (SELECT DISTINCT order_id, product_id FROM silver),
n AS (SELECT product_id, count(*) AS orders FROM i GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*)::BIGINT AS orders_together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank FROM p)
SELECT r.product_id, r.rank::INT AS rank, r.companion_id, r.orders_together,
       r.orders_together / a.orders AS confidence,
       (r.orders_together / a.orders) / (b.orders / (SELECT count(DISTINCT order_id) FROM i)) AS lift
FROM r JOIN n a ON a.product_id = r.product_id JOIN n b ON b.product_id = r.companion_id WHERE r.rank <= 10"""

# DuckDB SQL: silver lines with the names and prices of the catalogue, counted on three levels.
DEPARTMENT_SALES_SQL = f"""WITH {SILVER_CTE_SQL},
l AS (
  SELECT s.*, coalesce(p.p_type, 'missing') AS d, coalesce(p.p_brand, 'missing') AS a,
         CASE WHEN p.p_retailprice IS NULL OR isnan(p.p_retailprice) THEN 24.99 ELSE p.p_retailprice END::DOUBLE AS price
  FROM silver s LEFT JOIN part p ON s.product_id = p.p_partkey),
g AS (
  SELECT grouping(d, a) AS m, d, a, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(DISTINCT user_id)::BIGINT AS unique_users, count(*)::BIGINT AS total_product_events,
         sum(reordered)::BIGINT AS total_reorders, sum(price) AS revenue
  FROM l GROUP BY GROUPING SETS ((d, a), (d), ()))
SELECT CASE m WHEN 3 THEN 'total' WHEN 1 THEN 'department' ELSE 'aisle' END AS level,
       CASE WHEN m = 3 THEN 'all' ELSE d END AS department, CASE WHEN m >= 1 THEN 'all' ELSE a END AS aisle,
       total_orders, unique_users, total_product_events, total_reorders, revenue,
       revenue / (SELECT revenue FROM g WHERE m = 3) AS revenue_share
FROM g WHERE total_product_events > 0"""
