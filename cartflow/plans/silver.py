"""Named silver queries: the cleaning job, its rules, dedup and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import cleaning
from cartflow.plans import inputs, jobs
from cartflow.plans.lake import fresh_lake
from cartflow.schemas import SILVER_SCHEMA
from cartflow.sources.files import input_path, read_table


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the silver job over the bronze table and return the stored silver."""
    lake = fresh_lake(spark, "silver_refresh")
    jobs.silver_refresh_job(spark, input_path(tables_dir, "bronze_events"), lake.silver)
    return read_table(spark, lake.silver, schema=SILVER_SCHEMA)


def filter_required_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose three ids are all present."""
    return cleaning.filter_required_keys(inputs.bronze(spark, tables_dir))


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with a positive order number and cart position."""
    return cleaning.filter_positive(inputs.bronze(spark, tables_dir))


def filter_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with weekday and hour in range."""
    return cleaning.filter_ranges(inputs.bronze(spark, tables_dir))


def filter_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose reordered flag is 0 or 1."""
    return cleaning.filter_domain(inputs.bronze(spark, tables_dir))


def dedup_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze row per order line, no rule applied."""
    return cleaning.dedup_order_lines(inputs.bronze(spark, tables_dir))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the refused bronze rows to a quarantine table and return it."""
    lake = fresh_lake(spark, "silver_rejects")
    jobs.silver_rejects_job(spark, input_path(tables_dir, "bronze_events"), lake.rejects)
    return read_table(spark, lake.rejects)


def csv_backfill_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill silver from the shop's order exports and return it."""
    lake = fresh_lake(spark, "csv_backfill_silver")
    jobs.csv_backfill_job(
        spark, input_path(tables_dir, "shop_orders"), input_path(tables_dir, "order_lines"), lake.silver
    )
    return read_table(spark, lake.silver)


# DuckDB SQL of the eight silver rules over an event relation.
RULES_SQL = """order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND order_number > 0 AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
      AND add_to_cart_order > 0 AND reordered IN (0, 1)"""

# DuckDB SQL of the survivor order among rows of one order line.
SURVIVOR_ORDER_SQL = """user_id ASC NULLS LAST, order_number ASC NULLS LAST,
               order_dow ASC NULLS LAST, order_hour_of_day ASC NULLS LAST,
               days_since_prior_order ASC NULLS LAST, reordered ASC NULLS LAST"""

# DuckDB SQL: the silver rows of bronze_events, as a CTE named ``silver``.
SILVER_CTE_SQL = f"""silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, product_id, add_to_cart_order
      ORDER BY {SURVIVOR_ORDER_SQL}, ingestion_timestamp ASC NULLS LAST) AS rn
    FROM bronze_events
    WHERE {RULES_SQL}
  ) WHERE rn = 1
)"""

FILTER_REQUIRED_KEYS_SQL = """SELECT * FROM bronze_events
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL"""

FILTER_POSITIVE_SQL = """SELECT * FROM bronze_events WHERE order_number > 0 AND add_to_cart_order > 0"""

FILTER_RANGES_SQL = """SELECT * FROM bronze_events
WHERE order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23"""

FILTER_DOMAIN_SQL = """SELECT * FROM bronze_events WHERE reordered IN (0, 1)"""

DEDUP_ORDER_LINES_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, product_id, add_to_cart_order
    ORDER BY {SURVIVOR_ORDER_SQL}, ingestion_timestamp ASC NULLS LAST) AS rn
  FROM bronze_events
) WHERE rn = 1"""

SILVER_REJECTS_SQL = """SELECT * FROM (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN user_id IS NULL THEN 'null_user_id'
    WHEN product_id IS NULL THEN 'null_product_id'
    WHEN NOT coalesce(order_number > 0, false) THEN 'order_number'
    WHEN NOT coalesce(order_dow BETWEEN 0 AND 6, false) THEN 'order_dow'
    WHEN NOT coalesce(order_hour_of_day BETWEEN 0 AND 23, false) THEN 'order_hour_of_day'
    WHEN NOT coalesce(add_to_cart_order > 0, false) THEN 'add_to_cart_order'
    WHEN NOT coalesce(reordered IN (0, 1), false) THEN 'reordered'
  END AS reject_reason
  FROM bronze_events
) WHERE reject_reason IS NOT NULL"""

# DuckDB SQL of the joined order events of the shop's exports.
JOINED_EVENTS_SQL = """SELECT l.order_id, o.user_id, l.product_id, o.order_number, o.order_dow,
       o.order_hour_of_day,
       CASE WHEN isnan(o.days_since_prior_order) THEN NULL ELSE o.days_since_prior_order END
         AS days_since_prior_order,
       l.add_to_cart_order, l.reordered
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id"""

CSV_BACKFILL_SILVER_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, product_id, add_to_cart_order ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
  FROM ({JOINED_EVENTS_SQL}) e
  WHERE {RULES_SQL}
) WHERE rn = 1"""
