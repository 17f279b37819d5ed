"""Named quality queries: the quality job, its figures and the quality log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.functions.clock import utc_instant
from cartflow.operators import quality
from cartflow.plans import inputs, jobs
from cartflow.plans.lake import fresh_lake
from cartflow.plans.silver import SILVER_CTE_SQL
from cartflow.schemas import INPUT_SCHEMAS, QUALITY_SCHEMA
from cartflow.sources.files import input_path, read_input, read_table


def quality_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, then the quality job; returns the six stored quality rows."""
    lake = fresh_lake(spark, "quality_refresh")
    bronze_path = input_path(tables_dir, "bronze_events")
    jobs.silver_refresh_job(spark, bronze_path, lake.silver)
    jobs.quality_refresh_job(spark, bronze_path, lake.silver, lake.quality)
    return read_table(spark, lake.quality, schema=QUALITY_SCHEMA)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver row counts and their difference."""
    return quality.layer_reconciliation(inputs.bronze(spark, tables_dir), inputs.silver(spark, tables_dir))


def null_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows missing the order, customer or product id."""
    return quality.null_key_counts(inputs.bronze(spark, tables_dir))


def quality_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SUCCESS or FAILED for a bronze-to-silver run."""
    return quality.quality_status(inputs.bronze(spark, tables_dir), inputs.silver(spark, tables_dir))


def quality_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six figures of the latest run in the quality log."""
    return quality.quality_lookup(inputs.quality_log(spark, tables_dir))


def null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the null-id counts of the latest quality run."""
    return quality.null_records(inputs.quality_log(spark, tables_dir))


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bronze rows that reached silver in the latest run."""
    return quality.quality_score(inputs.quality_log(spark, tables_dir))


def quality_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one alert record per failed run to an alerts table and return it."""
    lake = fresh_lake(spark, "quality_failure_alerts")
    alerts = quality.quality_failure_alerts(inputs.quality_log(spark, tables_dir))
    path = lake.path("quality", "failure_alerts")
    jobs.write_counted(alerts, path, "alerts")
    return read_table(spark, path)


def quality_history(spark: SparkSession, tables_dir: str, pipeline_name: str = "order_analytics",
                    created_at: str = "2026-03-31 00:00:00") -> DataFrame:
    """Check bronze, add the run to a copy of the quality log, and report all runs in it."""
    lake = fresh_lake(spark, "quality_history")
    bronze_path = input_path(tables_dir, "bronze_events")
    jobs.store_quality_rows(inputs.quality_log(spark, tables_dir), lake.quality_log)
    jobs.silver_refresh_job(spark, bronze_path, lake.silver)
    jobs.quality_refresh_job(spark, bronze_path, lake.silver, lake.quality, pipeline_name, utc_instant(created_at))
    jobs.append_quality_run(spark, lake.quality, lake.quality_log, lake.alerts)
    return quality.quality_history(jobs.read_quality_log(spark, lake.quality_log))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each input table."""
    names = ["shop_orders", "order_lines", "order_messages", "bronze_events", "quality_log"]
    return quality.table_row_counts({n: read_input(spark, tables_dir, n) for n in names if n in INPUT_SCHEMAS})


# DuckDB SQL of the bronze and silver counts of one run, as a CTE ``fig``.
FIGURES_CTE_SQL = f"""{SILVER_CTE_SQL},
fig AS (
  SELECT (SELECT count(*) FROM bronze_events)::BIGINT AS bronze_record_count,
         (SELECT count(*) FROM silver)::BIGINT AS silver_record_count,
         (SELECT count(*) FILTER (WHERE order_id IS NULL) FROM bronze_events)::BIGINT AS null_order_id_count,
         (SELECT count(*) FILTER (WHERE user_id IS NULL) FROM bronze_events)::BIGINT AS null_user_id_count,
         (SELECT count(*) FILTER (WHERE product_id IS NULL) FROM bronze_events)::BIGINT AS null_product_id_count
)"""

LAYER_RECONCILIATION_SQL = f"""WITH {FIGURES_CTE_SQL}
SELECT bronze_record_count, silver_record_count,
       bronze_record_count - silver_record_count AS duplicate_record_count FROM fig"""

NULL_KEY_COUNTS_SQL = """SELECT count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_order_id_count,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_user_id_count,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_id_count
FROM bronze_events"""

QUALITY_STATUS_SQL = f"""WITH {FIGURES_CTE_SQL}
SELECT CASE WHEN silver_record_count > 0 AND null_order_id_count = 0 THEN 'SUCCESS' ELSE 'FAILED' END
  AS quality_status FROM fig"""

# DuckDB SQL: the six figures of the latest quality run, as a CTE ``q``.
LATEST_RUN_CTE_SQL = """run AS (
  SELECT * FROM quality_log WHERE created_at = (SELECT max(created_at) FROM quality_log)
),
q AS (
  SELECT coalesce(max(metric_value) FILTER (WHERE metric_name = 'bronze_record_count'), 0)::BIGINT AS bronze_record_count,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'silver_record_count'), 0)::BIGINT AS silver_record_count,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'duplicate_record_count'), 0)::BIGINT AS duplicate_record_count,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'null_order_id_count'), 0)::BIGINT AS null_order_id_count,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'null_user_id_count'), 0)::BIGINT AS null_user_id_count,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'null_product_id_count'), 0)::BIGINT AS null_product_id_count
  FROM run
)"""

QUALITY_LOOKUP_SQL = f"""WITH {LATEST_RUN_CTE_SQL} SELECT * FROM q"""

NULL_RECORDS_SQL = f"""WITH {LATEST_RUN_CTE_SQL}
SELECT (null_order_id_count + null_user_id_count + null_product_id_count)::BIGINT AS null_records FROM q"""

QUALITY_SCORE_SQL = f"""WITH {LATEST_RUN_CTE_SQL}
SELECT CASE WHEN bronze_record_count = 0 THEN 0.0
            ELSE silver_record_count::DOUBLE / bronze_record_count END AS valid_rate,
       least(CASE WHEN bronze_record_count = 0 THEN 0.0
                  ELSE silver_record_count::DOUBLE / bronze_record_count END, 1.0) AS valid_rate_capped
FROM q"""

QUALITY_FAILURE_ALERTS_SQL = """SELECT pipeline_name, created_at,
  coalesce(max(metric_value) FILTER (WHERE metric_name = 'null_order_id_count'), 0)::BIGINT AS null_order_id_count,
  coalesce(max(metric_value) FILTER (WHERE metric_name = 'silver_record_count'), 0)::BIGINT AS silver_record_count
FROM quality_log GROUP BY pipeline_name, created_at
HAVING bool_or(quality_status = 'FAILED')"""

TABLE_ROW_COUNTS_SQL = """SELECT 'shop_orders' AS table_name, count(*)::BIGINT AS row_count FROM shop_orders
UNION ALL SELECT 'order_lines', count(*)::BIGINT FROM order_lines
UNION ALL SELECT 'order_messages', count(*)::BIGINT FROM order_messages
UNION ALL SELECT 'bronze_events', count(*)::BIGINT FROM bronze_events
UNION ALL SELECT 'quality_log', count(*)::BIGINT FROM quality_log"""

QUALITY_HISTORY_SQL = f"""WITH {FIGURES_CTE_SQL},
runs AS (
  SELECT pipeline_name, created_at,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'bronze_record_count'), 0) AS bronze_record_count,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'silver_record_count'), 0) AS silver_record_count,
         coalesce(max(metric_value) FILTER (WHERE metric_name = 'null_order_id_count'), 0)
         + coalesce(max(metric_value) FILTER (WHERE metric_name = 'null_user_id_count'), 0)
         + coalesce(max(metric_value) FILTER (WHERE metric_name = 'null_product_id_count'), 0) AS null_records,
         CASE WHEN bool_or(quality_status = 'FAILED') THEN 'FAILED' ELSE 'SUCCESS' END AS quality_status
  FROM quality_log WHERE NOT (pipeline_name = 'order_analytics' AND created_at = '2026-03-31 00:00:00')
  GROUP BY 1, 2
  UNION ALL
  SELECT 'order_analytics', '2026-03-31 00:00:00', bronze_record_count, silver_record_count,
         null_order_id_count + null_user_id_count + null_product_id_count,
         CASE WHEN silver_record_count > 0 AND null_order_id_count = 0 THEN 'SUCCESS' ELSE 'FAILED' END FROM fig),
rated AS (SELECT *, CASE WHEN bronze_record_count = 0 THEN 0.0::DOUBLE
                         ELSE silver_record_count::DOUBLE / bronze_record_count END AS valid_rate FROM runs)
SELECT pipeline_name, created_at, bronze_record_count, silver_record_count, null_records, valid_rate, quality_status,
       valid_rate - lag(valid_rate) OVER (PARTITION BY pipeline_name ORDER BY created_at) AS valid_rate_change
FROM rated"""
