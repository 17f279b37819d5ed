"""Named layer queries: validation report, schemas, samples, export, nightly run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.operators import cleaning, quality
from cartflow.plans import jobs
from cartflow.plans.lake import Lake, fresh_lake
from cartflow.plans.silver import SILVER_CTE_SQL
from cartflow.schemas import BRONZE_SCHEMA
from cartflow.sources.files import input_path, read_table


def _lake(spark: SparkSession, tables_dir: str, job: str) -> Lake:
    """A fresh lake whose bronze table is the bronze input table."""
    return fresh_lake(spark, job, bronze_source=input_path(tables_dir, "bronze_events"))


def _built_lake(spark: SparkSession, tables_dir: str, job: str) -> Lake:
    lake = _lake(spark, tables_dir, job)
    jobs.silver_refresh_job(spark, lake.bronze, lake.silver)
    jobs.gold_refresh_job(spark, lake.silver, lake.gold_paths())
    return lake


def layer_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every layer, then read each back and report rows and columns."""
    lake = _built_lake(spark, tables_dir, "layer_validation_report")
    return jobs.validate_layers(spark, jobs.layer_paths(lake))


def layer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and positions of the five layer tables as the jobs write them.

    The plans of the jobs tell; nothing is read or written.
    """
    bronze = read_table(spark, input_path(tables_dir, "bronze_events"), schema=BRONZE_SCHEMA)
    silver = cleaning.silver_orders(bronze)
    return quality.layer_schema(spark, {"bronze_orders": bronze, "silver_orders": silver, **jobs.gold_tables(silver)})


def layer_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` bronze rows in a fixed order."""
    return quality.layer_sample(read_table(spark, input_path(tables_dir, "bronze_events"),
                                           schema=BRONZE_SCHEMA), n)


def gold_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build gold and quality, export all four as CSV folders, count what was written.

    The counts are read back from the exported CSV files themselves.
    """
    lake = _built_lake(spark, tables_dir, "gold_csv_export")
    jobs.quality_refresh_job(spark, lake.bronze, lake.silver, lake.quality)
    jobs.export_job(spark, jobs.export_tables(lake), lake.exports)
    parts = [
        spark.read.option("header", "true").csv(f"{lake.exports}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("export_name"), "row_count")
        for name in jobs.export_tables(lake)
    ]
    return reduce(DataFrame.unionByName, parts)


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run silver, gold, quality and export in order; return metric names and values."""
    lake = _lake(spark, tables_dir, "nightly_refresh")
    written = jobs.nightly_refresh(spark, lake)
    return written.select("metric_name", "metric_value")


LAYER_VALIDATION_REPORT_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT 'bronze_orders' AS table_name, count(*)::BIGINT AS row_count, 10 AS column_count FROM bronze_events
UNION ALL SELECT 'silver_orders', count(*)::BIGINT, 11 FROM silver
UNION ALL SELECT 'product_metrics', count(DISTINCT product_id)::BIGINT, 6 FROM silver
UNION ALL SELECT 'customer_metrics', count(DISTINCT user_id)::BIGINT, 6 FROM silver
UNION ALL SELECT 'hourly_metrics', count(DISTINCT order_hour_of_day)::BIGINT, 6 FROM silver"""

LAYER_SAMPLE_SQL = """SELECT * FROM bronze_events
ORDER BY order_id ASC NULLS FIRST, add_to_cart_order ASC NULLS FIRST, product_id ASC NULLS FIRST,
         user_id ASC NULLS FIRST, order_number ASC NULLS FIRST, order_dow ASC NULLS FIRST,
         order_hour_of_day ASC NULLS FIRST, days_since_prior_order ASC NULLS FIRST,
         reordered ASC NULLS FIRST, ingestion_timestamp ASC NULLS FIRST
LIMIT 5"""

GOLD_CSV_EXPORT_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT 'product_metrics' AS export_name, count(DISTINCT product_id)::BIGINT AS row_count FROM silver
UNION ALL SELECT 'customer_metrics', count(DISTINCT user_id)::BIGINT FROM silver
UNION ALL SELECT 'hourly_metrics', count(DISTINCT order_hour_of_day)::BIGINT FROM silver
UNION ALL SELECT 'pipeline_quality_metrics', 6::BIGINT"""

NIGHTLY_REFRESH_SQL = f"""WITH {SILVER_CTE_SQL},
b AS (SELECT count(*)::BIGINT AS n,
             count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS no,
             count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS nu,
             count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS np FROM bronze_events),
s AS (SELECT count(*)::BIGINT AS n FROM silver)
SELECT 'bronze_record_count' AS metric_name, b.n AS metric_value FROM b
UNION ALL SELECT 'silver_record_count', s.n FROM s
UNION ALL SELECT 'duplicate_record_count', b.n - s.n FROM b, s
UNION ALL SELECT 'null_order_id_count', b.no FROM b
UNION ALL SELECT 'null_user_id_count', b.nu FROM b
UNION ALL SELECT 'null_product_id_count', b.np FROM b"""
