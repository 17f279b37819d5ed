"""Data-quality metrics, the run verdict, the quality log and layer profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.config import PIPELINE_LAYER, QUALITY_METRICS, STATUS_FAILED, STATUS_SUCCESS
from cartflow.functions.clock import format_run_time, run_clock
from cartflow.functions.ratios import safe_ratio

NULL_KEY_COLUMNS = ["order_id", "user_id", "product_id"]


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def bronze_counts(bronze: DataFrame) -> DataFrame:
    """Row count and null-id counts of bronze in a single pass of the scan."""
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_record_count"),
        *[_count_if(F.col(c).isNull()).alias(f"null_{c}_count") for c in NULL_KEY_COLUMNS],
    )


def null_key_counts(bronze: DataFrame) -> DataFrame:
    """Rows missing the order, customer or product id; a row may count thrice."""
    return bronze_counts(bronze).drop("bronze_record_count")


def layer_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze and silver row counts and their difference.

    The difference is named ``duplicate_record_count`` but counts every row
    silver removed, invalid rows included.
    """
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_record_count"))
    s = silver.agg(F.count(F.lit(1)).alias("silver_record_count"))
    return b.crossJoin(s).withColumn(
        "duplicate_record_count", F.col("bronze_record_count") - F.col("silver_record_count")
    )


def status_expr(silver_rows: Column, null_order_ids: Column) -> Column:
    """SUCCESS when silver has rows and bronze no null order id, else FAILED."""
    return F.when((silver_rows > 0) & (null_order_ids == 0), F.lit(STATUS_SUCCESS)).otherwise(
        F.lit(STATUS_FAILED)
    )


def run_figures(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row with the six quality figures and the verdict."""
    return figures_from_counts(bronze_counts(bronze), silver)


def figures_from_counts(b: DataFrame, silver: DataFrame) -> DataFrame:
    """The figures of a run whose bronze counts (as of ``bronze_counts``) are known."""
    s = silver.agg(F.count(F.lit(1)).alias("silver_record_count"))
    return b.crossJoin(s).select(
        "bronze_record_count", "silver_record_count",
        (F.col("bronze_record_count") - F.col("silver_record_count")).alias("duplicate_record_count"),
        "null_order_id_count", "null_user_id_count", "null_product_id_count",
        status_expr(F.col("silver_record_count"), F.col("null_order_id_count")).alias("quality_status"),
    )


def quality_status(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """The pass or fail verdict of a bronze-to-silver run; never raises."""
    return run_figures(bronze, silver).select("quality_status")


def quality_metrics(bronze: DataFrame, silver: DataFrame, pipeline_name: str,
                    clock: Column | None = None) -> DataFrame:
    """The six metrics as name/value rows stamped with pipeline, layer, status and time."""
    return metric_rows(run_figures(bronze, silver), pipeline_name, clock)


def metric_rows(figures: DataFrame, pipeline_name: str, clock: Column | None = None) -> DataFrame:
    """The figures of one run as name/value rows."""
    rows = figures.unpivot(
        ["quality_status"], QUALITY_METRICS, "metric_name", "metric_value"
    )
    return rows.select(
        "metric_name",
        F.col("metric_value").cast("long").alias("metric_value"),
        F.lit(pipeline_name).alias("pipeline_name"),
        F.lit(PIPELINE_LAYER).alias("pipeline_layer"),
        "quality_status",
        format_run_time(run_clock(clock)).alias("created_at"),
    )


def latest_run(quality_log: DataFrame) -> DataFrame:
    """Rows of the latest quality run: those with the greatest ``created_at``.

    The text form sorts as time does. The maximum is a one-row aggregate that
    the join broadcasts, so the log is scanned without a shuffle.
    """
    latest = quality_log.agg(F.max("created_at").alias("created_at"))
    return quality_log.join(F.broadcast(latest), "created_at", "left_semi")


def quality_lookup(quality_log: DataFrame) -> DataFrame:
    """The six figures of the latest run as bigint columns; absent ones read 0.

    A metric named twice in that run reads as its largest value.
    """
    run = latest_run(quality_log)
    return run.agg(
        *[
            F.coalesce(F.max(F.when(F.col("metric_name") == m, F.col("metric_value"))), F.lit(0))
            .cast("long").alias(m)
            for m in QUALITY_METRICS
        ]
    )


def null_records(quality_log: DataFrame) -> DataFrame:
    """Sum of the three null-id counts of the latest run (cells, not rows)."""
    q = quality_lookup(quality_log)
    return q.select(
        (F.col("null_order_id_count") + F.col("null_user_id_count") + F.col("null_product_id_count"))
        .alias("null_records")
    )


def quality_score(quality_log: DataFrame) -> DataFrame:
    """Share of bronze rows that reached silver in the latest run, and a capped copy."""
    q = quality_lookup(quality_log)
    rate = safe_ratio(F.col("silver_record_count"), F.col("bronze_record_count"))
    return q.select(rate.alias("valid_rate")).withColumn(
        "valid_rate_capped", F.least(F.col("valid_rate"), F.lit(1.0))
    )


def _largest(metric: str) -> Column:
    """The largest value that a run holds under a metric's name, 0 if it has none."""
    return F.coalesce(
        F.max(F.when(F.col("metric_name") == metric, F.col("metric_value"))), F.lit(0)
    ).cast("long")


def quality_failure_alerts(quality_log: DataFrame) -> DataFrame:
    """One alert per failed run with the figures that explain the failure.

    A run is the rows sharing ``pipeline_name`` and ``created_at``; it failed
    when any of its rows says FAILED. Exact repeats change nothing.
    """
    runs = quality_log.groupBy("pipeline_name", "created_at").agg(
        F.max((F.col("quality_status") == STATUS_FAILED).cast("int")).alias("_failed"),
        _largest("null_order_id_count").alias("null_order_id_count"),
        _largest("silver_record_count").alias("silver_record_count"),
    )
    return runs.where(F.col("_failed") == 1).drop("_failed")


def quality_history(quality_log: DataFrame) -> DataFrame:
    """One row per run of the log: its figures, verdict, and the change of its valid rate.

    The change is against the run before it of the same pipeline, null for the
    first. The window orders runs, not log rows, so it stays small.
    """
    runs = quality_log.groupBy("pipeline_name", "created_at").agg(
        _largest("bronze_record_count").alias("bronze_record_count"),
        _largest("silver_record_count").alias("silver_record_count"),
        sum((_largest(f"null_{c}_count") for c in NULL_KEY_COLUMNS), F.lit(0).cast("long")).alias("null_records"),
        F.max((F.col("quality_status") == STATUS_FAILED).cast("int")).alias("failed"),
    )
    rated = runs.withColumn("valid_rate", safe_ratio(F.col("silver_record_count"), F.col("bronze_record_count")))
    earlier = F.lag("valid_rate").over(Window.partitionBy("pipeline_name").orderBy("created_at"))
    return rated.select(
        "pipeline_name", "created_at", "bronze_record_count", "silver_record_count", "null_records", "valid_rate",
        F.when(F.col("failed") == 1, STATUS_FAILED).otherwise(STATUS_SUCCESS).alias("quality_status"),
        (F.col("valid_rate") - earlier).alias("valid_rate_change"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ])


def layer_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each layer table."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ])


def layer_schema(spark, tables: dict[str, object]) -> DataFrame:
    """Column name, simple type name, position and nullability per layer table.

    ``tables`` maps a name to a DataFrame or a ``StructType``; only schemas
    are read, so no data is scanned.
    """
    rows = []
    for name, table in tables.items():
        schema = table.schema if isinstance(table, DataFrame) else table
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.nullable))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


# Sort order of the eyeball sample of a layer table.
SAMPLE_ORDER = [
    "order_id", "add_to_cart_order", "product_id", "user_id", "order_number", "order_dow",
    "order_hour_of_day", "days_since_prior_order", "reordered", "ingestion_timestamp",
]


def layer_sample(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order, planned as a top-k."""
    cols = [c for c in (order_by or SAMPLE_ORDER) if c in df.columns]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
