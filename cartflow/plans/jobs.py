"""Batch jobs of the pipeline over stored tables.

Each job reads its inputs by path and overwrites its outputs. Row counts are
gathered with ``DataFrame.observe`` during the write itself, so reporting a
count never scans or recomputes a table a second time.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from cartflow.config import DEFAULT_PIPELINE_NAME, SILVER_BUCKETS
from cartflow.operators import cleaning, events, metrics, quality, reports
from cartflow.plans import incremental
from cartflow.schemas import (
    BRONZE_SCHEMA, CUSTOMER_METRICS_SCHEMA, HOURLY_METRICS_SCHEMA, ORDER_LINES_SCHEMA, ORDERS_SCHEMA,
    PRODUCT_METRICS_SCHEMA, QUALITY_SCHEMA, SILVER_SCHEMA,
)
from cartflow.session import dealt
from cartflow.sources.files import (
    csv_export, overwrite_table, path_exists, publish_table, read_table, remove_own,
)
from cartflow.sources.topic import publish_records, stream_topic
from cartflow.streaming.ingest import drain, start_bronze_ingest
from cartflow.streaming.sinks import batch_writer

log = logging.getLogger("cartflow")


def write_counted(df: DataFrame, path: str, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written."""
    obs = Observation(name)
    overwrite_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt, partition_by)
    return int(obs.get["rows"])


def silver_refresh_job(spark: SparkSession, bronze_path: str, silver_path: str,
                       clock: Column | None = None, fmt: str = "parquet",
                       partition_by: list[str] | None = None) -> int:
    """Validate and deduplicate bronze into silver; returns the silver row count.

    ``partition_by`` (for instance ``["order_hour_of_day"]``) lays silver out
    so later reads that filter on those columns skip whole folders.
    """
    bronze = read_table(spark, bronze_path, fmt, schema=BRONZE_SCHEMA)
    rows = write_counted(cleaning.silver_orders(bronze, clock), silver_path, "silver", fmt, partition_by)
    log.info("silver rows: %d", rows)
    return rows


def silver_incremental_job(spark: SparkSession, bronze_path: str, silver_path: str,
                           clock: Column | None = None, fmt: str = "parquet",
                           gold_paths: dict[str, str] | None = None, report_path: str | None = None,
                           order_buckets: int = SILVER_BUCKETS) -> int:
    """Bring silver, and gold if asked, up to date with what was appended to bronze since the last run.

    Bronze is read as a stream whose checkpoint beside silver
    (``<silver>.merged``) remembers the files already merged, so late rows
    count whatever their ingestion time. Merging files again changes nothing.
    The first run, and one after a run that stopped midway, builds silver (in
    ``order_buckets`` folders) and gold from all of bronze; later ones rewrite
    only what changed. The gold rows that changed are stored at
    ``report_path``. Returns silver rows.
    """
    mark = incremental.UpdateMark(spark, silver_path)

    def rebuild() -> None:
        mark.set(True)
        bronze = read_table(spark, bronze_path, fmt, schema=BRONZE_SCHEMA)
        incremental.write_bucketed_silver(bronze, silver_path, order_buckets, clock)
        if gold_paths:
            gold_refresh_job(spark, silver_path, gold_paths, fmt)
        mark.set(False)

    def in_place() -> bool:
        paths = [silver_path, *(gold_paths or {}).values()]
        return (all(path_exists(spark, p) for p in paths) and not mark.is_set()
                and incremental.bucket_column(read_table(spark, silver_path)) is not None)

    def merge(batch: DataFrame, _: int) -> None:
        if fmt == "delta" and path_exists(spark, silver_path):
            silver_merge_job(spark, silver_path, batch, clock, fmt)
        elif fmt == "delta":
            write_counted(cleaning.silver_orders(batch, clock), silver_path, "silver", fmt)
        elif not in_place():
            rebuild()
        else:
            mark.set(True)
            with incremental.work_folder(spark) as folder:
                change = incremental.merge_changes(spark, silver_path, batch, folder, clock)
                if change and gold_paths:
                    report = report_path or f"{silver_path}.gold_changes"
                    incremental.update_gold(spark, silver_path, gold_paths, *change, report, folder)
            mark.set(False)

    if fmt != "delta" and mark.is_set():
        rebuild()
    reader = spark.readStream.format(fmt)
    bronze = (reader if fmt == "delta" else reader.schema(BRONZE_SCHEMA)).load(bronze_path)
    (bronze.select(*BRONZE_SCHEMA.fieldNames()).writeStream.foreachBatch(merge)
     .option("checkpointLocation", f"{silver_path.rstrip('/')}.merged")
     .trigger(availableNow=True).start().awaitTermination())
    if fmt == "delta":
        if not path_exists(spark, silver_path):
            silver_refresh_job(spark, bronze_path, silver_path, clock, fmt)
        if gold_paths:
            gold_refresh_job(spark, silver_path, gold_paths, fmt)
    elif not in_place():
        rebuild()
    return read_table(spark, silver_path, fmt).count()


def silver_rejects_job(spark: SparkSession, bronze_path: str, rejects_path: str,
                       fmt: str = "parquet") -> int:
    """Write the bronze rows silver refuses, with their reason, to a quarantine table."""
    bronze = read_table(spark, bronze_path, fmt, schema=BRONZE_SCHEMA)
    return write_counted(cleaning.silver_rejects(bronze), rejects_path, "rejects", fmt)


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables of a stored silver table.

    Distinct counts hold a row for each counted value, several times those of
    the file that a task reads, so lines are dealt to more tasks first.
    """
    silver = dealt(silver, "order_id")
    return {
        "product_metrics": metrics.product_metrics(silver),
        "customer_metrics": metrics.customer_metrics(silver),
        # At most 24 rows: one sorted file keeps the hour order on read.
        "hourly_metrics": metrics.hourly_metrics(silver).orderBy("order_hour_of_day").coalesce(1),
    }


def publish_gold_job(spark: SparkSession, silver_path: str, root: str, database: str = "default",
                     fmt: str = "parquet") -> dict[str, str]:
    """Rebuild gold as catalog tables that readers see change at once; returns the folder of each table.

    Every run writes new folders under ``root``; those of earlier runs stay for
    readers that are still at work, until the lake's retention removes them.
    """
    silver = read_table(spark, silver_path, fmt, schema=SILVER_SCHEMA)
    return {name: publish_table(df, f"{database}.{name}", root, fmt) for name, df in gold_tables(silver).items()}


def gold_refresh_job(spark: SparkSession, silver_path: str, gold_paths: dict[str, str],
                     fmt: str = "parquet") -> dict[str, int]:
    """Rebuild and overwrite the three gold tables; returns rows per table."""
    silver = read_table(spark, silver_path, fmt, schema=SILVER_SCHEMA)
    return {
        name: write_counted(df, gold_paths[name], name, fmt)
        for name, df in gold_tables(silver).items()
    }


def quality_refresh_job(spark: SparkSession, bronze_path: str, silver_path: str,
                        quality_path: str, pipeline_name: str = DEFAULT_PIPELINE_NAME,
                        clock: Column | None = None, fmt: str = "parquet",
                        counts_path: str | None = None) -> str:
    """Count, judge and overwrite the quality table; returns the verdict.

    A FAILED verdict is recorded in the table and returned, never raised. With
    ``counts_path`` only bronze files that are not in its counts yet are read.
    """
    silver = read_table(spark, silver_path, fmt, schema=SILVER_SCHEMA)
    if counts_path:
        counts = count_new_bronze(spark, bronze_path, counts_path, fmt)
    else:
        counts = quality.bronze_counts(read_table(spark, bronze_path, fmt, schema=BRONZE_SCHEMA))
    rows = quality.metric_rows(quality.figures_from_counts(counts, silver), pipeline_name, clock).coalesce(1)
    obs = Observation("quality")
    overwrite_table(rows.observe(obs, F.max("quality_status").alias("status")), quality_path, fmt)
    return obs.get["status"]


def count_new_bronze(spark: SparkSession, bronze_path: str, counts_path: str, fmt: str = "parquet") -> DataFrame:
    """Row and null-id counts of all of bronze, reading only what was appended since the last call.

    Bronze is read as a stream whose checkpoint (``<counts_path>.counted``)
    remembers the files already counted. Each batch stores its counts in a
    folder of its own, which a repeated batch replaces, so the sums stay exact
    after a restart.
    """
    store = batch_writer(counts_path)
    reader = spark.readStream.format(fmt)
    bronze = (reader if fmt == "delta" else reader.schema(BRONZE_SCHEMA)).load(bronze_path)
    (bronze.writeStream.foreachBatch(lambda batch, number: store(quality.bronze_counts(batch), number))
     .option("checkpointLocation", f"{counts_path.rstrip('/')}.counted")
     .trigger(availableNow=True).start().awaitTermination())
    nothing = quality.bronze_counts(spark.createDataFrame([], BRONZE_SCHEMA))
    if not path_exists(spark, counts_path):
        return nothing
    stored = spark.read.schema(nothing.schema).parquet(counts_path)
    return stored.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in nothing.columns))


def store_quality_rows(rows: DataFrame, log_path: str) -> None:
    """Write quality rows into the run log, replacing the months that they belong to."""
    (rows.withColumn("created_month", F.substring("created_at", 1, 7)).repartition("created_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("created_month").parquet(log_path))


def read_quality_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The quality rows of all logged runs, with the month that they are stored by."""
    stored = T.StructType([*QUALITY_SCHEMA.fields, T.StructField("created_month", T.StringType())])
    return spark.read.schema(stored).parquet(log_path)


def append_quality_run(spark: SparkSession, quality_path: str, log_path: str, alert_path: str,
                       fmt: str = "parquet") -> int:
    """Add the run in the current quality table to the log; returns its alerts, 1 if it failed, else 0.

    Rows that the log already holds for this run are replaced, so a rerun
    changes nothing. Only the run's month is rewritten. The alert table is
    overwritten with the run's alert, or emptied.
    """
    run = read_table(spark, quality_path, fmt, schema=QUALITY_SCHEMA)
    rows = run
    if path_exists(spark, log_path):
        this = run.select("pipeline_name", "created_at").first()
        month = read_quality_log(spark, log_path).where(F.col("created_month") == this["created_at"][:7])
        same = (F.col("pipeline_name") == this["pipeline_name"]) & (F.col("created_at") == this["created_at"])
        rows = month.where(~same).drop("created_month").unionByName(run)
    store_quality_rows(rows, log_path)
    alerts = write_counted(quality.quality_failure_alerts(run), alert_path, "alert", fmt)
    if alerts:
        log.warning("quality run failed; see %s", alert_path)
    return alerts


def export_job(spark: SparkSession, tables: dict[str, str], export_root: str,
               fmt: str = "parquet", single_file: bool = False) -> dict[str, int]:
    """Write each table as a CSV folder ``<export_root>/<name>`` with a header.

    ``single_file`` asks for one CSV part per folder, which one task writes;
    by default every task writes its own part, so a large table exports in
    parallel.
    """
    counts = {}
    for name, path in tables.items():
        obs = Observation(f"export_{name}")
        df = read_table(spark, path, fmt).observe(obs, F.count(F.lit(1)).alias("rows"))
        csv_export(df, f"{export_root.rstrip('/')}/{name}", single_file=single_file)
        counts[name] = int(obs.get["rows"])
    return counts


def export_tables(lake) -> dict[str, str]:
    """Export names and source paths of the gold and quality tables of a lake."""
    return {
        "product_metrics": lake.product_metrics,
        "customer_metrics": lake.customer_metrics,
        "hourly_metrics": lake.hourly_metrics,
        "pipeline_quality_metrics": lake.quality,
    }


def nightly_refresh(spark: SparkSession, lake, pipeline_name: str = DEFAULT_PIPELINE_NAME,
                    clock: Column | None = None, fmt: str = "parquet",
                    incremental: bool = False, single_file_exports: bool = False) -> DataFrame:
    """Silver, gold, quality and export in order over the lake's bronze table.

    Each step reads what the step before wrote. With ``incremental`` silver
    and gold take in only the bronze rows appended since the last run instead
    of being rebuilt, and quality counts only those. Returns the quality rows the run wrote, as stored.
    """
    if incremental:
        silver_incremental_job(spark, lake.bronze, lake.silver, clock, fmt, lake.gold_paths(), lake.gold_changes)
    else:
        silver_refresh_job(spark, lake.bronze, lake.silver, clock, fmt)
        gold_refresh_job(spark, lake.silver, lake.gold_paths(), fmt)
    quality_refresh_job(spark, lake.bronze, lake.silver, lake.quality, pipeline_name, clock, fmt,
                        lake.bronze_counts if incremental else None)
    append_quality_run(spark, lake.quality, lake.quality_log, lake.alerts, fmt)
    export_job(spark, export_tables(lake), lake.exports, fmt, single_file_exports)
    return read_table(spark, lake.quality, fmt, schema=QUALITY_SCHEMA)


def validate_layers(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet",
                    sample_rows: int = 5) -> DataFrame:
    """Read each layer table, log its schema and sample, and profile it.

    Raises if a table cannot be read. Returns one row per table with its row
    and column count.
    """
    tables = {}
    for name, path in paths.items():
        df = read_table(spark, path, fmt)
        tables[name] = df
        log.info("%s schema: %s", name, df.schema.simpleString())
        for row in quality.layer_sample(df, sample_rows).collect():
            log.info("%s sample: %s", name, row)
    return quality.layer_profile(tables)


def layer_paths(lake) -> dict[str, str]:
    """The five layer tables of a lake, by their reported names."""
    return {
        "bronze_orders": lake.bronze,
        "silver_orders": lake.silver,
        "product_metrics": lake.product_metrics,
        "customer_metrics": lake.customer_metrics,
        "hourly_metrics": lake.hourly_metrics,
    }


def read_exports(spark: SparkSession, orders_path: str, lines_path: str,
                 fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """The shop's order-header and order-line exports, with declared schemas.

    CSV exports are read with their header checked against the schema.
    """
    if fmt == "csv":
        from cartflow.sources.files import csv_scan
        return csv_scan(spark, orders_path, ORDERS_SCHEMA), csv_scan(spark, lines_path, ORDER_LINES_SCHEMA)
    return (read_table(spark, orders_path, fmt, schema=ORDERS_SCHEMA),
            read_table(spark, lines_path, fmt, schema=ORDER_LINES_SCHEMA))


def replay_job(spark: SparkSession, orders_path: str, lines_path: str, topic_path: str | None,
               limit: int | None = None, input_fmt: str = "parquet",
               topic_fmt: str = "parquet", topic: str | None = None, **topic_options: str) -> DataFrame:
    """Publish joined order events to the topic, keyed by order id.

    Returns the published ``key``/``value`` records as text. The events are
    all published unless ``limit`` asks for the first so many in replay order.
    """
    orders, lines = read_exports(spark, orders_path, lines_path, input_fmt)
    joined = events.first_joined_events(lines, orders, limit)
    records = events.encode_order_events(joined)
    publish_records(records, topic_path, topic_fmt, topic, **topic_options)
    return records


def csv_backfill_job(spark: SparkSession, orders_path: str, lines_path: str, silver_path: str,
                     input_fmt: str = "parquet", fmt: str = "parquet") -> int:
    """Build silver straight from the shop's exports, skipping the topic.

    The joined events pass the silver rules and deduplication; there is no
    ingestion time, so the survivor order ends at the reorder flag.
    """
    orders, lines = read_exports(spark, orders_path, lines_path, input_fmt)
    silver = cleaning.silver_set(events.join_order_lines(lines, orders))
    return write_counted(silver, silver_path, "backfill", fmt)


def silver_merge_job(spark: SparkSession, silver_path: str, incoming_bronze: DataFrame,
                     clock: Column | None = None, fmt: str = "parquet") -> int:
    """Merge late bronze rows into the stored silver table at ``silver_path``.

    Silver that lies in order buckets has only the changed ones rewritten.
    Otherwise the merged table is written next to silver first, because a Parquet
    folder cannot be overwritten while it is read; it then replaces the
    stored table and the staging copy is removed. If an earlier run stopped
    while replacing silver (a complete staging copy, a silver folder without
    its success marker), that replacement is finished first. With
    ``fmt="delta"`` a ``MERGE INTO`` replaces only beaten rows in place.
    Returns the silver rows.
    """
    if fmt == "delta":
        # The table format merges in place: only files holding replaced
        # lines are rewritten.
        view = f"silver_candidates_{abs(hash(silver_path)) % 10**8}"
        cleaning.merge_candidates(incoming_bronze, clock).createOrReplaceTempView(view)
        spark.sql(cleaning.merge_statement(f"delta.`{silver_path}`", view))
        return read_table(spark, silver_path, fmt).count()
    if path_exists(spark, silver_path) and incremental.bucket_column(read_table(spark, silver_path)):
        with incremental.work_folder(spark) as folder:
            incremental.merge_changes(spark, silver_path, incoming_bronze, folder, clock)
        return read_table(spark, silver_path).count()
    staging = f"{silver_path.rstrip('/')}.merging"
    if fmt == "parquet" and path_exists(spark, f"{staging}/_SUCCESS") \
            and not path_exists(spark, f"{silver_path}/_SUCCESS"):
        write_counted(read_table(spark, staging, fmt, schema=SILVER_SCHEMA), silver_path, "restore", fmt)
    stored = read_table(spark, silver_path, fmt, schema=SILVER_SCHEMA)
    write_counted(cleaning.merge_into_silver(stored, incoming_bronze, clock), staging, "merge", fmt)
    rows = write_counted(read_table(spark, staging, fmt, schema=SILVER_SCHEMA), silver_path, "merged", fmt)
    remove_own(spark, staging)
    return rows


def dashboard_job(spark: SparkSession, lake, fmt: str = "parquet") -> DataFrame:
    """The dashboard's figures from the lake's stored gold and quality tables; reads no other layer."""
    gold = lake.gold_paths()
    return reports.dashboard(
        read_table(spark, gold["product_metrics"], fmt, schema=PRODUCT_METRICS_SCHEMA),
        read_table(spark, gold["customer_metrics"], fmt, schema=CUSTOMER_METRICS_SCHEMA),
        read_table(spark, gold["hourly_metrics"], fmt, schema=HOURLY_METRICS_SCHEMA),
        read_table(spark, lake.quality, fmt, schema=QUALITY_SCHEMA))


def first_full_run(spark: SparkSession, orders_path: str, lines_path: str, lake,
                   input_fmt: str = "parquet") -> DataFrame:
    """Fill an empty lake from the order exports: topic, bronze, silver, gold and quality.

    Returns one row per stored stage: its rows, and the order lines that they
    stand for.
    """
    replay_job(spark, orders_path, lines_path, lake.topic, input_fmt=input_fmt)
    drain(start_bronze_ingest(stream_topic(spark, lake.topic), lake.bronze, lake.checkpoint("bronze_orders"),
                              available_now=True))
    silver_refresh_job(spark, lake.bronze, lake.silver)
    gold_refresh_job(spark, lake.silver, lake.gold_paths())
    quality_refresh_job(spark, lake.bronze, lake.silver, lake.quality)
    return stage_counts(spark, {"topic": lake.topic, "bronze": lake.bronze, "silver": lake.silver, **lake.gold_paths()})


def stage_counts(spark: SparkSession, stages: dict[str, str]) -> DataFrame:
    """Rows of each stored table, and the order lines that they stand for."""
    gold_lines = {"product_metrics": "total_product_events", "customer_metrics": "total_products",
                  "hourly_metrics": "total_products"}
    return reduce(DataFrame.unionByName, [
        read_table(spark, path).agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(gold_lines[stage]) if stage in gold_lines else F.count("*"), F.lit(0)).alias("line_count"))
        .select(F.lit(stage).alias("stage"), "row_count", "line_count")
        for stage, path in stages.items()])
