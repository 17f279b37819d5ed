"""Named streaming queries over the event topic.

The topic is read as a stream of record files selected with
``pathGlobFilter`` from the input folder (a Kafka topic works the same way
through ``stream_topic(fmt="kafka", ...)``). Each query runs its stream
until everything available is processed, stops it, and returns the table the
stream maintained. Ingestion runs on its 10-second
processing-time trigger; the live tables drain with the ``availableNow``
trigger, which processes the backlog in as many batches as it takes and
ends.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from cartflow.operators import metrics
from cartflow.operators.anomaly import flag_unusual_minutes
from cartflow.operators import topic_health as health
from cartflow.plans.lake import fresh_lake
from cartflow.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, RECORD_LOG_SCHEMA
from cartflow.sources.files import input_path, is_folder, path_exists, read_input, read_table
from cartflow.sources.topic import stream_topic
from cartflow.streaming import monitor, silver
from cartflow.streaming.ingest import drain, start_bronze_ingest
from cartflow.streaming.sinks import read_latest

log = logging.getLogger("cartflow")


def topic_stream(spark: SparkSession, tables_dir: str, name: str = "order_messages",
                 schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """A record table of the input folder as a stream, be it one file or a folder of part files."""
    path = input_path(tables_dir, name)
    if is_folder(spark, path):
        return stream_topic(spark, path, schema=schema)
    return stream_topic(spark, tables_dir, schema=schema, pathGlobFilter=f"{name}.parquet")


def bronze_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into an append-only bronze table; return the table."""
    lake = fresh_lake(spark, "bronze_stream_ingest")
    drain(start_bronze_ingest(topic_stream(spark, tables_dir), lake.bronze,
                              lake.checkpoint("bronze_orders")))
    return read_table(spark, lake.bronze, schema=BRONZE_SCHEMA)


def stream_silver_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming silver with dedup state in the checkpoint; return its rows."""
    lake = fresh_lake(spark, "stream_silver_dedup")
    drain(silver.start_stream_silver(topic_stream(spark, tables_dir), lake.silver,
                                     lake.checkpoint("silver_orders"), available_now=True))
    return silver.read_stream_silver(spark, lake.silver)


def _derived_stream(spark: SparkSession, tables_dir: str, job: str, build,
                    min_interval_seconds: float = 0.0) -> DataFrame:
    lake = fresh_lake(spark, job)
    table = lake.path("live", job)
    refresh = silver.derived_refresher(lake.silver, table, build, min_interval_seconds)
    drain(silver.start_stream_silver(topic_stream(spark, tables_dir), lake.silver,
                                     lake.checkpoint("silver_orders"), available_now=True,
                                     after_batch=refresh))
    if not path_exists(spark, lake.silver):
        # No batch ran (the topic had no records): build from the empty silver.
        return build(silver.read_stream_silver(spark, lake.silver))
    if min_interval_seconds > 0:
        refresh(spark, force=True)
    return read_table(spark, table)


def stream_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-product lines and reorders, refreshed after every batch."""
    return _derived_stream(spark, tables_dir, "stream_product_counts", silver.product_counts)


def stream_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly metrics with exact distinct counts, refreshed after every batch."""
    out = _derived_stream(spark, tables_dir, "stream_hourly_metrics", metrics.hourly_metrics)
    return out.orderBy("order_hour_of_day")


QUALITY_COUNTS_SCHEMA = T.StructType([
    T.StructField("bronze_record_count", T.LongType()),
    T.StructField("null_order_id_count", T.LongType()),
    T.StructField("null_user_id_count", T.LongType()),
    T.StructField("null_product_id_count", T.LongType()),
])

MESSAGE_RATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("records", T.LongType()),
    T.StructField("value_bytes", T.LongType()),
])


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running record and null-id counts of the topic stream."""
    lake = fresh_lake(spark, "stream_quality_counts")
    table = lake.path("live", "quality_counts")
    drain(monitor.start_update_stream(monitor.quality_counts(topic_stream(spark, tables_dir)),
                                      table, lake.checkpoint("quality_counts"), available_now=True))
    if not path_exists(spark, table):
        # No batch ran: the counts of the (empty) record set, as one row of zeros.
        return monitor.quality_counts(read_input(spark, tables_dir, "order_messages"))
    return read_latest(spark, table, [], QUALITY_COUNTS_SCHEMA)


def message_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and value bytes per minute of broker time, late records included."""
    lake = fresh_lake(spark, "message_rate_per_minute")
    table = lake.path("live", "message_rate")
    drain(monitor.start_update_stream(monitor.message_rate(topic_stream(spark, tables_dir)),
                                      table, lake.checkpoint("message_rate"), available_now=True))
    return read_latest(spark, table, ["window_start"], MESSAGE_RATE_SCHEMA)


def order_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute topic volume scored against its hour-of-day baseline.

    After every batch of the throughput stream the minutes are re-scored into
    a flags table (one row per minute with records, so the work grows with
    time, not volume); unusual minutes carry ``is_unusual``.
    """
    lake = fresh_lake(spark, "order_anomaly_detection")
    rates, flags = lake.path("live", "message_rate"), lake.path("live", "unusual_minutes")

    def rescore(session: SparkSession) -> None:
        per_minute = read_latest(session, rates, ["window_start"], MESSAGE_RATE_SCHEMA)
        flag_unusual_minutes(per_minute).write.mode("overwrite").parquet(flags)

    drain(monitor.start_update_stream(monitor.message_rate(topic_stream(spark, tables_dir)), rates,
                                      lake.checkpoint("message_rate"), available_now=True,
                                      after_batch=rescore))
    if not path_exists(spark, flags):
        return flag_unusual_minutes(read_latest(spark, rates, ["window_start"], MESSAGE_RATE_SCHEMA))
    return read_table(spark, flags)


ACTIVITY_SCHEMA = T.StructType(MESSAGE_RATE_SCHEMA.fields[:2])


def activity_alerts(spark: SparkSession, tables_dir: str, notify: Callable[[Row], None] | None = None) -> DataFrame:
    """Alerts on surges, drops and silences of the live topic, renewed after every batch of its log.

    ``notify`` is called once when an alert opens and once when it closes; by default the notice is logged.
    """
    lake = fresh_lake(spark, "activity_alerts")
    rates, alerts = lake.path("live", "records_per_minute"), lake.path("live", "alerts")
    refresh = monitor.alert_refresher(rates, ACTIVITY_SCHEMA, alerts, lake.path("live", "notices"),
                                      notify or (lambda n: log.warning("%s %s from %s", n.kind, n.event, n.started_at)))
    drain(monitor.start_update_stream(
        monitor.records_per_minute(topic_stream(spark, tables_dir, "record_log", RECORD_LOG_SCHEMA)), rates,
        lake.checkpoint("records_per_minute"), available_now=True, after_batch=refresh))
    if not path_exists(spark, alerts):
        refresh(spark)
    return read_table(spark, alerts)


def topic_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, missing offsets, late records and the longest silence of each topic partition.

    The monitoring log is streamed into a table, each record once, and judged
    as a whole: a late record can belong before any that came earlier.
    """
    lake = fresh_lake(spark, "topic_health")
    stored = lake.path("live", "record_log")
    drain(topic_stream(spark, tables_dir, "record_log", RECORD_LOG_SCHEMA).writeStream.format("parquet")
          .option("checkpointLocation", lake.checkpoint("record_log")).trigger(availableNow=True).start(stored))
    if not path_exists(spark, stored):
        return health.topic_health(spark.createDataFrame([], RECORD_LOG_SCHEMA))
    return health.topic_health(read_table(spark, stored, schema=RECORD_LOG_SCHEMA))


TOPIC_HEALTH_SQL = """WITH r AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest,
         lead("timestamp") OVER (PARTITION BY "partition" ORDER BY "timestamp") AS next
  FROM record_log),
g AS (SELECT *, epoch_us(latest) - epoch_us("timestamp") AS late,
             coalesce(epoch_us(next) - epoch_us("timestamp"), 0) AS gap FROM r)
SELECT "partition", count(*)::BIGINT AS records, sum(value_bytes)::BIGINT AS value_bytes,
       min("offset") AS first_offset, max("offset") AS last_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       count(*) FILTER (WHERE late > 0)::BIGINT AS late_records,
       greatest(coalesce(max(late), 0), 0) / 1e6 AS max_lateness_seconds,
       max(gap) / 1e6 AS longest_silence_seconds,
       (SELECT min(o."timestamp") FROM g o WHERE o."partition" = g."partition"
          AND o.gap = (SELECT max(gap) FROM g m WHERE m."partition" = g."partition")) AS silence_start
FROM g GROUP BY g."partition"
"""

MESSAGE_RATE_PER_MINUTE_SQL = """SELECT date_trunc('minute', "timestamp") AS window_start,
       count(*)::BIGINT AS records, coalesce(sum(coalesce(octet_length(value), 0)), 0)::BIGINT AS value_bytes
FROM order_messages GROUP BY 1"""
