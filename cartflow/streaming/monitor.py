"""Live monitoring of the topic: ingestion quality counts and throughput."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.config import BRONZE_TRIGGER
from cartflow.operators import anomaly
from cartflow.sources.files import path_exists
from cartflow.streaming.ingest import bronze_rows
from cartflow.streaming.sinks import batch_writer, read_latest


def quality_counts(messages: DataFrame) -> DataFrame:
    """Records seen and records lacking each id, as one running row."""
    rows = bronze_rows(messages)
    return rows.agg(
        F.count(F.lit(1)).alias("bronze_record_count"),
        *[
            F.coalesce(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0)).cast("long")
            .alias(f"null_{c}_count")
            for c in ["order_id", "user_id", "product_id"]
        ],
    )


def message_rate(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Records and value bytes per one-minute window of broker time.

    Without ``watermark`` no late record is dropped: state keeps one small row
    per minute that holds data, which grows with time, not with volume. With
    a watermark, windows older than it are finalized and their state freed.
    """
    src = messages.withWatermark("timestamp", watermark) if watermark else messages
    agg = src.groupBy(F.window("timestamp", "1 minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))), F.lit(0)).cast("long")
        .alias("value_bytes"),
    )
    return agg.select(F.col("window.start").alias("window_start"), "records", "value_bytes")


def records_per_minute(records: DataFrame) -> DataFrame:
    """Records per minute of broker time, late ones included."""
    counts = records.groupBy(F.window("timestamp", "1 minute")).agg(F.count(F.lit(1)).alias("records"))
    return counts.select(F.col("window.start").alias("window_start"), "records")


def alert_refresher(rates_path: str, schema: T.StructType, alerts_path: str, notices_path: str,
                    notify: Callable[[Row], None]):
    """An ``after_batch`` hook that renews the alerts and sends the notices that are due.

    Notices are stored before they are sent, so none is sent twice, also after
    a restart; one that was stored when the job stopped is found in the table.
    """
    def refresh(spark: SparkSession) -> None:
        minutes = anomaly.flag_unusual_minutes(read_latest(spark, rates_path, ["window_start"], schema))
        anomaly.activity_alerts(minutes).write.mode("overwrite").parquet(alerts_path)
        alerts, now = spark.read.parquet(alerts_path), minutes.agg(F.max("window_start").alias("latest"))
        kept = "event string, kind string, started_at timestamp, ended_at timestamp"
        sent = spark.read.schema(kept).parquet(notices_path) if path_exists(spark, notices_path) else spark.createDataFrame([], kept)
        due = anomaly.due_notices(alerts, sent, now).orderBy("started_at", "event").collect()
        if due:
            spark.createDataFrame(due, kept).coalesce(1).write.mode("append").parquet(notices_path)
        for notice in due:
            notify(notice)
    return refresh


def start_update_stream(df: DataFrame, table_path: str, checkpoint_path: str,
                        trigger: str = BRONZE_TRIGGER, available_now: bool = False,
                        after_batch=None) -> StreamingQuery:
    """Run an update-mode aggregate into a batch-folder table.

    ``after_batch(spark)``, if given, runs after each batch is stored.
    """
    store = batch_writer(table_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if after_batch is not None:
            after_batch(batch.sparkSession)

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(each_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
