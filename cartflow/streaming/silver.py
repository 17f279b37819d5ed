"""Streaming silver and the live tables derived from it.

A stateful aggregate keeps, per order line, the best row seen so far under
the survivor rule. ``min`` over a struct whose fields are (is-null flag,
value) pairs in survivor order picks exactly the row the batch
``row_number`` would: nulls last, NaN above numbers. The
state lives in the checkpoint, so deduplication holds across micro-batches,
restarts and re-published records.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.config import BRONZE_TRIGGER
from cartflow.operators.cleaning import SURVIVOR_ORDER, silver_rule
from cartflow.schemas import EVENT_FIELDS, EVENT_SCHEMA, LINE_KEY
from cartflow.streaming.ingest import bronze_rows
from cartflow.streaming.sinks import batch_writer, read_latest


def survivor_struct() -> Column:
    """Struct ordering rows by the survivor rule and carrying their values.

    The survivor columns are exactly the event fields outside the line key,
    so the struct is the pairs (is-null flag, value) in survivor order: its
    minimum is the surviving row, and its fields give that row back.
    """
    pairs = []
    for c in SURVIVOR_ORDER:
        pairs += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*pairs)


def line_winners(messages: DataFrame) -> DataFrame:
    """Per order line, the best rule-passing decoded event so far.

    In update mode each micro-batch emits the lines whose winner changed.
    """
    valid = bronze_rows(messages).drop("ingestion_timestamp").where(silver_rule())
    best = valid.groupBy(*LINE_KEY).agg(F.min(survivor_struct()).alias("best"))
    return best.select(*LINE_KEY, *[F.col(f"best.{c}").alias(c) for c in SURVIVOR_ORDER]).select(
        *EVENT_FIELDS)


def start_stream_silver(messages: DataFrame, silver_path: str, checkpoint_path: str,
                        trigger: str = BRONZE_TRIGGER, available_now: bool = False,
                        after_batch=None) -> StreamingQuery:
    """Start the streaming silver upsert into a batch-folder table.

    ``after_batch(spark)``, if given, runs after each batch is stored, to
    refresh tables derived from silver.
    """
    store = batch_writer(silver_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if after_batch is not None:
            after_batch(batch.sparkSession)

    writer = (
        line_winners(messages).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(each_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The current streaming silver table: one row per order line."""
    return read_latest(spark, silver_path, LINE_KEY, EVENT_SCHEMA)


def product_counts(silver: DataFrame) -> DataFrame:
    """Per product: lines and reorders of silver, for the live leaderboard."""
    return silver.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_product_events"),
        F.coalesce(F.sum(F.col("reordered").cast("long")), F.lit(0)).cast("long").alias("total_reorders"),
    )


def derived_refresher(silver_path: str, table_path: str, build, min_interval_seconds: float = 0.0):
    """An ``after_batch`` hook that rebuilds ``table_path`` from streaming silver.

    The derived table holds exact distinct counts, which an incremental
    streaming aggregate cannot keep, so it is rebuilt from the current silver
    rows; it lives at another path than the silver it reads, so the rebuild
    can overwrite it. A rebuild reads all of silver, so on a large stream set
    ``min_interval_seconds`` to rebuild at most that often instead of after
    every batch, and call the hook with ``force=True`` once the stream stops.
    """
    last = [float("-inf")]

    def refresh(spark: SparkSession, force: bool = False) -> None:
        now = time.monotonic()
        if not force and now - last[0] < min_interval_seconds:
            return
        build(read_stream_silver(spark, silver_path)).write.mode("overwrite").parquet(table_path)
        last[0] = now
    return refresh


