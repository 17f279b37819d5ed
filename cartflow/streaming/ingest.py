"""Bronze ingestion: topic records parsed and appended with an ingestion time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.config import BRONZE_TRIGGER
from cartflow.functions.clock import utc_wall_clock
from cartflow.functions.codec import event_columns


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Decode each record into the nine event fields plus ``ingestion_timestamp``.

    Stateless and projection-only: every record gives one row, bad ones all
    null. In a stream ``current_timestamp()`` is the processing time of the
    micro-batch that appends the row.
    """
    return messages.select(event_columns(F.col("value")), F.current_timestamp().alias("ingestion_timestamp"))


def start_bronze_ingest(messages: DataFrame, bronze_path: str, checkpoint_path: str,
                        trigger: str = BRONZE_TRIGGER, fmt: str = "parquet",
                        available_now: bool = False, query_name: str | None = None,
                        partition_by_date: bool = False) -> StreamingQuery:
    """Start appending decoded records to the bronze table.

    The checkpoint records processed offsets (or files), so a restart with the
    same checkpoint appends only records not yet committed, and a file sink's
    commit log keeps a replayed batch from landing twice. Runs until stopped,
    in micro-batches on a processing-time trigger; ``available_now`` drains
    what is available and ends. ``partition_by_date`` adds the UTC
    ``ingestion_date`` and lays bronze out by it, so jobs that read recent
    rows skip whole folders.
    """
    rows = bronze_rows(messages)
    if partition_by_date:
        rows = rows.withColumn("ingestion_date", F.to_date(utc_wall_clock(F.col("ingestion_timestamp"))))
    writer = (
        rows.writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", bronze_path)
    )
    if partition_by_date:
        writer = writer.partitionBy("ingestion_date")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Run ``query`` until it has processed everything available, then stop it.

    A query on the ``availableNow`` trigger ends by itself once the backlog
    at its start is processed; any other query is stopped after
    ``processAllAvailable`` returns, which with a processing-time trigger
    takes one further trigger that finds no new data.
    """
    try:
        if query.isActive:
            query.processAllAvailable()
        query.awaitTermination(0.01)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
