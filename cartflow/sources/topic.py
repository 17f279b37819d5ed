"""The event topic: batch and streaming reads, and publishing records.

With ``fmt="kafka"`` the options go straight to Spark's Kafka connector
(``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets`` ...). Any
other format reads a folder of records that carry the same columns a Kafka
source yields (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``); ``pathGlobFilter`` selects the record files
inside a folder shared with other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from cartflow.schemas import MESSAGE_SCHEMA


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a Kafka subscription from the earliest offset, uncapped by default."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """All records of the topic as a batch DataFrame."""
    reader = spark.read.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
    return reader.load(path) if path else reader.load()


def stream_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, schema: T.StructType = MESSAGE_SCHEMA,
                 **options: str) -> DataFrame:
    """The topic as a streaming DataFrame, from its earliest records."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path) if path else reader.load()


def publish_records(records: DataFrame, path: str | None = None, fmt: str = "parquet",
                    topic: str | None = None, **options: str) -> None:
    """Write ``key``/``value`` records to the topic, one record per row.

    Key and value are written as UTF-8 bytes. For Kafka pass ``topic`` and
    the bootstrap servers; for a record folder the rows are appended there.
    """
    out = records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    writer = out.write.format(fmt).options(**options)
    if fmt == "kafka":
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
    else:
        writer.mode("append").save(path)
