"""Named topic queries: encoding, decoding and checks of topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import events
from cartflow.plans import inputs, jobs
from cartflow.plans.lake import fresh_lake
from cartflow.sources.files import read_table


def encode_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze events as topic records: key text and JSON value."""
    return events.encode_order_events(inputs.bronze(spark, tables_dir))


def decode_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records parsed into nine-field events."""
    return events.decode_order_messages(inputs.messages(spark, tables_dir))


def topic_peek(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records by partition and offset, as text."""
    return events.topic_peek(inputs.messages(spark, tables_dir), n)


def unparsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records that give no event field to a quarantine table; return it."""
    lake = fresh_lake(spark, "unparsed_messages")
    jobs.write_counted(events.unparsed_messages(inputs.messages(spark, tables_dir)),
                       lake.quarantine, "quarantine")
    return read_table(spark, lake.quarantine)


def republished_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records published more than once with identical key and value."""
    return events.republished_messages(inputs.messages(spark, tables_dir))


# DuckDB SQL of a record's key and value as text; an empty key reads as null.
RECORD_TEXT_SQL = """partition, "offset",
       CASE WHEN key IS NULL OR octet_length(key) = 0 THEN NULL ELSE decode(key) END AS key_text,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text"""

TOPIC_PEEK_SQL = f"""SELECT {RECORD_TEXT_SQL} FROM order_messages ORDER BY partition, "offset" LIMIT 10"""

REPUBLISHED_MESSAGES_SQL = """SELECT decode(key) AS key_text, decode(value) AS value_text, copies,
       first_partition, first_offset
FROM (
  SELECT key, value, count(*) OVER (PARTITION BY key, value)::BIGINT AS copies,
         partition AS first_partition, "offset" AS first_offset,
         row_number() OVER (PARTITION BY key, value ORDER BY partition, "offset") AS rn
  FROM order_messages
) WHERE rn = 1 AND copies >= 2"""
