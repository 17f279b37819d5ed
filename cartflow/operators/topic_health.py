"""Health of a topic by partition: volume, missing offsets, late records and silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: A partition's records are put in order in blocks of so many offsets, and in slots of so many seconds.
BLOCK_OFFSETS = 100_000
SLOT_SECONDS = 60

_MICROS = 1_000_000.0


def lateness(records: DataFrame) -> DataFrame:
    """Late records of each partition and the largest lateness in seconds.

    A record is late if one at a lower offset has a later timestamp. The
    latest time before a block of offsets comes from the blocks' own maxima,
    so a busy partition is ordered in many tasks.
    """
    placed = records.select("partition", "offset", F.unix_micros("timestamp").alias("at"),
                            # One key for both, or blocks dealt by partition would stay together.
                            F.struct("partition", F.floor(F.col("offset") / BLOCK_OFFSETS).alias("number")).alias("block"))
    earlier = Window.partitionBy("block.partition").orderBy("block.number").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("block").agg(F.max("at").alias("latest"))
              .select("block", F.max("latest").over(earlier).alias("before")))
    inside = Window.partitionBy("block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    late_by = F.greatest(F.max("at").over(inside), "before") - F.col("at")
    return (placed.join(blocks, "block").select("partition", late_by.alias("late_by"))
            .groupBy("partition").agg(
                F.count_if(F.col("late_by") > 0).alias("late_records"),
                (F.greatest(F.coalesce(F.max("late_by"), F.lit(0)), F.lit(0)) / _MICROS).alias("max_lateness_seconds")))


def silence(records: DataFrame) -> DataFrame:
    """The longest time between neighbouring records of each partition, and the earliest start of one so long."""
    timed = records.select("partition", F.unix_micros("timestamp").alias("at")).withColumn(
        "slot", F.floor(F.col("at") / F.lit(SLOT_SECONDS * 1_000_000)))
    inside = Window.partitionBy("partition", "slot").orderBy("at")
    slots = (timed.withColumn("gap", F.coalesce(F.lead("at").over(inside) - F.col("at"), F.lit(0)))
             .groupBy("partition", "slot")
             .agg(F.max(F.struct("gap", (-F.col("at")).alias("start"))).alias("within"),
                  F.min("at").alias("first"), F.max("at").alias("last")))
    following = F.lead("first").over(Window.partitionBy("partition").orderBy("slot"))
    after = F.struct((F.coalesce(following, "last") - F.col("last")).alias("gap"), (-F.col("last")).alias("start"))
    return (slots.select("partition", F.greatest("within", after).alias("longest"))
            .groupBy("partition").agg(F.max("longest").alias("longest"))
            .select("partition", (F.col("longest.gap") / _MICROS).alias("longest_silence_seconds"),
                    F.timestamp_micros(-F.col("longest.start")).alias("silence_start")))


def topic_health(records: DataFrame) -> DataFrame:
    """One row for each partition of ``records`` (partition, offset, timestamp, value_bytes).

    Each (partition, offset) is one record. Offsets that no record holds
    between the lowest and the highest count as missing.
    """
    volume = records.groupBy("partition").agg(
        F.count("*").alias("records"), F.sum("value_bytes").cast("long").alias("value_bytes"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return (volume.withColumn("missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
            .join(lateness(records), "partition").join(silence(records), "partition"))
