"""Unusual topic activity: minutes whose volume stands out, and alerts made of them.

A minute is compared with all others in the same UTC hour of day, so daily
rhythm is not mistaken for an anomaly; minutes without records count as well.
Everything here has one row a minute, half a million a year whatever the
volume, which is why it may be put in order in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartflow.functions.clock import utc_wall_clock

#: A silence is unusual once this many records should have come; by chance it happens once in 22,000 times.
MISSED_RECORDS = 10.0
#: Fewer records in a minute are no surge, however quiet the topic is otherwise.
SURGE_RECORDS = 5
#: Flagged minutes of one kind that are at most so far apart belong to one alert.
ALERT_GAP_MINUTES = 10


def every_minute(per_minute: DataFrame) -> DataFrame:
    """``per_minute`` (window_start, records) with a row for each minute from the first to the last."""
    hour = F.expr("interval 1 hour")
    span = per_minute.agg(F.date_trunc("hour", F.min("window_start")).alias("a"), F.min("window_start").alias("first"),
                          F.max("window_start").alias("last")).where("a is not null")
    hours = span.select("first", "last", F.explode(F.sequence("a", "last", hour)).alias("h"))
    minutes = hours.select("first", "last", F.explode(F.sequence(
        "h", F.col("h") + F.expr("interval 59 minutes"), F.expr("interval 1 minute"))).alias("window_start"))
    return (minutes.where(F.col("window_start").between(F.col("first"), F.col("last"))).select("window_start")
            .join(per_minute.select("window_start", "records"), "window_start", "left").fillna(0, ["records"]))


def flag_unusual_minutes(per_minute: DataFrame, threshold: float = 3.0,
                         min_records: int = SURGE_RECORDS) -> DataFrame:
    """Score the record count of every minute against the other minutes of its hour of day.

    ``per_minute`` holds ``window_start`` and ``records``. ``kind`` is
    ``surge`` when the z-score exceeds ``threshold`` and the minute holds at
    least ``min_records`` records, ``drop`` when it falls below ``-threshold``,
    ``silence`` for each minute of a stretch without records in which at least
    ``MISSED_RECORDS`` were due, and null otherwise. The spread is taken to be
    at least that of random arrivals; a single minute has a z-score of 0.
    """
    x = F.col("records").cast("double")
    minutes = every_minute(per_minute).withColumn("hour_of_day", F.hour(utc_wall_clock(F.col("window_start"))))
    sums = minutes.groupBy("hour_of_day").agg(F.count("*").alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("ss"))
    others = F.greatest(F.col("n") - 1, F.lit(1))
    mean = F.when(F.col("n") > 1, (F.col("s") - x) / others).otherwise(x)
    spread = (F.col("ss") - x * x) / others - F.col("baseline_mean") * F.col("baseline_mean")
    scored = (minutes.join(F.broadcast(sums), "hour_of_day").withColumn("baseline_mean", mean)
              .withColumn("baseline_std", F.sqrt(F.greatest(spread, F.col("baseline_mean"), F.lit(0.0)))))
    z = F.when((F.col("n") > 1) & (F.col("baseline_std") > 0), (x - F.col("baseline_mean")) / F.col("baseline_std"))
    z = F.when((F.col("n") > 1) & (F.col("baseline_std") == 0) & (x > 0), F.lit(float("inf"))).otherwise(F.coalesce(z, F.lit(0.0)))

    # Minutes without records that follow the same minute with records are one stretch.
    before = F.count(F.when(F.col("records") > 0, 1)).over(Window.orderBy("window_start"))
    stretch = Window.partitionBy("stretch", F.col("records") == 0)
    due = F.when(F.col("records") == 0, F.sum("baseline_mean").over(stretch))
    kind = (F.when((F.col("z_score") > threshold) & (F.col("records") >= min_records), "surge")
            .when(due >= MISSED_RECORDS, "silence")
            .when((F.col("z_score") < -threshold) & (F.col("records") > 0), "drop"))
    flagged = scored.withColumn("z_score", z).withColumn("stretch", before).withColumn("kind", kind)
    return flagged.select("window_start", "records", "baseline_mean", "baseline_std", "z_score",
                          F.col("kind").isNotNull().alias("is_unusual"), "kind")


def activity_alerts(minutes: DataFrame, gap_minutes: int = ALERT_GAP_MINUTES) -> DataFrame:
    """Alerts over flagged ``minutes``: flagged minutes of one kind at most ``gap_minutes`` apart are one.

    ``records`` counts all records of the topic from the first flagged minute to the last.
    """
    timed = minutes.withColumn("so_far", F.sum("records").over(Window.orderBy("window_start")))
    in_order = Window.partitionBy("kind").orderBy("window_start")
    apart = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(in_order)) > 60 * gap_minutes
    numbered = (timed.where(F.col("kind").isNotNull()).withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("alert", F.sum("opens").over(in_order)))
    return numbered.groupBy("kind", "alert").agg(
        F.min("window_start").alias("started_at"), F.max("window_start").alias("ended_at"), F.count("*").alias("flagged_minutes"),
        (F.max("so_far") - F.min(F.col("so_far") - F.col("records"))).alias("records")).drop("alert")


def due_notices(alerts: DataFrame, sent: DataFrame, now: DataFrame, gap_minutes: int = ALERT_GAP_MINUTES) -> DataFrame:
    """Notices (event, kind, started_at, ended_at) that the ``alerts`` call for and that were not ``sent``.

    An alert opens with its first flagged minute and closes once the topic has
    gone on for longer than the gap; ``now`` has the latest minute, as
    ``latest``. Late records can move the bounds of an alert, so a notice counts
    as sent if one of its event and kind was sent for minutes within the alert or its gap.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    opened = alerts.select(F.lit("opened").alias("event"), "kind", "started_at", "ended_at")
    closed = (alerts.crossJoin(F.broadcast(now)).where(F.col("latest") > F.col("ended_at") + gap)
              .select(F.lit("closed").alias("event"), "kind", "started_at", "ended_at"))
    told = sent.select("event", "kind", F.col("started_at").alias("from"), F.col("ended_at").alias("until"))
    near = (F.col("from") <= F.col("ended_at") + gap) & (F.col("until") >= F.col("started_at") - gap)
    a, b = opened.unionByName(closed).alias("a"), told.alias("b")
    return a.join(b, (F.col("a.event") == F.col("b.event")) & (F.col("a.kind") == F.col("b.kind")) & near, "left_anti")
