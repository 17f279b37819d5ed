"""Unusual minutes and the alerts and notices made of them, on made-up topic volumes and the record log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartflow.operators import anomaly
from cartflow.plans import streams
from cartflow.sources.files import read_table
from cartflow.streaming import monitor

START = dt.datetime(2026, 3, 3, 9, 0)


def minutes(spark, counts):
    """Minutes from START with these record counts; minutes without records have no row."""
    rows = [(START + dt.timedelta(minutes=i), n) for i, n in enumerate(counts) if n]
    return spark.createDataFrame(rows, "window_start timestamp, records long")


def at(minute):
    return START + dt.timedelta(minutes=minute)


def test_an_outage_a_surge_and_a_drop_are_told_apart(spark):
    counts = [20 + i % 3 for i in range(240)]
    counts[100:130] = [0] * 30
    counts[50], counts[200] = 90, 2
    counts[10] = 0  # a single empty minute at this volume is a silence as well
    rows = anomaly.flag_unusual_minutes(minutes(spark, counts)).orderBy("window_start").collect()
    assert len(rows) == 240
    kinds = {r.window_start: r.kind for r in rows if r.is_unusual}
    assert kinds == {at(50): "surge", at(200): "drop", at(10): "silence"} | {at(i): "silence" for i in range(100, 130)}


def test_a_quiet_topic_is_no_outage(spark):
    rows = anomaly.flag_unusual_minutes(minutes(spark, ([1] + [0] * 9) * 24)).where("is_unusual").collect()
    assert rows == []


def plain_alerts(rows):
    """Alerts by walking through the minutes in order."""
    found, records = [], {r.window_start: r.records for r in rows}
    for kind in sorted({r.kind for r in rows if r.kind}):
        for minute in sorted(r.window_start for r in rows if r.kind == kind):
            if found and found[-1][0] == kind and minute - found[-1][2] <= dt.timedelta(minutes=10):
                found[-1][2], found[-1][3] = minute, found[-1][3] + 1
            else:
                found.append([kind, minute, minute, 1])
    return sorted((*a, sum(n for m, n in records.items() if a[1] <= m <= a[2])) for a in map(tuple, found))


def test_alerts_of_the_record_log_equal_a_walk_through_its_minutes(spark, sf01):
    notices = []
    alerts = streams.activity_alerts(spark, sf01, notices.append).select(
        "kind", "started_at", "ended_at", "flagged_minutes", "records").collect()
    log = spark.read.parquet(f"{sf01}/record_log.parquet")
    rows = anomaly.flag_unusual_minutes(monitor.records_per_minute(log)).collect()
    assert sorted(map(tuple, alerts)) == plain_alerts(rows) and alerts
    opened = sorted((n.kind, n.started_at) for n in notices if n.event == "opened")
    assert opened == sorted((a.kind, a.started_at) for a in alerts)


def test_no_notice_is_sent_twice(spark, scratch):
    schema = streams.ACTIVITY_SCHEMA
    sent = []

    def run(counts, batch):
        """What a restarted job does after a batch that brings the topic to these counts."""
        minutes(spark, counts).write.mode("overwrite").parquet(f"{scratch}/rates/batch_id={batch}")
        monitor.alert_refresher(f"{scratch}/rates", schema, f"{scratch}/alerts", f"{scratch}/notices",
                                lambda n: sent.append((n.event, n.kind, n.started_at)))(spark)

    steady = [20 + i % 3 for i in range(30)]
    run([*steady, 200], 0)
    run([*steady, 200, 190], 1)
    assert sent == [("opened", "surge", at(30))]
    run([*steady, 200, 190, *steady[:15]], 2)
    run([*steady, 200, 190, *steady[:20]], 3)
    assert sent == [("opened", "surge", at(30)), ("closed", "surge", at(30))]
    assert read_table(spark, f"{scratch}/notices").count() == 2
