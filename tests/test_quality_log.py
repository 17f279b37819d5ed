"""The log of quality runs: reruns, earlier runs and alerts."""

from __future__ import annotations

from cartflow.config import QUALITY_METRICS
from cartflow.operators import quality
from cartflow.plans import jobs
from cartflow.schemas import QUALITY_SCHEMA


def _run(spark, path, created_at, status, value):
    rows = [(m, value, "nightly", "bronze_to_silver", status, created_at) for m in QUALITY_METRICS]
    spark.createDataFrame(rows, QUALITY_SCHEMA).write.mode("overwrite").parquet(path)


def test_runs_are_kept_and_a_failed_one_alerts_once(spark, scratch):
    # Made-up runs: a good one, then a failed one that is run twice.
    current, log, alerts = f"{scratch}/current", f"{scratch}/log", f"{scratch}/alerts"
    _run(spark, current, "2026-03-30 01:00:00", "SUCCESS", 5)
    assert jobs.append_quality_run(spark, current, log, alerts) == 0
    for value in (7, 8):
        _run(spark, current, "2026-03-31 01:00:00", "FAILED", value)
        assert jobs.append_quality_run(spark, current, log, alerts) == 1
    stored = jobs.read_quality_log(spark, log)
    assert stored.count() == 2 * len(QUALITY_METRICS)
    assert quality.quality_lookup(stored).first()["silver_record_count"] == 8
    assert quality.quality_failure_alerts(stored).count() == spark.read.parquet(alerts).count() == 1
    runs = quality.quality_history(stored).orderBy("created_at").collect()
    assert [(r.quality_status, r.null_records, r.valid_rate_change) for r in runs] == [("SUCCESS", 15, None), ("FAILED", 24, 0.0)]
