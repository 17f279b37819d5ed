"""Scalar column functions against exact Python arithmetic."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from cartflow.functions.clock import format_run_time
from cartflow.functions.ratios import rounded_ratio, safe_ratio
from cartflow.functions.text import count_text, entity_label, money_text, percent_text


def _half_up(num: int, den: int, places: int) -> float:
    """Exact half-up rounding of a non-negative fraction, in integers."""
    scale = 10 ** places
    floor, rem = divmod(num * scale, den)
    return (floor + (1 if 2 * rem >= den else 0)) / scale


def test_rounded_ratio_is_exact_half_up(spark):
    pairs = [(n, d) for d in range(1, 81) for n in range(0, 3 * d + 1)]
    pairs += [(41, 40), (1, 8), (5, 8), (2469, 20000), (123456789, 1000), (7, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), 4).alias("r4"),
                    rounded_ratio(F.col("n"), F.col("d"), 2).alias("r2")).collect()
    for row in got:
        assert row.r4 == _half_up(row.n, row.d, 4), (row.n, row.d)
        assert row.r2 == _half_up(row.n, row.d, 2), (row.n, row.d)
    assert _half_up(41, 40, 2) == 1.03


def test_ratio_with_zero_denominator(spark):
    row = spark.createDataFrame([(3, 0)], "n long, d long").select(
        rounded_ratio(F.col("n"), F.col("d"), 2).alias("r"), safe_ratio(F.col("n"), F.col("d")).alias("s")
    ).first()
    assert row.r is None and row.s == 0.0


def test_display_text_matches_python_formatting(spark):
    values = [0, 7, 999, 1000, 1234567, 98765432109]
    rates = [0.0, 0.1235, 0.5, 0.28571428, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert [r[0] for r in df.select(count_text(F.col("v"))).collect()] == [f"{v:,}" for v in values]
    money = spark.createDataFrame([(174.93,), (1234.4,), (0.0,)], "v double")
    assert [r[0] for r in money.select(money_text(F.col("v"))).collect()] == ["$175", "$1,234", "$0"]
    pct = spark.createDataFrame([(r,) for r in rates], "r double")
    assert [r[0] for r in pct.select(percent_text(F.col("r"))).collect()] == [f"{r * 100:.2f}%" for r in rates]


def test_labels_and_run_time(spark):
    df = spark.createDataFrame([(24, dt.datetime(2026, 3, 2, 7, 5, 9))], "id long, t timestamp")
    row = df.select(entity_label("Product", F.col("id")).alias("l"),
                    entity_label("Customer", -F.col("id")).alias("c"),
                    format_run_time(F.col("t")).alias("t")).first()
    assert (row.l, row.c, row.t) == ("Product 24", "Customer -24", "2026-03-02 07:05:09")


def test_utc_results_under_another_session_zone(spark):
    from cartflow.functions.clock import utc_instant, utc_wall_clock
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            format_run_time(utc_instant("2026-03-16 00:00:00")).alias("text"),
            F.to_date(utc_wall_clock(utc_instant("2026-03-16 02:00:00"))).alias("day"),
            F.hour(utc_wall_clock(utc_instant("2026-03-16 02:00:00"))).alias("hour"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.text, row.day, row.hour) == ("2026-03-16 00:00:00", dt.date(2026, 3, 16), 2)
