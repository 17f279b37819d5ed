"""Demand forecast and unusual-minute flags against plain numpy and pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartflow.operators import anomaly, forecast
from cartflow.plans import inputs, streams


def test_trend_matches_numpy_least_squares(spark, sf01):
    silver = inputs.silver(spark, sf01)
    daily = forecast.daily_demand(silver).toPandas()
    fit = forecast.trend_fit(forecast.daily_demand(silver)).toPandas().set_index("product_id")
    first, last = daily["day"].min(), daily["day"].max()
    days = pd.date_range(first, last, freq="D").date
    for product in list(fit.index[:25]) + [24]:
        if product not in fit.index:
            continue
        series = daily[daily.product_id == product].set_index("day")["lines"].reindex(days, fill_value=0)
        t = np.arange(len(days), dtype=float)
        slope, intercept = np.polyfit(t, series.to_numpy(dtype=float), 1)
        assert fit.loc[product, "slope"] == pytest.approx(slope, abs=1e-9)
        assert fit.loc[product, "intercept"] == pytest.approx(intercept, abs=1e-9)


def test_linear_history_is_projected_exactly(spark):
    # Made-up history: product 1 sells 2, 4, 6, 8 lines on four days.
    start = dt.datetime(2026, 3, 1, 8)
    rows = [(1, start + dt.timedelta(days=d)) for d in range(4) for _ in range(2 * (d + 1))]
    silver = spark.createDataFrame(rows, "product_id long, ingestion_timestamp timestamp")
    out = forecast.demand_forecast(silver, horizon=2).orderBy("horizon").collect()
    assert [r.forecast_lines for r in out] == pytest.approx([10.0, 12.0])
    assert [r.forecast_date for r in out] == [dt.date(2026, 3, 5), dt.date(2026, 3, 6)]


def test_forecast_covers_every_product(spark, sf001):
    silver = inputs.silver(spark, sf001)
    out = forecast.demand_forecast(silver, horizon=7)
    assert out.count() == 7 * silver.select("product_id").distinct().count()
    assert out.where("forecast_lines < 0").count() == 0


def test_unusual_minutes_match_pandas(spark, sf001):
    per_minute = streams.message_rate_per_minute(spark, sf001)
    got = anomaly.flag_unusual_minutes(per_minute).toPandas().set_index("window_start").sort_index()
    counts = per_minute.toPandas().set_index("window_start")["records"].sort_index()
    counts = counts.reindex(pd.date_range(counts.index.min(), counts.index.max(), freq="min"), fill_value=0).astype(float)
    assert list(got.index) == list(counts.index) and (got.records.to_numpy() == counts.to_numpy()).all()
    by_hour = {hour: own for hour, own in counts.groupby(counts.index.hour)}
    for minute in list(counts.index[::97]) + list(counts.nlargest(20).index):
        others = by_hour[minute.hour].drop(minute)
        spread = np.sqrt(max(others.var(ddof=0), others.mean()))
        z = (counts[minute] - others.mean()) / spread
        assert got.z_score[minute] == pytest.approx(z)
        assert (got.kind[minute] == "surge") == (z > 3 and counts[minute] >= 5)


def test_a_burst_is_flagged(spark):
    # Made-up minutes: steady volume at 10:00-10:29 with one burst minute.
    base = dt.datetime(2026, 3, 3, 10, 0)
    rows = [(base + dt.timedelta(minutes=m), 10 + (m % 3)) for m in range(30)]
    rows.append((base + dt.timedelta(minutes=30), 400))
    df = spark.createDataFrame(rows, "window_start timestamp, records long")
    flagged = [r.window_start for r in anomaly.flag_unusual_minutes(df).where("is_unusual").collect()]
    assert flagged == [base + dt.timedelta(minutes=30)]


def test_live_flags_match_batch_scoring(spark, sf001):
    live = streams.order_anomaly_detection(spark, sf001).toPandas().set_index("window_start").sort_index()
    batch = anomaly.flag_unusual_minutes(streams.message_rate_per_minute(spark, sf001)).toPandas()
    batch = batch.set_index("window_start").sort_index()
    assert np.allclose(live.z_score.to_numpy(), batch.z_score.to_numpy())
    assert (live.is_unusual.to_numpy() == batch.is_unusual.to_numpy()).all()


def test_backtest_matches_numpy(spark, sf01):
    silver = inputs.silver(spark, sf01)
    got = forecast.forecast_backtest(silver, holdout_days=7).toPandas().set_index("product_id")
    daily = forecast.daily_demand(silver).toPandas()
    first, last = daily["day"].min(), daily["day"].max()
    days = pd.date_range(first, last, freq="D").date
    train_days, test_days = days[:-7], days[-7:]
    for product in list(got.index[:20]) + [24]:
        series = daily[daily.product_id == product].set_index("day")["lines"].reindex(days, fill_value=0)
        train = series.loc[list(train_days)]
        t = np.arange(len(train), dtype=float)
        if len(train) > 1:
            slope, intercept = np.polyfit(t, train.to_numpy(dtype=float), 1)
        else:
            slope, intercept = 0.0, float(train.iloc[0])
        horizon = np.arange(len(train), len(train) + 7, dtype=float)
        pred = np.maximum(intercept + slope * horizon, 0.0)
        actual = series.loc[list(test_days)].to_numpy(dtype=float)
        assert got.loc[product, "trend_mae"] == pytest.approx(np.abs(pred - actual).mean(), abs=1e-9)
        assert got.loc[product, "mean_mae"] == pytest.approx(np.abs(train.mean() - actual).mean(), abs=1e-9)
        assert got.loc[product, "holdout_days"] == 7


def test_damping_runs_from_trend_to_flat_mean(spark):
    # Made-up history: product 1 sells 2, 4, 6, 8 lines on four days.
    start = dt.datetime(2026, 3, 1, 8)
    rows = [(1, start + dt.timedelta(days=d)) for d in range(4) for _ in range(2 * (d + 1))]
    silver = spark.createDataFrame(rows, "product_id long, ingestion_timestamp timestamp")
    flat = forecast.demand_forecast(silver, horizon=2, damping=0.0).orderBy("horizon").collect()
    half = forecast.demand_forecast(silver, horizon=1, damping=0.5).first()
    assert [r.forecast_lines for r in flat] == pytest.approx([5.0, 5.0])
    assert half.forecast_lines == pytest.approx(5.0 + 0.5 * 2.0 * 2.5)


def absolute_error(predicted, actual):
    joined = predicted.join(actual.withColumnRenamed("day", "forecast_date"), ["product_id", "forecast_date"], "left").fillna(0, ["lines"])
    return joined.agg(F.sum(F.abs(F.col("forecast_lines") - F.col("lines")))).first()[0]


def test_chosen_damping_is_no_worse_than_a_flat_mean(spark, sf01):
    daily = forecast.daily_demand(inputs.silver(spark, sf01))
    split = daily.agg(F.date_sub(F.max("day"), 7)).first()[0]
    train, held = daily.where(F.col("day") <= F.lit(split)), daily.where(F.col("day") > F.lit(split))
    damping = forecast.best_damping(daily)
    errors = {d: absolute_error(forecast.forecast_from_daily(train, 7, d), held) for d in {0.0, 1.0, damping}}
    assert errors[damping] == min(errors.values())


def test_weekday_forecast_beats_the_flat_mean_on_held_out_days(spark, sf01):
    daily = forecast.dated_demand(spark.read.parquet(f"{sf01}/order_history.parquet"))
    split = daily.agg(F.date_sub(F.max("day"), 7)).first()[0]
    train, held = daily.where(F.col("day") <= F.lit(split)).cache(), daily.where(F.col("day") > F.lit(split)).cache()
    assert absolute_error(forecast.weekday_forecast(train), held) < absolute_error(forecast.forecast_from_daily(train, 7, 0.0), held)


def test_weekday_forecast_repeats_a_steady_week(spark):
    # Made-up history: eight weeks with 3 lines on Saturdays and 1 on other days.
    first = dt.date(2026, 1, 5)
    days = [first + dt.timedelta(days=d) for d in range(56)]
    rows = [(1, day, 3 if day.weekday() == 5 else 1) for day in days]
    out = forecast.weekday_forecast(spark.createDataFrame(rows, "product_id long, day date, lines long")).orderBy("horizon").collect()
    assert [r.forecast_lines for r in out] == pytest.approx([1, 1, 1, 1, 1, 3, 1])
    assert out[0].forecast_date == first + dt.timedelta(days=56)
