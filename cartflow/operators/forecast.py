"""Product demand forecast from the order-event history.

Demand is silver lines per product per day. Events carry no order date, so
the day is the UTC date of ``ingestion_timestamp``. Each product gets a
least-squares linear trend over the full calendar of the history, days
without lines counting as zero, and the trend is projected ``horizon`` days
past the last day.

The fit needs only per-product sums: with t = days since the first day and
y = lines that day, the slope is ``(n*Sty - St*Sy) / (n*Stt - St^2)`` over n
calendar days. Zero days add nothing to ``Sy`` or ``Sty``, and ``St`` and
``Stt`` over 0..n-1 have closed forms, so the per-day table stays sparse: no
product x day grid is built, and the sums combine map-side, so a hot product
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cartflow.functions.clock import utc_wall_clock


def daily_demand(silver: DataFrame) -> DataFrame:
    """Lines per product and UTC ingestion day (days with lines only)."""
    day = F.to_date(utc_wall_clock(F.col("ingestion_timestamp")))
    return silver.groupBy("product_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def trend_fit(daily: DataFrame) -> DataFrame:
    """Per product: intercept and slope of lines over day index, on the full calendar."""
    span = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    indexed = daily.crossJoin(F.broadcast(span)).withColumn(
        "t", F.datediff("day", "first_day").cast("double")
    )
    sums = indexed.groupBy("product_id", "first_day", "last_day").agg(
        F.sum(F.col("lines").cast("double")).alias("sy"),
        F.sum(F.col("t") * F.col("lines")).alias("sty"),
    )
    n = (F.datediff("last_day", "first_day") + 1).cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return sums.select(
        "product_id", "first_day", "last_day", n.cast("int").alias("history_days"),
        (F.col("sy") / n).alias("mean_daily_lines"),
        slope.alias("slope"),
    ).withColumn(
        "intercept", F.col("mean_daily_lines") - F.col("slope") * (F.col("history_days") - 1) / 2
    )


def demand_forecast(silver: DataFrame, horizon: int = 7, damping: float = 1.0) -> DataFrame:
    """Forecast lines per product for each of the ``horizon`` days after the history.

    ``damping`` scales the trend around the history's mean: 1 keeps the
    fitted line, 0 forecasts the flat mean. Negative projections are floored
    at zero.
    """
    return forecast_from_daily(daily_demand(silver), horizon, damping)


def forecast_from_daily(daily: DataFrame, horizon: int = 7, damping: float = 1.0) -> DataFrame:
    """The trend forecast of a (product_id, day, lines) table; see ``demand_forecast``."""
    fit = trend_fit(daily)
    steps = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t = (F.col("history_days") - 1 + F.col("horizon")).cast("double")
    centre = (F.col("history_days") - 1).cast("double") / 2
    line = F.col("mean_daily_lines") + F.lit(float(damping)) * F.col("slope") * (t - centre)
    return steps.select(
        "product_id",
        F.date_add("last_day", F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(line, F.lit(0.0)).alias("forecast_lines"),
        "mean_daily_lines", "slope", "history_days",
    )



def forecast_backtest(silver: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Held-out accuracy of the trend forecast, per product.

    The last ``holdout_days`` days of the history are held out; the trend is
    fitted on the days before them and forecast over them, and its mean
    absolute error is set beside that of a flat forecast at the fitted
    period's mean. Days without lines count as zero, so every product with
    a fit has ``holdout_days`` scored days; products with no line before the
    held-out days have no fit and no row.
    """
    daily = daily_demand(silver)
    last = daily.agg(F.date_sub(F.max("day"), holdout_days).alias("split_day"))
    marked = daily.crossJoin(F.broadcast(last))
    train = marked.where(F.col("day") <= F.col("split_day")).select("product_id", "day", "lines")
    actual = marked.where(F.col("day") > F.col("split_day")).select(
        "product_id", F.col("day").alias("forecast_date"), F.col("lines").alias("actual"))
    predicted = forecast_from_daily(train, horizon=holdout_days)
    scored = predicted.join(actual, ["product_id", "forecast_date"], "left").withColumn(
        "actual", F.coalesce(F.col("actual").cast("double"), F.lit(0.0)))
    return scored.groupBy("product_id").agg(
        F.avg(F.abs(F.col("forecast_lines") - F.col("actual"))).alias("trend_mae"),
        F.avg(F.abs(F.col("mean_daily_lines") - F.col("actual"))).alias("mean_mae"),
        F.count(F.lit(1)).cast("int").alias("holdout_days"),
    )


def best_damping(daily: DataFrame, holdout_days: int = 7, choices: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> float:
    """The damping with the smallest absolute error on the last ``holdout_days`` days; 0 without a history before them.

    Of equally good ones the smallest, which is nearest to the flat mean.
    """
    last = daily.agg(F.date_sub(F.max("day"), holdout_days).alias("split_day"))
    marked = daily.crossJoin(F.broadcast(last))
    train = marked.where(F.col("day") <= F.col("split_day")).select("product_id", "day", "lines")
    actual = marked.where(F.col("day") > F.col("split_day")).select("product_id", F.col("day").alias("forecast_date"), "lines")
    # The fit covers the days up to its last one, which may lie before the split in a sparse history.
    fitted = forecast_from_daily(train, horizon=holdout_days).join(actual, ["product_id", "forecast_date"], "left").fillna(0, ["lines"])
    ahead = F.col("slope") * ((F.col("history_days") - 1) / 2 + F.col("horizon"))
    errors = fitted.agg(*(F.sum(F.abs(F.greatest(F.col("mean_daily_lines") + d * ahead, F.lit(0.0)) - F.col("lines"))).alias(str(i))
                          for i, d in enumerate(choices))).first()
    return min(zip((e if e is not None else 0.0 for e in errors), choices))[1]


def dated_demand(history: DataFrame) -> DataFrame:
    """Lines per product and UTC day of the order, from ``history`` (order_id, product_id, add_to_cart_order, ordered_at).

    Repeated lines count once. The last day is left out, as an export rarely holds all of it.
    """
    day = F.to_date(utc_wall_clock(F.col("ordered_at"))).alias("day")
    lines = history.where("product_id is not null and ordered_at is not null").select(
        "order_id", "product_id", "add_to_cart_order", day).distinct()
    daily = lines.groupBy("product_id", "day").agg(F.count("*").alias("lines"))
    return daily.join(F.broadcast(lines.agg(F.max("day").alias("last"))), F.col("day") < F.col("last")).drop("last")


def weekday_forecast(daily: DataFrame, horizon: int = 7, recent_days: int = 56, prior_lines: float = 50.0) -> DataFrame:
    """Lines per product for each of the ``horizon`` days after ``daily`` (product_id, day, lines).

    A product's level is its mean over the last ``recent_days`` days, spread over
    the week as its own lines were. Products with few lines follow the week of
    all products, which counts as ``prior_lines`` lines of their own.
    """
    whole = daily.agg(F.max("day").alias("last_day"), F.min("day").alias("first_day"), F.sum("lines").alias("lines"),
                      F.array(*lines_by_weekday()).alias("week"))
    week = whole.select("last_day", F.least(F.lit(recent_days), F.datediff("last_day", "first_day") + 1).alias("days"),
                        F.transform("week", lambda n: n / F.col("lines")).alias("week"))
    known = daily.crossJoin(F.broadcast(week.select("last_day", "days")))
    recent = F.sum(F.when(F.datediff("last_day", "day") < F.col("days"), F.col("lines")).otherwise(0)).alias("recent")
    products = known.groupBy("product_id").agg(recent, F.sum("lines").alias("lines"), F.array(*lines_by_weekday()).alias("own"))
    steps = products.crossJoin(F.broadcast(week)).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    date = F.date_add("last_day", F.col("horizon"))
    place = F.dayofweek(date) - 1
    share = (F.get("own", place) + prior_lines * F.get("week", place)) / (F.col("lines") + prior_lines)
    return steps.select("product_id", date.alias("forecast_date"), F.col("horizon").cast("int").alias("horizon"),
                        (7 * share * F.col("recent") / F.col("days")).alias("forecast_lines"))


def lines_by_weekday() -> list[Column]:
    """Lines on each day of the week, Sunday first."""
    return [F.sum(F.when(F.dayofweek("day") == d, F.col("lines")).otherwise(0)) for d in range(1, 8)]
