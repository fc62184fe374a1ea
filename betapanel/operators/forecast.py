"""Beta forecasting and the history/forecast combined mart.

The forecaster is a random walk with drift, fitted per series with one
window and one aggregation (Hyndman and Athanasopoulos, *Forecasting:
Principles and Practice*, 3rd ed., sections 5.2 and 5.5). For a series of
``T`` points with first differences of mean ``mu`` and sample standard
deviation ``sigma``::

    forecast(h) = last + h * mu
    bounds(h)   = forecast(h) -/+ z * sigma * sqrt(h * (1 + h / (T - 1)))

The width grows with ``h``, so intervals never shrink. Any other model that
writes the same prediction schema can replace it.
"""

from __future__ import annotations

import datetime as _dt
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betapanel.functions import BENCHMARK, sector_label, strip_quotes

DEFAULT_TRAIN_DAYS = 730
DEFAULT_PERIODS = 30
DEFAULT_LEVEL = 0.95
MIN_POINTS = 3


class ForecastError(RuntimeError):
    """A series could not be fitted and errors are not to be skipped."""


def default_as_of(bars: DataFrame) -> _dt.date:
    """The day after the newest bar, so a data set trains on its own recent history."""
    newest = bars.agg(F.max("date")).first()[0]
    return (newest or _dt.date.today()) + _dt.timedelta(days=1)


def training_window(volatility: DataFrame, as_of: _dt.date | str,
                    train_days: int = DEFAULT_TRAIN_DAYS) -> DataFrame:
    """Non-NULL betas dated on or after ``as_of - train_days``; no upper bound.

    An explicit ``as_of`` replaces the wall clock, so old data still trains.
    """
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), train_days)
    return (volatility.filter(F.col("rolling_beta").isNotNull() & (F.col("date") >= cutoff))
            .select("date", "rolling_beta", "symbol"))


def forecast_train(training: DataFrame, on_error: str = "skip") -> DataFrame:
    """Fit one random walk with drift per symbol.

    Repeated training rows count in ``n_points`` but are averaged per date for
    the fit, so the series has one value per day. Series with fewer than
    three training rows are skipped (``on_error="abort"`` raises instead).
    Model columns: symbol, n_points, first_date, last_date, n_dates,
    last_value, mu, sigma.
    """
    daily = training.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("rolling_beta").alias("value"))
    diff = F.col("value") - F.lag("value").over(Window.partitionBy("symbol").orderBy("date"))
    stats = (daily.withColumn("diff", diff).groupBy("symbol").agg(
        F.sum("rows").alias("n_points"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        F.max_by("value", "date").alias("last_value"),
        F.avg("diff").alias("mu"),
        F.stddev_samp("diff").alias("sigma")))
    finite = F.lit(True)
    for c in ("last_value", "mu", "sigma"):
        finite = finite & (F.col(c).isNull() | (~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))))
    fit = (F.col("n_points") >= MIN_POINTS) & finite
    if on_error == "abort":
        bad = stats.filter(~fit).limit(1).collect()
        if bad:
            raise ForecastError(f"series {bad[0]['symbol']!r} cannot be fitted")
    elif on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'abort'")
    return stats.filter(fit).select(
        "symbol", "n_points", "first_date", "last_date", "n_dates", "last_value",
        F.coalesce("mu", F.lit(0.0)).alias("mu"),
        F.coalesce("sigma", F.lit(0.0)).alias("sigma"))


def forecast_predict(model: DataFrame, periods: int = DEFAULT_PERIODS,
                     level: float = DEFAULT_LEVEL) -> DataFrame:
    """``periods`` daily forecasts per fitted symbol after its last training date."""
    return _forecast(model.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(periods)))), level)


def _forecast(ahead: DataFrame, level: float) -> DataFrame:
    """Forecast with interval for each model row, ``h`` calendar days after its last training date."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    # The model moves once a bar, so calendar days count by the share of them that had one.
    pace = F.coalesce(F.try_divide((F.col("n_dates") - 1).cast("double"), F.date_diff("last_date", "first_date")), F.lit(1.0))
    h = F.col("h") * pace
    t1 = (F.col("n_dates") - 1).cast("double")
    spread = F.coalesce(F.try_divide(h, t1), F.lit(0.0))
    width = F.lit(z) * F.col("sigma") * F.sqrt(h * (1 + spread))
    point = F.col("last_value") + h * F.col("mu")
    return ahead.select("symbol", F.date_add("last_date", F.col("h")).alias("date"),
                        point.alias("forecast"), (point - width).alias("lower_bound"),
                        (point + width).alias("upper_bound"))


def to_forecast_raw(predictions: DataFrame) -> DataFrame:
    """Predictions in the forecaster's raw form: quoted series ids and midnight timestamps."""
    return predictions.select(F.concat(F.lit('"'), "symbol", F.lit('"')).alias("series"),
                              F.col("date").cast("timestamp_ntz").alias("ts"),
                              "forecast", "lower_bound", "upper_bound")


def forecast_normalize(raw: DataFrame) -> DataFrame:
    """Raw forecaster output to the prediction table: bare tickers and dates."""
    return raw.select(strip_quotes("series").alias("symbol"), F.to_date("ts").alias("date"),
                      "forecast", "lower_bound", "upper_bound")


def last_observation(volatility: DataFrame) -> DataFrame:
    """The seam: each symbol's latest date with a non-NULL beta."""
    return (volatility.filter(F.col("rolling_beta").isNotNull())
            .groupBy("symbol").agg(F.max("date").alias("split_date")))


def history_seam(volatility: DataFrame) -> DataFrame:
    """History rows of the combined mart; the seam row repeats its beta as the forecast start.

    The seams are one row per instrument and are broadcast, so the history is
    neither shuffled nor sorted. ``volatility`` is read twice, so store it first.
    """
    seam = F.col("split_date")
    hist = volatility.filter(F.col("rolling_beta").isNotNull()).join(F.broadcast(last_observation(volatility)), "symbol")
    return hist.select(
        "symbol", "sector_name", "date", F.col("rolling_beta").alias("actual_beta"),
        F.when(F.col("date") == seam, F.col("rolling_beta")).alias("forecast_beta"),
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
        F.lit("history").alias("type"))


def _predictions_with_seam(volatility: DataFrame, predictions: DataFrame) -> DataFrame:
    # One seam row per instrument; Spark broadcasts it when it measures small.
    return predictions.join(last_observation(volatility), "symbol")


def forecast_after_seam(volatility: DataFrame, predictions: DataFrame, seed: DataFrame,
                        benchmark: str = BENCHMARK) -> DataFrame:
    """Forecast rows of the combined mart: predictions dated after their symbol's seam."""
    future = _predictions_with_seam(volatility, predictions).filter(F.col("date") > F.col("split_date"))
    named = future.join(seed.select("symbol", "sector_name"), "symbol", "left")
    return named.select(
        "symbol", sector_label("symbol", "sector_name", benchmark).alias("sector_name"), "date",
        F.lit(None).cast("double").alias("actual_beta"), F.col("forecast").alias("forecast_beta"),
        "lower_bound", "upper_bound", F.lit("forecast").alias("type"))


def forecast_combined(volatility: DataFrame, predictions: DataFrame, seed: DataFrame,
                      benchmark: str = BENCHMARK) -> DataFrame:
    """Combined mart: beta history and the forecasts that continue it after the seam."""
    return history_seam(volatility).unionByName(
        forecast_after_seam(volatility, predictions, seed, benchmark))


def check_forecast_after_history(volatility: DataFrame, predictions: DataFrame) -> DataFrame:
    """Prediction rows dated on or before their symbol's seam (violations)."""
    return (_predictions_with_seam(volatility, predictions)
            .filter(F.col("date") <= F.col("split_date"))
            .select("symbol", "date", F.col("forecast").alias("forecast_beta"),
                    F.col("split_date").alias("max_hist_date")))


def stale_prediction_report(volatility: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per symbol, predictions the combined mart drops: stale, or without any history."""
    joined = predictions.join(last_observation(volatility), "symbol", "left")
    stale = F.col("date") <= F.col("split_date")
    counts = joined.groupBy("symbol").agg(
        F.max(F.col("split_date").isNull()).alias("no_history"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(stale, 1)).alias("stale"),
        F.count(F.when(F.col("date") > F.col("split_date"), 1)).alias("kept"))
    return counts.select(
        "symbol",
        F.when(F.col("no_history"), F.lit("no_history")).otherwise(F.lit("stale")).alias("reason"),
        F.when(F.col("no_history"), F.col("rows")).otherwise(F.col("stale")).alias("dropped_rows"),
        F.when(F.col("no_history"), F.lit(0).cast("bigint")).otherwise(F.col("kept")).alias("kept_rows"),
    ).filter(F.col("dropped_rows") > 0)


def forecast_backtest(training: DataFrame, holdout_days: int = DEFAULT_PERIODS,
                      level: float = DEFAULT_LEVEL) -> DataFrame:
    """Held-out accuracy of the forecaster, per symbol.

    Each series' last ``holdout_days`` calendar days are held out; the model is
    fitted on the rest and forecasts each held-out day, however long the series'
    gap before its cut is. Output:
    training points, held-out days scored, mean absolute error, the share of
    held-out betas inside the interval, and the mean interval width.
    """
    cut = F.date_sub(F.max("date").over(Window.partitionBy("symbol")), holdout_days)
    marked = training.withColumn("_cut", cut)
    train = marked.filter(F.col("date") <= F.col("_cut")).drop("_cut")
    held = (marked.filter(F.col("date") > F.col("_cut"))
            .groupBy("symbol", "date").agg(F.avg("rolling_beta").alias("actual")))
    model = forecast_train(train)
    ahead = held.join(model, "symbol").withColumn("h", F.date_diff("date", "last_date"))
    scored = _forecast(ahead.drop("date", "actual"), level).join(held, ["symbol", "date"])
    inside = ((F.col("actual") >= F.col("lower_bound")) & (F.col("actual") <= F.col("upper_bound"))).cast("double")
    return (scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(inside).alias("coverage"),
        F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("mean_width"))
        .join(model.select("symbol", F.col("n_points").alias("n_train")), "symbol")
        .select("symbol", "n_train", "n_scored", "mae", "coverage", "mean_width"))
