"""Edge cases of the return, beta, regime, risk/reward and forecast logic."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from frames import D, bars_frame, business_days, seed_frame
from pyspark.sql import functions as F

from betapanel.operators import forecast, regime, returns, risk

SEED = [("XLK", "Technology", 34.3), ("XLU", "Utilities", 2.39), ("XLV", "Health Care", 9.92)]


def mart_of(spark, rows, seed=SEED):
    clean = returns.clean_bars(bars_frame(spark, rows))
    return risk.sector_volatility(returns.daily_returns(clean), seed_frame(spark, seed))


def test_window_is_91_rows(spark):
    days = business_days(D(2023, 1, 2), 94)
    spy = [100.0 * (1 + 0.01 * math.sin(i)) for i in range(94)]
    xlk = [50.0 * (1 + 0.02 * math.cos(i)) for i in range(94)]
    xlk[1] = 500.0  # one outlier return in the first aligned pair
    rows = [("SPY", d, c) for d, c in zip(days, spy)] + [("XLK", d, c) for d, c in zip(days, xlk)]
    mart = {r["date"]: r for r in mart_of(spark, rows).collect()}
    base = [("SPY", d, c) for d, c in zip(days, spy)] + [("XLK", d, 50.0 * (1 + 0.02 * math.cos(i)))
                                                        for i, d in enumerate(days)]
    clean_mart = {r["date"]: r for r in mart_of(spark, base).collect()}
    # Aligned pairs start at day 1; the outlier return sits in pairs 1 and 2.
    assert mart[days[92]]["rolling_beta"] != pytest.approx(clean_mart[days[92]]["rolling_beta"])
    assert mart[days[93]]["rolling_beta"] == pytest.approx(clean_mart[days[93]]["rolling_beta"], rel=1e-9)


def test_flat_benchmark_gives_zero_beta(spark):
    days = business_days(D(2024, 1, 1), 6)
    rows = [("SPY", d, 100.0) for d in days] + [("XLK", d, 50.0 + i) for i, d in enumerate(days)]
    mart = mart_of(spark, rows).orderBy("date").collect()
    assert all(r["rolling_beta"] == 0 for r in mart)
    assert [r["rolling_market_variance"] for r in mart][1:] == [0.0] * (len(mart) - 1)


def test_null_and_zero_closes(spark):
    days = business_days(D(2024, 1, 1), 6)
    rows = [("XLK", days[0], 10.0), ("XLK", days[1], None), ("XLK", days[2], 12.0),
            ("XLK", days[3], 0.0), ("XLK", days[4], 5.0), ("XLK", days[5], 2.5)]
    ret = {r["date"]: r["daily_return"] for r in returns.daily_returns(
        returns.clean_bars(bars_frame(spark, rows))).collect()}
    assert days[1] in ret and ret[days[1]] is None
    assert days[2] not in ret
    assert ret[days[3]] == -1.0
    assert days[4] in ret and ret[days[4]] is None
    assert ret[days[5]] == -0.5


def test_null_return_counts_in_n(spark):
    days = business_days(D(2024, 1, 1), 5)
    rows = [("SPY", d, 100.0 + i) for i, d in enumerate(days)]
    rows += [("XLK", days[0], 10.0), ("XLK", days[1], 11.0), ("XLK", days[2], 0.0), ("XLK", days[3], 12.0),
             ("XLK", days[4], 13.0)]
    clean = returns.clean_bars(bars_frame(spark, rows))
    cov = {r["date"]: r for r in risk.rolling_covariance(returns.daily_returns(clean)).collect()}
    assert cov[days[4]]["n"] == 4


def test_benchmark_gap_drops_volatility_row(spark):
    days = business_days(D(2024, 1, 1), 5)
    rows = [("SPY", d, 100.0 + i) for i, d in enumerate(days) if i != 3]
    rows += [("XLK", d, 50.0 + 2 * i) for i, d in enumerate(days)]
    clean = returns.clean_bars(bars_frame(spark, rows))
    mart = mart_of(spark, rows)
    assert days[3] not in {r["date"] for r in mart.collect()}
    rr = {(r["symbol"], r["date"]): r for r in risk.risk_reward(returns.horizon_return(clean, 1), mart,
                                                                 seed_frame(spark, SEED)).collect()}
    assert rr[("XLK", days[3])]["avg_risk_beta"] == 0.0
    gaps = [(r["symbol"], r["date"]) for r in risk.bar_gaps(bars_frame(spark, rows)).collect()]
    assert gaps == []
    gappy = [r for r in rows if not (r[0] == "XLK" and r[1] == days[2])]
    assert [(r["symbol"], r["date"]) for r in risk.bar_gaps(bars_frame(spark, gappy)).collect()] == [("XLK", days[2])]


def test_classifier_boundaries(spark):
    from betapanel.functions import investment_type
    df = spark.createDataFrame([("XLK", 0.0, 1.0), ("XLK", 1.0, 1.0), ("XLK", 1.0, 0.99), ("XLK", None, 2.0),
                                ("XLK", -1.0, 0.5), ("SPY", -5.0, 3.0)], "symbol string, r double, b double")
    got = [r[0] for r in df.select(investment_type("symbol", "r", "b")).collect()]
    assert got == ["Toxic (Sell)", "Momentum (Ride)", "Safety (Buy)", "Stagnant (Avoid)",
                   "Stagnant (Avoid)", "Benchmark"]


def test_regime_missing_baskets(spark):
    mart = spark.createDataFrame(
        [("XLK", D(2024, 1, 2), 1.2), ("XLY", D(2024, 1, 2), 1.0),
         ("XLU", D(2024, 1, 3), 0.5)], "symbol string, date date, rolling_beta double")
    spread = {r["date"]: r for r in regime.sentiment_spread(mart).collect()}
    assert spread[D(2024, 1, 2)]["sentiment_spread"] is None
    assert [r["date"] for r in regime.market_regime(mart).collect()] == [D(2024, 1, 2)]


def test_unseeded_symbol(spark):
    days = business_days(D(2024, 1, 1), 4)
    rows = [("SPY", d, 100.0 + i) for i, d in enumerate(days)] + [("QQQ", d, 10.0 + i) for i, d in enumerate(days)]
    mart = mart_of(spark, rows).collect()
    assert all(r["sector_name"] is None and r["weighted_impact"] is None for r in mart)
    clean = returns.clean_bars(bars_frame(spark, rows))
    rr = risk.risk_reward(returns.horizon_return(clean, 1), mart_of(spark, rows), seed_frame(spark, SEED))
    assert {r["sector_name"] for r in rr.filter(F.col("symbol") == "QQQ").collect()} == {"QQQ"}


def test_training_window_bounds(spark):
    as_of = D(2026, 1, 1)
    mart = spark.createDataFrame(
        [("XLK", as_of - dt.timedelta(days=730), 1.0), ("XLK", as_of - dt.timedelta(days=731), 1.0),
         ("XLK", as_of + dt.timedelta(days=5), 1.0), ("XLK", as_of, None)],
        "symbol string, date date, rolling_beta double")
    kept = sorted(r["date"] for r in forecast.training_window(mart, as_of).collect())
    assert kept == [as_of - dt.timedelta(days=730), as_of + dt.timedelta(days=5)]


def test_short_series_skipped(spark):
    series = spark.createDataFrame(
        [(D(2024, 1, 1), 1.0, "XLK"), (D(2024, 1, 2), 1.1, "XLK"),
         (D(2024, 1, 1), 0.5, "XLU"), (D(2024, 1, 2), 0.6, "XLU"), (D(2024, 1, 3), 0.55, "XLU")],
        "date date, rolling_beta double, symbol string")
    assert [r["symbol"] for r in forecast.forecast_train(series).collect()] == ["XLU"]
    with pytest.raises(forecast.ForecastError):
        forecast.forecast_train(series, on_error="abort")


def test_stale_and_orphan_predictions(spark):
    mart = spark.createDataFrame([("XLK", D(2024, 1, 5), 1.0), ("XLK", D(2024, 1, 8), None)],
                                 "symbol string, date date, rolling_beta double")
    preds = spark.createDataFrame(
        [("XLK", D(2024, 1, 5), 1.0, 0.5, 1.5), ("XLK", D(2024, 1, 6), 1.0, 0.5, 1.5),
         ("QQQ", D(2024, 1, 6), 1.0, 0.5, 1.5), ("QQQ", D(2024, 1, 7), 1.0, 0.5, 1.5)],
        "symbol string, date date, forecast double, lower_bound double, upper_bound double")
    report = {r["symbol"]: (r["reason"], r["dropped_rows"], r["kept_rows"])
              for r in forecast.stale_prediction_report(mart, preds).collect()}
    assert report == {"XLK": ("stale", 1, 1), "QQQ": ("no_history", 2, 0)}


def test_backtest_scores_held_out_days(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    # A pure drift series: the held-out days lie exactly on the forecast.
    series = spark.createDataFrame([(d, 1.0 + 0.01 * i, "XLK") for i, d in enumerate(days)],
                                   "date date, rolling_beta double, symbol string")
    row = forecast.forecast_backtest(series).collect()[0]
    assert row["n_train"] == 90 and row["n_scored"] == 30
    assert row["mae"] == pytest.approx(0, abs=1e-9) and row["coverage"] == 1.0
    noisy = spark.createDataFrame([(d, 1.0 + (0.3 if i % 2 else -0.3) + (2.0 if i >= 90 else 0.0), "XLU")
                                   for i, d in enumerate(days)], "date date, rolling_beta double, symbol string")
    shifted = forecast.forecast_backtest(noisy).collect()[0]
    assert shifted["mae"] > 1.0 and shifted["coverage"] < 1.0
