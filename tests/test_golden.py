"""Hand-worked values: a three-symbol panel, its marts and a short forecast."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from frames import D, bars_frame, seed_frame
from pyspark.sql import functions as F

from betapanel.operators import forecast, regime, returns, risk

# SPY, XLK and XLU closes; XLK moves twice and XLU half as much as SPY.
PANEL = [
    ("SPY", D(2024, 1, 2), 100.0), ("XLK", D(2024, 1, 2), 50.0), ("XLU", D(2024, 1, 2), 40.0),
    ("SPY", D(2024, 1, 3), 110.0), ("XLK", D(2024, 1, 3), 60.0), ("XLU", D(2024, 1, 3), 42.0),
    ("SPY", D(2024, 1, 4), 99.0), ("XLK", D(2024, 1, 4), 48.0), ("XLU", D(2024, 1, 4), 39.9),
    ("SPY", D(2024, 1, 5), 108.9), ("XLK", D(2024, 1, 5), 57.6), ("XLU", D(2024, 1, 5), 41.895),
    ("SPY", D(2024, 1, 8), 108.9), ("XLK", D(2024, 1, 8), 57.6), ("XLU", D(2024, 1, 8), 41.895),
]
# Weights of the two sector funds in percent.
SEED = [("XLK", "Technology", 34.30), ("XLU", "Utilities", 2.39)]


@pytest.fixture()
def panel(spark):
    clean = returns.clean_bars(bars_frame(spark, PANEL))
    return clean, seed_frame(spark, SEED)


def by_key(df, *cols):
    return {tuple(r[c] for c in ("symbol", "date")): r for r in df.collect()} if not cols else \
        {tuple(r[c] for c in cols): r for r in df.collect()}


def test_daily_returns(panel):
    clean, _ = panel
    got = by_key(returns.daily_returns(clean))
    assert ("SPY", D(2024, 1, 2)) not in got
    assert got[("XLK", D(2024, 1, 3))]["daily_return"] == pytest.approx(0.2)
    assert got[("XLU", D(2024, 1, 4))]["daily_return"] == pytest.approx(-0.05)
    assert got[("SPY", D(2024, 1, 8))]["daily_return"] == 0


def test_volatility_mart(panel):
    clean, seed = panel
    mart = by_key(risk.sector_volatility(returns.daily_returns(clean), seed))
    first = mart[("XLK", D(2024, 1, 3))]
    assert first["rolling_covariance"] is None and first["rolling_market_variance"] is None
    assert first["rolling_beta"] == 0 and first["weighted_impact"] == 0
    expected = {D(2024, 1, 4): (1 / 50, 1 / 25, 1 / 100), D(2024, 1, 5): (1 / 75, 2 / 75, 1 / 150),
                D(2024, 1, 8): (11 / 1200, 11 / 600, 11 / 2400)}
    for day, (var, cov_k, cov_u) in expected.items():
        k, u = mart[("XLK", day)], mart[("XLU", day)]
        assert k["rolling_market_variance"] == pytest.approx(var, rel=1e-9)
        assert k["rolling_covariance"] == pytest.approx(cov_k, rel=1e-9)
        assert u["rolling_covariance"] == pytest.approx(cov_u, rel=1e-9)
        assert k["rolling_beta"] == pytest.approx(2, rel=1e-9)
        assert u["rolling_beta"] == pytest.approx(0.5, rel=1e-9)
        assert k["weighted_impact"] == pytest.approx(0.686, rel=1e-9)
        assert u["weighted_impact"] == pytest.approx(0.01195, rel=1e-9)
    assert ("SPY", D(2024, 1, 4)) not in mart


def test_market_regime(panel):
    clean, seed = panel
    mart = risk.sector_volatility(returns.daily_returns(clean), seed)
    got = by_key(regime.market_regime(mart), "date")
    assert set(got) == {(D(2024, 1, 4),), (D(2024, 1, 5),), (D(2024, 1, 8),)}
    for r in got.values():
        assert r["offensive_beta"] == pytest.approx(2)
        assert r["defensive_beta"] == pytest.approx(0.5)
        assert r["sentiment_spread"] == pytest.approx(1.5)
        assert r["tech_bubble_ratio"] == pytest.approx(1.6)


def test_risk_reward_two_bar_horizon(panel):
    clean, seed = panel
    mart = risk.sector_volatility(returns.daily_returns(clean), seed)
    got = by_key(risk.risk_reward(returns.horizon_return(clean, horizon=2), mart, seed))
    for day in (D(2024, 1, 4), D(2024, 1, 5)):
        assert got[("XLK", day)]["total_return_pct"] == pytest.approx(-4)
        assert got[("XLK", day)]["investment_type"] == "Toxic (Sell)"
        assert got[("XLU", day)]["total_return_pct"] == pytest.approx(-0.25)
        assert got[("XLU", day)]["investment_type"] == "Stagnant (Avoid)"
        assert got[("SPY", day)]["total_return_pct"] == pytest.approx(-1)
    last = D(2024, 1, 8)
    assert got[("XLK", last)]["total_return_pct"] == pytest.approx(20)
    assert got[("XLK", last)]["investment_type"] == "Momentum (Ride)"
    assert got[("XLU", last)]["investment_type"] == "Safety (Buy)"
    assert got[("SPY", last)]["total_return_pct"] == pytest.approx(10)
    for (symbol, _), r in got.items():
        if symbol == "SPY":
            assert r["investment_type"] == "Benchmark" and r["avg_risk_beta"] == 1.0
            assert r["approx_weight_pct"] is None and r["sector_name"] == "S&P 500 Benchmark"


def test_random_walk_forecast(spark):
    series = spark.createDataFrame(
        [(D(2024, 1, 1) + dt.timedelta(days=i), v, "XLK") for i, v in enumerate([1.0, 1.2, 1.1, 1.3])],
        "date date, rolling_beta double, symbol string")
    model = forecast.forecast_train(series).collect()[0]
    assert model["mu"] == pytest.approx(0.1)
    assert model["sigma"] == pytest.approx(math.sqrt(0.03))
    steps = {r["date"]: r for r in forecast.forecast_predict(forecast.forecast_train(series)).collect()}
    assert len(steps) == 30
    one, two = steps[D(2024, 1, 5)], steps[D(2024, 1, 6)]
    assert one["forecast"] == pytest.approx(1.4)
    assert one["upper_bound"] - one["forecast"] == pytest.approx(0.391993, abs=1e-6)
    assert two["forecast"] == pytest.approx(1.5)
    assert two["forecast"] - two["lower_bound"] == pytest.approx(0.619795, abs=1e-6)


def test_combined_mart(panel, spark):
    clean, seed = panel
    mart = risk.sector_volatility(returns.daily_returns(clean), seed)
    preds = spark.createDataFrame(
        [("XLK", D(2024, 1, 8), 2.0, 1.5, 2.5), ("XLK", D(2024, 1, 9), 2.1, 1.4, 2.8),
         ("XLE", D(2024, 1, 9), 1.0, 0.5, 1.5)],
        "symbol string, date date, forecast double, lower_bound double, upper_bound double")
    rows = forecast.forecast_combined(mart, preds, seed).collect()
    history = [r for r in rows if r["type"] == "history"]
    future = [r for r in rows if r["type"] == "forecast"]
    assert len(history) == 8 and len(future) == 1
    assert (future[0]["symbol"], future[0]["date"]) == ("XLK", D(2024, 1, 9))
    seams = [r for r in history if r["forecast_beta"] is not None]
    assert {(r["symbol"], r["date"]) for r in seams} == {("XLK", D(2024, 1, 8)), ("XLU", D(2024, 1, 8))}
    assert all(r["forecast_beta"] == r["actual_beta"] and r["lower_bound"] is None for r in seams)
    assert forecast.check_forecast_after_history(mart, preds).filter(F.col("symbol") == "XLK").count() == 1
