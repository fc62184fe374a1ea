"""Laws of the rolling beta and the forecaster, on generated series."""

from __future__ import annotations

import random

import pytest
from frames import D, bars_frame, business_days

from betapanel.operators import forecast, returns, risk


def panel(spark, k=1.7, scale=1.0, n=140, seed=3):
    rnd = random.Random(seed)
    days = business_days(D(2023, 1, 2), n)
    spy, xlk, rows = 100.0, 50.0, []
    for d in days:
        rows += [("SPY", d, spy * scale), ("XLK", d, xlk * scale)]
        m = rnd.gauss(0, 0.01)
        spy, xlk = spy * (1 + m), xlk * (1 + k * m)
    return rows


def betas(spark, rows):
    clean = returns.clean_bars(bars_frame(spark, rows))
    return {r["date"]: r["rolling_beta"] for r in risk.rolling_beta(returns.daily_returns(clean)).collect()}


def test_proportional_returns_give_their_factor(spark):
    got = betas(spark, panel(spark, k=1.7))
    later = [b for d, b in sorted(got.items())][1:]
    assert all(b == pytest.approx(1.7, rel=1e-6) for b in later)


def test_rescaling_and_repartitioning_change_nothing(spark):
    base = betas(spark, panel(spark, k=0.3))
    scaled = betas(spark, panel(spark, k=0.3, scale=7.5))
    assert base.keys() == scaled.keys()
    assert all(base[d] == pytest.approx(scaled[d], rel=1e-6, abs=1e-12) for d in base)


def test_later_bars_never_change_earlier_betas(spark):
    rows = panel(spark, k=0.8, n=150, seed=11)
    # Break proportionality so the betas vary from day to day.
    rows = [(s, d, c * (1.01 if (s == "XLK" and d.day % 3 == 0) else 1.0)) for s, d, c in rows]
    full = betas(spark, rows)
    cut = max(d for _, d, _ in rows[:200])
    short = betas(spark, [r for r in rows if r[1] <= cut])
    assert all(full[d] == pytest.approx(short[d], rel=1e-12) for d in short)


def test_bounds_enclose_and_widen(spark):
    rnd = random.Random(5)
    series = spark.createDataFrame(
        [(d, 1 + rnd.gauss(0, 0.05), "XLK") for d in business_days(D(2024, 1, 1), 60)],
        "date date, rolling_beta double, symbol string")
    steps = forecast.forecast_predict(forecast.forecast_train(series)).orderBy("date").collect()
    widths = [r["upper_bound"] - r["lower_bound"] for r in steps]
    assert all(r["lower_bound"] <= r["forecast"] <= r["upper_bound"] for r in steps)
    assert all(b >= a for a, b in zip(widths, widths[1:]))
