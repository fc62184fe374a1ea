"""Roll-ups, splits, episodes, factors and checks on small tables, with values worked out by hand."""

from __future__ import annotations

import math

import pytest
from frames import D, bars_frame, seed_frame
from support import diff_rows

from betapanel.operators import factors, quality, regime, returns, risk

D1, D2 = D(2026, 1, 1), D(2026, 1, 2)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def mart(spark):
    return spark.createDataFrame([
        ("XLK", "Tech", D1, 2.0, 0.4, 20.0), ("XLF", "Money", D1, 1.0, 0.1, 10.0), ("XLU", "Power", D1, 0.5, 0.05, 10.0),
        ("XLF", "Money", D1, 1.0, None, None), ("ZZZ", None, D1, None, None, None), ("XLP", "Food", D2, 0.8, 0.08, 10.0),
    ], "symbol string, sector_name string, date date, rolling_beta double, weighted_impact double, approx_weight_pct double")


def test_baskets_and_cross_section(mart):
    want = [(D1, "offensive", 4 / 3, 3), (D1, "defensive", 0.5, 1), (D2, "offensive", None, 0), (D2, "defensive", 0.8, 1)]
    assert diff_rows(rows(regime.basket_average(mart)), want) == []
    assert diff_rows(rows(regime.cross_section_mean(mart)), [(D1, 1.125, 4), (D2, 0.8, 1)]) == []


def test_beta_matrix_takes_the_largest_of_repeated_betas(mart):
    got = {r["date"]: r for r in regime.sector_beta_matrix(mart).collect()}
    assert (got[D1]["beta_xlk"], got[D1]["beta_xlf"], got[D1]["beta_xlp"]) == (2.0, 1.0, None)
    assert got[D2]["beta_xlp"] == 0.8


def test_contributions_to_index_risk(mart):
    want = [(D1, "Tech", 0.4, 20.0, 1, 2.0), (D1, "Money", 0.1, 10.0, 2, 1.0), (D1, "Power", 0.05, 10.0, 1, 0.5),
            (D2, "Food", 0.08, 10.0, 1, 0.8)]
    assert diff_rows(rows(regime.sector_risk_contribution(mart)), want) == []
    assert diff_rows(rows(regime.index_risk_by_date(mart)), [(D1, 0.55, 40.0, 4), (D2, 0.08, 10.0, 1)]) == []


def test_snapshot_and_mix(spark):
    marks = spark.createDataFrame([("A", D1, "Safety (Buy)", 4.0), ("A", D2, "Toxic (Sell)", -2.0), ("B", D1, "Safety (Buy)", 2.0),
                                   ("C", D1, "Toxic (Sell)", None)],
                                  "symbol string, date date, investment_type string, total_return_pct double")
    assert {(r[0], r[1]) for r in rows(regime.latest_risk_snapshot(marks))} == {("A", D2), ("B", D1), ("C", D1)}
    want = [(D1, "Safety (Buy)", 2, 3.0), (D1, "Toxic (Sell)", 1, None), (D2, "Toxic (Sell)", 1, -2.0)]
    assert diff_rows(rows(regime.investment_type_mix(marks)), want) == []


def test_labels_of_instruments(spark):
    seed = seed_frame(spark, [("AAA", "Ores", 1.0), ("AAA", None, 2.0)])
    bars = bars_frame(spark, [("AAA", D1, 1.0), ("AAA", D2, 1.0), ("SPY", D1, 1.0), ("NEW", D1, 1.0)])
    want = [("AAA", "Ores", 1.0, "Ores"), ("AAA", None, 2.0, "AAA"), ("SPY", None, None, "S&P 500 Benchmark"), ("NEW", None, None, "NEW")]
    assert diff_rows(rows(risk.sector_enrich(bars, seed)), want) == []


def test_checks_count_violations(spark):
    tables = {"sector_metadata": seed_frame(spark, [("AAA", None, 1.0), ("AAA", "x", None), (None, "y", None)]),
              "mart_risk_reward_scatter": spark.createDataFrame(
                  [(D1, "AAA", "x", 1.0, 1.0, "Benchmark"), (D1, "BBB", "x", 1.0, None, "Buy")],
                  "date date, symbol string, sector_name string, avg_risk_beta double, total_return_pct double, investment_type string")}
    nulls = {(r[0], r[1]): r[2] for r in rows(quality.check_not_null(tables))}
    assert [nulls["sector_metadata", c] for c in ("symbol", "sector_name", "approx_weight_pct")] == [1, 1, 2]
    assert nulls["mart_risk_reward_scatter", "total_return_pct"] == 1
    assert rows(quality.check_unique(tables)) == [("sector_metadata", "symbol", "AAA", 2)]
    assert rows(quality.check_accepted_values({"mart_risk_reward_scatter": tables["mart_risk_reward_scatter"]},
                                              {"mart_risk_reward_scatter": {"investment_type": ("Benchmark",)}})) == [
        ("mart_risk_reward_scatter", "investment_type", "Buy", 1)]


def test_episodes_end_when_the_sign_changes(spark):
    days = [D(2026, 1, n) for n in range(1, 7)]
    mart = spark.createDataFrame(
        [(days[0], 1.0, 1.3), (days[1], None, 9.0), (days[2], 3.0, 1.2), (days[3], 0.0, 1.0), (days[4], -1.0, None), (days[5], -3.0, 2.0)],
        "date date, sentiment_spread double, tech_bubble_ratio double")
    want = [("offensive", days[0], days[2], 2, 2.0, 1), ("neutral", days[3], days[3], 1, 0.0, 0), ("defensive", days[4], days[5], 2, -2.0, 1)]
    assert diff_rows(rows(regime.regime_episodes(mart)), want) == []


def test_splits_are_taken_out(spark):
    closes = [100.0, 50.0, None, 0.0, 51.0, 153.0, 140.0]  # one share became two, later three became one
    bars = bars_frame(spark, [("AAA", D(2026, 1, n), c) for n, c in enumerate(closes, 1)])
    got = {r["date"].day: (r["split_ratio"], r["adjusted_close"]) for r in returns.split_adjusted_bars(bars).collect()}
    assert [got[n][0] for n in range(1, 8)] == [1.0, 2.0, 1.0, 1.0, 1.0, pytest.approx(1 / 3), 1.0]
    assert [got[n][1] for n in range(1, 8)] == [pytest.approx(150.0), pytest.approx(150.0), None, 0.0, pytest.approx(153.0), 153.0, 140.0]


def test_factors_of_two_funds(spark):
    moves = [(0.01, 0.01), (-0.01, -0.01), (0.02, 0.02), (-0.02, -0.02)]  # always equal: one factor explains all
    daily = spark.createDataFrame([(s, D(2026, 1, n), r) for n, pair in enumerate(moves, 1) for s, r in zip(("A", "B"), pair)]
                                  + [("A", D(2026, 1, 9), 0.5)], "symbol string, date date, daily_return double")
    got = {(r["factor"], r["symbol"]): r for r in factors.return_factors(daily, ("A", "B")).collect()}
    assert got[1, "A"]["variance"] == pytest.approx(2 * 0.001 / 3) and got[1, "A"]["explained_share"] == pytest.approx(1)
    assert abs(got[1, "A"]["loading"]) == pytest.approx(math.sqrt(0.5)) and got[2, "A"]["variance"] == 0
    assert factors.return_factors(daily.filter("date = '2026-01-01'"), ("A", "B")).isEmpty()
