"""Hand-worked values of the reviews of seed, closes and labels. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

from frames import D, bars_frame, business_days, seed_frame

from betapanel.operators import outcomes, restatement, seed_history
from betapanel.plans import jobs
from betapanel.sources.tables import TableStore


def test_seed_review_accepts_only_single_values(spark, scratch_dir):
    seed = seed_frame(spark, [
        (" aaa", "Energy", 1.0), ("AAA", "energy ", 1.0), ("BBB", "Energy", 2.0), ("BBB", "Banks", 2.0),
        ("CCC", " ", 3.0), ("DDD", "Banks", float("nan")), ("EEE", "Banks", None), ("EEE", None, 5.0)])
    bars = bars_frame(spark, [(s, D(2025, 1, 2), 1.0) for s in ("AAA", "NEW", "SPY")])
    store = TableStore(spark, f"{scratch_dir}/wh")
    found = {r[0]: tuple(r)[1:] for r in jobs.seed_review(store, seed, bars).collect()}
    assert found == {
        "AAA": ("accepted", "Energy", 1.0, 2), "BBB": ("conflicting", None, 2.0, 2), "CCC": ("incomplete", None, 3.0, 1),
        "DDD": ("incomplete", "Banks", None, 1), "EEE": ("accepted", "Banks", 5.0, 2), "NEW": ("unseeded", None, None, 0)}
    assert sorted(r[0] for r in store.read(jobs.REVIEWED_SEED).collect()) == ["AAA", "EEE"]


def test_last_landed_close_above_zero_restates_a_bar(spark):
    day, landed = D(2025, 1, 2), dt.datetime
    bars = bars_frame(spark, [("AAA", day, 10.0), ("BBB", day, 10.0), ("CCC", day, None), ("DDD", day, 7.0)])
    parsed = spark.createDataFrame([
        ("AAA", day, landed(2025, 1, 3), "b1", 10.0), ("AAA", day, landed(2025, 1, 4), "b2", 12.5), ("AAA", day, landed(2025, 1, 5), "b3", 0.0),
        ("BBB", day, landed(2025, 1, 4), "b2", 11.0), ("BBB", day, landed(2025, 1, 4), "b2", 9.0), ("CCC", day, landed(2025, 1, 4), "b2", 3.0),
        ("DDD", None, landed(2025, 1, 4), "b2", 3.0)], "symbol string, date date, landed_at timestamp_ntz, batch_id string, close double")
    restated = restatement.restated_bars(bars, parsed)
    assert {r.symbol: r.close for r in restated.collect()} == {"AAA": 12.5, "BBB": 11.0, "CCC": 3.0, "DDD": 7.0}
    report = {r[0]: tuple(r)[1:4] for r in restatement.restatement_report(bars, restated).collect()}
    assert report["AAA"] == (1, 1, 25.0) and report["CCC"] == (1, 1, None) and report["DDD"] == (1, 0, 0.0)


def test_outcomes_count_a_label_once_and_leave_out_unknown_returns(spark):
    days = business_days(D(2025, 1, 1), 4)
    adjusted = spark.createDataFrame(
        [("AAA", day, price) for day, price in zip(days, (10.0, 0.0, 15.0, 20.0))]
        + [("SPY", day, price) for day, price in zip(days, (100.0, 100.0, 110.0, 100.0))], "symbol string, date date, adjusted_close double")
    risk = spark.createDataFrame([("AAA", day, "Ride") for day in (days[0], *days)] + [("SPY", day, "Benchmark") for day in days],
                                 "symbol string, date date, investment_type string")
    found = {r[0]: tuple(r)[1:] for r in outcomes.investment_type_outcomes(risk, outcomes.next_returns(adjusted, 2)).collect()}
    labels, known, mean, gains, excess = found["Ride"]
    assert (labels, known, gains) == (4, 1, 1.0) and round(mean, 9) == 50 and round(excess, 9) == 40
    assert found["Benchmark"][:2] == (4, 2) and found["Benchmark"][4] == 0


def test_impact_takes_the_weight_that_held_on_the_day(spark):
    history = spark.createDataFrame([
        ("AAA", "Old", 10.0, D(2025, 3, 1), D(2025, 7, 1)), ("AAA", "New", 20.0, D(2025, 7, 1), None),
        ("BBB", "Late", 5.0, D(2025, 7, 1), D(2025, 11, 1))], seed_history.VERSIONS)
    betas = spark.createDataFrame(
        [("AAA", D(2024, 1, 1), 1.0), ("AAA", D(2025, 6, 30), 1.0), ("AAA", D(2025, 7, 1), 1.0), ("BBB", D(2025, 6, 30), 1.0),
         ("BBB", D(2025, 7, 1), None), ("BBB", D(2025, 11, 1), 1.0), ("aaa", D(2025, 7, 1), 1.0)], "symbol string, date date, rolling_beta double")
    found = {(r.symbol, r.date): (r.sector_name, r.weighted_impact) for r in seed_history.point_in_time_impact(betas, history).collect()}
    assert found == {
        ("AAA", D(2024, 1, 1)): ("Old", 0.1), ("AAA", D(2025, 6, 30)): ("Old", 0.1), ("AAA", D(2025, 7, 1)): ("New", 0.2),
        ("BBB", D(2025, 6, 30)): (None, None), ("BBB", D(2025, 7, 1)): ("Late", None), ("BBB", D(2025, 11, 1)): (None, None),
        ("aaa", D(2025, 7, 1)): (None, None)}
