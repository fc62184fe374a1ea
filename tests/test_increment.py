"""The volatility mart after a change of bars equals a full build, and a failed update changes no table."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from frames import bars_frame, business_days, seed_frame
from support import data_dir, diff_rows

from betapanel.operators import returns, risk
from betapanel.plans import jobs
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import TableStore


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("case", ["next day", "next day and trimmed", "late benchmark bar", "late bar", "new instrument", "gaps"])
def test_updated_mart_equals_a_full_build(spark, case):
    pick = random.Random(case)
    days = business_days(dt.date(2025, 1, 1), 230)
    bars = {(s, d): round(pick.uniform(50, 60), 2) for s in ("SPY", "AAA", "BBB", "CCC") for d in days if case != "gaps" or pick.random() < 0.8}
    after = dict(bars)
    before = {k: v for k, v in bars.items() if k[1] != days[-1]}
    if case in ("next day and trimmed", "gaps"):
        after = {(s, d): v for (s, d), v in after.items() if d > days[1 if s == "SPY" else 2] or s == "CCC"}
    if case == "late benchmark bar":
        before.pop(("SPY", days[120]))
    if case == "late bar":
        before.pop(("BBB", days[60]))
        before[("AAA", days[-1])] = after[("AAA", days[-1])]
    if case == "new instrument":
        before = {k: v for k, v in before.items() if k[0] != "CCC"}
    seed = seed_frame(spark, [("AAA", "One", 10.0), ("AAA", "Two", 20.0), ("BBB", None, None)])

    def frame(of):
        return bars_frame(spark, [(s, d, v) for (s, d), v in of.items()])

    def keys(of):
        return spark.createDataFrame(list(of), "symbol string, date date")

    clean = returns.clean_bars(frame(after))
    mart = risk.sector_volatility(returns.daily_returns(returns.clean_bars(frame(before))), seed)
    ranges = risk.changed_ranges(mart, keys(set(after) - set(before)), keys(set(before) - set(after)))
    got = risk.updated_volatility(mart, clean, ranges, seed)
    assert diff_rows(rows(got), rows(risk.sector_volatility(returns.daily_returns(clean), seed)), rel=1e-9, abs_=1e-9) == []
    if case == "next day":
        assert {(r["head_to"], r["tail_from"], r["history_from"]) for r in ranges.collect()} == {(None, days[-1], days[-93])}  # 92 rows before the new one


def test_sums_over_blocks_equal_sums_over_frames(spark):
    values = [None if i % 17 == 3 else (1e9 if i == 20 else 0.01 * (i % 7 - 3)) for i in range(40)]
    days = business_days(dt.date(2025, 1, 1), len(values))
    aligned = spark.createDataFrame([("A", d, v, 0.5) for d, v in zip(days, values)],
                                    "symbol string, date date, sector_return double, market_return double")
    for i, r in enumerate(risk.rolling_moments(aligned, preceding=6).orderBy("date").collect()):
        own = [v for v in values[max(0, i - 6):i + 1] if v is not None]
        assert r["n"] == min(i + 1, 7)
        assert r["sum_s"] == pytest.approx(sum(own), rel=1e-12, abs=1e-12)  # the outlier leaves no error behind
        assert r["sum_mm"] == 0.25 * r["n"]


def test_failed_update_changes_neither_table(spark, scratch_dir, monkeypatch):
    inp, store = Inputs(spark, data_dir("sf0.001")), TableStore(spark, f"{scratch_dir}/wh")
    early = "landed_at < timestamp_ntz'2026-01-02 00:00:00'"
    jobs.refresh_upstream(store, jobs.ingest_bars(store, inp.quotes().filter(early), inp.requests()), inp.seed(), "log")
    late = inp.quotes().filter(f"not {early}")
    before = store.current_paths(jobs.RAW), store.current_paths(jobs.VOLATILITY)

    def broken(tables, version):
        raise OSError("storage is gone")

    with monkeypatch.context() as m:
        m.setattr(store, "_commit", broken)
        with pytest.raises(OSError):
            jobs.refresh_increment(store, late, inp.requests(), inp.seed())
    assert (store.current_paths(jobs.RAW), store.current_paths(jobs.VOLATILITY)) == before
    assert not jobs.refresh_increment(store, late, inp.requests(), inp.seed()).isEmpty()
    changed = store.current_paths(jobs.RAW) + store.current_paths(jobs.VOLATILITY)
    assert not set(changed) & set(before[0] + before[1])
    assert TableStore(spark, store.root).row_count(jobs.RAW) == store.read(jobs.RAW).count()
    jobs.publish(store, jobs.VOLATILITY, store.read(jobs.VOLATILITY))  # a later version of one table alone
    assert store.current_paths(jobs.RAW) == changed[:1] and store.current_paths(jobs.VOLATILITY) != changed[1:]
