"""The whole day's job, and alerts that are raised once."""

from __future__ import annotations

import pytest
from frames import D, bars_frame, business_days
from support import data_dir

from betapanel.operators.quality import CheckFailed
from betapanel.plans import jobs
from betapanel.plans.daily import daily_run
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import TableStore


def test_a_day_with_failed_checks_leaves_all_names_current(spark, scratch_dir):
    inp, store = Inputs(spark, data_dir("sf0.001")), TableStore(spark, f"{scratch_dir}/wh")
    inputs = inp.quotes(), inp.requests(), inp.seed()
    with pytest.raises(CheckFailed):
        daily_run(store, *inputs, "2026-01-02")
    tables = ("raw.market_data", "public_analytics.mart_forecast_combined", "public_seeds.sector_metadata_history")
    before = {name: spark.table(name).count() for name in tables}
    again = {f"{r.schema_name}.{r.relation_name}": r for r in daily_run(store, *inputs, "2026-01-02", "log").collect()}
    assert len(again) == 11 and {name: again[name].row_count for name in tables} == before
    assert before["public_seeds.sector_metadata_history"] == inp.seed().select("symbol").distinct().count()
    assert again["public_seeds.sector_metadata"].latest_date is None
    assert again["raw.market_data"].latest_date == again["public_analytics.mart_market_regime"].latest_date


def test_each_alert_is_raised_once(spark, scratch_dir):
    store, days = TableStore(spark, f"{scratch_dir}/wh"), business_days(D(2025, 1, 1), 120)
    close = [100.0 + n % 2 for n in range(120)]
    close[91], close[110] = 120.0, 130.0  # the first has 90 returns before it
    rows = [("AAA", day, value) for day, value in zip(days, close)]
    early = {r.date for r in jobs.volatility_alerts(store, bars_frame(spark, rows[:100])).collect()}
    assert days[91] in early
    first = store.read(jobs.ALERTS).collect()
    found = {r.date for r in jobs.volatility_alerts(store, bars_frame(spark, rows)).collect()}
    assert early < found and days[110] in found
    for _ in range(2):
        table = store.read(jobs.ALERTS).collect()
        assert len(table) == len(found) and set(first) <= set(table)
        jobs.volatility_alerts(store, bars_frame(spark, rows))
