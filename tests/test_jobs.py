"""The refresh jobs: tables are written, checks reported, and failures raised."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir

from betapanel.operators import ingest, quality
from betapanel.plans import jobs
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import TableStore


def test_refresh_marts_writes_then_fails_on_violations(spark, scratch_dir):
    inp = Inputs(spark, data_dir("odd"))
    store = TableStore(spark, f"{scratch_dir}/wh")
    with pytest.raises(quality.CheckFailed) as failed:
        jobs.refresh_marts(store, inp.quotes(), inp.requests(), inp.seed(), as_of="2026-01-01")
    assert any(check == "not_null:close" for _, check, _ in failed.value.failures)
    for name in (jobs.VOLATILITY, jobs.PREDICTION, jobs.REGIME, jobs.RISK, jobs.COMBINED, jobs.CHECK_RESULTS):
        assert store.exists(name), name
    report = store.read(jobs.CHECK_RESULTS)
    assert report.count() == 32
    preds = store.read(jobs.PREDICTION)
    per_symbol = preds.groupBy("symbol").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per_symbol) == (30, 30)
    assert preds.filter(F.col("symbol").contains('"')).count() == 0


def test_refresh_marts_needs_the_benchmark(spark, scratch_dir):
    inp = Inputs(spark, data_dir("sf0.001"))
    store = TableStore(spark, f"{scratch_dir}/wh")
    no_spy = inp.quotes().filter(F.upper(F.trim("symbol")) != "SPY")
    with pytest.raises(ingest.IngestError):
        jobs.refresh_marts(store, no_spy, inp.requests(), inp.seed(), as_of="2026-01-01", on_violation="log")
    assert not store.exists(jobs.RAW) and not store.exists(jobs.STAGE) and not store.exists(jobs.VOLATILITY)


def test_upstream_refresh_logs_when_asked(spark, scratch_dir):
    inp = Inputs(spark, data_dir("sf0.001"))
    store = TableStore(spark, f"{scratch_dir}/wh")
    bars = jobs.ingest_bars(store, inp.quotes(), inp.requests())
    vol = jobs.refresh_upstream(store, bars, inp.seed(), on_violation="log")
    assert vol.count() == store.row_count(jobs.VOLATILITY) > 0
    checks = {r["check_name"] for r in store.read(jobs.CHECK_RESULTS).collect()}
    assert "not_null:rolling_beta" in checks and "unique:symbol" in checks
