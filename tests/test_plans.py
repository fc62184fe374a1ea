"""Physical plans: no Python UDFs, no Cartesian products, bounded broadcasts, pushed filters."""

from __future__ import annotations

import re

from support import data_dir

from betapanel.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import io
    from contextlib import redirect_stdout
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_udf_or_cartesian(spark):
    folder = data_dir("sf0.001")
    for name in ("sector_volatility", "risk_reward", "market_regime", "forecast_combined", "bar_gaps",
                 "quote_quarantine", "check_no_duplicates", "flatten_quotes"):
        text = formatted(getattr(q, name)(spark, folder))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_volatility_broadcasts_benchmark_and_reads_needed_columns(spark):
    text = formatted(q.sector_volatility(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin Inner BuildRight" in text
    assert "Window" in text
    # The stored returns are read with only the columns the mart needs.
    assert "ReadSchema: struct<symbol:string,date:date,daily_return:double>" in text


def test_benchmark_filter_reaches_stored_returns(spark):
    text = formatted(q.sector_volatility(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,SPY), IsNotNull(date)]" in text


def test_dedup_aggregates_before_the_shuffle(spark):
    text = formatted(q.dedup_keep_first(spark, data_dir("sf0.001")))
    exchange = re.compile(r"^\(\d+\) Exchange", re.M)  # operators are described from the scan upwards
    below, _, above = text.partition("partial_min")
    assert exchange.search(above) and not exchange.search(below)


def test_benchmark_join_falls_back_to_a_shuffle(spark):
    from betapanel.operators import risk
    from betapanel.plans.derived import Derived
    from betapanel.plans.inputs import Inputs
    daily = Derived(Inputs(spark, data_dir("sf0.001"))).stored_daily
    shuffled = risk.benchmark_align(daily, broadcast_benchmark=False)
    broadcast = risk.benchmark_align(daily)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in formatted(risk.benchmark_align(daily, broadcast_benchmark=False))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_presentation_order(spark):
    from betapanel.plans import jobs
    df = spark.createDataFrame([("XLK", "2024-01-02"), ("SPY", "2024-01-03"), ("XLF", "2024-01-03")],
                               "symbol string, date string")
    got = [(r[0], r[1]) for r in jobs.present(df, jobs.RISK).collect()]
    assert got == [("SPY", "2024-01-03"), ("XLF", "2024-01-03"), ("XLK", "2024-01-02")]
