"""Steps over whole series are dealt to more tasks as tables grow, and read no more than they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from support import data_dir

from betapanel.operators import quality, returns
from betapanel.plans import jobs, named_tables, queries
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import TableStore


def plan(df) -> list[str]:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue().splitlines()


@pytest.fixture()
def written(spark, monkeypatch):
    """Plans of everything that is written during a test."""
    plans, kind = [], type(spark.range(1))
    write = kind.write.fget
    monkeypatch.setattr(kind, "write", property(lambda df: (plans.append(plan(df)), write(df))[1]))
    return plans


@pytest.mark.parametrize("name", ["index_risk_by_date", "rolling_moments", "volatility_alerts", "history_seam", "refresh_marts"])
def test_windows_over_series_get_tasks_by_the_number_of_rows(spark, written, monkeypatch, name):
    monkeypatch.setattr(returns, "ROWS_PER_TASK", 1000)
    written.append(plan(getattr(queries, name)(spark, data_dir("sf0.001"))))
    dealt = [next(x for x in lines[i:] if "Exchange hashpartitioning" in x)
             for lines in written for i, line in enumerate(lines) if "Window [" in line and "symbol#" in line]
    assert dealt and [x for x in dealt if "REPARTITION_BY_NUM" not in x] == []


def test_an_increment_joins_keys_in_tasks_by_the_number_of_rows(spark, written, monkeypatch, scratch_dir):
    monkeypatch.setattr(returns, "ROWS_PER_TASK", 1000)
    inp, store = Inputs(spark, data_dir("sf0.001")), TableStore(spark, f"{scratch_dir}/wh")
    early = "landed_at < timestamp_ntz'2026-01-02 00:00:00'"
    jobs.refresh_upstream(store, jobs.ingest_bars(store, inp.quotes().filter(early), inp.requests()), inp.seed(), "log")
    written.clear()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        written.append(plan(jobs.refresh_increment(store, inp.quotes().filter(f"not {early}"), inp.requests(), inp.seed())))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sides = []
    for lines in written:
        for i, line in enumerate(lines):
            if re.search(r"SortMergeJoin \[symbol#\d+, date#\d+\]", line):
                depth = line.index("SortMergeJoin")
                children = [j for j in range(i + 1, len(lines)) if lines[j][depth:depth + 2] in (":-", "+-")][:2]
                sides += [next(x for x in lines[j:] if "Exchange" in x) for j in children]
    assert len(sides) == 6 and [x for x in sides if "REPARTITION_BY_NUM" not in x] == []


def test_keys_of_stored_tables_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(returns, "ROWS_PER_TASK", 10)
    bars = spark.range(95).selectExpr("concat('S', id % 5) AS symbol", "date_add(DATE'2025-01-01', CAST(id / 5 AS INT)) AS date",
                                      "1.0D AS close", "CAST(id AS STRING) AS pk_symbol_date")
    unique = quality.check_unique({"stg_market_data": bars.unionByName(bars.filter("pk_symbol_date < 2"))})
    assert sorted((r["value"], r["n"]) for r in unique.collect()) == [("0", 2), ("1", 2)]
    for counted in (unique, quality.key_counts(bars, "market_data", stored=True)):
        lines = plan(counted)
        first = max(i for i, line in enumerate(lines) if "HashAggregate(keys=[" in line and "keys=[]" not in line)
        assert "REPARTITION_BY_NUM" in next(line for line in lines[first:] if "Exchange" in line)
        assert not any("ENSURE_REQUIREMENTS" in line and "hashpartitioning" in line for line in lines)


def test_the_view_of_clean_bars_shuffles_nothing(spark, scratch_dir):
    inp, store = Inputs(spark, data_dir("sf0.001")), TableStore(spark, f"{scratch_dir}/wh")
    jobs.ingest_bars(store, inp.quotes(), inp.requests())
    named_tables.point_names(store)
    assert not any("Exchange" in line for line in plan(spark.table("public_staging.stg_market_data")))
