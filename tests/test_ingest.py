"""Parsing, deduplication, universe handling and quarantine of landed quotes."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import D, landed_frame, requests_frame
from pyspark.sql import functions as F

from betapanel.operators import ingest, quality
from betapanel.plans import jobs
from betapanel.sources.tables import TableStore

T0 = dt.datetime(2026, 1, 1, 3, 0)
T1 = dt.datetime(2026, 1, 1, 5, 0)

# Made-up landed rows: padded and lower-case tickers, bad numbers, an undated row,
# an exact repeat and a corrected copy that lands later.
LANDED = [
    (1, "f1.csv", T0, " spy", "2024-01-02 00:00:00", "1.0", "2.0", "0.5", "1.5", "100.5"),
    (1, "f1.csv", T0, "SPY", "2024-01-03", "1.0", "2.0", "0.5", "n/a", "1234.0"),
    (1, "f1.csv", T0, "XLK", "2024-01-02", "", "2.0", "0.5", "NaN", None),
    (1, "f1.csv", T0, "XLK", None, "1", "1", "1", "1", "1"),
    (1, "f1.csv", T0, "XLK", "2024-01-03", "3", "3", "3", "3", "-2.5"),
    (1, "f1.csv", T0, "XLK", "2024-01-03", "3", "3", "3", "3", "-2.5"),
    (2, "f2.csv", T1, "XLK", "2024-01-03", "3", "3", "3", "4", "7"),
    (2, "f2.csv", T1, "xlk ", "2024-01-04", "5", "5", "5", "5", "inf"),
]


@pytest.fixture()
def landed(spark):
    return landed_frame(spark, LANDED)


def test_coerce_types(landed):
    rows = ingest.coerce_types(landed).collect()
    assert len(rows) == len(LANDED)
    first = rows[0]
    assert (first["symbol"], first["date"], first["close"], first["volume"]) == ("SPY", D(2024, 1, 2), 1.5, 101)
    assert rows[1]["close"] is None and rows[1]["volume"] == 1234
    assert rows[2]["open"] is None and rows[2]["close"] is None and rows[2]["volume"] is None
    assert rows[3]["date"] is None
    assert rows[4]["volume"] == -3
    assert rows[7]["symbol"] == "XLK" and rows[7]["volume"] is None


def test_unreadable_date_raises(spark):
    # Made-up garbage date text.
    bad = landed_frame(spark, [(1, "f.csv", T0, "SPY", "not a date", "1", "1", "1", "1", "1")])
    with pytest.raises(Exception):
        ingest.coerce_types(bad).collect()


def test_keep_first_and_copies(landed):
    got = {(r["symbol"], r["date"]): r for r in ingest.dedup_keep_first(ingest.coerce_types(landed)).collect()}
    xlk = got[("XLK", D(2024, 1, 3))]
    assert xlk["close"] == 3 and xlk["batch_id"] == 1 and xlk["copies"] == 3
    assert ("XLK", None) not in got


def test_value_order_dedup_ignores_arrival(landed):
    parsed = ingest.coerce_types(landed)
    one = {(r[0], r[1]): tuple(r) for r in ingest.dedup_row_number(parsed).collect()}
    two = {(r[0], r[1]): tuple(r) for r in ingest.dedup_row_number(parsed.repartition(3).orderBy(F.rand(7))).collect()}
    assert one == two
    assert one[("XLK", D(2024, 1, 3))][3] == 3.0


def test_distinct_keeps_conflicts(landed):
    rows = ingest.distinct_rows(ingest.coerce_types(landed)).filter(
        (F.col("symbol") == "XLK") & (F.col("date") == D(2024, 1, 3))).collect()
    assert sorted(r["close"] for r in rows) == [3.0, 4.0]


def test_duplicate_keys_and_key_counts(landed):
    parsed = ingest.coerce_types(landed).filter(F.col("date").isNotNull())
    dup = {(r["symbol"], r["date"]): r["n"] for r in ingest.duplicate_keys(parsed).collect()}
    assert dup == {("XLK", D(2024, 1, 3)): 3}
    counts = quality.key_counts(parsed, "stage").first()
    assert (counts["total_rows"], counts["distinct_keys"], counts["duplicated_keys"], counts["passed"]) == (7, 5, 1, False)


def test_lookback_counts_bars_not_days(spark):
    from frames import bars_frame
    days = [D(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(10)]
    bars = bars_frame(spark, [("XLK", d, 1.0) for d in days] + [("XLF", days[0], 1.0)])
    kept = ingest.lookback_bars(bars, lookback=4).collect()
    assert sorted(r["date"] for r in kept if r["symbol"] == "XLK") == days[-4:]
    assert [r["date"] for r in kept if r["symbol"] == "XLF"] == [days[0]]


def test_universe_and_missing(spark, landed):
    requests = requests_frame(spark, [(1, T0, " spy, XLK,,xlk ,XLE", "2200"), (2, T0, " , ,", None),
                                      (3, T0, "QQQ", "180")])
    universe = ingest.universe_filter(requests)
    assert sorted((r[0], r[1]) for r in universe.collect()) == [(1, "SPY"), (1, "XLE"), (1, "XLK"), (3, "QQQ")]
    assert [r["request_id"] for r in ingest.empty_requests(requests).collect()] == [2]
    missing = ingest.missing_symbols(universe, landed)
    assert sorted((r[0], r[1]) for r in missing.collect()) == [(1, "XLE"), (3, "QQQ")]
    assert [r[0] for r in ingest.all_missing_requests(universe, missing).collect()] == [3]


def test_quarantine_rules(spark, landed):
    rows = landed.withColumn("source_file", F.lit("f")).withColumn(
        "source_row", F.monotonically_increasing_id())
    got = [(r["batch_id"], r["symbol"], r["date"], r["rule"], r["column"])
           for r in ingest.quote_quarantine(rows).collect()]
    rules = sorted((r[3], r[4]) for r in got)
    assert ("null_date", None) in rules and ("symbol_format", None) in rules
    assert rules.count(("bad_number", "close")) == 2
    assert ("bad_number", "open") in rules and ("null_value", "volume") in rules
    assert ("bad_number", "volume") in rules
    superseded = [r for r in got if r[3] == "superseded"]
    assert len(superseded) == 2 and all(r[2] == "2024-01-03" for r in superseded)


def test_ingest_job_replaces_raw_only_after_checks(spark, scratch_dir, landed):
    store = TableStore(spark, f"{scratch_dir}/tables")
    requests = requests_frame(spark, [(1, T0, "SPY,XLK,XLE", "2200")])
    raw = jobs.ingest_bars(store, landed, requests)
    assert raw.count() == 5 and store.exists(jobs.RAW)
    before = store.current_path(jobs.RAW)
    nothing = requests_frame(spark, [(2, T0, "QQQ", "2200")])
    with pytest.raises(ingest.IngestError):
        jobs.ingest_bars(store, landed, nothing)
    with pytest.raises(ingest.IngestError):
        jobs.ingest_bars(store, landed.filter(F.trim(F.upper("symbol")) != "SPY"), requests,
                         require_benchmark="SPY")
    assert store.current_path(jobs.RAW) == before
