"""Incremental refreshes, separate jobs, catalog names, seed versions and the table store's upkeep."""

from __future__ import annotations

import datetime as dt

from frames import D, bars_frame, seed_frame
from pyspark.sql import functions as F
from support import data_dir, diff_rows

from betapanel.operators import ingest, seed_history
from betapanel.plans import jobs, named_tables
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import TableStore, drop_stashes, stash


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_new_landings_in_steps_equal_one_whole_ingest(spark, scratch_dir):
    inp = Inputs(spark, data_dir("sf0.001"))
    quotes, requests, seed = inp.quotes(), inp.requests(), inp.seed()
    early = F.col("landed_at") < F.lit("2026-01-02").cast("timestamp_ntz")
    store, whole = TableStore(spark, f"{scratch_dir}/steps"), TableStore(spark, f"{scratch_dir}/whole")
    jobs.refresh_upstream(store, jobs.ingest_bars(store, quotes.filter(early), requests), seed, "log")
    before = {tuple(r) for r in store.read(jobs.VOLATILITY).select("symbol", "date").collect()}
    new = rows(jobs.refresh_increment(store, quotes.filter(~early), requests, seed))
    jobs.refresh_upstream(whole, jobs.ingest_bars(whole, quotes, requests), seed, "log")
    for table in (jobs.RAW, jobs.VOLATILITY):
        assert diff_rows(rows(store.read(table)), rows(whole.read(table)), rel=1e-7) == []
    assert new and diff_rows(new, [r for r in rows(whole.read(jobs.VOLATILITY)) if (r[0], r[2]) not in before], rel=1e-7) == []
    paths = store.current_paths(jobs.RAW) + store.current_paths(jobs.VOLATILITY)
    assert jobs.refresh_increment(store, quotes.filter(~early), requests, seed).isEmpty()
    assert store.current_paths(jobs.RAW) + store.current_paths(jobs.VOLATILITY) == paths


def test_jobs_run_apart_and_names_follow_their_tables(spark, scratch_dir):
    inp = Inputs(spark, data_dir("sf0.001"))
    store = TableStore(spark, f"{scratch_dir}/wh")
    jobs.ingest_bars(store, inp.quotes(), inp.requests())
    jobs.refresh_upstream(store, store.read(jobs.RAW), inp.seed(), "log")
    ingested = store.current_paths(jobs.RAW)
    combined = jobs.refresh_forecast(store, "2026-01-01", "log")
    last = combined.filter("type = 'history'").groupBy("symbol").agg(F.max("date").alias("last"))
    ahead = combined.filter("type = 'forecast'").join(last, "symbol").select(F.date_diff("date", "last")).distinct()
    assert sorted(r[0] for r in ahead.collect()) == list(range(1, 31))
    jobs.refresh_published_downstream(store, "log")
    assert store.current_paths(jobs.RAW) == ingested  # no new ingest

    named = {f"{r[0]}.{r[1]}": r[3] for r in named_tables.publish_names(store).collect()}
    assert len(named) == 10 and named["raw.market_data"] == store.row_count(jobs.RAW)
    for view, table in (("public_staging.stg_market_data", jobs.CLEAN), ("public_intermediate.int_daily_returns", jobs.RETURNS)):
        assert spark.table(view).columns == store.read(table).columns
        assert diff_rows(rows(spark.table(view)), rows(store.read(table))) == []
    jobs.publish_raw_bars(store, bars_frame(spark, [("AAA", D(2026, 1, 1), 10.0), ("AAA", D(2026, 1, 2), 11.0)]))
    again = {f"{r[0]}.{r[1]}": r[3] for r in named_tables.publish_names(store).collect()}
    assert again["raw.market_data"] == 2 and again["public_intermediate.int_daily_returns"] == 1


def test_seed_versions(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    first = seed_frame(spark, [("AAA", "Old", 1.0), ("AAA", "Old", 2.0), ("BBB", None, None), ("CCC", "Same", 3.0)])
    second = seed_frame(spark, [("AAA", "New", 1.0), ("CCC", "Same", 3.0), ("DDD", "Late", None)])
    jobs.record_seed(store, first, "2026-01-01")
    jobs.record_seed(store, second, "2026-01-02")
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    want = [("AAA", "Old", 1.0, day1, day2), ("AAA", "New", 1.0, day2, None), ("BBB", None, None, day1, day2),
            ("CCC", "Same", 3.0, day1, None), ("DDD", "Late", None, day2, None)]
    assert diff_rows(rows(store.read(jobs.SEED_HISTORY)), want) == []
    assert diff_rows(rows(jobs.record_seed(store, second, "2026-01-03")), want) == []
    assert rows(seed_history.one_row_per_symbol(seed_frame(spark, [("A", "x", None), ("A", "y", 5.0)]))) == [("A", "y", 5.0)]


def test_a_read_opens_one_marker_and_old_folders_are_listed(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    for n in range(1, 5):
        store.replace("t", spark.range(n))
    newest = store._newest_marker("t")
    assert len(spark.read.text(newest).inputFiles()) == 1 and store.read("t").count() == 4
    store.point("other", store.current_path("t"), 4)
    store.replace("t", spark.range(9))
    unused = store.unused_folders(older_than=dt.timedelta(0))
    assert len(unused) == 3 and store.current_path("other") not in unused and store.current_path("t") not in unused
    assert store.unused_folders() == []


def test_stashed_stages_can_be_dropped(spark):
    folder = stash(spark.range(3)).inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:")
    from pathlib import Path
    assert Path(folder).exists()
    drop_stashes(spark)
    assert not Path(folder).exists()


def test_a_stage_with_repeated_keys_leaves_the_raw_table(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    jobs.publish_raw_bars(store, bars_frame(spark, [("AAA", D(2026, 1, 1), 10.0)]))
    try:
        jobs.publish_raw_bars(store, bars_frame(spark, [("AAA", D(2026, 1, 1), 10.0), ("AAA", D(2026, 1, 1), 11.0)]))
        raise AssertionError("repeated keys were published")
    except ingest.IngestError as error:
        assert "repeated" in str(error)
    assert store.read(jobs.RAW).count() == 1
