"""CSV inputs: columns by header name, values unchanged, every row accounted for."""

from __future__ import annotations

from pathlib import Path

import pytest
from support import diff_rows

from betapanel.plans import jobs
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import TableStore

HEAD = "batch_id,file_name,landed_at,symbol,date,open,high,low,close,volume\n"


def landing(spark, folder: str, **files: str) -> Inputs:
    """Made-up landings, and a seed whose columns stand in another order."""
    quotes = Path(folder, "landed_quotes.csv")
    quotes.mkdir()
    for name, text in files.items():
        (quotes / f"{name}.csv").write_text(text)
    Path(folder, "sector_metadata.csv").write_text('approx_weight_pct,symbol,sector_name\n1.5,AAA,"Ore, ""raw""\nand cut"\n,BBB,""\n')
    return Inputs(spark, folder, "csv")


def test_columns_go_by_name_and_every_row_is_accounted_for(spark, scratch_dir):
    inp = landing(
        spark, scratch_dir,
        one=HEAD + "1,one.csv,2026-01-01 10:00:00.123456, aaa ,2025-12-30,1,4,2,3,10\n"
                   "1,one.csv,2026-01-01 10:00:00.123456,AAA,2025-12,1,4,2,3,10\n"
                   "1,one.csv,2026-01-01 10:00:00.123456,AAA,,1,4,2,3,10\n",
        two="close,low,high,open,volume,extra,date,symbol,landed_at,file_name,batch_id\n"
            "3.5,2,4,1,10,x,2025-12-30,AAA,2026-01-02 10:00:00,two.csv,2\n"
            "7,6,8,5,10,x,2025-12-31,AAA,2026-01-02 10:00:00,two.csv,2\n")
    assert {r["symbol"] for r in inp.quotes().collect()} == {" aaa ", "AAA"}
    assert max(r["landed_at"].microsecond for r in inp.quotes().collect()) == 123456
    store = TableStore(spark, f"{scratch_dir}/wh")
    accounts = [tuple(r) for r in jobs.ingest_files(store, inp.quotes(), inp.seed()).collect()]
    assert sorted(accounts) == [("one.csv", 3, 2, 1, 0), ("two.csv", 2, 0, 1, 1)]
    bars = [(r["symbol"], str(r["date"]), r["open"], r["high"], r["low"], r["close"]) for r in store.read(jobs.RAW).collect()]
    assert sorted(bars) == [("AAA", "2025-12-30", 1.0, 4.0, 2.0, 3.0), ("AAA", "2025-12-31", 5.0, 8.0, 6.0, 7.0)]
    assert store.read(jobs.REJECTED).count() == 2
    seed = [tuple(r) for r in store.read(jobs.SEED).collect()]
    assert diff_rows(seed, [("AAA", 'Ore, "raw"\nand cut', 1.5), ("BBB", "", None)]) == []


def test_a_file_without_a_needed_column_is_refused(spark, scratch_dir):
    inp = landing(spark, scratch_dir, good=HEAD, bad=HEAD.replace("close", "last"))
    with pytest.raises(ValueError, match="close"):
        inp.quotes()
