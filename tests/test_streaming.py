"""Streaming ingest: the final raw table equals the batch ingest, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import landed_frame, requests_frame
from support import diff_rows

from betapanel.operators import ingest
from betapanel.sources.tables import TableStore
from betapanel.plans import jobs
from betapanel.streaming.quote_stream import quote_stream_ingest, start_quote_stream

T = dt.datetime(2026, 1, 1, 3, 0)


def _file(batch, landed_at, rows):
    # Made-up landing file: (symbol, date, close) rows of one batch.
    return [(batch, f"landing/{batch}.csv", landed_at, s, d, str(c), str(c), str(c),
             None if c is None else str(c), "100") for s, d, c in rows]


FILES = [
    _file(1, T, [("SPY", "2024-01-02", 10.0), ("SPY", "2024-01-03", 11.0), ("xlk", "2024-01-02", 5.0)]),
    # Landed earlier but processed later: it must still win its keys.
    _file(2, T - dt.timedelta(hours=1), [("SPY", "2024-01-03", 99.0), ("XLK", "2024-01-03", 6.0)]),
    # A corrected copy landing later never replaces the first-landed row.
    _file(3, T + dt.timedelta(hours=2), [("SPY", "2024-01-02", 12.0), ("XLK", "2024-01-04", None),
                                          ("XLK", "2024-01-05", 7.0), ("QQQ", "2024-01-05", 1.0)]),
]


def test_stream_matches_batch_after_restart(spark, scratch_dir):
    requests = requests_frame(spark, [(1, T, "SPY, xlk", "2200")])
    landing, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    store = TableStore(spark, f"{scratch_dir}/tables")
    for i, rows in enumerate(FILES):
        landed_frame(spark, rows).coalesce(1).write.parquet(f"{landing}/part{i}")
        if i == 1:
            quote_stream_ingest(spark, landing, requests, store, ckpt, lookback=3, max_bytes_per_trigger=1)
    # Restart from the same checkpoint: only the new file is read.
    streamed = quote_stream_ingest(spark, landing, requests, store, ckpt, lookback=3, max_bytes_per_trigger=1)
    everything = landed_frame(spark, [r for rows in FILES for r in rows])
    batch = ingest.ingest_batch(everything, requests, lookback=3)
    got = [tuple(r) for r in streamed.collect()]
    assert diff_rows(got, [tuple(r) for r in batch.collect()]) == []
    assert {(r[0], str(r[1])) for r in got} == {("SPY", "2024-01-02"), ("SPY", "2024-01-03"),
                                                  ("XLK", "2024-01-03"), ("XLK", "2024-01-04"),
                                                  ("XLK", "2024-01-05")}
    spy3 = [r for r in got if r[0] == "SPY" and str(r[1]) == "2024-01-03"][0]
    assert spy3[3] == 99.0


def test_stream_and_batch_share_the_raw_table(spark, scratch_dir):
    """Batch, stream, a later request, then batch again: the raw table always equals the batch ingest."""
    landing, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    store = TableStore(spark, f"{scratch_dir}/tables")
    everything = landed_frame(spark, [r for rows in FILES for r in rows])
    everything.coalesce(1).write.parquet(f"{landing}/all")
    few = requests_frame(spark, [(1, T, "SPY", "2200")])
    more = requests_frame(spark, [(1, T, "SPY", "2200"), (2, T, "QQQ", "2200")])
    for requests in (few, more):
        want = [tuple(r) for r in jobs.ingest_bars(store, everything, requests).collect()]
        streamed = quote_stream_ingest(spark, landing, requests, store, ckpt)
        assert diff_rows([tuple(r) for r in streamed.collect()], want) == []
        assert diff_rows([tuple(r) for r in store.read("market_data").collect()], want) == []
    with pytest.raises(ValueError):
        start_quote_stream(spark, landing, more, store, ckpt, buckets=7)
