"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from betapanel.sources import schemas

D = dt.date


def bars_frame(spark, rows):
    """Typed bars from (symbol, date, close) or full 7-value rows."""
    full = []
    for r in rows:
        if len(r) == 3:
            symbol, date, close = r
            full.append((symbol, date, close, close, close, close, 1000))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, schemas.BARS)


def seed_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SECTOR_METADATA)


def landed_frame(spark, rows):
    """Landed quote text rows: (batch_id, file_name, landed_at, symbol, date, open, high, low, close, volume)."""
    return spark.createDataFrame(rows, schemas.LANDED_QUOTES)


def requests_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.INGEST_REQUESTS)


def business_days(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out
