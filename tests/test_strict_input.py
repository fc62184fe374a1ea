"""Landed text, tickers and headers are read as they stand or not at all."""

from __future__ import annotations

import datetime as dt

import pytest

from betapanel.functions.expressions import parse_date_text, parse_number
from betapanel.operators import forecast
from betapanel.sources import readers


def test_partial_dates_and_non_decimal_numbers_are_unreadable(spark):
    dates = spark.createDataFrame([("2024",), ("2024-01",), ("2024-1-2",), ("2024-01-02 00:00:00",)], "x string")
    assert [r[0] for r in dates.select(parse_date_text("x")).collect()] == [None, None, None, dt.date(2024, 1, 2)]
    numbers = spark.createDataFrame([("12f",), ("1d",), ("0x1p3",), ("NaN",), ("",), ("-1.5e2",), (".5",)], "x string")
    assert [r[0] for r in numbers.select(parse_number("x")).collect()] == [None] * 5 + [-150.0, 0.5]


def test_wide_downloads_keep_every_ticker(spark, scratch_dir):
    fields = ", ".join(f"{v}D as {f}_qqq" for v, f in enumerate(("open", "high", "low", "close", "adj_close", "volume"), 1))
    spark.sql(f"select 1L as download_id, timestamp_ntz'2024-01-02' as date, {fields}").write.parquet(f"{scratch_dir}/wide")
    assert readers.read_wide_downloads(spark, f"{scratch_dir}/wide").first()["close_qqq"] == 4.0


def test_csv_header_in_another_order_is_read_by_name(spark, scratch_dir):
    spark.sql("select 'tech' as sector_name, 'XLK' as symbol, 30D as approx_weight_pct").write.option("header", True).csv(f"{scratch_dir}/seed")
    seed = readers.read_sector_metadata(spark, f"{scratch_dir}/seed", "csv").collect()
    assert [tuple(r) for r in seed] == [("XLK", "tech", 30.0)]


def test_weekday_series_stays_on_its_line_and_gaps_are_scored(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12 * 7) if i % 7 < 5]
    line = [("XLK", d, float(i)) for i, d in enumerate(days)]
    rows = spark.createDataFrame([(d, v, s) for s, d, v in line], "date date, rolling_beta double, symbol string")
    last = forecast.forecast_predict(forecast.forecast_train(rows), 28).orderBy("date").collect()[-1]
    assert abs(last["forecast"] - (line[-1][2] + 20)) < 0.5
    gap = spark.createDataFrame([(d, v, s) for s, d, v in line] + [(days[-1] + dt.timedelta(days=200), 1.0, "XLK")], rows.schema)
    assert forecast.forecast_backtest(gap).first()["n_scored"] == 1
