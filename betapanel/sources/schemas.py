"""Declared schemas for every input; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw quote rows as landed by the downloader: every value is text.
LANDED_QUOTES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

# Requested universes: one comma-separated ticker list per request.
INGEST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("symbols", T.StringType()),
    T.StructField("lookback", T.StringType()),
])

# Hand-maintained instrument dimension; weights are index percentages.
SECTOR_METADATA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("sector_name", T.StringType()),
    T.StructField("approx_weight_pct", T.DoubleType()),
])

# Output of a beta forecaster: quoted series ids and midnight timestamps.
FORECAST_RAW = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
])

# Typed daily bars, as held in the stage and raw tables. Column order is the
# raw table's: open, close, low, high.
BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
BAR_COLUMNS = [f.name for f in BARS.fields]

# Fields of a multi-ticker download frame; each becomes a FIELD_TICKER column.
WIDE_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")

# Quotes inside values are doubled, as spreadsheets and downloaders write them, and values may hold line breaks.
CSV_FORMAT = {"header": "true", "escape": '"', "multiLine": "true"}
# An empty field is NULL, unless it is quoted: that is empty text.
CSV_READ = {**CSV_FORMAT, "nullValue": "\0", "mode": "FAILFAST"}
# A header that names other columns, or in another order, is an error rather than read by position.
CSV_OPTIONS = {**CSV_READ, "enforceSchema": "false"}


def wide_downloads_schema(tickers, fields=WIDE_FIELDS) -> T.StructType:
    """Schema of a multi-ticker frame: download id, date, then FIELD_TICKER doubles."""
    cols = [T.StructField("download_id", T.LongType()),
            T.StructField("date", T.TimestampNTZType())]
    for ticker in tickers:
        cols.extend(T.StructField(f"{field}_{ticker}", T.DoubleType()) for field in fields)
    return T.StructType(cols)
