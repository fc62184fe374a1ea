"""Readers for the input tables, each with a declared schema."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betapanel.sources import schemas


def _read(spark: SparkSession, schema, path, fmt: str) -> DataFrame:
    """One scan over a path, a glob, or a list of paths (e.g. one file per landing batch)."""
    path = path if isinstance(path, str) else list(path)
    return read_csv(spark, schema, path) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)


def read_csv(spark: SparkSession, schema, path) -> DataFrame:
    """CSV files with header lines, whose columns may stand in any order and beside others.

    Files with the same header are read together, so there are as many scans as
    different headers. A file that lacks a column of ``schema``, or names one
    twice, is refused.
    Values that don't fit their column's type are errors.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("path"),
                                         F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("path").agg(F.min_by("value", "place").alias("header"))
    parts = []
    for header, files in first.groupBy("header").agg(F.collect_list("path")).collect():
        files = [unquote(file) for file in files]
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        if wrong := [f.name for f in schema if names.count(f.name) != 1]:
            raise ValueError(f"{files[0]} must have each of these columns once: {', '.join(wrong)}")
        text = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.schema(text).options(**schemas.CSV_READ).csv(files)
        parts.append(rows.select(*[F.col(f"c{names.index(f.name)}").cast(f.dataType).alias(f.name) for f in schema]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def read_landed_quotes(spark: SparkSession, path, fmt: str = "parquet",
                       with_row_id: bool = False) -> DataFrame:
    """Landed quote rows as text, exactly as stored.

    With ``with_row_id`` each row also carries ``source_file`` and
    ``source_row`` (its position in the file), a stable identity that lets
    per-row decisions be joined back without grouping on a hot key. Row
    positions come from the Parquet reader, so this needs Parquet input.
    """
    df = _read(spark, schemas.LANDED_QUOTES, path, fmt)
    if with_row_id:
        df = df.select("*", F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.row_index").alias("source_row"))
    return df


def read_ingest_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, schemas.INGEST_REQUESTS, path, fmt)


def read_sector_metadata(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, schemas.SECTOR_METADATA, path, fmt)


def read_forecast_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, schemas.FORECAST_RAW, path, fmt)


def read_wide_downloads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Download frames with every ticker that has a ``close_TICKER`` column in the files."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    tickers = [c.removeprefix("close_") for c in reader.load(path).columns if c.startswith("close_")]
    return _read(spark, schemas.wide_downloads_schema(tickers), path, fmt)
