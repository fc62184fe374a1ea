"""The input tables of one data folder, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from betapanel.sources import readers


@dataclass(frozen=True)
class Inputs:
    """Input tables stored as ``<data_dir>/<name>.parquet``, or ``.csv``: a file or a folder of files."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.{self.fmt}"

    def quotes(self, with_row_id: bool = False) -> DataFrame:
        return readers.read_landed_quotes(self.spark, self.path("landed_quotes"), self.fmt, with_row_id=with_row_id)

    def requests(self) -> DataFrame:
        return readers.read_ingest_requests(self.spark, self.path("ingest_requests"), self.fmt)

    def seed(self) -> DataFrame:
        return readers.read_sector_metadata(self.spark, self.path("sector_metadata"), self.fmt)

    def forecast_raw(self) -> DataFrame:
        return readers.read_forecast_raw(self.spark, self.path("forecast_raw"), self.fmt)

    def wide(self) -> DataFrame:
        return readers.read_wide_downloads(self.spark, self.path("wide_downloads"), self.fmt)
