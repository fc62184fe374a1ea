"""The whole day in one job: ingest, marts, forecasts, checks, seed history and catalog names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.operators.quality import CheckFailed
from betapanel.plans import jobs, named_tables
from betapanel.sources.tables import TableStore


def daily_run(store: TableStore, landed: DataFrame, requests: DataFrame, seed: DataFrame, day: str,
              on_violation: str = "raise") -> DataFrame:
    """Bring every table, its name in the catalog and the seed's history up to ``day``.

    Returns a row for each named relation: run_date, schema_name, relation_name,
    row_count and latest_date (NULL if it has no column ``date``). Repeating a
    run changes none of them. Failed checks stop no step: with
    ``on_violation="raise"`` they are raised at the end, when all names are current.
    """
    failed = None
    try:
        jobs.refresh_marts(store, landed, requests, seed, day, on_violation)
    except CheckFailed as error:
        failed = error
    jobs.record_seed(store, seed, day)
    rows = []
    for schema, name, _ in named_tables.point_names(store):
        relation = store.spark.table(f"{schema}.{name}")
        latest = F.max("date") if "date" in relation.columns else F.lit(None).cast("date")
        rows.append((schema, name, *relation.agg(F.count("*"), latest).first()))
    if failed:
        raise failed
    found = store.spark.createDataFrame(rows, "schema_name string, relation_name string, row_count bigint, latest_date date")
    return found.select(F.lit(day).cast("date").alias("run_date"), "*")
