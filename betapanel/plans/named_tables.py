"""Published tables under schemas and names in Spark's catalog, for tools that know no folders.

A catalog with a metastore keeps the names for other sessions; without one they
last as long as the session. A table's name moves to its new data folder in one
step, so its earlier rows stay readable until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from betapanel.plans import jobs
from betapanel.sources.tables import TableStore

#: Schema of each published table.
TABLES = {
    jobs.STAGE: "raw",
    jobs.RAW: "raw",
    jobs.SEED: "public_seeds",
    jobs.SEED_HISTORY: "public_seeds",
    jobs.VOLATILITY: "public_analytics",
    jobs.RISK: "public_analytics",
    jobs.REGIME: "public_analytics",
    jobs.COMBINED: "public_analytics",
    jobs.PREDICTION: "public_analytics",
}

#: Schema and query of each view; views follow the raw bars as they change.
#: Every job that writes raw bars keeps one per symbol and date, so the views need not look for repeated rows.
VIEWS = {
    jobs.CLEAN: ("public_staging", """
        SELECT symbol, date, open, high, low, close, volume,
               concat(symbol, '|', date_format(date, 'yyyy-MM-dd')) AS pk_symbol_date
        FROM (SELECT upper(symbol) AS symbol, date, open, high, low, close, CAST(volume AS DOUBLE) AS volume
              FROM raw.market_data WHERE date IS NOT NULL)"""),
    jobs.RETURNS: ("public_intermediate", """
        SELECT symbol, date, close, try_divide(close - prev_close, prev_close) AS daily_return
        FROM (SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
              FROM public_staging.stg_market_data)
        WHERE prev_close IS NOT NULL"""),
}


def _point(store: TableStore, schema: str, name: str) -> None:
    """Let ``schema.name`` show the newest version of a stored table."""
    spark, full, path = store.spark, f"{schema}.{name}", store.current_path(name)
    if spark.catalog.tableExists(full):
        if spark.table(full).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            return
        spark.sql(f"DROP TABLE {full}")  # other columns; the data folders stay
    spark.catalog.createTable(full, path=path, source="parquet")


def point_names(store: TableStore) -> list[tuple[str, str, str]]:
    """Let the names of all tables that the store holds, and of the views, show their newest rows.

    Returns the schema, name and kind of each.
    """
    spark = store.spark
    tables = {name: schema for name, schema in TABLES.items() if store.exists(name)}
    for schema in dict.fromkeys([*TABLES.values(), *(schema for schema, _ in VIEWS.values())]):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, schema in tables.items():
        _point(store, schema, name)
    for name, (schema, query) in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")
    return ([(schema, name, "table") for name, schema in tables.items()]
            + [(schema, name, "view") for name, (schema, _) in VIEWS.items()])


def publish_names(store: TableStore) -> DataFrame:
    """Name every published table and view, then count the rows that each name shows."""
    spark, named = store.spark, point_names(store)
    return spark.createDataFrame([(*n, spark.table(f"{n[0]}.{n[1]}").count()) for n in named],
                                 "schema_name string, relation_name string, kind string, row_count bigint")
