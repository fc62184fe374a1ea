"""Declared data-quality checks and the suite that runs them.

Each check returns its violations as a DataFrame. The suite evaluates all
not-null checks of a table in one aggregation pass and each uniqueness or
accepted-values check as one grouped aggregation, then reports every
instance (zero failures included) before deciding whether to fail.

Keys of a stored table hardly repeat, so combining them before the shuffle would
only hold those of a whole input split in memory. The uniqueness checks
therefore deal the keys out first, by the number of rows; store the tables that
they get, as their rows are counted.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.functions import INVESTMENT_TYPES
from betapanel.operators.returns import in_series

log = logging.getLogger(__name__)

# Columns each published table declares not-null, in declaration order.
NOT_NULL = {
    "sector_metadata": ("symbol", "sector_name", "approx_weight_pct"),
    "stg_market_data": ("pk_symbol_date", "symbol", "close"),
    "int_daily_returns": ("daily_return",),
    "mart_sector_volatility": ("symbol", "sector_name", "date", "rolling_beta", "weighted_impact"),
    "mart_market_regime": ("date", "tech_bubble_ratio"),
    "mart_risk_reward_scatter": ("date", "symbol", "sector_name", "avg_risk_beta",
                                 "total_return_pct", "investment_type"),
    "mart_forecast_combined": ("symbol", "sector_name", "date", "type"),
}

# Column or expression each table declares unique.
UNIQUE = {
    "sector_metadata": ("symbol",),
    "stg_market_data": ("pk_symbol_date",),
    "mart_market_regime": ("date",),
    "mart_forecast_combined": ("symbol || '-' || date",),
}

# Label sets of the two classified marts.
ACCEPTED_VALUES = {
    "mart_forecast_combined": {"type": ("history", "forecast")},
    "mart_risk_reward_scatter": {"investment_type": INVESTMENT_TYPES},
}

UPSTREAM_TABLES = ("sector_metadata", "stg_market_data", "int_daily_returns", "mart_sector_volatility")
DOWNSTREAM_TABLES = ("mart_market_regime", "mart_risk_reward_scatter", "mart_forecast_combined")


class CheckFailed(RuntimeError):
    """At least one data-quality check found violations."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        lines = ", ".join(f"{t}.{c}={n}" for t, c, n in failures)
        super().__init__(f"{len(failures)} data-quality check(s) failed: {lines}")


def _unique_expr(expression: str) -> F.Column:
    """The declared expression as text; a date renders as yyyy-MM-dd."""
    if "||" in expression:
        left, right = (p.strip() for p in expression.split("|| '-' ||"))
        return F.concat(F.col(left).cast("string"), F.lit("-"), F.col(right).cast("string"))
    return F.col(expression).cast("string")


def check_not_null(tables: dict[str, DataFrame], spec=NOT_NULL) -> DataFrame:
    """One row per declared not-null column: the number of NULL rows."""
    parts = []
    for table, cols in spec.items():
        if table not in tables:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("failures")) for c in cols]))))
    return reduce(DataFrame.unionByName, parts)


def _repeated_values(df: DataFrame, table: str, expression: str) -> DataFrame:
    values = df.select(_unique_expr(expression).alias("value")).filter(F.col("value").isNotNull())
    return (in_series(values, df.count(), ("value",))
            .groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(expression).alias("expression"), "value", "n"))


def check_unique(tables: dict[str, DataFrame], spec=UNIQUE) -> DataFrame:
    """Every non-NULL value of a declared-unique column or expression that repeats."""
    parts = [_repeated_values(tables[t], t, e) for t, exprs in spec.items() if t in tables for e in exprs]
    return reduce(DataFrame.unionByName, parts)


def _rejected_values(df: DataFrame, table: str, column: str, accepted) -> DataFrame:
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"))


def check_accepted_values(tables: dict[str, DataFrame], spec=ACCEPTED_VALUES) -> DataFrame:
    """Every distinct non-NULL value outside its declared label set, with its row count."""
    parts = [_rejected_values(tables[t], t, c, vals)
             for t, cols in spec.items() if t in tables for c, vals in cols.items()]
    return reduce(DataFrame.unionByName, parts)


def key_counts(df: DataFrame, table: str, keys=("symbol", "date"), stored: bool = False) -> DataFrame:
    """Total rows, distinct keys and keys with more than one row, for one table.

    ``stored`` deals the keys out first; leave it off for landed rows, where one
    key can have many copies.
    """
    per_key = (in_series(df.select(*keys), by=keys) if stored else df).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("duplicated_keys"),
    ).select(F.lit(table).alias("table_name"),
             F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
             "distinct_keys", "duplicated_keys",
             (F.col("duplicated_keys") == 0).alias("passed"))


def check_no_duplicates(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Key counts of the staged rows (before dedup) and of the raw table (must be unique)."""
    return key_counts(stage, "market_data_stage").unionByName(key_counts(raw, "market_data"))


def forecast_after_history_violations(combined: DataFrame) -> DataFrame:
    """Forecast rows of the combined mart on or before their symbol's last history date."""
    seam = (combined.filter(F.col("type") == "history")
            .groupBy("symbol").agg(F.max("date").alias("max_hist_date")))
    return (combined.filter(F.col("type") == "forecast").join(seam, "symbol")
            .filter(F.col("date") <= F.col("max_hist_date")))


def check_suite(tables: dict[str, DataFrame], market_data: DataFrame | None = None) -> DataFrame:
    """Failure count of every declared check over the given tables (zero included).

    ``tables`` maps published table names to DataFrames; only the checks of
    the tables present run. ``market_data`` (the raw bars) adds the
    duplicate-key check.
    """
    parts = []
    # Not-null and accepted-values counts of a table come from one aggregation pass.
    for table in NOT_NULL:
        if table not in tables:
            continue
        checks = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in NOT_NULL[table]]
        checks += [(f"accepted_values:{c}", F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(vals))))
                   for c, vals in ACCEPTED_VALUES.get(table, {}).items()]
        counts = tables[table].agg(*[expr.alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                     F.col(f"c{i}").alias("failures")) for i, (name, _) in enumerate(checks)]))))
    for table, exprs in UNIQUE.items():
        if table in tables:
            for e in exprs:
                rep = _repeated_values(tables[table], table, e)
                parts.append(rep.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(table).alias("table_name"), F.lit(f"unique:{e}").alias("check_name"), "failures"))
    if market_data is not None:
        dup = key_counts(market_data, "market_data", stored=True)
        parts.append(dup.select("table_name", F.lit("no_duplicates:symbol,date").alias("check_name"),
                                F.col("duplicated_keys").alias("failures")))
    if "mart_forecast_combined" in tables:
        v = forecast_after_history_violations(tables["mart_forecast_combined"])
        parts.append(v.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("mart_forecast_combined").alias("table_name"),
            F.lit("forecast_after_history").alias("check_name"), "failures"))
    return reduce(DataFrame.unionByName, parts)


def raise_on_failures(report: DataFrame) -> list[tuple[str, str, int]]:
    """Log every check of a (small, one row per check) report, then raise if any failed."""
    rows = report.collect()
    failed = [(r["table_name"], r["check_name"], int(r["failures"])) for r in rows if r["failures"]]
    for r in rows:
        log.info("check %s %s: %s failure(s)", r["table_name"], r["check_name"], r["failures"])
    if failed:
        raise CheckFailed(failed)
    return failed
