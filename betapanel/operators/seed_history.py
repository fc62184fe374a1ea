"""Every version of the sector seed, with the dates between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSIONS = "symbol string, sector_name string, approx_weight_pct double, valid_from date, valid_to date"


def one_row_per_symbol(seed: DataFrame) -> DataFrame:
    """Of a symbol's rows, the one with the smallest weight, then the smallest name, NULLs last."""
    value = F.struct(F.col("approx_weight_pct").isNull().alias("no_weight"), "approx_weight_pct",
                     F.col("sector_name").isNull().alias("no_name"), "sector_name")
    return (seed.groupBy("symbol").agg(F.min(value).alias("first"))
            .select("symbol", "first.sector_name", "first.approx_weight_pct"))


def next_versions(history: DataFrame, load: DataFrame, day: str) -> DataFrame:
    """The history after a load of ``day``, which has one row per symbol.

    A symbol's open version is closed when the load lacks the symbol or has
    another name or weight for it, and what the load has then opens a new one.
    Loading the same rows again changes nothing.
    """
    day = F.lit(day).cast("date")
    was = history.filter("valid_to is null").alias("was")
    now = load.select("symbol", "sector_name", "approx_weight_pct", F.lit(True).alias("loaded")).alias("now")
    same = (F.col("was.symbol").eqNullSafe(F.col("now.symbol"))
            & F.col("was.sector_name").eqNullSafe(F.col("now.sector_name"))
            & F.col("was.approx_weight_pct").eqNullSafe(F.col("now.approx_weight_pct")))
    both = was.join(now, same, "full_outer")
    kept = both.filter("was.valid_from is not null").select(
        "was.symbol", "was.sector_name", "was.approx_weight_pct", "was.valid_from",
        F.when(F.col("now.loaded").isNull(), day).alias("valid_to"))
    opened = both.filter("was.valid_from is null").select(
        "now.symbol", "now.sector_name", "now.approx_weight_pct", day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"))
    return history.filter("valid_to is not null").unionByName(kept).unionByName(opened)


def point_in_time_impact(betas: DataFrame, history: DataFrame) -> DataFrame:
    """Risk contribution of each day's beta, with the sector and weight that held on that day.

    Days before the first load take the versions that it opened. A symbol
    without a version on a day has NULL in all three.
    """
    first = history.agg(F.min("valid_from")).first()[0]
    versions = history.select("symbol", "sector_name", "approx_weight_pct", "valid_to",
                              F.when(F.col("valid_from") > F.lit(first), F.col("valid_from")).alias("valid_from"))
    held = ((F.col("b.symbol") == F.col("v.symbol")) & F.expr("v.valid_from is null or v.valid_from <= b.date")
            & F.expr("v.valid_to is null or b.date < v.valid_to"))
    return betas.alias("b").join(versions.alias("v"), held, "left").select(
        "b.symbol", "b.date", "v.sector_name", "v.approx_weight_pct", "b.rolling_beta",
        (F.col("rolling_beta") * F.col("approx_weight_pct") / 100).alias("weighted_impact"))
