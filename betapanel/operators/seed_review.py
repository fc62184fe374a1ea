"""Review of the hand-kept sector seed: what can be used as it is, and what a person must decide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.functions import BENCHMARK


def seed_review(seed: DataFrame, bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """One row per seed symbol and per instrument with bars that the seed lacks (the benchmark needs none).

    Symbols are trimmed and upper-cased. Sector names that differ only in case
    or outer spaces are one sector, in its most frequent spelling. A symbol is
    ``conflicting`` with several sectors or weights, else ``incomplete`` without
    one of them, else ``accepted``; an instrument without seed rows is
    ``unseeded``. Only a value that is a symbol's single one is returned.
    """
    weight = F.col("approx_weight_pct")
    rows = seed.select(F.upper(F.trim("symbol")).alias("symbol"), F.nullif(F.trim("sector_name"), F.lit("")).alias("spelling"),
                       F.when(F.abs(weight) < float("inf"), weight).alias("weight")).withColumn("sector", F.lower("spelling"))
    names = (rows.filter("sector is not null").groupBy("sector", "spelling").agg(F.count("*").alias("n"))
             .groupBy("sector").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("name")))
    seeded = rows.join(names, "sector", "left").groupBy("symbol").agg(
        F.count("*").alias("seed_rows"), F.min("name").alias("name"), F.max("name").alias("other_name"),
        F.min("weight").alias("weight"), F.max("weight").alias("other_weight"))
    traded = bars.filter(F.col("symbol") != benchmark).select("symbol").distinct()
    status = (F.when(F.col("seed_rows").isNull(), "unseeded")
              .when((F.col("name") != F.col("other_name")) | (F.col("weight") != F.col("other_weight")), "conflicting")
              .when(F.col("name").isNull() | F.col("weight").isNull(), "incomplete").otherwise("accepted"))
    return seeded.join(traded, "symbol", "full_outer").select(
        "symbol", status.alias("status"), F.expr("if(name = other_name, name, null)").alias("sector_name"),
        F.expr("if(weight = other_weight, weight, null)").alias("approx_weight_pct"),
        F.coalesce("seed_rows", F.lit(0)).cast("bigint").alias("seed_rows"))
