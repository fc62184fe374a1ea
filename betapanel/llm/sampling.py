"""Bounded tables: samples to fit classifiers on, and broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sent_if_small(rows: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark a table of one or two numbers a row for a broadcast join if it has ``most`` rows at most."""
    return F.broadcast(rows) if rows.count() <= most else rows


def labelled_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """About ``most`` rows of a table with a label, shared evenly among its labels; one at least of each.

    Returns label, the column ``by`` and of_label (rows of that label in all).
    Which rows are taken depends on a hash of ``by`` only, so reruns agree, and
    rows that repeat a value of it are taken once. Rows with a null in either
    column are left out.
    """
    rows = (rows.select("label", by).filter(F.col("label").isNotNull() & F.col(by).isNotNull())
            .withColumn("chance", F.xxhash64(by) / 2.0 ** 64 + 0.5))
    totals = (rows.groupBy("label").agg(F.count("*").alias("of_label"), F.approx_count_distinct("chance").alias("different"))).checkpoint()
    each = max(1, most // max(totals.count(), 1))
    few = rows.join(totals, "label").filter(F.col("chance") * F.col("different") <= 1.5 * each + 20).dropDuplicates(["label", by])
    nth = F.row_number().over(Window.partitionBy("label").orderBy("chance", by))
    return few.withColumn("nth", nth).filter(F.col("nth") <= each).select("label", by, "of_label")
