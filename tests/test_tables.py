"""The versioned table store: atomic replacement and reading the newest version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from betapanel.sources.tables import TableStore, stash


def test_replace_and_read(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/t")
    assert not store.exists("bars") and store.current_path("bars") is None
    store.replace("bars", spark.range(3))
    first = store.current_path("bars")
    store.replace("bars", spark.range(5))
    assert store.read("bars").count() == 5 and store.row_count("bars") == 5
    assert store.current_path("bars") != first
    # The older version stays readable by anyone who pinned it.
    assert spark.read.parquet(first).count() == 3


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/t")
    store.replace("bars", spark.range(2))
    before = store.current_path("bars")
    boom = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("disk on fire")))
                                  .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("bars", boom)
    assert store.current_path("bars") == before and store.read("bars").count() == 2


def test_missing_table_raises(spark, scratch_dir):
    with pytest.raises(LookupError):
        TableStore(spark, f"{scratch_dir}/t").read("nothing")


def test_stash_round_trip(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    back = stash(df)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_ensure_and_views(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/t")
    empty = store.ensure("bars", "symbol string, close double")
    assert empty.count() == 0 and store.exists("bars")
    store.replace("bars", spark.createDataFrame([("XLK", 1.0)], "symbol string, close double"),
                  cluster_by=("symbol",))
    assert store.ensure("bars", "symbol string, close double").count() == 1
    store.register_views(["bars"])
    assert spark.sql("SELECT count(*) FROM bars").first()[0] == 1


def test_replace_parts_keeps_untouched_parts(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/t")
    first = spark.createDataFrame([("A", 1, 0), ("B", 2, 1), ("C", 3, 2)], "symbol string, v int, part int")
    store.replace_parts("bars", first, "part", [0, 1, 2])
    update = spark.createDataFrame([("B", 20, 1), ("D", 4, 1)], "symbol string, v int, part int")
    store.replace_parts("bars", update, "part", [1])
    got = sorted(tuple(r) for r in store.read("bars").collect())
    assert got == [("A", 1), ("B", 20), ("C", 3), ("D", 4)]
    assert sorted(tuple(r) for r in store.read_parts("bars", [1]).collect()) == [("B", 20), ("D", 4)]
    assert store.read_parts("bars", [9]) is None and store.row_count("bars") == 4
