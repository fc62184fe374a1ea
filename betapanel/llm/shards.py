"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Equal texts stay together while they take up at most this part of a shard.
WHOLE_GROUP = 1 / 8


def assign_shards(docs: DataFrame, shards: int, columns: tuple[str, ...] = ()) -> DataFrame:
    """Deal documents out to ``shards`` shards whose sizes in bytes are nearly equal.

    ``docs`` has doc_id and text. Returns a row for each input row: doc_id,
    size (UTF-8 bytes of the text, none for null, plus 1), text_crc32, shard
    (from 0), slot (place in the shard, gapless from 0) and the named further
    ``columns`` of ``docs``.

    Documents are laid out in the order of a hash of their text, so equal texts
    adjoin. A document's shard follows from the bytes before it: totals of 4096
    ranges of the hash are summed up first, then the runs of each range. A group
    of equal texts goes to one shard whole unless it takes up more than an
    eighth of one; larger groups are cut like any other rows. Runs of a group
    are split 64 ways by doc_id, so no task has to order a whole large group.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("place"), F.pmod(F.xxhash64("doc_id"), F.lit(64)).cast("int").alias("part"),
                       *columns)
    if not columns:
        rows = rows.checkpoint()
    group = ["place", "text_crc32", "part"]
    runs = (rows.groupBy(*group).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
            .withColumn("range", F.shiftrightunsigned("place", 52))).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (runs.groupBy("range").agg(F.sum("bytes").alias("b"), F.sum("n").alias("c"))
              .select("range", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("range_bytes"),
                      F.coalesce(F.sum("c").over(before), F.lit(0)).alias("range_n")))
    total = runs.agg(F.sum("bytes")).first()[0] or 1
    within = Window.partitionBy("range").orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    text_group = Window.partitionBy("range", "place", "text_crc32")
    placed = (runs.withColumns({"b": F.coalesce(F.sum("bytes").over(within), F.lit(0)),
                                "c": F.coalesce(F.sum("n").over(within), F.lit(0))})
              .withColumns({"group_bytes": F.sum("bytes").over(text_group), "group_start": F.min("b").over(text_group)})
              .join(F.broadcast(ranges), "range")
              .select(*group, (F.col("b") + F.col("range_bytes")).alias("run_start"),
                      (F.col("c") + F.col("range_n")).alias("run_n"),
                      F.when(F.col("group_bytes") * shards <= WHOLE_GROUP * total,
                             F.col("group_start") + F.col("range_bytes") + F.col("group_bytes") / 2).alias("group_middle")))
    nth = F.row_number().over(Window.partitionBy(*group).orderBy("doc_id")) - 1
    middle = F.coalesce("group_middle", F.col("run_start") + (F.col("nth") + 0.5) * F.col("size"))
    dealt = (rows.withColumn("nth", nth).join(placed, group)
             .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int"))
             .withColumn("at", F.col("run_n") + F.col("nth"))
             .select("doc_id", "size", "text_crc32", "shard", "at", *columns))
    if not columns:
        dealt = dealt.checkpoint()
    firsts = dealt.groupBy("shard").agg(F.min("at").alias("first"))
    return (dealt.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("at") - F.col("first")).alias("slot"), *columns))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write whole documents as one folder for each shard, in the order of their slots."""
    rest = tuple(c for c in docs.columns if c != "doc_id")
    (assign_shards(docs, shards, rest).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
