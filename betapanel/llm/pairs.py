"""Compare the rows of many buckets with one another, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.llm.arrow import whole_groups

GROUP = ["bucket", "block_a", "block_b"]


def deal_blocks(rows: DataFrame, member: str, details: DataFrame, block_rows: int = 1024) -> DataFrame:
    """Deal the rows of each ``bucket`` (a long column) out so that every pair meets once.

    A bucket of up to ``block_rows`` rows is one group. The rows of a larger one
    are split into blocks by a hash of ``member``, and each two blocks form a
    group, so no task needs a whole bucket. Buckets of one row are left out;
    only then the columns of ``details``, one row for each ``member``, join in.
    Adds block_a, block_b and side (0: the row belongs to block_a) and sorts
    each partition by them, as ``compared`` needs it.
    """
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"),
                                       F.count("*").alias("in_bucket")).filter("in_bucket > 1")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    dealt = (rows.join(sizes, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("block_a", F.least("own", "other"))
             .withColumn("block_b", F.greatest("own", "other"))
             .withColumn("side", (F.col("own") != F.col("block_a")).cast("int"))
             .drop("own", "other", "blocks", "in_bucket").join(details, member))
    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP, "side")


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """From rows dealt out above: tables of whole groups, each with the row numbers of its pairs in chunks."""
    for table in whole_groups(batches, GROUP):
        keys = [table.column(k).to_numpy() for k in GROUP]
        side = table.column("side").to_numpy()
        n = len(side)
        new = np.zeros(n, bool)
        new[0] = True
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        end = np.append(first[1:], n)[group]
        ones = np.add.reduceat(side, first)[group]
        own_block = keys[1] == keys[2]
        begin = np.where(own_block, np.arange(n) + 1, np.where(side == 0, end - ones, end))
        yield table, _pairs(begin, end)


def _pairs(begin: np.ndarray, end: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair row i with the rows from begin[i] to end[i]."""
    counts = end - begin
    sums = np.append(0, np.cumsum(counts))
    at = 0
    while at < len(counts):
        to = max(at + 1, int(np.searchsorted(sums, sums[at] + most, side="right")) - 1)
        n = counts[at:to]
        if n.sum():
            a = np.repeat(np.arange(at, to), n)
            yield a, np.arange(len(a)) - np.repeat(sums[at:to] - sums[at], n) + begin[a]
        at = to


def block_links(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links a-b connect, at most one a row: each linked row with its smallest id."""
    rows, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    low = ids[rows].copy()
    a, b = at[:len(a)], at[len(a):]
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == low).all():
            return ids[rows], low
        low = new
