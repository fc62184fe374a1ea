"""Ranked lexical search: an index of compressed posting blocks, searched with Block-Max MaxScore.

Documents are indexed in shards. Within a shard, each term has a list of the
documents that hold it, in compressed blocks; a block tells the highest score
that it can add. A search adds up a query's strongest lists until what the
others could still give is less than the best scores so far need. From there on
no new document can enter, and the other lists only serve those that may: their
block maxima reject most of these before a block is decompressed. Shards keep
the best documents of each query, and these are merged.

Terms are runs of ASCII letters and digits, A-Z lower-cased, and of characters
outside ASCII. They are held as 64-bit hashes.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betapanel.llm.arrow import text_slices, whole_groups
from betapanel.llm.token_files import pack, unpack
from betapanel.llm.words import word_hashes

BLOCK = 64
_BYTES = np.arange(256)
_BETWEEN = (_BYTES < 128) & ~np.isin(_BYTES, [*b"0123456789", *range(65, 91), *range(97, 123)])

INDEX = ("shard long, term long, first long, last long, n long, most long, shortest long, control binary, data binary")


def _shard(number: int, ids: np.ndarray, terms: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
    """The rows of one shard: its documents (a row without a term), then the blocks of each term.

    Documents are numbered by their length, so those of a block are alike in
    length and its maximum is close to what each of them scores.
    """
    order = np.argsort(np.diff(begins), kind="stable")
    lengths = np.diff(begins)[order]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    own, code = np.unique(terms, return_inverse=True)
    keys, times = np.unique(code * len(ids) + np.repeat(place, np.diff(begins)), return_counts=True)
    term, doc = keys // max(len(ids), 1), keys % max(len(ids), 1)

    in_term = np.bincount(term, minlength=len(own))
    nth = np.arange(len(term)) - np.repeat(np.cumsum(in_term) - in_term, in_term)
    start = np.flatnonzero(nth % BLOCK == 0)
    n = np.diff(start, append=len(term))
    last = start + n - 1
    step = np.diff(doc, prepend=0)
    step[start] = doc[start]
    values = np.empty(2 * len(term), np.int64)
    at = np.arange(len(term)) + np.repeat(start, n)
    values[at], values[at + np.repeat(n, n)] = step, times - 1
    control, data = pack(values, 2 * n) if len(n) else ([], [])
    most = np.maximum.reduceat(times, start) if len(n) else n

    def column(of_docs: int, of_blocks: np.ndarray) -> pa.Array:
        return pa.array(np.append(of_docs, of_blocks).astype(np.int64))

    return pa.RecordBatch.from_arrays(
        [column(number, np.full(len(n), number)),
         pa.array(np.append(0, own.view(np.int64)[term[start]]), mask=np.arange(len(n) + 1) == 0),
         column(0, doc[start]), column(0, doc[last]), column((lengths > 0).sum(), n), column(lengths.sum(), most),
         column(0, lengths[doc[start]]),
         pa.array([ids[order].tobytes(), *control], pa.binary()), pa.array([lengths.astype(np.int64).tobytes(), *data], pa.binary())],
        [c.split()[0] for c in INDEX.split(", ")])


def write_index(docs: DataFrame, path: str, shard_bytes: int = 1 << 23) -> None:
    """Index whole texts and store the index as one Parquet table under ``path``.

    ``docs`` has doc_id (long) and text; further columns are ignored. Every row
    is indexed; null texts have no terms. Rows without doc_id are found under
    the smallest long integer. A shard holds about ``shard_bytes`` of texts, or
    one longer text.

    Each row is a block of a term's list in a shard: its first and last document
    by their number in the shard, n documents, the most occurrences and the
    shortest length among them. A shard's row without a term holds its
    documents' ids and lengths, how many have a term (n) and all their terms (most).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def shard() -> pa.RecordBatch:
            ids, terms, counts = (np.concatenate(x) for x in zip(*held))
            return _shard(number, ids, terms, np.append(0, np.cumsum(counts)))

        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            for first, end, data, offsets in text_slices(batch.column("text"), min(shard_bytes, 1 << 20)):
                if held and size + len(data) > shard_bytes:
                    yield shard()
                    held, size, number = [], 0, number + 1
                terms, begins = word_hashes(data, offsets, _BETWEEN)
                held.append((ids[first:end], terms, np.diff(begins)))
                size += len(data)
        if held:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX)
     .write.option("compression", "zstd").parquet(path))


def gains(times, length, documents: int, terms: int):
    """What a term's occurrences in a document of so many terms add to its score, before the term's weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * length * documents // terms))


class _Shard:
    """One shard's part of the index, for a given set of terms."""

    def __init__(self, rows: pa.Table, documents: int, terms: int):
        self.n, most, shortest, self.first, self.last = (rows.column(c).to_numpy()[1:] for c in ("n", "most", "shortest", "first", "last"))
        self.term = rows.column("term").slice(1).to_numpy()
        self.control, self.data = rows.column("control"), rows.column("data")
        self.ids = np.frombuffer(self.control[0].as_py(), np.int64)
        self.lengths = np.frombuffer(self.data[0].as_py(), np.int64)
        self.total = documents, terms
        self.most = gains(most, shortest, *self.total)
        begin = np.flatnonzero(np.diff(self.term, prepend=~self.term[:1]))
        self.lists = dict(zip(self.term[begin].tolist(), zip(begin.tolist(), [*begin[1:].tolist(), len(self.term)])))
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what it adds to each; decompressed once."""
        if k not in self.read:
            n = int(self.n[k])
            values = unpack(self.control[k + 1].as_py(), self.data[k + 1].as_py(), np.array([2 * n])).astype(np.int64)
            docs = np.cumsum(values[:n])
            self.read[k] = docs, gains(values[n:] + 1, self.lengths[docs], *self.total)
        return self.read[k]

    def best(self, query: list[tuple[int, int]], k: int, least: int) -> list[tuple[int, int]]:
        """Up to ``k`` documents (score, -id) with a score of ``least`` or more; ``query`` has terms and their weights."""
        lists = [(w * int(self.most[a:b].max()), w, a, b) for t, w in query if w and t in self.lists for a, b in [self.lists[t]]]
        lists.sort(reverse=True)
        rest = np.append(np.cumsum([x[0] for x in lists][::-1])[::-1], 0)
        scores = np.zeros(len(self.ids), np.int64)

        def bar(found: np.ndarray) -> int:
            return max(least, int(np.partition(found, -k)[-k])) if len(found) >= k else least

        at = 0
        while at < len(lists) and rest[at] >= least:  # essential lists: a document of these alone may still get in
            _, weight, a, b = lists[at]
            for i in range(a, b):
                docs, gain = self.block(i)
                scores[docs] += weight * gain
            at += 1
            least = bar(scores)
        open_ = np.flatnonzero(scores + rest[at] >= least)
        for nth in range(at, len(lists)):
            _, weight, a, b = lists[nth]
            block = a + np.searchsorted(self.last[a:b], open_)
            there = (block < b) & (self.first[np.minimum(block, b - 1)] <= open_)
            most = np.where(there, weight * self.most[np.minimum(block, b - 1)], 0)
            keep = scores[open_] + most + rest[nth + 1] >= least
            open_, block, there = open_[keep], block[keep], there[keep]
            for i in np.unique(block[there]):
                docs, gain = self.block(i)
                own = open_[there & (block == i)]
                place = np.minimum(np.searchsorted(docs, own), len(docs) - 1)
                scores[own] += np.where(docs[place] == own, weight * gain[place], 0)
            least = bar(scores[open_])
        open_ = open_[scores[open_] >= least]
        return heapq.nlargest(k, zip(scores[open_].tolist(), (-self.ids[open_]).tolist()))


def query_terms(text: str | None) -> Counter[int]:
    """Terms of a query's text, with their number."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return Counter(word_hashes(data, np.array([0, len(data)]), _BETWEEN)[0].view(np.int64).tolist()) if len(data) else Counter()


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, at_once: int = 5000) -> DataFrame:
    """The ``k`` best documents of the index under ``path`` for each query.

    ``queries`` has item_id and text; rows that repeat both are one query.
    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id. Only documents with a score above 0 are returned, so a query without
    any term, or with none that occurs, has no row.

    Scores are those of BM25 in whole numbers: each term of a query, repeats
    included, adds its weight (1000 times the logarithm of how rare it is) times
    what its occurrences in the document count for. The index is gone through
    once for every ``at_once`` queries.
    """
    index = spark.read.parquet(path)
    total = index.filter("term is null").agg(F.sum("n"), F.sum("most")).first()
    found = [_search(index, list(some), k, total[0] or 0, total[1] or 0)
             for some in batched(queries.select("item_id", "text").distinct().toLocalIterator(), at_once)]
    out = found[0] if found else _search(index, [], k, 0, 0)
    for more in found[1:]:
        out = out.unionByName(more)
    kind = queries.schema["item_id"].dataType.simpleString()
    return out.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def _search(index: DataFrame, queries: list, k: int, documents: int, terms: int) -> DataFrame:
    spark = index.sparkSession
    wanted = [query_terms(q["text"]) for q in queries]
    names = spark.createDataFrame([(i, None if q["item_id"] is None else str(q["item_id"])) for i, q in enumerate(queries)],
                                  "query int, item_id string")
    known = spark.createDataFrame([(t,) for t in set().union(*wanted)], "term long")
    lists = index.join(F.broadcast(known), "term", "left_semi")
    held = {r["term"]: r["n"] for r in lists.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    weights = {t: floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
    asked = [[(t, times * weights[t]) for t, times in q.items() if t in weights] for q in wanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for table in whole_groups(batches, ["shard"]):
            cut = np.flatnonzero(np.diff(table.column("shard").to_numpy(), prepend=-1))
            for a, b in zip(cut.tolist(), [*cut[1:].tolist(), table.num_rows]):
                shard = _Shard(table.slice(a, b - a), documents, terms)
                for i, query in enumerate(asked):
                    least = best[i][-1][0] if len(best[i]) == k else 1
                    best[i] = heapq.nlargest(k, [*best[i], *shard.best(query, k, least)])
        rows = [(i, -doc, score) for i, own in enumerate(best) for score, doc in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))],
                                             ["query", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # searching a shard takes long for its few bytes
    return (lists.unionByName(index.filter("term is null")).repartition(tasks, "shard").sortWithinPartitions("shard", "term", "first")
            .mapInArrow(run, "query int, doc_id long, score long").withColumn("rank", rank).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
