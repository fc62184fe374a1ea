"""Near-duplicate documents: MinHash signatures joined by a multi-index over their chunks.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. A document's signature keeps 16 bits of each of 256
minimum hashes. The first 35 symbols are indexed as seven chunks of five: two
signatures that differ in at most 13 of them have, by the pigeonhole principle,
a chunk with one error at most, so they share one of the keys that leave out one
symbol of a chunk. All such pairs are found; at a similarity of 0.85 a pair is
missed about three times in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.llm.arrow import fixed_width, text_slices
from betapanel.llm.components import connected_components
from betapanel.llm.pairs import compared, deal_blocks
from betapanel.llm.sampling import sent_if_small
from betapanel.llm.words import mix, shingle_sets
from betapanel.sources.tables import stash

SYMBOLS = 256
CHUNKS, CHUNK = 7, 5
INDEXED = CHUNKS * CHUNK

_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 1 << 32, (SYMBOLS, 1), dtype=np.uint32)
_TIMES = _random.integers(0, 1 << 32, (SYMBOLS, 1), dtype=np.uint32) | np.uint32(1)
_PLACE = _random.integers(1, 1 << 63, CHUNK, dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the minimum of each hash function over a non-empty shingle set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(SYMBOLS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(low, ((x[at:at + 2048] ^ _FLIP) * _TIMES).min(axis=1), out=low)
    return low.astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature one key for each indexed symbol: its chunk without that symbol."""
    terms = (signatures[:, :INDEXED].astype(np.uint64) + np.uint64(1)).reshape(-1, CHUNKS, CHUNK) * _PLACE
    rest = (terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms).reshape(-1, INDEXED)
    return mix(mix(rest) + np.arange(INDEXED, dtype=np.uint64)).view(np.int64)


def shared_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first key slot in which two signatures agree, for each row; INDEXED if there is none."""
    same = (a[:, :INDEXED] == b[:, :INDEXED]).reshape(-1, CHUNKS, CHUNK)
    errors = CHUNK - same.sum(axis=2)
    chunk = (errors <= 1).argmax(axis=1)
    rows = np.arange(len(a))
    slot = chunk * CHUNK + np.where(errors[rows, chunk] == 1, (~same[rows, chunk]).argmax(axis=1), 0)
    return np.where(errors[rows, chunk] <= 1, slot, INDEXED)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            sets = shingle_sets(data, offsets)
            prints = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64), len(s)]).tobytes() for s in sets]
            signs = [signature(s).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "set_print", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if n := batch.num_rows:
            keys = index_keys(fixed_width(batch.column("signature"), np.uint16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.tile(np.arange(INDEXED, dtype=np.int32), n)),
                 pa.array(np.repeat(batch.column("rep").to_numpy(), INDEXED))], ["bucket", "slot", "rep"])


def _confirm(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Full set sizes of distinct pairs (a, b): n_a, n_b and their common shingles.

    The texts of a pair meet in one task: b's text travels to one of 16 places
    kept for a, so that a document with very many partners is spread out.
    """
    pairs = pairs.withColumn("place", F.pmod(F.xxhash64("b"), F.lit(16)).cast("int"))
    ids = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()).distinct()
    texts = stash(docs.join(sent_if_small(ids), "doc_id", "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"]))
    hubs = (pairs.select("a", "place").distinct().join(texts, F.col("a") == F.col("doc_id"))
            .select("a", "place", F.lit(0).alias("side"), F.col("a").alias("b"), "text"))
    others = pairs.join(texts, F.col("b") == F.col("doc_id")).select("a", "place", F.lit(1).alias("side"), "b", "text")

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            a, b, side = (batch.column(c).to_numpy() for c in ("a", "b", "side"))
            out = []
            for first, _, data, offsets in text_slices(batch.column("text")):
                for i, shingles in enumerate(shingle_sets(data, offsets), first):
                    if side[i] == 0:
                        own = shingles
                    else:
                        both = len(np.intersect1d(own, shingles, assume_unique=True))
                        out.append((a[i], b[i], len(own), len(shingles), both))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(out, np.int64).T],
                                                 ["a", "b", "n_a", "n_b", "common"])

    return (hubs.unionByName(others).repartition("a", "place").sortWithinPartitions("a", "place", "side")
            .mapInArrow(overlaps, "a long, b long, n_a long, n_b long, common long"))


def _remaining(percent: int):
    """Pairs of a bucket that may still join two components: one row for each, from one bucket only."""
    share = percent / 100
    least_same = int(SYMBOLS * share - 4 * (SYMBOLS * share * (1 - share)) ** 0.5)
    apart = (1 - share) / (1 + share)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, chunks in compared(batches):
            signs = fixed_width(table.column("signature").combine_chunks(), np.uint16)
            rep, part, size, lost, added, slot = (table.column(c).to_numpy() for c in (
                "rep", "component", "n_shingles", "lost", "added", "slot"))
            for a, b in chunks:
                least_apart = np.abs(lost[a] - lost[b]) + np.abs(added[a] - added[b])
                near = (part[a] != part[b]) & (least_apart <= apart * (size[a] + size[b]) + 1e-6)
                a, b = a[near], b[near]
                for at in range(0, len(a), 1 << 15):
                    i, j = a[at:at + (1 << 15)], b[at:at + (1 << 15)]
                    x, y = signs[i], signs[j]
                    keep = ((x == y).sum(axis=1) >= least_same) & (shared_slot(x, y) == slot[i])
                    if keep.any():
                        i, j = rep[i[keep]], rep[j[keep]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(i, j)), pa.array(np.maximum(i, j))],
                                                         ["a", "b"])
    return find


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id (long) and text; further columns are ignored. Returns a
    row for each input row: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach) and kept (doc_id = component_id). Texts without
    words link with nothing. Repeated rows are copies of each other. A row
    without doc_id takes the group of its text, but can't connect others; with
    no id in the group, component_id is null and the row is kept.

    Documents with equal sets form one class and only its smallest id is
    compared. Within a bucket of the index, everyone is first compared with its
    hub, the member that meets most others in all its buckets: in a group of
    edited copies, that is close to their original. Only buckets that then still
    hold several components are compared in full, in blocks; pairs whose
    shingles lost and added against the hub already rule out a link are skipped, and
    so are those whose signatures lie four standard deviations below the
    threshold. Links are confirmed on full sets.
    """
    described = stash(docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, set_print binary, signature binary"))
    classes = stash(described.filter("n_shingles > 0").groupBy("set_print")
                    .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"),
                         F.first("n_shingles").alias("n_shingles")))
    reps = classes.filter("rep is not null")
    keys = reps.select("rep", "signature").mapInArrow(_keys, "bucket long, slot int, rep long")
    buckets = keys.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stash(keys.join(buckets, "bucket"))
    met = shared.groupBy("rep").agg(F.sum("members").alias("met"))
    hubs = (shared.join(met, "rep").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("rep")).alias("rep"))).alias("top"))
            .select("bucket", (-F.col("top.rep")).alias("hub")))
    shared = stash(shared.join(hubs, "bucket").filter("rep != hub"))

    linked = F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")
    to_hub = stash(_confirm(docs, shared.select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()))
    links = to_hub.filter(linked).select("a", "b")
    parts = connected_components(links)

    gaps = to_hub.select(F.col("a").alias("hub"), F.col("b").alias("rep"), F.expr("n_a - common").alias("lost"),
                         F.expr("n_b - common").alias("added"))
    members = (shared.filter("members > 2").join(parts, F.col("rep") == F.col("node"), "left")
               .withColumn("component", F.coalesce("component", "rep")).drop("node", "members"))
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("bucket"))
    rest = members.join(mixed, "bucket", "left_semi").join(gaps, ["hub", "rep"]).drop("hub")
    others = stash(deal_blocks(rest, "rep", reps.select("rep", "signature", "n_shingles")).mapInArrow(_remaining(percent), "a long, b long"))
    more = _confirm(docs, others).filter(linked).select("a", "b")
    parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    groups = (classes.join(parts, F.col("rep") == F.col("node"), "left")
              .select("set_print", F.coalesce("component", "rep").alias("group_id")))
    return (described.drop("signature").join(groups, "set_print", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept")))


def one_of_each_group(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Whole documents without near-duplicates: of each group, the one with the smallest doc_id stays.

    Keeps all columns of ``docs``. Rows that repeat both doc_id and text are one
    document; so are rows of one text without any doc_id.
    """
    groups = near_duplicates(docs, percent)
    copies = groups.filter("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(sent_if_small(copies), "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
