"""Pack tokenized documents into sequences of a fixed length with little padding.

Shortest-pack-first over the histogram of lengths: only the number of pieces of
each length matters for the plan, so it is made on the driver from one count per
length, however many documents there are. The plan holds patterns (lengths that
share a sequence, and how many sequences look like that); each piece then finds
its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from betapanel.llm.token_files import word_tokens

PIECES = "doc_id long, start long, length int, doc_tokens long, id_bytes int, ids binary"


def pack_histogram(counts: np.ndarray, size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns that hold ``counts[n]`` pieces of each length n, for n up to ``size``.

    Returns (sequences, [(length, pieces of it in each sequence), ...]). The
    longest lengths are placed first, each into the emptiest sequences that
    there are; where even these lack the room, new ones are opened.
    """
    open_: list[tuple[int, int, int, tuple | None]] = []  # -room, order, sequences, pattern as a linked list
    done: list[tuple[int, tuple | None]] = []
    order = 0

    def keep(room: int, sequences: int, pattern: tuple | None) -> None:
        nonlocal order
        order += 1
        if room and sequences:
            heapq.heappush(open_, (-room, order, sequences, pattern))
        elif sequences:
            done.append((sequences, pattern))

    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            if open_ and -open_[0][0] >= length:
                room, _, sequences, pattern = heapq.heappop(open_)
                used = min(left, sequences)
                keep(-room, sequences - used, pattern)
                keep(-room - length, used, (length, 1, pattern))
                left -= used
            else:
                each = size // length
                full, rest = divmod(left, each)
                keep(size - each * length, full, (length, each, None))
                if rest:
                    keep(size - rest * length, 1, (length, rest, None))
                left = 0
    patterns = []
    for sequences, pattern in [*done, *((s, p) for _, _, s, p in sorted(open_))]:
        parts: list[tuple[int, int]] = []
        while pattern:
            length, n, pattern = pattern
            if parts and parts[-1][0] == length:
                parts[-1] = (length, parts[-1][1] + n)
            else:
                parts.append((length, n))
        patterns.append((sequences, parts[::-1]))
    return patterns


class Plan:
    """Where the pieces of each length go: by length and rank to a sequence and an offset in it."""

    def __init__(self, patterns: list[tuple[int, list[tuple[int, int]]]]):
        ranks: dict[int, int] = {}
        rows, first = [], 0
        for sequences, parts in patterns:
            offset = 0
            for length, each in parts:
                rank = ranks.get(length, 0)
                rows.append((self._key(length, rank), rank, first, offset, each))
                ranks[length] = rank + sequences * each
                offset += length * each
            first += sequences
        self.sequences = first
        self.key, self.rank, self.first, self.offset, self.each = np.array(sorted(rows) or [(0,) * 5], np.int64).T

    @staticmethod
    def _key(length, rank):
        return length * (1 << 44) + rank

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, self._key(length.astype(np.int64), rank), side="right") - 1
        nth = rank - self.rank[at]
        return self.first[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, path: str, size: int = 4096) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``size`` tokens.

    ``docs`` has doc_id (long) and text; further columns are ignored. ``end_id``
    follows every document's ids; a null text is empty, so it has only that one.
    ``tokenizer_json`` is the content of a tokenizer file (see ``WordTokens``).
    Rows that repeat a doc_id, or lack it, are documents of their own.

    A document longer than ``size`` is cut into full sequences and a rest; no
    other document is cut. Returns a row for each piece: doc_id, start (its
    document's ids before it), length, doc_tokens, sequence_id (gapless from 0),
    offset (its place there), ids (little-endian integers) and id_bytes (2 or 4,
    the bytes of each id). The pieces are stored under ``path`` once.

    Ranks among pieces of one length come from counts of small groups of them,
    so even a length that most pieces share is never ordered in one task. Where
    nearly all documents are a little longer than half of ``size``, none of them
    fit together and up to half of each sequence stays empty.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_json)
        end = array(words.kind, [end_id]).tobytes()
        names = [c.split()[0] for c in PIECES.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                for at in range(0, len(ids), size * len(end)):
                    piece = ids[at:at + size * len(end)]
                    rows.append((doc_id, at // len(end), len(piece) // len(end), len(ids) // len(end), len(end), piece))
                held += len(ids)
                if held > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    spark = docs.sparkSession
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenize, PIECES)
     .write.option("compression", "zstd").parquet(f"{path}/pieces"))
    pieces = spark.read.parquet(f"{path}/pieces")

    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = Plan(pack_histogram(counts, size))

    groups = 64 + int(counts.sum()) // 100_000
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids")) - 1

    @F.pandas_udf("sequence_id long, offset int")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset.astype(np.int32)})

    return (pieces.withColumn("inside", inside).join(firsts, ["length", "part"])
            .withColumn("place", place("length", (F.col("first") + F.col("inside")).cast("long")))
            .select("doc_id", "start", "length", "doc_tokens", "place.*", "ids", "id_bytes"))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from the pieces of ``pack_documents``: sequence_id, lengths of the pieces in order, ids, id_bytes.

    A sequence gathers no more than its own tokens. The lengths tell where one
    document's attention must end.
    """
    own = F.array_sort(F.collect_list(F.struct("offset", "length", "ids", "id_bytes"))).alias("own")
    return (pieces.groupBy("sequence_id").agg(own)
            .select("sequence_id", F.col("own.length").alias("lengths"),
                    F.expr("aggregate(own.ids, X'', (joined, ids) -> concat(joined, ids))").alias("ids"),
                    F.col("own.id_bytes")[0].alias("id_bytes")))


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series, id_bytes: pd.Series) -> pd.Series:
    """Unsigned checksum of ids as little-endian 32-bit integers."""
    return pd.Series([zlib.crc32(np.frombuffer(x, f"<u{n}").astype("<u4")) for x, n in zip(ids, id_bytes)], dtype="int64")
