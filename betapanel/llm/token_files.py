"""Tokenized corpora as compact files: frequency-ranked ids in bytes of variable number.

Ids are replaced by their rank in the corpus, so that frequent ones take one
byte. Two control bits for each id, kept apart from the data bytes, say how many
bytes it takes; a table lookup on the control bytes decodes whole columns at
once (the layout known as Stream VByte).
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from re import compile as pattern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Widths of the four ids whose control bits share a byte.
WIDTHS = ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3) + 1
_ODD_SPACE = pattern("[\x1c-\x1f]")
_SPACES = pattern(r"[ \t\n\r\f\v]+")
_CUT = pattern(r"[ \t\n\r\f\v]")
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in vocabularies
#: The letter that each byte has in the vocabularies of byte-level tokenizers.
BYTE_LETTERS = {b: chr(b) for b in _PLAIN} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class WordTokens(dict):
    """Token ids of words between white space, as bytes; remembers about 2 * ``most`` words.

    Fits tokenizers that never join characters across white space and ignore
    case, as the ones with word ends do. Each distinct word is tokenized once
    for as long as it is remembered.
    """

    def __init__(self, tokenizer_json: str, most: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.most, self.old = most, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            ids = self._tokenized(word)
        self[word] = ids
        return ids

    def _tokenized(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and len(word) < 100:
            return self._merged(word) if word.islower() else self[word.lower()]
        if "Σ" in word or "İ" in word or "<|" in word:  # their lower case depends on what stands around them
            return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():
            return self[word[:-1]] + self[word[-1]]
        if (low := word.lower()) != word:
            return self[low]
        if word.isalpha() and len(word) < 100 and unicodedata.is_normalized("NFC", word):
            return self._merged("".join(map(BYTE_LETTERS.__getitem__, word.encode())))
        return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _merged(self, spelled: str) -> bytes:
        return self._packed([t.id for t in self.model.tokenize(spelled)])

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.kind, ids).tobytes()

    def encode(self, text: str, piece: int = 1 << 20) -> bytes:
        """Ids of a whole text, taken in pieces that end at white space."""
        out, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + piece) if len(text) - at > piece else None
            part = text[at:cut.start() if cut else len(text)] if at or cut else text
            words = [w for w in _SPACES.split(part) if w] if _ODD_SPACE.search(part) else part.split()
            out.append(b"".join(map(self.__getitem__, words)))
            at += len(part) or 1
            if len(self) > self.most:
                self.old = dict(self)
                self.clear()
        return b"".join(out)


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The words that this process has tokenized so far; the tasks of a worker share them."""
    return WordTokens(tokenizer_json)


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of runs of numbers; each run begins a control byte of its own."""
    width = 1 + (values > 0xFF) + (values > 0xFFFF).astype(np.int64) + (values > 0xFFFFFF)
    controls = -(-lengths // 4)
    first = np.append(0, np.cumsum(lengths))
    codes = np.zeros(int(controls.sum()) * 4, np.uint8)
    begin = np.append(0, np.cumsum(controls))
    codes[np.arange(len(values)) + np.repeat(begin[:-1] * 4 - first[:-1], lengths)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]].tobytes()
    ends = np.append(0, np.cumsum(width))[first]
    return ([control[a:b] for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())],
            [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())])


def unpack(control: bytes, data: bytes, lengths: np.ndarray) -> np.ndarray:
    """The numbers of consecutive runs, from their joined control and data bytes."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].ravel()
    controls = -(-lengths // 4)
    begin, first = np.cumsum(controls) - controls, np.cumsum(lengths) - lengths
    width = width[np.arange(int(lengths.sum())) + np.repeat(begin * 4 - first, lengths)]
    at = np.cumsum(width) - width
    bytes_ = np.frombuffer(data, np.uint8)
    values = bytes_[at].astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(width > k)
        values[more] |= bytes_[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def _runs(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``most`` tokens in all."""
    sums = np.append(0, np.cumsum(batch.column("n_tokens").to_numpy()))
    first = 0
    while first < batch.num_rows:
        end = max(first + 1, int(np.searchsorted(sums, sums[first] + most, side="right")) - 1)
        yield first, end
        first = end


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, shard_rows: int = 10_000) -> None:
    """Tokenize whole texts and write their ids under ``path`` in ascending doc_id order.

    ``docs`` has doc_id (long) and text; further columns are ignored. A null
    text is empty; ``end_id`` follows every document's ids; rows of equal doc_id
    stand in the order of their content, and those without one come first.
    ``tokenizer_json`` is the content of a tokenizer file.

    Writes two Parquet tables. ``documents``: shard, doc_id, n_tokens,
    first_token (tokens before it in its shard), control and data; shards hold
    consecutive ranges of doc_id, about ``shard_rows`` documents each.
    ``vocabulary``: id, rank and count of each token that occurs. The tokenizer
    runs once; its ids are kept compressed in ``ids`` beside the tables until
    their frequencies are known.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_json)
        end = array(words.kind, [end_id]).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = [words.encode(t.as_py() or "") + end for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // len(end) for x in ids], pa.int64()),
                     pa.array([len(end)] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "width", "ids"])

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, "doc_id long, n_tokens long, width int, ids binary")
     .write.option("compression", "zstd").parquet(f"{path}/ids"))
    stored = spark.read.parquet(f"{path}/ids")

    def numbers(part: pa.RecordBatch) -> np.ndarray:
        kind = np.uint16 if part.column("width")[0].as_py() == 2 else np.uint32
        return np.frombuffer(b"".join(part.column("ids").to_pylist()), kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for a, b in _runs(batch):
                new = np.bincount(numbers(batch.slice(a, b - a)), minlength=len(counts))
                new[:len(counts)] += counts
                counts = new
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "count"])

    counted = (stored.select("n_tokens", "width", "ids").mapInArrow(count, "id long, count long")
               .groupBy("id").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "id").collect())
    ranks = np.zeros(max((r["id"] for r in counted), default=0) + 1, np.uint32)
    ranks[[r["id"] for r in counted]] = np.arange(len(counted))
    spark.createDataFrame([(r["id"], i, r["count"]) for i, r in enumerate(counted)], "id long, rank long, count long"
                          ).coalesce(1).write.parquet(f"{path}/vocabulary")

    shards = max(1, -(-stored.count() // shard_rows))
    bounds = stored.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 10_000)).first()[0]
    bounds = np.unique(np.array(bounds or [], np.int64)) if shards > 1 else np.empty(0, np.int64)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _runs(batch):
                part = batch.slice(a, b - a)
                control, data = pack(ranks[numbers(part)], part.column("n_tokens").to_numpy())
                ids = part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(bounds, ids).astype(np.int32)), part.column("doc_id"),
                     part.column("n_tokens"), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                    ["shard", "doc_id", "n_tokens", "control", "data"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = None, 0
        for batch in batches:
            first = []
            for s, n in zip(batch.column("shard").to_pylist(), batch.column("n_tokens").to_pylist()):
                shard, before = s, before if s == shard else 0
                first.append(before)
                before += n
            yield batch.append_column("first_token", pa.array(first, pa.int64()))

    coded = "shard int, doc_id long, n_tokens long, control binary, data binary"
    (stored.mapInArrow(recode, coded).repartition(shards, "shard")
     .sortWithinPartitions("shard", "doc_id", "n_tokens", "control", "data")
     .mapInArrow(number, coded + ", first_token long")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def _decoded(ids: np.ndarray):
    """Reads batches of coded documents as (batch, ids of all its documents, where each begins)."""
    def parts(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for a, b in _runs(batch):
                part = batch.slice(a, b - a)
                lengths = part.column("n_tokens").to_numpy()
                ranks = unpack(*(b"".join(part.column(c).to_pylist()) for c in ("control", "data")), lengths)
                yield part, ids[ranks], np.append(0, np.cumsum(lengths))
    return parts


def _vocabulary(spark: SparkSession, path: str) -> np.ndarray:
    """Token ids by rank; as long as the tokenizer's vocabulary at most."""
    rows = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").select("id").collect()
    return np.array([r["id"] for r in rows], "<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files under ``path``: doc_id, n_tokens and token_ids (array of int)."""
    parts = _decoded(_vocabulary(spark, path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, at in parts(batches):
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_tokens"), lists],
                                             ["doc_id", "n_tokens", "token_ids"])

    return (spark.read.parquet(f"{path}/documents").select("doc_id", "n_tokens", "control", "data")
            .mapInArrow(decode, "doc_id long, n_tokens long, token_ids array<int>"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the token files under ``path``, from its decoded ids.

    Returns doc_id, start (tokens of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian 32-bit integers) and shard.
    """
    parts = _decoded(_vocabulary(spark, path))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, at in parts(batches):
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("shard", "first_token", "doc_id", "n_tokens")), pa.array(sums, pa.int64())],
                ["shard", "first_token", "doc_id", "n_tokens", "ids_crc32"])

    stored = spark.read.parquet(f"{path}/documents")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (stored.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
              .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).cast(LongType()).alias("base")))
    return (stored.mapInArrow(check, "shard int, first_token long, doc_id long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("base") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32", "shard"))
