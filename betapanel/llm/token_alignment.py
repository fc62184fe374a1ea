"""Align two tokenizers over the same texts, and count which of their tokens belong together.

Each token covers a range of a text's bytes. The ranges of both tokenizers are
sorted by where they start; a running maximum of their ends tells where no token
reaches any further, which cuts the text into the smallest groups that both
tokenizers agree on. Within a group, tokens that share a byte are linked.

Neither tokenizer joins characters across a single space between words, so a
batch's distinct words are tokenized and aligned once, and texts are put
together from them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from re import compile as pattern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.llm.arrow import text_lists
from betapanel.llm.sampling import sent_if_small
from betapanel.llm.token_files import BYTE_LETTERS

#: How byte-level vocabularies of this family split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest word, in characters, that the quick encoder takes; its work grows with the square of the length.
LONGEST = 2000
_BETWEEN_WORDS = pattern(r"(?<=\S) (?=\S)")
_JOINS_WORDS = pattern(r"\S (\S|$)")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<struct<a: int, b: int, links: int>>")


def _texts(words: list[str], most: int) -> Iterator[str]:
    """Words as texts of up to ``most`` of them; one with white space at an end, or a very long one, is a text of its own."""
    run: list[str] = []
    for word in words:
        alone = word[0].isspace() or word[-1].isspace() or len(word) > LONGEST
        if run and (alone or len(run) == most):
            yield " ".join(run)
            run = []
        if alone:
            yield word
        else:
            run.append(word)
    if run:
        yield " ".join(run)


class ByteTokenizer:
    """A byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.json, content = tokenizer_json, json.loads(tokenizer_json)
        of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(map(of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.quick = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(content["model"]["vocab"].values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    @cached_property
    def own(self):
        """The file's own library; it takes more memory, and only very long words need it."""
        from tokenizers import Tokenizer

        own = Tokenizer.from_str(self.json)
        own.encode_special_tokens = True
        return own

    def encode(self, words: list[str]) -> np.ndarray:
        """Ids of words, each with a space before it."""
        long = {w for w in words if len(w) > LONGEST}
        ids = [self.own.encode(" " + text, add_special_tokens=False).ids if text in long
               else self.quick.encode_to_numpy(" " + text, disallowed_special=()) for text in _texts(words, 1024)]
        return np.concatenate(ids).astype(np.int64)


class PieceTokenizer:
    """A sentence-piece model that puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.own = SentencePieceProcessor(model_proto=model)
        names = [self.own.id_to_piece(i) for i in range(self.own.vocab_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.own.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def encode(self, words: list[str]) -> np.ndarray:
        parts = self.own.encode(list(_texts(words, 64)), num_threads=1)
        return np.array([i for part in parts for i in part], np.int64)


def coalesce(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each A and each B token, from where the gapless tokens of either kind end."""
    end = np.concatenate([a_end, b_end])
    start = np.concatenate([[0], a_end[:-1], [0], b_end[:-1]])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(end), np.int64)
    group[order] = np.cumsum(np.append(False, start[order][1:] >= reach[:-1]))
    return group[:len(a_end)], group[len(a_end):]


def overlaps(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of an A and a B token that share a byte."""
    first = np.searchsorted(b_end, np.append(0, a_end[:-1]), side="right")
    n = np.searchsorted(b_end, a_end, side="left") - first + 1
    return np.repeat(np.arange(len(a_end)), n), expand(first, n)


def expand(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run of n, one run after the other."""
    return np.arange(int(n.sum())) + np.repeat(first - np.cumsum(n) + n, n)


def _spelled(ids: np.ndarray, mark: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Decimal ids, each followed by its mark, as one text; and where each begins and the last ends."""
    digits = np.char.encode(np.arange(ids.max() + 1).astype("U"), "ascii")
    wide = digits.dtype.itemsize
    rows = np.zeros((len(ids), wide + 1), np.uint8)
    rows[:, :wide] = digits.view(np.uint8).reshape(-1, wide)[ids]
    width = (rows > 0).sum(axis=1)
    rows[np.arange(len(ids)), width] = mark
    return rows[rows > 0].tobytes(), np.append(0, np.cumsum(width + 1))


class Aligner:
    """Both tokenizers over words, as they stand in texts that begin with a space."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        if any(_JOINS_WORDS.search(piece.decode(errors="replace")) for piece in [*a.pieces, *b.pieces]):
            raise ValueError("a token that spans a space between words can't be aligned word by word")
        self.widths = [np.array(list(map(len, t.pieces)), np.int64) for t in (a, b)]

    def readable(self, words: list[str]) -> np.ndarray:
        """Whether both tokenizers spell each word as it is."""
        def spelled(some: list[str]) -> bool:
            text = "".join(" " + w for w in some).encode()
            return all(b"".join(map(t.pieces.__getitem__, t.encode(some).tolist())) == text for t in (self.a, self.b))

        return np.array([spelled([w]) for w in words], bool)

    def align(self, words: list[str]) -> Words:
        """Align distinct words."""
        text = "".join(" " + w for w in words).encode()
        ids = [t.encode(words) for t in (self.a, self.b)]
        good = None
        if any(b"".join(map(t.pieces.__getitem__, i.tolist())) != text for t, i in zip((self.a, self.b), ids)):
            good = self.readable(words)
            words = [w for w, g in zip(words, good) if g] or ["a"]
            ids = [t.encode(words) for t in (self.a, self.b)]
        found = Words(words, *ids, *(np.cumsum(width[i]) for width, i in zip(self.widths, ids)))
        return found.placed(good) if good is not None else found


class Words:
    """Aligned words: how many tokens, groups and links each has, its groups as text, and its linked ids."""

    def __init__(self, words: list[str], a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray):
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        groups = coalesce(a_end, b_end)
        last = np.concatenate([np.flatnonzero(np.diff(g, append=-1)) for g in groups])
        last[len(last) // 2:] += len(a)
        mark = np.full(len(a) + len(b), ord(","), np.uint8)
        mark[last] = np.repeat(np.frombuffer(b"|;", np.uint8), len(last) // 2)
        before_a = np.append(0, np.cumsum(np.bincount(groups[1])))[groups[0]]  # B tokens of earlier groups
        before_b = np.cumsum(np.bincount(groups[0]))[groups[1]]  # A tokens of groups so far
        order = np.empty(len(mark), np.int64)
        order[np.concatenate([np.arange(len(a)) + before_a, np.arange(len(b)) + before_b])] = np.arange(len(mark))
        text, at = _spelled(np.concatenate([a, b])[order], mark[order])
        to_a, to_b = np.searchsorted(a_end, ends) + 1, np.searchsorted(b_end, ends) + 1
        x, y = overlaps(a_end, b_end)
        to_link = np.searchsorted(x, to_a)
        cut = at[to_a + to_b].tolist()
        self.good = np.ones(len(words), bool)
        self.texts = [text[i:j - 1] for i, j in zip([0, *cut], cut)]
        self.counts = np.diff(np.stack([to_a, to_b, groups[0][to_a - 1] + 1, to_link]), axis=1, prepend=0)
        self.pairs = a[x] << 32 | b[y]
        self.first = to_link - self.counts[3]

    def placed(self, good: np.ndarray) -> Words:
        """The same with empty rows for words that can't be aligned."""
        at = np.where(good, np.cumsum(good) - 1, 0)
        self.texts = [self.texts[i] if g else b"" for i, g in zip(at, good)]
        self.counts, self.first, self.good = self.counts[:, at] * good, self.first[at], good
        return self


@lru_cache(maxsize=1)
def aligner(a_json: str, b_model: bytes) -> Aligner:
    return Aligner(ByteTokenizer(a_json), PieceTokenizer(b_model))


def align_texts(texts: list[str | None], aligned: Aligner) -> tuple[np.ndarray, list[bytes], pa.Array]:
    """Counts (tokens of A and B, groups, links), groups as text, and linked pairs with their number, of each text."""
    parts = [_BETWEEN_WORDS.split(t) if t else [] for t in texts]
    flat = pa.array([w for p in parts for w in p], pa.string()).dictionary_encode()
    n_words = np.array(list(map(len, parts)), np.int64)
    counts, groups = np.zeros((4, len(texts)), np.int64), [b""] * len(texts)
    keys = links = np.empty(0, np.int64)
    if len(flat):
        words = aligned.align(flat.dictionary.to_pylist())
        code, doc = flat.indices.to_numpy(), np.repeat(np.arange(len(texts)), n_words)
        whole = np.bincount(doc, ~words.good[code], len(texts)) == 0
        code, doc = code[whole[doc]], doc[whole[doc]]
        for row, of in zip(counts, words.counts):
            row += np.bincount(doc, of[code], len(texts)).astype(np.int64)
        cut = np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
        each = code.tolist()
        groups = [b";".join(map(words.texts.__getitem__, each[i:j])) for i, j in zip(cut, cut[1:])]
        n = words.counts[3][code]
        own, pair = np.unique(words.pairs, return_inverse=True)
        keys, links = np.unique(np.repeat(doc, n) * len(own) + pair[expand(words.first[code], n)], return_counts=True)
        doc, keys = keys // len(own), own[keys % len(own)]
        offsets = np.searchsorted(doc, np.arange(len(texts) + 1))
    else:
        offsets = np.zeros(len(texts) + 1, np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (keys >> 32, keys & 0xFFFFFFFF, links)], ["a", "b", "links"])
    return counts, groups, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pairs)


def align_tokens(docs: DataFrame, a_json: str, b_model: bytes, most_bytes: int = 1 << 21) -> DataFrame:
    """Align the tokens that two tokenizers give for each whole text.

    ``docs`` has doc_id and text; further columns are ignored. ``a_json`` is the
    content of a byte-level tokenizer file, ``b_model`` that of a sentence-piece
    model; texts are taken with a space before them and without special tokens.
    Returns a row for each input row: doc_id, n_a, n_b (tokens), n_groups,
    n_links (pairs of an A and a B token that share a byte), groups (ids in
    order, as ``a1,a2|b1;a3|b2,b3``) and pairs (each linked pair of ids with the
    number of links that hold it). Texts that are null or empty, or that a
    tokenizer doesn't spell as they are, have no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_json, b_model)
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"]
        for batch in batches:
            for first, texts in text_lists(batch.column("text"), most_bytes):
                counts, groups, pairs = align_texts(texts, both)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *map(pa.array, counts),
                                                  pa.array(groups, pa.binary()).cast(pa.string()), pairs], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Linked ids over all texts: a, b, count (links that hold them) and best (no other A id is linked with b more often).

    ``aligned`` has the pairs of ``align_tokens``; ties are all best.
    """
    counts = (aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("links").alias("count"))).checkpoint()
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How well each text's links agree with those of all texts: adds n_best and count_sum to ``aligned``.

    n_best counts the links whose ids are best in ``counts`` (see
    ``pair_counts``), count_sum adds up the counts over all links. ``aligned``
    must be stored, as it is read twice; the rows meet again by ``row_id``, a
    column with a number of its own for each row.
    """
    links = (aligned.select("row_id", F.inline("pairs")).join(sent_if_small(counts), ["a", "b"]).groupBy("row_id")
             .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                  F.sum(F.col("links") * F.col("count")).alias("count_sum")))
    return (aligned.drop("pairs").join(links, "row_id", "left").drop("row_id")
            .fillna(0, ["n_best", "count_sum"]))
