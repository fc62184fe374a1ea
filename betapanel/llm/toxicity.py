"""Toxicity of whole texts: two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models predict each letter from the four before it, so that they know
inflected and compound insults by their stems. Each class has its own counts of
whole sequences. What is rare in a class falls back on shorter sequences, whose
counts (of the different letters that they follow) both classes share: what
neither knows tells nothing. A few insults in a long text must not drown in it,
so the likelihoods are compared over windows of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.llm.arrow import text_lists
from betapanel.llm.sampling import labelled_sample

ORDER = 5
DISCOUNT = 0.95
#: Letters of a window.
WINDOW = 12

_SEEN = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint8)


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER letters up to each letter, one byte each, and where each text begins and the last ends.

    Texts are lower-cased and what is no letter counts as one space; each begins
    with ORDER spaces, whose own sequences are 0.
    """
    raw = [(" " * ORDER + (t or "").lower() + " ").encode() for t in texts]
    starts = np.append(0, np.cumsum([len(r) for r in raw]))
    x = _SEEN[np.frombuffer(b"".join(raw), np.uint8)]
    keep = np.ones(len(x), bool)
    keep[1:] = (x[1:] != 32) | (x[:-1] != 32)
    first = (starts[:-1, None] + np.arange(ORDER)).ravel()
    keep[first] = True
    x, starts = x[keep].astype(np.int64), np.append(0, np.cumsum(keep))[starts]
    out = x.copy()
    for k in range(1, ORDER):
        out[k:] |= x[:-k] << (8 * k)
    out[(starts[:-1, None] + np.arange(ORDER)).ravel()] = 0
    return out, starts


def _shorter(codes: np.ndarray, letters: int) -> np.ndarray:
    """Only the last letters of sequences."""
    return codes & ((1 << (8 * letters)) - 1)


def shared_probabilities(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney probabilities of the last letter of all sequences one letter shorter than ``codes``.

    Counts are the different letters that a sequence follows, and what they are
    discounted by goes to the next shorter one.
    """
    levels = []
    for letters in range(ORDER - 1, 0, -1):
        codes, follows = np.unique(_shorter(codes, letters), return_counts=True)
        levels.append((letters, codes, follows))
    _, known, follows = levels.pop()
    probability = follows / max(follows.sum(), 1)
    for letters, codes, follows in reversed(levels):
        _, context = np.unique(codes >> 8, return_inverse=True)
        total, different = np.bincount(context, follows)[context], np.bincount(context)[context]
        lower = probability[np.searchsorted(known, _shorter(codes, letters - 1))]
        known, probability = codes, (np.maximum(follows - DISCOUNT, 0) + DISCOUNT * different * lower) / total
    return known, probability


@dataclass
class ToxicityModel:
    """Log-likelihood differences of the classes for known sequences and contexts, and the weights of a text's evidence."""

    codes: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    seen: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))
    contexts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    unseen: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))
    weights: tuple[float, float, float] = (0.0, 0.0, -4.0)

    @classmethod
    def of_counts(cls, codes: np.ndarray, counts: np.ndarray) -> ToxicityModel:
        """From distinct sequences in order, and how often ordinary and toxic texts have each (two rows)."""
        known, shared = shared_probabilities(codes)
        lower = shared[np.searchsorted(known, _shorter(codes, ORDER - 1))]
        contexts, context = np.unique(codes >> 8, return_inverse=True)
        likely, rest = [], []
        for own in counts:
            total, different = np.bincount(context, own), np.bincount(context, own > 0)
            rest.append(np.where(total > 0, DISCOUNT * different / np.maximum(total, 1), 1))
            likely.append(np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1)[context] + rest[-1][context] * lower)
        return cls(codes, np.log(likely[1] / likely[0]).astype(np.float32), contexts, np.log(rest[1] / rest[0]).astype(np.float32))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """For each text: the difference per letter in its most toxic window, the logarithm of its length, and 1."""
        codes, starts = sequences(texts)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        value = np.where(self.codes[at] == codes, self.seen[at], np.float32(0)).astype(np.float64)
        new = np.flatnonzero((self.codes[at] != codes) & (codes > 0))
        at = np.minimum(np.searchsorted(self.contexts, codes[new] >> 8), len(self.contexts) - 1)
        value[new] = np.where(self.contexts[at] == codes[new] >> 8, self.unseen[at], 0)
        sums = np.append(0, np.cumsum(value))
        windows = (sums[np.minimum(np.arange(len(value)) + WINDOW, np.repeat(starts[1:], np.diff(starts)))] - sums[:-1]) / WINDOW
        return np.stack([np.maximum.reduceat(windows, starts[:-1]), np.log(np.diff(starts) - ORDER + 1), np.ones(len(texts))], axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores of a column of texts, taken in small parts."""
        sums = [self.evidence(part) @ self.weights for _, part in text_lists(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *sums]), -30, 30)))


def _calibrate(evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Logistic regression, held back a little from extreme slopes."""
    found, held = np.zeros(evidence.shape[1]), np.array([0.1] * (evidence.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(evidence @ found, -30, 30)))
        gradient = evidence.T @ (weights * (labels - p)) - held * np.append(found[:-1], 0)
        found = found + np.clip(np.linalg.solve((evidence.T * (weights * p * (1 - p))) @ evidence + np.diag(held), gradient), -3, 3)
    return tuple(found.tolist())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for label in (0, 1):
            for _, part in text_lists(batch.column("text").filter(pa.array(labels == label)), 1 << 19):
                codes, times = np.unique(sequences(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), label, np.int32)), pa.array(codes), pa.array(times)],
                                                 ["label", "code", "times"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> ToxicityModel:
    """Fit both language models on whole labelled texts.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1;
    others are ignored). The models are fitted on a bounded sample of ``sample``
    labels, half of them toxic as far as there are as many. Spark counts the
    letter sequences; only these counts, which texts soon stop adding to, reach
    the driver. A fifth of the texts is held back to turn evidence into scores.
    With texts of one class only, every score tells that class; without any, no
    text is toxic.
    """
    known = labels.select(F.col("toxic").cast("int").alias("label"), "doc_id").filter("label in (0, 1)")
    rows = (docs.select("doc_id", "text").filter("text is not null")
            .join(F.broadcast(labelled_sample(known, "doc_id", sample)), "doc_id")
            .select("label", "text", "of_label", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held"))).checkpoint()
    totals = {r["label"]: r["of_label"] for r in rows.groupBy("label").agg(F.max("of_label").alias("of_label")).collect()}
    if len(totals) < 2:
        return ToxicityModel(weights=(0.0, 0.0, 4.0 if 1 in totals else -4.0))
    counted = (rows.filter("not held").select("label", "text").mapInArrow(_count, "label int, code long, times long")
               .filter("code > 0").groupBy("code").agg(F.sum(F.expr("if(label = 0, times, 0)")).alias("ordinary"),
                                                       F.sum(F.expr("if(label = 1, times, 0)")).alias("toxic")).collect())
    codes, *counts = np.array(sorted(map(tuple, counted)), np.int64).reshape(-1, 3).T
    model = ToxicityModel.of_counts(codes, np.stack(counts)) if len(codes) else ToxicityModel()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_lists(batch.column("text")):
                peak, length, _ = model.evidence(part).T
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(part)), pa.array(peak), pa.array(length)],
                                                 ["label", "peak", "length"])

    held = rows.filter("held").select("label", "text").mapInArrow(weigh, "label int, peak double, length double").collect()
    y, peak, length = np.array(sorted(map(tuple, held)), np.float64).reshape(-1, 3).T
    y, evidence = y.astype(int), np.stack([peak, length, np.ones(len(y))], axis=1)
    each = np.array([totals[c] / max((y == c).sum(), 1) for c in (0, 1)])
    model.weights = _calibrate(evidence, y, (each / each.min())[y])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each whole text: doc_id, score (0 to 1, higher for toxic) and predicted (1 from 0.5). Null is empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = sent.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Whole documents with a score below 0.5; keeps all columns of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.score(batch.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)
