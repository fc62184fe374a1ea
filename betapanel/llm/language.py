"""Language identification by the nearest of several centroids of each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.llm.arrow import text_slices
from betapanel.llm.sampling import labelled_sample

DIMENSIONS = 4096
#: Bytes that count: lower-case letters and all bytes of characters outside ASCII; the others are a space.
_SEEN = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of the 1- to 3-byte sequences in each lower-cased text, as rows of a matrix."""
    low = pa.array([(t or "").lower() for t in texts.to_pylist()], pa.string())
    rows = np.zeros((len(low), DIMENSIONS), np.float32)
    for first, end, data, offsets in text_slices(low):
        x = _SEEN[data]
        two = x[:-1] * np.uint32(257) + x[1:]
        three = two[:-1] * np.uint32(263) + x[2:]
        for grams, width in ((x, 1), (two * np.uint32(2654435761) >> np.uint32(20), 2), (three * np.uint32(2246822519) >> np.uint32(20), 3)):
            for i in range(first, end):
                a, b = offsets[i - first], offsets[i - first + 1] - width + 1
                if b > a:
                    rows[i] += np.bincount(grams[a:b], minlength=DIMENSIONS)[:DIMENSIONS]
    rows[:, 32] = 0
    return rows


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (unit rows) with their languages, the weight of each n-gram, and the least cosine accepted for each centroid."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    reach: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's nearest centroid and its cosine."""
        cosines = _normal(np.log1p(ngram_counts(texts)) * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, cosines[np.arange(len(best)), best]


def _cluster(rows: np.ndarray, count: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; starts from rows that are far from those chosen before."""
    chosen = [0]
    for _ in range(min(count, len(rows)) - 1):
        chosen.append(int((rows @ rows[chosen].T).max(axis=1).argmin()))
    centres = rows[chosen]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _normal(np.stack([rows[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))]))
    return centres, (rows @ centres.T).argmax(axis=1)


def learn_languages(docs: DataFrame, sample: int = 2000, centroids: int = 4) -> LanguageModel:
    """Learn centroids from whole texts with a known lang.

    ``docs`` has text and lang. The model is fitted on a bounded sample of
    ``sample`` texts in all, the same number for each language. Counts become
    log(1 + count) times the inverse document frequency in it. A centroid
    reaches as far as the most distant text that it was learned from. Without
    any text to learn from, there are no centroids.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = ngram_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 ["label", "counts"])

    texts = docs.select(F.col("lang").alias("label"), "text").filter(F.col("text").rlike(r"\p{L}"))
    rows = labelled_sample(texts, "text", sample).select("label", "text").mapInArrow(count, "label string, counts binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    labels = np.array([r["label"] for r in rows])
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.float32).reshape(len(rows), -1)
    order = np.lexsort([counts[:, 97], counts.sum(axis=1), labels])  # tasks may finish in any order
    labels, counts = labels[order], counts[order]
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _normal(np.log1p(counts) * weights)
    names, centres, reach = [], [], []
    for name in np.unique(labels):
        own = vectors[labels == name]
        found, cluster = _cluster(own, centroids)
        for k in range(len(found)):
            if (cluster == k).any():
                names.append(str(name))
                centres.append(found[k])
                reach.append(float((own[cluster == k] @ found[k]).min()))
    return LanguageModel(names, np.stack(centres), weights, np.array(reach))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text.

    ``docs`` has doc_id and text. Returns doc_id, lang_pred (that of the nearest
    centroid; ``und`` for texts that are null or without a letter, and for all if nothing was
    learned), score (the cosine, 0 to 1) and rejected: no language is known or
    the text lies farther from its centroid than any text that it was learned from.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                known = np.array([any(map(str.isalpha, t or "")) for t in part.column("text").to_pylist()])
                if model.languages:
                    best, cosine = model.nearest(part.column("text"))
                else:
                    known[:] = False
                    best, cosine = np.zeros(len(known), int), np.zeros(len(known))
                names = [model.languages[b] if k else "und" for k, b in zip(known, best)]
                near = np.where(known, cosine >= (model.reach[best] if model.languages else 0), False)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()),
                     pa.array(np.where(known, np.clip(cosine, 0, 1), 0).astype(np.float64)), pa.array(~near)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, rejected boolean")
