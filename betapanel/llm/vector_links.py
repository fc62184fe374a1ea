"""Near-duplicate vectors: binary codes estimate cosines, and bounds pick the pairs to compute exactly.

Every vector is turned by a random rotation and coded by the signs of its
coordinates. With the code's own alignment to the vector stored beside it, the
product of a code with another vector gives an unbiased estimate of their
cosine and a confidence bound (the scheme known as RaBitQ). Candidates come
from hash tables of random hyperplanes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.llm.arrow import fixed_width
from betapanel.llm.components import connected_components
from betapanel.llm.pairs import block_links, compared, deal_blocks
from betapanel.llm.words import mix

PLANES = 4
#: Width of the confidence bounds in standard deviations.
SURE = 4.0


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix for vectors padded to a multiple of 64."""
    padded = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(padded).standard_normal((padded, padded)))[0][:size]


@lru_cache(maxsize=4)
def _hyperplanes(size: int, count: int) -> np.ndarray:
    return np.random.default_rng(size + 1).standard_normal((size, count))


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of unit vectors, and the product of each with its own code's unit vector."""
    turned = units @ _rotation(units.shape[1])
    return _pack(turned > 0), np.abs(turned).sum(axis=1) / turned.shape[1] ** 0.5


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors as bit planes with randomised rounding: planes, lowest value, step, sum of values."""
    turned = units @ _rotation(units.shape[1])
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-12)
    noise = np.random.default_rng(5).random(turned.shape)
    levels = np.clip((turned - low) / step + noise, 0, (1 << PLANES) - 1).astype(np.uint8)
    planes = np.stack([_pack((levels >> k) & 1) for k in range(PLANES)], axis=1)
    return planes, low[:, 0], step[:, 0], (levels * step + low).sum(axis=1)


def upper_bounds(code, own, planes, low, step, total) -> np.ndarray:
    """Upper confidence bounds of the cosines of coded vectors with quantised ones, row by row."""
    size = code.shape[1] * 64
    hits = np.zeros(len(code))
    for k in range(PLANES):
        hits += np.bitwise_count(code & planes[:, k]).sum(axis=1, dtype=np.int64) * (1 << k)
    ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
    estimate = (2 * (hits * step + low * ones) - total) / size ** 0.5 / own
    spread = np.sqrt(np.maximum(1 - own ** 2, 0) / own ** 2 / (size - 1) + (step / 2 / own) ** 2)
    return estimate + SURE * spread


def _describe(tables: int, bits: int):
    """Classes of equal vectors with codes and hash cells; no class for vectors that link with nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, vectors = batch.column("label").to_pylist(), batch.column("embedding")
            valid: dict[int, list[int]] = {}
            rows: list[np.ndarray | None] = []
            for i, label in enumerate(labels):
                v = vectors[i]
                x = None
                if label is not None and v.is_valid and len(v) and not v.values.null_count:
                    x = np.asarray(v.values.to_numpy(), np.float64) + 0.0
                    if np.isfinite(x).all() and x.any():
                        valid.setdefault(len(x), []).append(i)
                rows.append(x)
            out: list[tuple] = [(None,) * 5] * len(labels)
            for size, at in valid.items():
                x = np.stack([rows[i] for i in at])
                unit = x / np.abs(x).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                code, own = encode(unit)
                signs = (unit @ _hyperplanes(size, tables * bits) > 0).reshape(len(at), tables, bits)
                cells = signs @ (1 << np.arange(bits, dtype=np.int64))
                for row, i in enumerate(at):
                    name = hashlib.blake2b(x[row].tobytes() + str(labels[i]).encode(), digest_size=16).digest()
                    out[i] = (name, unit[row].tobytes(), code[row].tobytes(), float(own[row]),
                              cells[row].astype(np.int32).tobytes())
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label").cast(pa.int64()), pa.array(columns[0], pa.binary()),
                 pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary()),
                 pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.binary())],
                ["vec_id", "label", "name", "unit", "code", "own", "cells"])
    return run


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if n := batch.num_rows:
            cells = fixed_width(batch.column("cells"), np.int32).astype(np.uint64)
            tables = cells.shape[1]
            base = mix(batch.column("label").to_numpy().astype(np.uint64) * np.uint64(1 << 20)
                       + batch.column("size").to_numpy().astype(np.uint64))[:, None]
            keys = mix(base + cells * np.uint64(tables) + np.arange(tables, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(np.arange(tables, dtype=np.int32), n)),
                 pa.array(np.repeat(batch.column("rep").to_numpy(), tables))], ["bucket", "slot", "rep"])


def _linked(least: float):
    """For each row of a block: how many vectors it links with there, and a row that it is connected with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, chunks in compared(batches):
            rep, weight, slot, own, sizes, label = (table.column(c).to_numpy()
                                                    for c in ("rep", "copies", "slot", "own", "size", "label"))
            cells = fixed_width(table.column("cells").combine_chunks(), np.int32)
            units, codes, queries = {}, {}, {}
            place = np.zeros(len(rep), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                place[at] = np.arange(len(at))
                units[size] = fixed_width(table.column("unit").take(pa.array(at)).combine_chunks(), np.float64)
                codes[size] = fixed_width(table.column("code").take(pa.array(at)).combine_chunks(), np.uint64)
                queries[size] = quantise(units[size])
            for a, b in chunks:
                fit = (sizes[a] == sizes[b]) & (label[a] == label[b])
                a, b = a[fit], b[fit]
                links = [np.empty((2, 0), np.int64)]
                for size in np.unique(sizes[a]):
                    now = sizes[a] == size
                    i, j = a[now], b[now]
                    p, q = place[i], place[j]
                    open_ = upper_bounds(codes[size][p], own[i], *(x[q] for x in queries[size])) >= least
                    i, j, p, q = i[open_], j[open_], p[open_], q[open_]
                    step = max(1, (1 << 21) // int(size))
                    for k in range(0, len(i), step):
                        cosine = np.einsum("ij,ij->i", units[size][p[k:k + step]], units[size][q[k:k + step]])
                        x, y = i[k:k + step][cosine >= least], j[k:k + step][cosine >= least]
                        first = (cells[x] == cells[y]).argmax(axis=1) == slot[x]
                        links.append(np.stack([x[first], y[first]]))
                x, y = np.concatenate(links, axis=1)
                if len(x):
                    counts = np.bincount(x, weight[y], len(rep)) + np.bincount(y, weight[x], len(rep))
                    nodes = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rep[nodes]), pa.array(counts[nodes].astype(np.int64)),
                         pa.array(block_links(x, y, rep)[1])], ["a", "n", "b"])
    return run


def vector_links(vectors: DataFrame, least: float = 0.93, tables: int = 40, bits: int = 16) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is ``least`` or more.

    ``vectors`` has vec_id (long), embedding (array of float or double) and
    label (an integer); further columns are ignored. Returns a row for each
    input row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach) and kept (vec_id = component_id). Vectors
    that are null, empty or zero, hold a null or a non-finite component or have
    no label link with nothing, and those of different length don't link.

    A pair is compared if it falls into one cell of any of ``tables`` tables of
    ``bits`` hyperplanes. At 40 tables of 16 bits, that holds for 99.6 % of the
    pairs with a cosine of exactly 0.93 and for more of all closer ones; no pair
    below ``least`` is linked. Cells are compared in blocks that return counts
    and at most one connection a row, never the pairs. Equal vectors are
    compared once and counted as often as they occur; those without any id in
    their group only link with each other.
    """
    rows = vectors.select("vec_id", "embedding", "label").mapInArrow(
        _describe(tables, bits),
        "vec_id long, label long, name binary, unit binary, code binary, own double, cells binary").checkpoint()
    classes = (rows.filter("name is not null").groupBy("name")
               .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
                    F.first(F.struct("label", "unit", "code", "own", "cells")).alias("x"))
               .select("name", "rep", "copies", "x.*", (F.octet_length("x.unit") / 8).cast("long").alias("size"))
               .checkpoint())
    compare = classes.filter("rep is not null").drop("name").dropDuplicates(["rep"])
    cells = compare.select("rep", "label", "size", "cells").mapInArrow(_buckets, "bucket long, slot int, rep long")
    found = deal_blocks(cells, "rep", compare).mapInArrow(_linked(least), "a long, n long, b long").checkpoint()
    groups = (classes.select("name", "rep", "copies")
              .join(found.groupBy("a").agg(F.sum("n").alias("n")), F.col("rep") == F.col("a"), "left")
              .join(connected_components(found.select("a", "b")), F.col("rep") == F.col("node"), "left")
              .select("name", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                      F.coalesce("component", "rep").alias("group_id")))
    return (rows.select("vec_id", "name").join(groups, "name", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.when(F.col("name").isNull(), F.col("vec_id")).otherwise(F.col("group_id")).alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))
