"""Small helpers for functions that Spark runs over streams of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most_bytes`` each.

    Yields (first row, end row, UTF-8 bytes, offsets of the rows in them). Null
    texts are empty. A run holds at least one row, however long it is.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def text_lists(texts: pa.Array, most_bytes: int = 1 << 17) -> Iterator[tuple[int, list[str | None]]]:
    """The same cut as lists of texts, each with its first row; only one list exists at a time."""
    sizes = np.append(0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)))
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(sizes, sizes[first] + most_bytes, side="right")) - 1)
        yield first, texts.slice(first, end - first).to_pylist()
        first = end


def fixed_width(column: pa.Array, dtype) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup a stream that is sorted by ``keys`` into tables that never split a group.

    Each table holds at least ``rows`` rows, unless it is the last; memory is
    bounded by that and the largest group.
    """
    held: list[pa.RecordBatch] = []
    size = 0

    def edge(table: pa.Table) -> int:
        """First row of the last group."""
        at = 0
        for key in keys:
            values = table.column(key).to_numpy()
            changed = np.flatnonzero(values[1:] != values[:-1])
            at = max(at, int(changed[-1]) + 1 if len(changed) else 0)
        return at

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            if cut := edge(table):
                yield table.slice(0, cut)
                held, size = table.slice(cut).to_batches(), table.num_rows - cut
            else:
                held = table.to_batches()
    if size:
        yield pa.Table.from_batches(held).combine_chunks()
