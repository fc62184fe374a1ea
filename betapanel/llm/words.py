"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
text's shingle set holds the hashes of its distinct runs of five words; a text
of fewer words has its whole sequence as its one shingle, and a text without
words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
_PIECE = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive texts, and where each text's words begin among them.

    ``between`` tells for each byte whether it separates words.
    """
    space = between[data]
    begins = ~space
    begins[1:] &= space[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    begins[borders] |= ~space[borders]
    starts = np.flatnonzero(begins)
    last = ~space
    last[:-1] &= space[1:]
    inner = borders[borders > 0] - 1
    last[inner] |= ~space[inner]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # in pieces, so that tables and sums stay small for very long texts
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _PIECE, side="right")))
        piece = data[base:ends[to - 1]]
        up, down = _powers(max(_PIECE, 1 << (len(piece) - 1).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * up[:len(piece)], out=sums[1:])
        s = starts[at:to] - base
        hashes[at:to] = (sums[ends[at:to] - base] - sums[s]) * down[s]
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each of consecutive texts."""
    words, first = word_hashes(data, offsets)
    n = len(words) - SHINGLE_WORDS + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for k in range(SHINGLE_WORDS if n > 0 else 0):
        runs += words[k:k + n] * _PLACE[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * _PLACE[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
