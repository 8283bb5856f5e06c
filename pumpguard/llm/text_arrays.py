"""Whole Arrow batches of text as NumPy arrays: words, hashes and n-word shingles.

The functions work on the UTF-8 bytes of many texts at once, so a task spends its time in
vectorised loops and not in Python per word. Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
# The C library's own way to return free memory, where it has one.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_IS_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the sizes that recur."""
    return _powers(max(PIECE_BYTES, 1 << max(n - 1, 1).bit_length()), base)[:n]


def release_memory() -> None:
    """Give memory that was freed back to the system. Workers outlive their tasks; what they hold in reserve is missing elsewhere."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts of about ``piece_bytes``: first index, bytes, offsets. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    release_memory()


def span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each span from one start to the next; bytes whose value is 0 do not count."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    weighted = values[data] * powers(len(data), _BASE)
    return mix(np.add.reduceat(weighted, starts) * powers(len(data), _INVERSE)[starts])


def words(data: np.ndarray, offsets: np.ndarray, signs: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, A-Z folded to a-z: start bytes, hashes, and the index of each text's first word.

    Without ``signs``, other ASCII characters than letters and digits separate words too.
    """
    between = _IS_SPACE if signs else _IS_SIGN
    is_word = ~between[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = is_word[heads]
    starts = np.flatnonzero(begins)
    values = np.where(between, np.uint64(0), _FOLDED_VALUE)
    return starts, span_hashes(data, starts, values), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word shingles of one text; a shorter text is one shingle, an empty one has none."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        total = mix(total + hashes[k:len(hashes) - n + 1 + k])
    return total


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles in ascending order, one text after the other, and where each begins."""
    _, hashes, first = words(data, offsets)
    counts = np.diff(first)
    made = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    total = np.full(max(len(hashes) - n + 1, 0), n, np.uint64)
    for k in range(n):
        total = mix(total + hashes[k:len(hashes) - n + 1 + k]) if len(total) else total
    bounds = np.concatenate([[0], np.cumsum(made)])
    flat = np.empty(bounds[-1], np.uint64)
    for i in np.flatnonzero(counts):
        own = flat[bounds[i]:bounds[i + 1]]
        own[:] = total[first[i]:first[i] + made[i]] if counts[i] >= n else shingles(hashes[first[i]:first[i + 1]], n)
        own.sort()
    owner = np.repeat(np.arange(len(counts)), made)
    new = np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    return flat[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(counts)))])
