"""Split texts into the pieces that a byte-level BPE encodes one by one, and find the distinct ones.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out from character classes for millions of characters at a time.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pumpguard.llm.text_arrays import _BYTE_VALUE, pieces, span_hashes

BLOCK_BYTES = 8 << 20
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    out[_WHITE_SPACE] = _SPACE
    return out


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes and the byte at which each begins."""
    where = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[where].astype(np.uint32)
    if len(where) == len(data):
        return lead, where
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    out = lead.copy()
    for low, high, mask, more in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0x100, 0x07, 3)):
        at = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[at] & mask
        for k in range(1, more + 1):
            value = (value << 6) | (padded[where[at] + k] & 0x3F)
        out[at] = value
    return out, where


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte at which each piece begins, over several texts that lie one after the other."""
    if len(data) == 0:
        return np.zeros(0, np.int64)
    chars, where = code_points(data)
    kind = _classes()[chars]
    begins = np.zeros(len(chars) + 1, bool)
    begins[np.searchsorted(where, offsets)] = True
    run = begins[:-1].copy()
    run[1:] |= kind[1:] != kind[:-1]
    last = np.append(run[1:], True) & ~begins[1:]
    space = kind == _SPACE
    # A run of spaces gives up its last character before other text; a plain space there joins what follows.
    joined = np.zeros(len(chars), bool)
    joined[1:] = (chars[:-1] == 0x20) & ~begins[1:-1]
    cut = (run & ~(joined & ~space)) | (space & last)
    # An apostrophe on its own that begins a piece takes a contraction's ending with it.
    quote = np.flatnonzero((chars == 0x27) & cut & last)
    quote = quote[kind[quote + 1] == _LETTER] if len(quote) else quote
    padded = np.concatenate([np.where(begins[:-1], 0, chars), [0, 0]])
    for ending in _ENDINGS:
        fits = padded[quote + 1] == ord(ending[0])
        if len(ending) == 2:
            fits &= padded[quote + 2] == ord(ending[1])
        cut[quote[fits] + 1] = False
        after = quote[fits] + 1 + len(ending)
        cut[after[after < len(chars)]] = True
        quote = quote[~fits]
    return where[cut]


class Block(NamedTuple):
    """Consecutive texts as numbers into the list of their distinct pieces."""

    first: int
    numbers: np.ndarray
    bounds: np.ndarray
    distinct: list[bytes]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``limit`` bytes of text. Distinct pieces are told apart by 64-bit hashes."""
    held: list[tuple] = []
    start, size = 0, 0

    def done() -> Block:
        hashes = np.concatenate([h for h, *_ in held])
        _, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        distinct, low = [], 0
        order = np.argsort(first)
        found = iter(first[order])
        at, words = next(found, None), np.empty(len(first), object)
        rank = iter(order)
        for h, begins, data, _ in held:
            raw, ends = data.tobytes(), np.append(begins[1:], len(data))
            while at is not None and at < low + len(h):
                words[next(rank)] = raw[begins[at - low]:ends[at - low]]
                at = next(found, None)
            low += len(h)
        distinct = words.tolist()
        counts = np.concatenate([c for *_, c in held])
        return Block(start, numbers.astype(np.int32), np.concatenate([[0], np.cumsum(counts)]), distinct)

    for index, data, offsets in pieces(texts):
        if held and size + len(data) > limit:
            yield done()
            held, size, start = [], 0, index
        begins = split_bytes(data, offsets)
        held.append((span_hashes(data, begins, _BYTE_VALUE), begins, data, np.diff(np.searchsorted(begins, offsets))))
        size += len(data)
    if held:
        yield done()
