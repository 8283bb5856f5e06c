"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into blocks; of each block only the distinct pieces are encoded. A piece starts as the tokens of its
single bytes, and the adjacent pair of lowest rank is merged, again and again, until no pair has a rank. All
pieces of a block take a step together. The rank map goes to the tasks with the plan, and nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.pretokens import blocks

# Pieces of more bytes are merged one by one: common steps would take a time that grows with their squared length.
LONG_PIECE = 256
# Text whose pieces are encoded together; small blocks repeat some pieces and need little memory.
BLOCK_BYTES = 2 << 20
_NO_RANK = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankMap:
    """From a pair of tokens to the token that they merge into, whose number is also the pair's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.width = max(ranks.values()) + 1
        merged = {ranks[t[:k]] * self.width + ranks[t[k:]]: rank for t, rank in ranks.items()
                  for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array([-1, *sorted(merged)])
        self.ranks = np.array([_NO_RANK, *(merged[p] for p in sorted(merged))])
        self.single = np.array([ranks[bytes([b])] for b in range(256)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NO_RANK)

    @cached_property
    def _byte_pairs(self) -> np.ndarray:
        return self.rank(np.repeat(self.single, 256), np.tile(self.single, 256))

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, and where each word's begin and end among them. No word may be empty."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        tokens, alive = self.single[raw], np.ones(len(raw), bool)
        for i in np.flatnonzero(sizes > LONG_PIECE):
            own = slice(starts[i], starts[i] + sizes[i])
            tokens[own] = self._merge_long(tokens[own].tolist())
            alive[own] = tokens[own] >= 0
        self._merge_together(raw, tokens, alive, sizes)
        return tokens[alive], np.concatenate([[0], np.cumsum(alive)[starts + sizes - 1]]) if words else np.zeros(1, np.int64)

    def _merge_together(self, raw: np.ndarray, tokens: np.ndarray, alive: np.ndarray, sizes: np.ndarray) -> None:
        """Merge the first pair of lowest rank in every short word, until no word has one."""
        place = np.flatnonzero(np.repeat(sizes <= LONG_PIECE, sizes))
        sizes = sizes[sizes <= LONG_PIECE]
        starts = np.cumsum(sizes) - sizes
        now, code = tokens[place], raw[place].astype(np.int64)
        rank = np.full(len(now), _NO_RANK)
        rank[:-1] = self._byte_pairs[code[:-1] * 256 + code[1:]]
        rank[starts + sizes - 1] = _NO_RANK
        while len(now):
            lowest = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), starts)
            going = lowest >> 32 < _NO_RANK
            at = lowest[going] & 0xFFFFFFFF
            now[at] = rank[at]
            tokens[place[at]] = now[at]
            alive[place[at + 1]] = False
            keep = np.repeat(going, sizes)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            now, rank, place = now[keep], rank[keep], place[keep]
            sizes = sizes[going] - 1
            starts = np.cumsum(sizes) - sizes
            rank[at] = _NO_RANK
            for left in (at[at + 1 < starts + sizes], at[at > starts] - 1):
                rank[left] = self.rank(now[left], now[left + 1])

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same for a single word, whose pairs wait in a heap; -1 stands where a token was merged into an earlier one."""
        n, ranks = len(tokens), self._by_pair
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def pair(left: int, right: int) -> tuple[int, int, int, int]:
            a, b = tokens[left], tokens[right]
            return ranks.get(a * self.width + b, _NO_RANK), left, a, b

        waiting = [p for p in map(pair, range(n - 1), range(1, n)) if p[0] < _NO_RANK]
        heapify(waiting)
        while waiting:
            rank, at, a, b = heappop(waiting)
            second = after[at]
            if tokens[at] != a or second == n or tokens[second] != b:
                continue
            tokens[at], tokens[second] = rank, -1
            after[at] = after[second]
            if after[at] < n:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right < n and (found := pair(left, right))[0] < _NO_RANK:
                    heappush(waiting, found)
        return tokens


def _binary(bounds: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), data])


def _concatenated(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The values from each bound to the next, joined into one."""
    if len(values) == 0:
        return pa.array([b""] * (len(bounds) - 1), pa.binary())
    _, where, data = values.buffers()
    return _binary(np.frombuffer(where, np.int32)[bounds], data or pa.py_buffer(b""))


def _encode(ranks: RankMap, known: list[bytes]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = pa.array(known, pa.binary())
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                ids, bounds = ranks.encode(block.distinct)
                coded = _binary(4 * bounds, pa.py_buffer(ids.astype("<u4")))
                decoded = _concatenated(token.take(pa.array(ids)), bounds)
                numbers = pa.array(block.numbers)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block.bounds) - 1),
                     _concatenated(coded.take(numbers), block.bounds), _concatenated(decoded.take(numbers), block.bounds)],
                    names=["doc_id", "token_ids", "decoded"])
    return encode


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Each document's token ids and what they decode to: ``doc_id``, ``token_ids``, ``decoded``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, without special tokens; ``decoded`` the bytes that the ids
    stand for. A null text counts as empty and gives two empty values. Rows stay as they are: repeated and null
    ``doc_id`` included. Other columns are ignored.
    """
    ranks = read_ranks(rank_file)
    token = dict(zip(ranks.values(), ranks))
    known = [token.get(k, b"") for k in range(max(token) + 1)]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(RankMap(ranks), known), "doc_id long, token_ids binary, decoded binary")
