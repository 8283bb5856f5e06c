"""Pack tokenised documents into rows of one length for training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.byte_bpe import read_ranks
from pumpguard.llm.pretokens import blocks

_ANY = r"(?s).+"
# Larger blocks repeat fewer pieces and leave fewer rows partly empty.
BLOCK_BYTES = 24 << 20


class FreeSpace:
    """Open rows by free space, in a segment tree that finds the tightest fit in a few steps."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, space: int, by: int) -> None:
        at = self.leaves + space
        while at:
            self.count[at] += by
            at //= 2

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free space that holds ``needed``, and that space."""
        at = self.leaves + needed
        if not self.count[at]:
            while at > 1 and (at % 2 or not self.count[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        space = at - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, length: int) -> list[list[int]]:
    """Indices of ``lengths`` for each row of ``length``: the longest first, each into the tightest row."""
    free, rows = FreeSpace(length), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        row, space = free.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        free.put(row, space - size)
    return rows


_COLUMNS = ("token_ids binary, position_ids binary, segment_ends array<int>, doc_ids array<long>, "
            "doc_offsets array<long>")


def _pack(rank_file_ranks: dict[bytes, int], length: int, pad_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("pieces", pat_str=_ANY, mergeable_ranks=rank_file_ranks, special_tokens={})
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                coded = [coder.encode_ordinary(p.decode()) for p in block.distinct]
                sizes = np.array([len(c) for c in coded], np.int64)
                ids = [np.array(c, "<u4").tobytes() for c in coded]
                ends = np.concatenate([[0], np.cumsum(sizes[block.numbers])])[block.bounds]
                docs = batch.column("doc_id").slice(block.first, len(ends) - 1).to_pylist()
                counts = np.diff(ends)
                parts = -(-counts // length)
                doc = np.repeat(np.arange(len(docs)), parts)
                offset = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
                size = np.minimum(counts[doc] - offset, length)
                text = [b"".join(map(ids.__getitem__, block.numbers[a:b].tolist())) for a, b in zip(block.bounds[:-1], block.bounds[1:])]
                out = []
                for row in best_fit_decreasing(size, length):
                    own = size[row]
                    tokens = b"".join(text[doc[i]][4 * offset[i]:4 * (offset[i] + size[i])] for i in row)
                    rest = length - int(own.sum())
                    position = np.concatenate([*(np.arange(n, dtype="<u4") for n in own), np.zeros(rest, "<u4")])
                    out.append((tokens + np.full(rest, pad_id, "<u4").tobytes(), position.tobytes(),
                                np.cumsum(own).tolist(), [docs[doc[i]] for i in row], offset[row].tolist()))
                for low in range(0, len(out), 1000):
                    columns = zip(*out[low:low + 1000])
                    kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                     names=["token_ids", "position_ids", "segment_ends", "doc_ids", "doc_offsets"])
    return pack


def packed_rows(docs: DataFrame, rank_file: str, length: int = 2048, pad_id: int = 50256) -> DataFrame:
    """Rows of exactly ``length`` token ids that hold all tokens of all documents.

    ``token_ids`` and ``position_ids`` are little-endian unsigned 32-bit integers, so a column is an id matrix when read as
    bytes; positions begin at 0 in each segment. ``segment_ends`` has the cumulative lengths; after the last one the row is
    filled with ``pad_id``. ``doc_ids`` and ``doc_offsets`` tell which tokens of which document each segment holds: a document of
    more than ``length`` tokens is cut into segments, and put together by offset they give it back. Null and empty texts
    have no tokens and no segment. Repeated rows are packed as often as they occur.

    Segments of a block of several megabytes of text are packed together by best fit, the longest first; blocks are
    packed on their own, so nothing is shuffled, and only the last rows of a block stay partly empty.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(read_ranks(rank_file), length, pad_id), _COLUMNS)
