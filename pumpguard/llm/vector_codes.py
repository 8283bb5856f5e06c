"""Product quantisation: vectors compressed to one byte for each of their parts, in exact integer arithmetic.

Lloyd's rounds run over two trees. Each block of vectors keeps, for every part position, a tree over its parts: boxes, counts and
sums. The codebook's entries form a tree too. Pairs of nodes whose distance can't be the least are dropped on the way down;
a leaf that is left with one entry joins it as a whole by its stored sum, and only the parts in other leaves are compared
with the entries left there. Tasks pass on sums per entry, so what moves between machines is as large as the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.work_tables import WorkTables

LEAF_PARTS = 24


@dataclass
class Tree:
    """A balanced tree over points (rows of integers): ``order`` puts them so that each leaf is a range of rows."""

    order: np.ndarray
    points: np.ndarray
    bounds: np.ndarray

    @property
    def depth(self) -> int:
        return (len(self.bounds) - 1).bit_length() - 1

    def boxes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest corner of each of the ``2**level`` nodes."""
        starts = self.bounds[:-1:1 << (self.depth - level)]
        return np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)


def _bounds(n: int, depth: int) -> np.ndarray:
    return np.arange((1 << depth) + 1) * n >> depth


def build_tree(points: np.ndarray, leaf_size: int) -> Tree:
    """Halve the points at the median of their widest side until a leaf has at most ``leaf_size``."""
    n = len(points)
    depth = max(-(-n // leaf_size) - 1, 0).bit_length()
    depth = min(depth, n.bit_length() - 1)
    order = np.arange(n)
    for level in range(depth):
        edges, halves = _bounds(n, level), _bounds(n, level + 1)[1::2]
        for a, b, middle in zip(edges[:-1], edges[1:], halves):
            own = points[order[a:b]]
            if own.shape[1]:
                side = own[:, np.argmax(own.max(axis=0) - own.min(axis=0))]
                order[a:b] = order[a:b][np.argpartition(side, middle - a)]
    return Tree(order, points[order], _bounds(n, depth))


def candidates(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (leaf of ``parts``, entry) that may be nearest for some point of the leaf, ordered by leaf and entry."""
    p = e = np.zeros(1, np.int64)
    for level in range(max(parts.depth, entries.depth) + 1):
        if level:
            # Both nodes of a pair are halved, as far as they have halves.
            p = (2 * p[:, None] + [0, 1] if level <= parts.depth else p[:, None])
            e = (2 * e[:, None] + [0, 1] if level <= entries.depth else e[:, None])
            p, e = (x.ravel() for x in np.broadcast_arrays(p[:, :, None], e[:, None, :]))
        low, high = parts.boxes(min(level, parts.depth))
        entry_low, entry_high = entries.boxes(min(level, entries.depth))
        apart, across = low[p] - entry_high[e], high[p] - entry_low[e]
        nearest = np.square(np.maximum(np.maximum(apart, -across), 0)).sum(axis=1)
        farthest = np.square(np.maximum(np.abs(apart), np.abs(across))).sum(axis=1)
        limit = np.full(len(low), np.iinfo(np.int64).max)
        np.minimum.at(limit, p, farthest)
        keep = nearest <= limit[p]
        p, e = p[keep], e[keep]
    # An entry also goes if another one, near the middle of the box, is nearer to every corner of it.
    entry = entries.points
    middle = np.square(2 * entry[e] - low[p] - high[p]).sum(axis=1)
    ranked = np.lexsort((middle, p))
    best = np.empty(len(low), np.int64)
    best[p[ranked][::-1]] = e[ranked][::-1]
    rival = entry[best[p]]
    corner = np.where(entry[e] > rival, high[p], low[p])
    keep = np.square(entry[e] - corner).sum(axis=1) <= np.square(rival - corner).sum(axis=1)
    pairs = np.unique(p[keep] * len(entry) + entries.order[e[keep]])
    return pairs // len(entry), pairs % len(entry)


def _entry_tree(codebook: np.ndarray) -> Tree:
    """A tree with one entry a leaf; the last entry is repeated until the tree is full."""
    full = 1 << (len(codebook) - 1).bit_length()
    tree = build_tree(np.pad(codebook, ((0, full - len(codebook)), (0, 0)), "edge"), 1)
    return Tree(np.minimum(tree.order, len(codebook) - 1), tree.points, tree.bounds)


def assign(parts: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``parts.points`` (ties: the lower index), and which leaves have one entry for all."""
    leaf, entry = candidates(parts, _entry_tree(codebook))
    first = np.searchsorted(leaf, np.arange(len(parts.bounds)))
    whole = np.diff(first) == 1
    nearest = np.repeat(entry[first[:-1]], np.diff(parts.bounds))
    for i in np.flatnonzero(~whole):
        a, b = parts.bounds[i:i + 2]
        left = entry[first[i]:first[i + 1]]
        some = codebook[left]
        # The point's own square is the same for all entries.
        nearest[a:b] = left[np.argmin(np.square(some).sum(axis=1) - 2 * (parts.points[a:b] @ some.T), axis=1)]
    return nearest, whole


def _integers(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths != dims).any():
        raise ValueError(f"all vectors must have {dims} components")
    out = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(out) and np.abs(out).max() >= np.sqrt(2.0 ** 60 / max(dims, 1)):
        raise ValueError("components are too large for exact distances in 64 bits")
    return out.astype(np.int64).reshape(len(vectors), dims)


def _with_trees(dims: int, parts: int, scale: int):
    """One row per block of vectors: ids, labels and, for each part position, the tree with its leaves' sums."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _integers(batch.column("vector"), dims, scale)
            trees = [build_tree(part, LEAF_PARTS) for part in np.split(values, parts, axis=1)]
            one = pa.array([0, batch.num_rows], pa.int32())
            sums = [np.add.reduceat(t.points, t.bounds[:-1]).tobytes() for t in trees]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(one, batch.column("vec_id")), pa.ListArray.from_arrays(one, batch.column("label")),
                 pa.array([[t.order.astype(np.int32).tobytes() for t in trees]], pa.list_(pa.binary())),
                 pa.array([[t.points.tobytes() for t in trees]], pa.list_(pa.binary())), pa.array([sums], pa.list_(pa.binary()))],
                names=["vec_id", "label", "orders", "points", "sums"])
    return build


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict, list[Tree]]]:
    """Stored blocks with their trees."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            n = len(row["vec_id"])
            trees = []
            for order, points, sums in zip(*(row[c].as_py() for c in ("orders", "points", "sums"))):
                leaves = len(sums) // (8 * width) if width else 1
                trees.append(Tree(np.frombuffer(order, np.int32), np.frombuffer(points, np.int64).reshape(n, width),
                                  _bounds(n, leaves.bit_length() - 1)))
            yield row, trees


def _entry_sums(codebooks: np.ndarray):
    """Per task: count and sum of the parts nearest to each entry, as (cell, total) of a flat array."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for row, trees in _blocks(batches, width):
            for k, (tree, sums) in enumerate(zip(trees, row["sums"].as_py())):
                nearest, whole = assign(tree, codebooks[k])
                stored = np.frombuffer(sums, np.int64).reshape(len(whole), width)
                sizes = np.diff(tree.bounds)
                to = nearest[tree.bounds[:-1]][whole]
                np.add.at(total[k], to, np.column_stack([sizes[whole], stored[whole]]))
                single = ~np.repeat(whole, sizes)
                np.add.at(total[k], nearest[single], np.column_stack([np.ones(single.sum(), np.int64), tree.points[single]]))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])
    return add


def _encode(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, trees in _blocks(batches, codebooks.shape[2]):
            n = len(row["vec_id"])
            codes, error = np.zeros((n, len(trees)), np.uint8), np.zeros(n, np.int64)
            for k, tree in enumerate(trees):
                nearest, _ = assign(tree, codebooks[k])
                codes[tree.order, k] = nearest
                error[tree.order] += np.square(tree.points - codebooks[k][nearest]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([row["vec_id"].values, row["label"].values, pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(error)], names=["vec_id", "label", "code", "error"])
    return encode


def compress_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors, and the codebooks: an integer array (part position, entry, component).

    Components become ``floor(scale * x)``, and vectors are cut into ``parts`` equal consecutive parts. The codebooks start as the
    parts of the ``entries`` (at most 256) smallest ``vec_id``; each round assigns every part to its nearest entry (ties: the lower
    index) and moves each used entry to the mean of its parts, rounded down. The result has ``vec_id``, ``label``, ``code`` (one byte
    for each part) and ``error``, the squared distance to the entries. Vectors that are null or hold a null or non-finite component
    are left out; repeated rows count as often as they occur, and a null ``vec_id`` comes last. All vectors must have the same
    length, divisible by ``parts``. An empty table gives no codes and empty codebooks. Other columns are ignored.
    """
    spark, tables = vectors.sparkSession, WorkTables(vectors.sparkSession, "vector-codes")
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    kept = vectors.where(F.col(vector).isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col(vector).alias("vector"))
    seeds = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    dims = len(seeds[0].vector) if seeds else 0
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    first = _integers(pa.array([r.vector for r in seeds], pa.list_(pa.float64())), dims, scale)
    codebooks = np.stack(np.split(first, parts, axis=1))

    label = kept.schema["label"].dataType.simpleString()
    blocks = tables.write(kept.mapInArrow(_with_trees(dims, parts, scale), f"vec_id array<bigint>, label array<{label}>, "
                                          "orders array<binary>, points array<binary>, sums array<binary>"))
    for _ in range(rounds if seeds else 0):
        # At most one row for each number in the codebooks.
        found = blocks.mapInArrow(_entry_sums(codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
        total = np.zeros((parts, len(seeds), dims // parts + 1), np.int64)
        total.ravel()[[r.cell for r in found]] = [r.total for r in found]
        counts = total[:, :, :1]
        codebooks = np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), codebooks)
    codes = tables.write(blocks.mapInArrow(_encode(codebooks), f"vec_id long, label {label}, code binary, error long"))
    tables.drop(blocks)
    return codes, codebooks
