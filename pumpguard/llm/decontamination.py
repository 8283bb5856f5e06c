"""Find benchmark items in training texts: rare n-gram seeds, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.text_arrays import pieces, shingles, words

SEED_WORDS = 3
MIN_SCORE = 0.5
SLICE_ITEMS = 20_000
_MATCH, _MISS = 2, 1


class _Items(NamedTuple):
    """Some benchmark items: ids, word hashes, and sorted seeds with the item and the place that each comes from."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _read_items(rows: list) -> _Items:
    found = []
    for _, data, offsets in pieces(pa.array([r.text for r in rows], pa.string())):
        _, hashes, first = words(data, offsets, signs=False)
        found += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    grams = [shingles(w, SEED_WORDS) if len(w) >= SEED_WORDS else w[:0] for w in found]
    seeds = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(seeds, kind="stable")
    item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
    return _Items([r.item_id for r in rows], found, seeds[order], item[order], place[order])


def _hits(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, maybe: np.ndarray):
    """Words of several texts, and where their n-grams equal one of ``seeds``."""
    starts, hashes, first = words(data, offsets, signs=False)
    grams = shingles(hashes, SEED_WORDS) if len(hashes) >= SEED_WORDS else hashes[:0]
    at = np.flatnonzero(maybe[grams >> np.uint64(44)])
    at = at[seeds[np.minimum(np.searchsorted(seeds, grams[at]), len(seeds) - 1)] == grams[at]]
    doc = np.searchsorted(first, at, "right") - 1
    inside = at + SEED_WORDS <= first[doc + 1]
    return starts, hashes, first, grams, at[inside], doc[inside]


def _filter(seeds: np.ndarray) -> np.ndarray:
    maybe = np.zeros(1 << 20, bool)
    maybe[seeds >> np.uint64(44)] = True
    return maybe


def _count_seeds(seeds: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe, total = _filter(seeds), np.zeros(len(seeds), np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column("text")):
                *_, grams, at, doc = _hits(data, offsets, seeds, maybe)
                pairs = np.unique(np.stack([doc, np.searchsorted(seeds, grams[at])]), axis=1)
                total += np.bincount(pairs[1], minlength=len(seeds))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seeds[seen].view(np.int64)), pa.array(total[seen])], names=["seed", "docs"])
    return count


def _align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score of ``item`` against a part of ``text``, and the word after that part."""
    best, end = 0, 0
    steps = np.arange(len(text) + 1) * _MISS
    above = np.zeros(len(text) + 1, np.int64)
    for word in item:
        row = np.maximum(above - _MISS, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(text == word, _MATCH, -_MISS))
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def _search(items: _Items, min_score: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = _filter(items.seeds)
        for batch in batches:
            ids, out = batch.column("doc_id"), []
            for start, data, offsets in pieces(batch.column("text")):
                starts, hashes, first, grams, at, doc = _hits(data, offsets, items.seeds, maybe)
                low, high = (np.searchsorted(items.seeds, grams[at], side) for side in ("left", "right"))
                repeat = np.repeat(np.arange(len(at)), high - low)
                seed = np.arange(len(repeat)) - np.repeat(np.cumsum(high - low) - high, high - low)
                begin, item, doc = at[repeat] - items.place[seed], items.item[seed], doc[repeat]
                order = np.lexsort((begin, item, doc))
                begin, item, doc = begin[order], item[order], doc[order]
                sizes = np.array([len(w) for w in items.words])
                # Seeds whose alignments would begin within half an item of each other point to one passage.
                new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
                            | (begin[1:] - begin[:-1] > sizes[item[1:]] // 2)] if len(doc) else np.zeros(0, bool)
                edges, best = np.append(np.flatnonzero(new), len(doc)), {}
                for a, b in zip(edges[:-1], edges[1:]):
                    d, k = int(doc[a]), int(item[a])
                    size = int(sizes[k])
                    left = max(int(begin[a]) - size // 2, int(first[d]))
                    part = hashes[left:min(int(begin[b - 1]) + 2 * size, int(first[d + 1]))]
                    score, end = _align(items.words[k], part)
                    if score >= min_score * _MATCH * size and score > best.get((d, k), (0,))[0]:
                        size_back = _align(items.words[k][::-1], part[:end][::-1])[1]
                        best[d, k] = score, left + end - size_back, left + end
                for (d, k), (score, a, b) in best.items():
                    stop = starts[b] if b < first[d + 1] else offsets[d + 1]
                    passage = data[starts[a]:stop].tobytes().decode().rstrip()
                    begins = len(data[offsets[d]:starts[a]].tobytes().decode())
                    out.append((ids[start + d].as_py(), items.ids[k], score / (_MATCH * int(sizes[k])), begins, passage))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.string()))],
                names=["doc_id", "item_id", "score", "begins", "passage"])
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
                       slice_items: int = SLICE_ITEMS) -> DataFrame:
    """Passages that copy a benchmark item: ``doc_id``, ``item_id``, ``score``, ``begins``, ``passage``.

    The seeds of an item (``item_id``, ``text``) are those three quarters of its three-word n-grams that the fewest documents hold. Where
    a text has a seed, it is aligned with the item by words, letter case and signs aside. ``score`` is 1 for a whole copy and falls
    with each changed, missing or added word; one row per document and item has the best passage of at least ``min_score``, and the
    character at which it begins. Null texts count as empty; items of under three words are too short to tell and
    match nothing. Rows with a null ``doc_id`` are searched too. Repeated rows give repeated results.
    The benchmark goes to every task in slices of ``slice_items``, whatever its size; texts are never shuffled.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found, rows = [], []
    source = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").toLocalIterator()

    def search(rows: list) -> None:
        items = _read_items(rows)
        if not len(items.seeds):
            return
        seeds = np.unique(items.seeds)
        counted = docs.mapInArrow(_count_seeds(seeds), "seed long, docs long").groupBy("seed").agg(F.sum("docs").alias("docs"))
        common = np.zeros(len(seeds), np.int64)
        for r in counted.toLocalIterator():
            common[np.searchsorted(seeds, np.array([r.seed], np.int64).view(np.uint64))[0]] = r.docs
        often = common[np.searchsorted(seeds, items.seeds)]
        order = np.lexsort((items.place, often, items.item))
        held = np.bincount(items.item, minlength=len(rows))
        nth = np.empty(len(order), int)
        nth[order] = np.arange(len(order)) - np.repeat(np.cumsum(held) - held, held)
        rare = nth < -(-3 * held[items.item] // 4)
        items = items._replace(seeds=items.seeds[rare], item=items.item[rare], place=items.place[rare])
        found.append(docs.mapInArrow(_search(items, min_score), "doc_id long, item_id long, score double, begins long, passage string"))

    for row in source:
        rows.append(row)
        if len(rows) == slice_items:
            search(rows)
            rows = []
    search(rows)
    out = found[0] if found else docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, score double, begins long, passage string")
    for more in found[1:]:
        out = out.union(more)
    return out
