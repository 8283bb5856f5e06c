"""Near duplicates by SimHash: groups of texts whose 64-bit fingerprints differ in at most two bits.

The search follows the generalised pigeonhole principle. The bits are divided into parts, correlated bits together, and three units
are shared out among the parts: a part with one unit is searched for equal values, one with two units also for values that differ in
one bit, and one without units isn't searched. Whatever the shares, two fingerprints within two bits of each other agree well enough
in some searched part. So each fingerprint gets the shares that bring it the fewest candidates, by dynamic programming over counts
of all part values; a part whose value is common is simply not searched.

In a tight cluster every part has common values. There a fingerprint names all 65 values within one bit of it instead: those that are
within two bits of each other have such a value in common, and all that name the same value are linked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.components import components
from pumpguard.llm.work_tables import WorkTables

DIFFERING_BITS = 2
SEED = 42
# Candidates and probes beyond which a fingerprint names its neighbouring values instead.
MOST_CANDIDATES = 130
_BUCKETS = 1 << 16
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_AT_ONCE = 1 << 15
_INDEX, _PROBE, _MIDDLE = 0, 1, 2


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Each bit is the majority over the hashes of the text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    n = min(shingle_words, len(words))
    if not n:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - n + 1]
    ends = ends[n - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for a in range(0, len(starts), _AT_ONCE):
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[a:a + _AT_ONCE].tolist(), ends[a:a + _AT_ONCE].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def _with_fingerprints(shingle_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])
    return read


def _prints(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("fingerprint").to_numpy().view(np.uint64)


def _summed(tables: DataFrame, count) -> DataFrame:
    """Add up arrays that tasks count over their fingerprints; rows are (cell, total) of the flat array."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for a in range(0, batch.num_rows, _AT_ONCE):
                part = count(_prints(batch.slice(a, _AT_ONCE)))
                total = part if total is None else total + part
        if total is not None:
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "total"])
    return tables.select("fingerprint").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))


def _collected(sums: DataFrame, size: int) -> np.ndarray:
    """The flat array of ``size`` cells; its size doesn't depend on the data."""
    found, out = sums.toArrow(), np.zeros(size, np.int64)
    out[found["cell"].to_numpy()] = found["total"].to_numpy()
    return out


def _pairs_set(prints: np.ndarray) -> np.ndarray:
    bits = ((prints[:, None] & _BITS) != 0).astype(np.float32)
    return (bits.T @ bits).astype(np.int64).ravel()


def bit_parts(both: np.ndarray, n: int, parts: int) -> list[np.ndarray]:
    """Divide the 64 bits into equal ``parts``, each started by the most correlated free bit and filled with its closest ones.

    ``both`` counts for each pair of bits the fingerprints that have both, and ``n`` all fingerprints.
    """
    rate = np.diag(both) / n
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    close = np.abs(both / n - np.outer(rate, rate)) / np.outer(spread, spread)
    np.fill_diagonal(close, 0)
    free, out = list(range(64)), []
    for k in range(parts):
        own = [max(free, key=lambda b: close[b, free].sum())]
        free.remove(own[0])
        while len(own) < 64 * (k + 1) // parts - 64 * k // parts:
            own.append(max(free, key=lambda b: close[b, own].sum()))
            free.remove(own[-1])
        out.append(np.array(sorted(own)))
    return out


def part_values(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The named bits of each fingerprint, packed into a number."""
    out = np.zeros(len(prints), np.uint64)
    for to, bit in enumerate(bits):
        out |= ((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(to)
    return out


def _bucket(values: np.ndarray) -> np.ndarray:
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


class Search:
    """How fingerprints are indexed and searched, given the bits of each part and the counts of all part values by bucket."""

    def __init__(self, parts: list[np.ndarray], counts: np.ndarray, n: int, most_candidates: int):
        self.parts, self.n, self.most = parts, n, most_candidates
        self.counts = counts.reshape(len(parts), _BUCKETS)

    def expected(self, part: int, values: np.ndarray) -> np.ndarray:
        """About how many fingerprints have each value: the even share, and what its bucket holds beyond that."""
        even = self.n / 2.0 ** len(self.parts[part])
        return np.maximum(self.counts[part][_bucket(values)] - self.n / _BUCKETS, 0) + even

    def rows(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(kind, key, position in ``prints``): index entries, probes of the parts searched, and neighbouring values."""
        shares = DIFFERING_BITS + 1
        near, best, choice = [], np.full((shares + 1, len(prints)), np.inf), np.zeros((len(self.parts), shares + 1, len(prints)), np.int8)
        best[0] = 0
        place = np.arange(len(prints))
        for k, bits in enumerate(self.parts):
            values = part_values(prints, bits)
            around = np.column_stack([values, values[:, None] ^ _BITS[:len(bits)]])
            found = self.expected(k, around)
            near.append(around)
            rare = found[:, 0] <= self.most
            yield _INDEX, self._key(k, values[rare]), place[rare]
            # The cost of leaving the part out, of its own value, and of all values within a bit.
            costs = [np.zeros(len(prints)), 1 + found[:, 0], (1 + found).sum(axis=1)]
            totals = np.full((len(costs), *best.shape), np.inf)
            for units, cost in enumerate(costs):
                totals[units, units:] = best[:shares + 1 - units] + cost
            choice[k], best = totals.argmin(axis=0), totals.min(axis=0)
        crowded = best[shares] > self.most
        left = np.full(len(prints), shares)
        for k in reversed(range(len(self.parts))):
            units = choice[k][left, place]
            left = left - units
            for width, chosen in ((1, units == 1), (near[k].shape[1], units == 2)):
                at = np.flatnonzero(chosen & ~crowded)
                yield _PROBE, self._key(k, near[k][at, :width].ravel()), np.repeat(at, width)
        at = np.flatnonzero(crowded)
        around = np.column_stack([prints[at], prints[at, None] ^ _BITS])
        yield _MIDDLE, around.ravel().view(np.int64), np.repeat(at, 65)

    @staticmethod
    def _key(part: int, values: np.ndarray) -> np.ndarray:
        return (values | np.uint64(part << 60)).view(np.int64)


def _search(search: Search):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, _AT_ONCE // 8):
                piece = batch.slice(a, _AT_ONCE // 8)
                for kind, keys, at in search.rows(_prints(piece)):
                    at = pa.array(at)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), piece.column("fingerprint").take(at),
                                                      piece.column("doc_id").take(at)], names=["kind", "key", "fingerprint", "doc_id"])
    return emit


def number_of_parts(n: int) -> int:
    """More parts leave more freedom to skip common values; fewer and wider ones bring fewer candidates among many fingerprints."""
    return next((m for m in (4, 3) if n <= 4 * 2.0 ** (64 / m)), 2)


def fingerprint_groups(marked: DataFrame, tables: WorkTables, parts: int | None = None, most_candidates: int = MOST_CANDIDATES) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable by links, to a written table (doc_id, fingerprint).

    ``parts`` and ``most_candidates`` steer the search and do not change the result.
    """
    prints = tables.write(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    n = prints.count()
    if not n:
        return marked.withColumn("component_id", F.col("doc_id"))
    bits_of = bit_parts(_collected(_summed(prints, _pairs_set), 64 * 64).reshape(64, 64), n, parts or number_of_parts(n))

    def count_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(_bucket(part_values(values, bits)), minlength=_BUCKETS) for bits in bits_of])

    search = Search(bits_of, _collected(_summed(prints, count_values), len(bits_of) * _BUCKETS), n, most_candidates)
    rows = tables.write(prints.mapInArrow(_search(search), "kind int, key long, fingerprint long, doc_id long"))
    index = rows.where(F.col("kind") == _INDEX).select("key", F.col("fingerprint").alias("found"), F.col("doc_id").alias("other"))
    differ = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found")))
    links = rows.where(F.col("kind") == _PROBE).join(index, "key").where(differ.between(1, DIFFERING_BITS)).select("doc_id", "other")
    middles = rows.where(F.col("kind") == _MIDDLE)
    firsts = middles.groupBy("key").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last")).where("other < last")
    links = links.union(middles.join(firsts, "key").where("doc_id > other").select("doc_id", "other"))
    groups = components(links, tables)
    # Written, so that its size is known and decides how it is joined.
    roots = tables.write(prints.join(groups, F.col("doc_id") == F.col("node"), "left")
                         .select("fingerprint", F.coalesce("root", "doc_id").alias("component_id")))
    tables.drop(rows, prints)
    return marked.join(roots, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` (a long with the 64 bits) and ``component_id``.

    Words lie between ASCII white space, and A-Z count as a-z. A bit is 1 if it is set in over half of the XXH64 hashes of the
    text's shingles of ``shingle_words`` words; a shorter text is one shingle, and a text without words (null, empty, blank) has
    fingerprint 0 and is linked like any other. Fingerprints link at two or fewer differing bits; ``component_id`` is the smallest
    ``doc_id`` reachable by links. Rows with a null ``doc_id`` are left out, repeated rows stay, other columns are ignored.
    """
    tables = WorkTables(docs.sparkSession, "simhash")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return fingerprint_groups(tables.write(texts.mapInArrow(_with_fingerprints(shingle_words), "doc_id long, fingerprint long")), tables)
