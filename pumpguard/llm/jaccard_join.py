"""Exact near-duplicate groups: a similarity join of texts under the Jaccard distance of their shingles.

Unrelated texts are all at a distance of about 1 from each other and from any pivot, where the triangle
inequality prunes nothing. The join therefore has two levels:

1. *Regions.* The shingles of a text are split into parts by their hash, with more parts than two similar
   texts can have differences; so similar texts have a part in common. Texts that share a part, directly or
   through others, form a region. Most texts share none and are done.
2. *Pivots.* A region that is too large for one task is divided among pivots: each text goes to its nearest
   pivot, and also to every pivot that is farther by at most twice the allowed distance. By the triangle
   inequality any two similar texts then meet in some cell. Cells are divided again until they fit; one that
   pivots cannot divide is cut into blocks that are compared two by two.

Both levels lose no link, and every cell is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpguard.llm.components import components
from pumpguard.llm.text_arrays import mix, pieces, release_memory, shingle_sets
from pumpguard.llm.work_tables import WorkTables

COMMON_SHINGLES = 50_000
# Parts that a task holds before it passes them on; it bounds memory and doesn't change the result.
PARTS_AT_ONCE = 250_000
PIVOTS = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FEATURES = "part long, doc_id long, other long, n_shingles long, digest_a long, digest_b long"


def _size_classes() -> np.ndarray:
    """Lower bounds of the classes of set sizes; texts of one class are split into equally many parts."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


def _parts(flat: np.ndarray, bounds: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts each set has to show, and the index of the set.

    Let ``d`` be the most differences that two similar sets can have if the smaller is of a certain class.
    Of ``m`` parts at least ``m - d`` are then equal in both. Each set leaves out its ``m - d - 1`` least telling parts,
    by an order that depends on a part's content alone, so at least one equal part remains on both sides.
    """
    sizes, lows = np.diff(bounds), _size_classes()
    own = np.searchsorted(lows, sizes, "right") - 1
    rare = np.ones(len(flat), np.int64)
    if len(common):
        rare[common[np.minimum(np.searchsorted(common, flat), len(common) - 1)] == flat] = 0
    scrambled, hashes, owners = mix(flat + _STEP), [], []
    for below in range(len(lows)):
        kind = own - below
        # A smaller partner may lie in this class: the largest one there must be similar enough.
        fits = (sizes > 0) & (kind >= 0)
        if below:
            fits &= percent * sizes <= 100 * (lows[np.maximum(kind, 0) + 1] - 1)
        if not fits.any():
            break
        differ = (lows[np.maximum(kind, 0) + 1] - 1) * (100 - percent) // percent
        split = np.where(differ > 0, (differ + 1) * 4 // 3, 1)
        use = np.repeat(fits, sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)[use]
        number = ((flat[use] >> np.uint64(32)) * split[owner].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (owner[1:] != owner[:-1])])
        part_owner = owner[first]
        salt = number[first] * _STEP + kind[part_owner].astype(np.uint64) * np.uint64(1_000_003)
        code = mix(np.add.reduceat(scrambled[use], first) + salt)
        telling = np.minimum(np.add.reduceat(rare[use], first), 255).astype(np.uint64)
        order = np.lexsort((~((telling << np.uint64(56)) | (code >> np.uint64(8))), part_owner))
        code, part_owner = code[order], part_owner[order]
        held = np.bincount(part_owner, minlength=len(sizes))
        place = np.arange(len(code)) - np.repeat(np.cumsum(held) - held, held)
        keep = place <= differ[part_owner]
        hashes.append(code[keep])
        owners.append(part_owner[keep])
        # A set with fewer filled parts than it must show also shows empty ones.
        for i in np.flatnonzero(fits & (held <= differ)):
            empty = np.setdiff1d(np.arange(split[i], dtype=np.uint64), number[first][owner[first] == i])
            code = np.sort(mix(empty * _STEP + np.uint64(int(kind[i]) * 1_000_003)))[::-1]
            hashes.append(code[:differ[i] + 1 - held[i]])
            owners.append(np.full(len(hashes[-1]), i))
    return (np.concatenate(hashes), np.concatenate(owners)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _count_common(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_sets(data, offsets, n)[0] for _, data, offsets in pieces(batch.column("text"))]
            values, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
            often = counts >= max(5, batch.num_rows // 2000)
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often].astype(np.int64))],
                                             names=["shingle", "n"])
    return count


def _described(ids: np.ndarray, texts: list[tuple], parts: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of three kinds: parts with their first text, links between texts that share a part here, and the texts."""
    code, owner = (np.concatenate(x) for x in zip(*parts))
    owner = ids[owner]
    order = np.lexsort((owner, code))
    code, owner = code[order], owner[order]
    head = np.r_[True, code[1:] != code[:-1]] if len(code) else np.zeros(0, bool)
    first = owner[head][np.cumsum(head) - 1] if len(code) else owner
    near = np.unique(np.stack([owner[~head], first[~head]]), axis=1)
    doc, size, a, b = (np.concatenate(x) for x in zip(*texts))
    names = ["part", "doc_id", "other", "n_shingles", "digest_a", "digest_b"]
    for columns in ({"part": code[head].view(np.int64), "doc_id": owner[head]}, {"doc_id": near[0], "other": near[1]},
                    {"doc_id": doc, "n_shingles": size, "digest_a": a, "digest_b": b}):
        length = len(columns["doc_id"])
        yield pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else pa.nulls(length, pa.int64()) for c in names],
                                         names=names)


def _describe(n: int, percent: int, common: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            texts, parts, held = [], [], 0
            for start, data, offsets in pieces(batch.column("text")):
                flat, bounds = shingle_sets(data, offsets, n)
                code, owner = _parts(flat, bounds, common, percent)
                parts.append((code, start + owner))
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(flat ^ np.uint64(salt)))]) for salt in (0x51ED27, 0xA24BAED4)]
                texts.append((ids[start:start + len(bounds) - 1], np.diff(bounds),
                              *((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)))
                held += len(code)
                if held > PARTS_AT_ONCE:
                    yield from _described(ids, texts, parts)
                    texts, parts, held = [], [], 0
            if texts:
                yield from _described(ids, texts, parts)
    return describe


def _with_sets(n: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for _, data, offsets in pieces(batch.column("text")):
                flat, bounds = shingle_sets(data, offsets, n)
                sets += [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("cell"), batch.column("doc_id"), pa.array(sets, pa.binary())],
                                             names=["cell", "doc_id", "shingles"])
    return build


def _similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that it is linked with, directly or through others."""
    k, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(k), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]]
    counts = np.diff(np.r_[np.flatnonzero(new), len(values)])
    shared = np.repeat(counts > 1, counts)
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    common, product = np.zeros((k, k), np.float32), np.empty((k, k), np.float32)
    width = 512
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((k, width), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        np.matmul(has, has.T, out=product)
        common += product
    root = np.full(k, -1)
    for i in range(k):
        if root[i] < 0:
            front, root[i] = [i], i
            while front:
                j = front.pop()
                both = common[j].astype(np.int64)
                for x in np.flatnonzero((root < 0) & (100 * both >= percent * (sizes[j] + sizes - both))):
                    root[x] = i
                    front.append(x)
    return root


def _compare_cells(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            root = _similar_groups(sets, percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            docs = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(docs[root])], names=["doc_id", "other"])

        for batch in batches:
            for key, doc, values in zip(*(batch.column(c).to_pylist() for c in ("cell", "doc_id", "shingles"))):
                if key != cell and sets:
                    yield links()
                    ids, sets = [], []
                cell = key
                ids.append(doc)
                sets.append(np.frombuffer(values, np.uint64))
        if sets:
            yield links()
        ids, sets = [], []
        release_memory()
    return compare


def _divide(percent: int):
    """Send each set to the cell of its nearest pivot and to those whose border it may have a partner across."""
    window = 2 * (100 - percent) / 100 + 1e-9

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearby, rows = [], []
            for i, (values, pivots) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shingles", "pivots")))):
                own, far = np.frombuffer(values, np.uint64), []
                for pivot in pivots:
                    other = np.frombuffer(pivot, np.uint64)
                    both = int(np.isin(own, other, assume_unique=True).sum())
                    far.append(1 - both / max(len(own) + len(other) - both, 1))
                near = np.flatnonzero(np.array(far) <= min(far) + window)
                nearby += near.tolist()
                rows += [i] * len(near)
            yield pa.RecordBatch.from_arrays([pa.array(nearby, pa.int64()), *(batch.column(c).take(pa.array(rows, pa.int64()))
                                                                              for c in ("cell", "doc_id", "shingles"))],
                                             names=["pivot", "parent", "doc_id", "shingles"])
    return divide


def _divided(sets: DataFrame, percent: int, cell_docs: int, cell_shingles: int, tables: WorkTables) -> DataFrame:
    """Cells of ``sets`` (cell, doc_id, shingles) of which each fits in a task."""
    weigh = [F.count("*").alias("docs"), F.sum(F.length("shingles") / 8).alias("weight")]
    load = F.greatest(F.col("docs") / cell_docs, F.col("weight") / cell_shingles)
    loads = sets.groupBy("cell").agg(*weigh).select("cell", load.alias("load")).where("load > 1")
    loads, done = tables.write(loads), None
    open_cells, before = sets, None
    while not loads.isEmpty():
        fits = open_cells.join(loads, "cell", "left_anti").select("cell", "doc_id", "shingles")
        done = fits if done is None else done.union(fits)
        large = open_cells.join(loads, "cell")
        if before is not None:
            # A cell with over three quarters of its parent's load is not worth another division.
            large = large.join(before.select(F.col("cell").alias("parent"), F.col("load").alias("was")), "parent")
            tight = large.where("load > 0.75 * was")
            large = large.where("load <= 0.75 * was")
            blocks = F.ceil(F.col("load") * 2).cast("int")
            own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
            paired = tight.select("cell", "doc_id", "shingles", own.alias("own"),
                                  F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
            done = done.union(paired.select(F.xxhash64("cell", F.least("own", "with"), F.greatest("own", "with")).alias("cell"),
                                            "doc_id", "shingles"))
        salted = large.groupBy("cell", F.pmod(F.xxhash64("doc_id", "cell"), F.lit(PIVOTS)).alias("salt")) \
            .agg(F.min_by("shingles", F.xxhash64("doc_id")).alias("pivot"))
        pivots = salted.groupBy("cell").agg(F.collect_list("pivot").alias("pivots"))
        open_cells = tables.write(large.select("cell", "doc_id", "shingles").join(pivots, "cell")
                                  .mapInArrow(_divide(percent), "pivot long, parent long, doc_id long, shingles binary")
                                  .withColumn("cell", F.xxhash64("parent", "pivot")))
        before = loads
        loads = tables.write(open_cells.groupBy("cell").agg(*weigh).select("cell", load.alias("load")).where("load > 1"))
    return open_cells.select("cell", "doc_id", "shingles") if done is None else done.union(open_cells.select("cell", "doc_id", "shingles"))


def _sharing_parts(by_part: DataFrame) -> DataFrame:
    """Link each text to the first one that has the same part. The parts, many for each text, are moved only once."""
    first = F.min("doc_id").over(Window.partitionBy("part"))
    return by_part.select("doc_id", first.alias("other")).where("doc_id > other")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, cell_docs: int = 4096,
                          cell_shingles: int = 8_000_000) -> DataFrame:
    """Each document's group of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``.

    A document's set holds its distinct shingles of ``shingle_words`` words; words lie between ASCII white space,
    and A-Z count as a-z. Two documents link when at least ``percent`` of their union is shared; ``component_id`` is the
    smallest ``doc_id`` reachable by links. A shorter text is one shingle. A text without words (null, empty,
    blank) has none and links with nothing. Documents with a null ``doc_id`` are left out. Other columns of
    ``docs`` are ignored. ``cell_docs`` and ``cell_shingles`` bound what one task compares; they do not change the result.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    often = (docs.select("text").mapInArrow(_count_common(shingle_words), "shingle long, n long").groupBy("shingle")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect())
    common = np.sort(np.array([r.shingle for r in often], np.int64).view(np.uint64))

    found = tables.write(docs.mapInArrow(_describe(shingle_words, percent, common), _FEATURES))
    sized = found.where("n_shingles is not null")
    copies = sized.where("n_shingles > 0").groupBy("digest_a", "digest_b", "n_shingles").agg(F.min("doc_id").alias("kept"))
    members = tables.write(sized.select("doc_id", "n_shingles", "digest_a", "digest_b")
                           .join(copies, ["digest_a", "digest_b", "n_shingles"], "left")
                           .select("doc_id", "n_shingles", F.coalesce("kept", "doc_id").alias("kept")))

    edges = _sharing_parts(found.where("part is not null").select("part", "doc_id")) \
        .union(found.where("other is not null").select("doc_id", "other")) \
        .union(members.where("doc_id > kept").select("doc_id", "kept"))
    regions = components(edges, tables)
    tables.drop(found)

    # Of equal sets one document goes on; a region left with one document needs no comparison.
    inside = regions.join(members.where("doc_id = kept").select(F.col("doc_id").alias("node")), "node")
    busy = inside.groupBy("root").agg(F.count("*").alias("n")).where("n > 1").select("root")
    # Written, so that its size is known: while it is small, the texts stay where they are.
    inside = tables.write(inside.join(busy, "root").select(F.col("root").alias("cell"), F.col("node").alias("doc_id")))
    sets = tables.write(docs.join(inside, "doc_id").select("cell", "doc_id", "text")
                        .mapInArrow(_with_sets(shingle_words), "cell long, doc_id long, shingles binary"))
    cells = _divided(sets, percent, cell_docs, cell_shingles, tables)
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare_cells(percent), "doc_id long, other long")
    groups = components(links, tables)
    tables.drop(sets)
    return members.join(groups, members.kept == groups.node, "left") \
        .select("doc_id", "n_shingles", F.coalesce("root", "kept").alias("component_id"))
