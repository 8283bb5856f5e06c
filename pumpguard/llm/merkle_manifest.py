"""A Merkle manifest of a corpus: one root digest for all documents, and for each document the proof that it belongs to it.

Each source has a tree of its own, with its documents in the order of their ids; the sources' roots form a last tree.
A document's place in that order is a rank query on compressed bitmaps of the source's ids, so the documents themselves are
never sorted: the bitmaps keep only words of 64 ids that occur, and a directory of bit counts says how many ids precede a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpguard.llm.work_tables import WorkTables
from pumpguard.operators.ranking import dense_ids

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Bits of a word's number that each level of the directory resolves; it bounds the rows a directory window sorts.
_DIRECTORY_BITS = 16
_NULL_WORD = -(1 << 57) - 1


def leaf_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of the values; each is preceded by its length in bytes, so that no two rows run together. Null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root digest that follows from a leaf and the digests beside its path; another text gives another root."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_text(path: Column) -> Column:
    """The digests beside a path in one string, from the leaf's run up to the root, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _directory(sizes: DataFrame, bits: int = 58) -> DataFrame:
    """Add ``before``, the rows of the tree at smaller ``at``, and ``total``, all its rows, to (tree, at, n).

    Running sums are taken inside blocks of neighbouring words, and the blocks' own starts come from a directory of blocks.
    """
    def running(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")

    if bits <= _DIRECTORY_BITS:
        return sizes.withColumn("before", running("tree")).withColumn("total", F.sum("n").over(Window.partitionBy("tree")))
    sizes = sizes.withColumn("block", F.shiftright("at", _DIRECTORY_BITS))
    blocks = _directory(sizes.groupBy("tree", F.col("block").alias("at")).agg(F.sum("n").alias("n")), bits - _DIRECTORY_BITS)
    starts = blocks.select("tree", F.col("at").alias("block"), F.col("before").alias("start"), "total")
    return sizes.withColumn("inside", running("tree", "block")).join(starts, ["tree", "block"]) \
        .withColumn("before", F.col("start") + F.col("inside")).drop("block", "inside", "start")


def _placed(leaves: DataFrame, tables: WorkTables) -> DataFrame:
    """Add each leaf's 0-based ``position`` in its tree, and the tree's ``total``."""
    doc_id = F.col("row.doc_id")
    leaves = leaves.withColumn("at", F.coalesce(F.shiftright(doc_id, 6), F.lit(_NULL_WORD)))
    bit = F.coalesce(doc_id.bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = leaves.groupBy("tree", "at").agg(F.bit_or(one).alias("bits"), F.count("*").alias("n"))
    words = tables.write(_directory(words))
    found = leaves.join(words, ["tree", "at"])
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    rank = F.bit_count(F.col("bits").bitwiseAND(lower)).cast("long")
    # Bitmaps can't count repeated ids; the few words that hold some are ranked row by row.
    repeated = F.row_number().over(Window.partitionBy("tree", "at").orderBy("row.doc_id", "row.digest")).cast("long") - 1
    unique = F.col("n") == F.bit_count("bits")
    ranked = found.where(unique).withColumn("rank", rank).unionByName(found.where(~unique).withColumn("rank", repeated))
    return ranked.select("tree", "row", "total", (F.col("before") + F.col("rank")).alias("position"))


def _levels(nodes: DataFrame, fanout: int, tables: WorkTables) -> list[DataFrame]:
    """Runs of ``fanout`` nodes, level by level: tree, run, members, digest, and how many nodes and runs the tree has there.

    A run's members are put into an array by their slot number. A tree's only node is not hashed again.
    """
    out, most = [], None
    while most is None or most > 1:
        slots = F.map_from_entries(F.collect_list(F.struct((F.col("position") % fanout).cast("int"), "row")))
        runs = nodes.groupBy("tree", "total", F.floor(F.col("position") / fanout).alias("run")).agg(slots.alias("slots"))
        members = F.transform(F.sequence(F.lit(0), F.size("slots") - 1), lambda i: F.element_at("slots", i))
        runs = runs.select("tree", "total", "run", members.alias("members"))
        joined = F.array_join(F.col("members.digest"), "")
        level = tables.write(runs.withColumn("digest", F.when(F.col("total") == 1, joined).otherwise(F.sha2(joined, 256)))
                             .withColumn("runs", F.ceil(F.col("total") / fanout)))
        out.append(level)
        most = level.agg(F.max("runs")).first()[0] or 0
        nodes = level.where("runs > 1").select("tree", F.col("runs").alias("total"), F.col("run").alias("position"),
                                               F.struct("digest").alias("row"))
    return out


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of each tree's root."""
    return reduce(DataFrame.union, [level.where("runs = 1").select("tree", "digest") for level in levels])


def _paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Each leaf with its path: ``tops`` holds (tree, path, ...) of the trees' roots, and the leaves inherit its columns."""
    kept = [c for c in tops.columns if c not in ("tree", "path")]
    below = None
    for level in reversed(levels):
        found = level.where("runs = 1").join(tops, "tree")
        if below is not None:
            upper = below.select("tree", F.col("position").alias("run"), "path", *kept)
            found = found.unionByName(level.where("runs > 1").join(upper, ["tree", "run"]))
        digests = F.col("members.digest")
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("slot")), "").alias("before"),
                        F.array_join(F.slice(digests, F.col("slot") + 2, F.size("members")), "").alias("after"))
        below = found.select("*", F.posexplode("members").alias("slot", "row")).select(
            "tree", "row", *kept, (F.col("run") * fanout + F.col("slot")).alias("position"),
            F.when(F.col("total") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path")).alias("path"))
    return below


def merkle_manifest(docs: DataFrame, carry: Sequence[str] = (), fanout: int = 16) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, path, and the columns named in ``carry``.

    ``leaf`` is the digest of ``LEAF_COLUMNS``, ``subroot`` that of the document's source, ``root`` that of the corpus. A node is the
    digest of up to ``fanout`` nodes; ``path`` has one step for each level above the leaf, with the digests on either side.
    Nulls are values of their own: documents without a source form a tree, which comes first, and a null ``doc_id`` comes
    before all others. Rows that repeat an id are leaves of their own, in the order of their digests. An empty table has no rows.
    Other columns of ``docs`` are ignored.
    """
    tables = WorkTables(docs.sparkSession, "merkle-manifest")
    # The sign keeps a missing source apart from an empty one, and before it.
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("+"), "source"))
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(LEAF_COLUMNS).alias("digest"), *carry)
    levels = _levels(_placed(tables.write(docs.select(tree.alias("tree"), row.alias("row"))), tables), fanout, tables)

    subroots = tables.write(_tops(levels))
    order = dense_ids(subroots, "tree", "position")
    sources = subroots.join(order, "tree").select(F.lit("").alias("tree"), F.lit(subroots.count()).cast("long").alias("total"), "position",
                                                  F.struct(F.col("tree").alias("source"), "digest").alias("row"))
    upper = _levels(sources, fanout, tables)
    start = _tops(upper).select("tree", F.col("digest").alias("root"),
                                F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    tops = _paths(upper, start, fanout).select(F.col("row.source").alias("tree"), "path", F.col("row.digest").alias("subroot"), "root")
    return _paths(levels, tops, fanout).select("row.doc_id", F.col("row.digest").alias("leaf"), "subroot", "root", "path",
                                               *(f"row.{c}" for c in carry))
