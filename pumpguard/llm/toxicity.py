"""Toxicity scores from a linear model over character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpguard.llm.pretokens import code_points
from pumpguard.llm.text_arrays import mix, pieces
from pumpguard.llm.work_tables import WorkTables

ORDERS = (4, 5)
MAX_LABELLED = 20_000
MAX_FEATURES = 5_000
_FILTER_BITS = 20
# Texts whose n-grams a task holds at once; each byte takes about a hundred while they are told apart.
_PIECE_BYTES = 256 << 10


class ToxicityModel(NamedTuple):
    """Sorted n-gram hashes, the weight that each adds when a text has it, the weight of no text, and how many labelled texts taught it."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float
    n_labelled: int


def _grams(data: np.ndarray, offsets: np.ndarray, orders: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all n-grams and the text that each lies in; A-Z as a-z, ASCII signs and white space as a blank."""
    chars, where = code_points(data)
    fold = np.arange(128)
    fold[65:91] += 32
    fold[[not chr(c).isalnum() for c in range(128)]] = 32
    chars = np.where(chars < 128, fold[np.minimum(chars, 127)], chars).astype(np.uint64)
    owner = np.searchsorted(offsets, where, "right") - 1
    for n in orders:
        if len(chars) < n:
            continue
        total = np.full(len(chars) - n + 1, n, np.uint64)
        for k in range(n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + chars[k:len(chars) - n + 1 + k]
        inside = owner[:len(total)] == owner[n - 1:]
        yield total[inside], owner[:len(total)][inside]


def _present(column: pa.Array, orders: tuple[int, ...], known: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of texts: its first index, and the distinct (text, n-gram) pairs, of ``known`` n-grams only if given."""
    if known is not None:
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[mix(known) >> np.uint64(64 - _FILTER_BITS)] = True
    for start, data, offsets in pieces(column, _PIECE_BYTES):
        owners, grams = [], []
        for gram, owner in _grams(data, offsets, orders) if len(data) else ():
            if known is not None:
                hit = np.flatnonzero(maybe[mix(gram) >> np.uint64(64 - _FILTER_BITS)])
                at = np.minimum(np.searchsorted(known, gram[hit]), len(known) - 1)
                hit, gram = hit[known[at] == gram[hit]], at[known[at] == gram[hit]]
                owner = owner[hit]
            grams.append(gram.astype(np.uint64))
            owners.append(owner)
        if grams:
            pair = np.unique(np.stack([np.concatenate(owners).astype(np.uint64), np.concatenate(grams)]), axis=1) \
                if known is not None else _distinct(np.concatenate(owners), np.concatenate(grams))
            yield start, pair[0].astype(np.int64), pair[1]
        else:
            yield start, np.zeros(0, np.int64), np.zeros(0, np.uint64)


def _distinct(owner: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((gram, owner))
    owner, gram = owner[order], gram[order]
    new = np.r_[True, (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])] if len(gram) else np.zeros(0, bool)
    return owner[new], gram[new]


def _count(orders: tuple[int, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for start, owner, gram in _present(batch.column("text"), orders):
                values, at = np.unique(gram, return_inverse=True)
                yes = np.bincount(at, toxic[start + owner], len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(yes),
                                                  pa.array(np.bincount(at, minlength=len(values)) - yes)],
                                                 names=["gram", "toxic", "clean"])
    return count


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_features: int = MAX_FEATURES,
        orders: tuple[int, ...] = ORDERS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    At most ``max_labelled`` labels are used, chosen by a hash of ``doc_id``; the bound keeps the set small enough to send
    to every task, so that the texts need no shuffle. A feature is whether a text has an n-gram, times the log of the
    ratio of its smoothed shares in toxic and clean texts; n-grams whose ratio may be chance are left out, and at most
    ``max_features`` are kept. Null labels, texts and ids are ignored. With one class only, all texts get that class's rate;
    without any labelled text, all get 0.5.
    """
    tables = WorkTables(docs.sparkSession, "toxicity")
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    marked = tables.write(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
                          .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    n, bad = marked.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (bad + 0.5) / (n + 1)
    flat = ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(rate / (1 - rate))), n)
    if bad in (0, n):
        return flat
    good = n - bad
    p, q = (F.col("toxic") + 0.5) / (bad + 1), (F.col("clean") + 0.5) / (good + 1)
    ratio = F.log(p / q)
    # Twice the log-likelihood gained by separate rates for toxic and clean texts; 25 is five standard deviations.
    gain = lambda own, size: F.when(F.col(own) > 0, F.col(own) * F.log(F.col(own) * n / ((F.col("toxic") + F.col("clean")) * size))).otherwise(0.0)
    counts = marked.mapInArrow(_count(orders), "gram long, toxic long, clean long").groupBy("gram") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = (counts.where("toxic + clean >= 3").select("gram", ratio.alias("ratio"), (2 * (gain("toxic", bad) + gain("clean", good))).alias("sure"))
              .where("sure > 25").orderBy(F.desc("sure"), "gram").limit(max_features).collect())
    if not strong:
        return flat
    grams = np.array([r.gram for r in strong], np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams, ratios = grams[order], np.array([r.ratio for r in strong])[order]

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [[] for _ in range(batch.num_rows)]
            for start, owner, at in _present(batch.column("text"), orders, grams):
                for i, gram in zip(owner.tolist(), at.tolist()):
                    lists[start + i].append(gram)
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int32())), batch.column("toxic")], names=["held", "toxic"])

    size, scale = len(grams), ratios.tolist()
    vector = F.udf(lambda held: Vectors.sparse(size, held, [scale[i] for i in held]), VectorUDT(), useArrow=False)
    rows = tables.write(marked.mapInArrow(held, "held array<int>, toxic int").select(vector("held").alias("features"), "toxic"))
    model = LogisticRegression(labelCol="toxic", regParam=0.001, standardization=False, maxIter=60).fit(rows)
    tables.drop(marked, rows)
    return ToxicityModel(grams, ratios * model.coefficients.toArray(), float(model.intercept), n)


def score(docs: DataFrame, model: ToxicityModel, orders: tuple[int, ...] = ORDERS) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 in place of any of that name; null texts count as empty."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, model.intercept)
            for start, owner, at in _present(batch.column("text"), orders, model.grams):
                np.add.at(total, start + owner, model.weights[at.astype(np.int64)])
            kept = batch.select([c for c in batch.schema.names if c != "toxicity"])
            yield kept.append_column("toxicity", pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500)))))

    plain = docs.drop("toxicity")
    return plain.mapInArrow(rate, T.StructType([*plain.schema, T.StructField("toxicity", T.DoubleType())]))
