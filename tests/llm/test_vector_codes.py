import math
import random

import numpy as np
import pytest

from pumpguard.llm.vector_codes import assign, build_tree, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain(rows, parts, entries, rounds, scale=1024):
    """Lloyd's rounds with Python integers, comparing everything with everything."""
    kept = [(i, [math.floor(scale * x) for x in v], l) for i, v, l in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, k: v[k * width:(k + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, k) for _, v, _ in sorted(kept)[:entries]] for k in range(parts)]
    nearest = lambda k, v: min(range(len(books[k])), key=lambda e: (far(books[k][e], cut(v, k)), e))
    for _ in range(rounds):
        for k in range(parts):
            own = [[] for _ in books[k]]
            for _, v, _ in kept:
                own[nearest(k, v)].append(cut(v, k))
            books[k] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(books[k], own)]
    codes = [(i, bytes(nearest(k, v) for k in range(parts)), sum(far(books[k][nearest(k, v)], cut(v, k)) for k in range(parts))) for i, v, _ in kept]
    return sorted(codes), books


def vectors(seed, n, dims):
    """Made-up vectors on a coarse grid, so that many are equal or equally far from two entries."""
    rng = random.Random(seed)
    centres = [[rng.randint(-40, 40) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [(c + rng.randint(-2, 2)) / 1024 for c in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(n)]
    odd = [None, [None] * dims, [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1)]
    rows += [(n + k, v, 1) for k, v in enumerate(odd)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("n,dims,entries", [(300, 8, 16), (5, 4, 256), (700, 4, 33)])
def test_equals_plain_rounds(spark, n, dims, entries):
    rows = vectors(n, n, dims)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    codes, books = compress_vectors(table, parts=2, entries=entries)
    want, want_books = plain(rows, 2, entries, 4)
    assert books.tolist() == want_books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == want


def test_tight_clusters_join_whole():
    rng = np.random.default_rng(1)
    centres = rng.integers(-10_000, 10_000, (32, 4))
    points = np.repeat(centres, 48, axis=0) + rng.integers(-3, 4, (32 * 48, 4))
    tree = build_tree(points, 24)
    nearest, whole = assign(tree, centres)
    assert (nearest == np.argmin(np.square(tree.points[:, None] - centres).sum(axis=2), axis=1)).all()
    assert whole.mean() > 0.4


def test_empty_table(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA))
    assert codes.count() == 0 and books.size == 0
