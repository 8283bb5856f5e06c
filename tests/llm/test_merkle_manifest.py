import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pumpguard.llm.merkle_manifest import folded, leaf_digest, merkle_manifest, proof_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, leaf long, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(rows, fanout):
    """Per row (leaf, subroot, root, proof), from sorted lists."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest("".join(field(v) for v in r[:5]))

    def tree(nodes):
        """The root over ``nodes``, and the siblings of each node."""
        groups, siblings = [[i] for i in range(len(nodes))], ["" for _ in nodes]
        while len(nodes) > 1:
            upper, merged = [], []
            for a in range(0, len(nodes), fanout):
                run = nodes[a:a + fanout]
                for k, members in enumerate(groups[a:a + fanout]):
                    for i in members:
                        siblings[i] += "".join(run[:k] + run[k + 1:])
                upper.append(digest("".join(run)))
                merged.append([i for members in groups[a:a + fanout] for i in members])
            nodes, groups = upper, merged
        return nodes[0], siblings

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    found, tops = [], []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, siblings = tree([leaf(r) for r in own])
        tops.append(subroot)
        found.append([(r[0], leaf(r), subroot, s) for r, s in zip(own, siblings)])
    root, above = tree(tops)
    return sorted(((d, l, sub, root, s + a) for group, a in zip(found, above) for d, l, sub, s in group), key=str)


def corpus(seed):
    """Made-up documents: a large source, sparse and negative ids, repeated and missing ids, nulls everywhere."""
    rng = random.Random(seed)
    ids = list(range(40)) + [rng.randint(-2**63, 2**63 - 1) for _ in range(60)] + [-1, 63, 64, 2**63 - 1, -2**63, 5, 5, None, None]
    source = lambda: rng.choice(["big"] * 8 + ["", None, "é", "z", f"s{rng.randint(0, 20)}"])
    rows = [(i, source(), rng.choice(["en", None]), rng.choice([3, None]), rng.choice([None, "", "Ab é", "x" * 30]), "p", 1, "t") for i in ids]
    return rows + [rows[0]]


@pytest.mark.parametrize("fanout", [2, 16])
def test_equals_sorted_lists(spark, fanout):
    rows = corpus(fanout)
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout=fanout).withColumn("proof", proof_text(F.col("path")))
    got = got.withColumn("back", folded(F.col("leaf"), F.col("path"))).collect()
    assert all(r.back == r.root for r in got)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got), key=str) == brute_force(rows, fanout)


def test_altered_text_is_found(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"Text {i}", "", 0, "") for i in range(20)], SCHEMA)
    docs = docs.withColumn("received", leaf_digest(["doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))]))
    rows = merkle_manifest(docs, carry=["received"]).where(folded(F.col("received"), F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in rows] == [7]


def test_small_tables(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    only = merkle_manifest(spark.createDataFrame([(1, None, None, None, None, "", 0, "")], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root == digest("1:1----") and only.path == []
