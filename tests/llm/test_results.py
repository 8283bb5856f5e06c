"""Results over the tables with odd rows, against plain Python over the same texts."""

import hashlib
import random
import re

import pytest

from pumpguard.llm import queries
from pumpguard.llm.decontamination import benchmark_passages


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}


def test_kept_copies(spark, odd_dir, texts):
    bare = {d: re.sub(r"[\x20\x09-\x0D]", "", t) for d, t in texts.items()}
    groups = {}
    for d, t in bare.items():
        groups.setdefault(t, []).append(d)
    keep = {t: min(ds, key=lambda d: (-len(texts[d]), d)) for t, ds in groups.items()}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_duplicates(spark, odd_dir).collect()}
    assert got == {d: (keep[t], len(groups[t]), keep[t] == d, hashlib.sha256(t.encode()).hexdigest()) for d, t in bare.items()}


def test_credentials_of_fixed_kinds(spark, odd_dir, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    kinds = {"assign": (assign, lambda m: len(m[2]) >= 8), "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
             "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)}
    got = {r.doc_id: r for r in queries.document_secrets(spark, odd_dir).collect()}
    assert set(got) == set(texts)
    for d, text in texts.items():
        spans = [(m.start(), k, name, m.end()) for k, (name, (p, ok)) in enumerate(kinds.items()) for m in p.finditer(text) if ok(m)]
        listed = ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(spans))
        assert (got[d].n_assign, got[d].n_access, got[d].n_hex) == tuple(sum(s[2] == name for s in spans) for name in kinds)
        assert got[d].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def best_alignment(item, text):
    """Smith-Waterman by the book: two points for an equal word, one off for each other step."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for j, other in enumerate(text, 1):
            row.append(max(0, above[j - 1] + (2 if word == other else -1), above[j] - 1, row[-1] - 1))
        best, above = max(best, *row), row
    return best / (2 * len(item))


def test_edited_benchmark_items_are_found(spark):
    # Made-up items and copies: a fifth to two fifths of the words are changed, left out or added.
    rng = random.Random(8)
    frequent = [f"common{i}" for i in range(40)]
    word = lambda: rng.choice(frequent) if rng.random() < 0.4 else f"w{rng.randrange(5000)}"
    items = [[word() for _ in range(rng.choice([8, 15, 30, 60]))] for _ in range(60)]
    docs = []
    for k, item in enumerate(items * 4):
        share, copy = rng.uniform(0.2, 0.4), []
        for w in item:
            change = rng.random() / share
            copy += [w] if change > 1 else [word()] if change > 0.5 else [] if change > 0.25 else [w, word()]
        docs.append((k, [word() for _ in range(50)] + copy + [word() for _ in range(50)]))
    got = {(r.doc_id, r.item_id): r.score for r in benchmark_passages(
        spark.createDataFrame([(k, " ".join(d)) for k, d in docs], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")).collect()}
    scores = {(k, k % 60): best_alignment(items[k % 60], d) for k, d in docs}
    due = {pair for pair, score in scores.items() if score >= 0.5}
    assert len(due) > 100
    found = sum(pair in got for pair in due) / len(due)
    assert found >= 0.9, found
    assert all(got[pair] <= scores[pair] + 1e-9 for pair in scores if pair in got)
