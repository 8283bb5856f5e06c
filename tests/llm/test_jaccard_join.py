import random
import re

import pytest

from pumpguard.llm.jaccard_join import _sharing_parts, near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, n long"


def brute_force(rows, words, percent):
    sets = {}
    for doc, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(words, len(w))
        sets[doc] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()
    root = {d: d for d in sets}
    docs = sorted(sets)
    for a in docs:
        for b in docs:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in docs}


def corpus(seed):
    """Made-up texts: families of edited copies, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(25)]
    texts = [None, "", " \n\t", "a", "A", "a b", "b a", "a b c", "É x y", "é x y", "a a a a a a"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 12, 40, 150]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = passage + copy
            texts.append((" " if rng.random() < 0.5 else "\n").join(copy).replace("a", rng.choice("aA")))
    texts.append(" ".join(word() for _ in range(20_000)))
    return [(3 * i + 1, t, "x", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words,percent,cell_docs", [(3, 90, 4096), (2, 60, 4096), (5, 80, 4)])
def test_groups_equal_brute_force(spark, words, percent, cell_docs):
    rows = corpus(words)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words, percent, cell_docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, words, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parts_of_texts_are_moved_once(spark, capsys):
    parts = spark.createDataFrame([(7, 3), (7, 1), (7, 2), (8, 1), (9, 4), (9, 5)], "part long, doc_id long")
    links = _sharing_parts(parts)
    assert sorted(map(tuple, links.collect())) == [(2, 1), (3, 1), (5, 4)]
    links.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("Exchange") == 1
