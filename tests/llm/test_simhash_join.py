import random
import re

import pytest
import xxhash

from pumpguard.llm.simhash_join import fingerprint, fingerprint_groups, number_of_parts, simhash_groups
from pumpguard.llm.work_tables import WorkTables

SCHEMA = "doc_id long, text string, fingerprint string, key long"


def plain_fingerprint(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    k = min(words, len(w))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + k]).encode(), 42) for i in range(len(w) - k + 1)] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(prints):
    """{doc: smallest doc reachable}, comparing all pairs."""
    root = {d: d for d in prints}
    docs = sorted(prints)
    for a in docs:
        for b in docs:
            if a < b and root[a] != root[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def corpus(seed):
    """Made-up texts: families of edited copies, short and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    texts = [None, "", " \n\t", "a", "A", "a b", "b a", "É x y", "é x y", "a\x85b \x0b c", " ".join(word() for _ in range(50_000))]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 60, 400]))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy).replace("a", rng.choice("aA")))
    return [(3 * i + 1, t, "x", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words", [3, 5])
def test_groups_equal_brute_force(spark, words):
    rows = corpus(words)
    got = simhash_groups(spark.createDataFrame(rows + [(None, "x", "", 0), rows[3]], SCHEMA), words).collect()
    prints = {r[0]: plain_fingerprint(r[1], words) for r in rows}
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == brute_force(prints)


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_skewed_fingerprints(spark, parts):
    """Fingerprints with many common part values, and a tight cluster: every way of searching finds its links."""
    rng = random.Random(parts)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    seeds = [rng.getrandbits(64) for _ in range(150)]
    values = seeds + [flip(rng.choice(seeds), rng.randint(0, 4)) for _ in range(300)]
    values += [(rng.getrandbits(32) << 32) | 0xABCDEF for _ in range(400)]
    values += [flip(seeds[0], rng.randint(1, 3)) for _ in range(400)]
    signed = [(i, v - (v >> 63 << 64)) for i, v in enumerate(values)]
    marked = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    got = fingerprint_groups(marked, WorkTables(spark, "test"), parts, most_candidates=40).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(dict(enumerate(values)))


def test_small_tables(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert fingerprint(b"", 3) == 0
    assert [number_of_parts(n) for n in (1, 1_000_000, 10**9)] == [4, 3, 2]
