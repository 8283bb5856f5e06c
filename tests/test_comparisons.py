import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pumpguard.operators.drift import distribution_gaps
from pumpguard.operators.encoding import grouped_folds
from pumpguard.operators.ranking import with_partner
from pumpguard.plans.common import features
from pumpguard.sources.tables import labels


@pytest.mark.parametrize("sizes", [[50, 1, 1, 1], [3] * 17, [9, 8, 7, 7, 5, 5, 5, 4, 2, 2, 1, 1, 1], [4]])
def test_grouped_folds_are_balanced(spark, sizes):
    rows = [(f"{g}-{i}", None if g == 1 else g) for g, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "sample_file string, machine long")
    folds = {r.sample_file: r.fold for r in grouped_folds(table.repartition(7), "machine").collect()}
    assert folds == {r.sample_file: r.fold for r in grouped_folds(table.orderBy(F.desc("sample_file")), "machine").collect()}
    assert len(folds) == len(rows)
    of_group, load = defaultdict(set), Counter({k: 0 for k in range(1, 6)})
    for sample, group in rows:
        of_group[group].add(folds[sample])
        load[folds[sample]] += 1
    assert all(len(f) == 1 for f in of_group.values())
    assert max(load.values()) - min(load.values()) <= max(sizes)


def _largest_gap(a, b):
    if not a or not b:
        return None
    points = sorted(set(a) | set(b))
    # A point whose next one differs by rounding alone is no place to compare.
    points = [x for x, y in zip(points, [*points[1:], None]) if y is None or abs(x - y) > 1e-9 * max(abs(x), abs(y))]
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in points)


def test_distribution_gaps_equal_brute_force(spark):
    rng = random.Random(2)
    value = lambda k: rng.choice([None, float("nan"), 0.1 + 0.2, 0.3, -0.0, 0.0, *range(k)])
    rows = [(rng.random() < 0.6, value(3), rng.gauss(0, 1), float(i % 2), None, i) for i in range(500)]
    rows = [(s, a, b + (0.5 if s else 0), c, 1.0 if s else None, i) for s, a, b, c, _, i in rows]
    table = spark.createDataFrame([(s, float(a) if a is not None else None, *r) for s, a, *r in rows], "s boolean, a double, b double, c double, d double, e int")
    got = {r.feature: (r.n_first, r.n_rest, r.gap) for r in distribution_gaps(table.repartition(9), ["a", "b", "c", "d", "e"], F.col("s")).collect()}
    for k, name in enumerate("abcde", 1):
        parts = [[r[k] + 0.0 for r in rows if r[0] == side and r[k] is not None and r[k] == r[k]] for side in (True, False)]
        want = _largest_gap(*parts)
        assert got[name][:2] == tuple(map(len, parts))
        assert got[name][2] == want if want is None else abs(got[name][2] - want) < 1e-12


def test_partners_exchange_values_within_their_group(spark):
    rows = [(f"s{i}", i % 3 if i else 9, i) for i in range(100)]
    got = with_partner(spark.createDataFrame(rows, "sample_file string, fold int, v int").repartition(6), "fold", "sample_file", ["v"]).collect()
    for fold in (0, 1, 2, 9):
        own, taken = ([r[c] for r in got if r.fold == fold] for c in ("v", "partner_v"))
        assert sorted(own) == sorted(taken) and (fold == 9 or all(a != b for a, b in zip(own, taken)))
    assert len(got) == 100
