import itertools
import random

import pytest
from pumpguard.operators.selection import selection_path


def test_selection_path_equals_trying_every_model(spark):
    rng = random.Random(3)
    labels = [rng.random() < 0.4 for _ in range(40)]
    rows = [(int(y), *[round(min(1, max(0, 0.3 * y + rng.random() * 0.7)), 1) for _ in range(3)]) for y in labels]
    rows = [(*r, r[1]) for r in rows]  # the last model repeats the first one

    def quality(chosen):
        mean = [round(sum(r[1 + m] for m in chosen) / len(chosen), 9) for r in rows]
        pos, neg = ([p for p, y in zip(mean, labels) if y == side] for side in (True, False))
        wins = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg))
        return sum((p > 0.46) == y for p, y in zip(mean, labels)) / len(rows), wins / len(pos) / len(neg)

    chosen, expected = [], []
    for _ in range(4):
        best = max((m for m in range(4) if m not in chosen), key=lambda m: (*quality([*chosen, m]), -m))
        chosen.append(best)
        expected.append((f"m{best}", *quality(chosen)))
    frame = spark.createDataFrame(rows, "label int, m0 double, m1 double, m2 double, m3 double").cache()
    got = selection_path(frame, ["m0", "m1", "m2", "m3"], 0.46)
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[1:] for g in got] == [pytest.approx(e[1:]) for e in expected]
    assert selection_path(frame.limit(0), ["m0", "m1"], 0.46) == [("m0", None, None), ("m1", None, None)]
