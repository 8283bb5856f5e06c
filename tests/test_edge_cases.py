"""Hand-made samples for the corner cases of the statistics, encodings and thresholds."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpguard.functions.stats import safe_corr
from pumpguard.operators import metrics as mt
from pumpguard.operators import scores as sc
from pumpguard.operators.features import sample_features
from pumpguard.operators.ranking import global_row_number, kth_smallest, order_statistics, ranked_values
from pumpguard.sources.tables import READINGS_SCHEMA

SENSOR = "engine_rpm"


def _readings(spark, groups):
    """One reading per value; every other sensor repeats the value, flags are 0."""
    rows = []
    for name, values in groups.items():
        for i, v in enumerate(values, start=1):
            rows.append((name, "train", i, 1.0, v, v, v, v, v, v, v, 0, 0, 0, 0, "ZV573", None))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


EXPECTED = {
    # values: (n, nunique, mean, median, std, skew, kurtosis, num_bins)
    "one": ([5.0], (1, 1, 5.0, 5.0, None, None, None, 1)),
    "two": ([1.0, 2.0], (2, 2, 1.5, 1.5, 0.707107, None, None, 2)),
    "three": ([1.0, 2.0, 4.0], (3, 3, 2.333333, 2.0, 1.527525, 0.935220, None, 3)),
    "gap": ([1.0, None, 3.0, 3.0], (3, 2, 2.333333, 3.0, 1.154701, -1.732051, None, 2)),
    "flat": ([3.0] * 8, (8, 1, 3.0, 3.0, 0.0, 0.0, 0.0, 1)),
    "ten": ([float(i) for i in range(1, 11)], (10, 10, 5.5, 5.5, 3.027650, 0.0, -1.2, 10)),
    "eleven": ([148.0, 154.0, 158.0, 160.0, 161.0, 162.0, 166.0, 170.0, 182.0, 195.0, 236.0],
               (11, 11, 172.0, 162.0, 24.951954, 1.956080, 4.152163, 6)),
}


def _close(a, b, tol=1e-6):
    if b is None:
        return a is None or (isinstance(a, float) and math.isnan(a))
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_first_value_keeps_null_and_unknown_device(spark):
    rows = [("s", "train", 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, 0, 1, 0, "zv573", None),
            ("s", "train", 2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0, 1, 0, "ZV573", None)]
    r = sample_features(spark.createDataFrame(rows, READINGS_SCHEMA)).first()
    assert r["low_switch"] is None and r["device_type"] is None and r["forward_pump"] == 1


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.4588,), (0.45880000001,), (0.1,)], "b double")
    labels = [r[0] for r in df.select(sc.threshold_label(F.col("b"), 0.4588)).collect()]
    assert labels == [0, 1, 0]


def test_threshold_for_count_with_ties(spark):
    df = spark.createDataFrame([(0.9,), (0.5,), (0.5,), (0.1,)], "blend double")
    t = sc.threshold_for_count(df, "blend", 2, 4)
    assert t == 0.5
    assert df.where(F.col("blend") > t).count() == 1
    assert sc.threshold_for_count(df, "blend", 4, 4) is None


def test_missing_run_fails(spark):
    rows = [("gbt", 1, "test", "a", f, 0.5, None) for f in range(1, 6)]
    cur = spark.createDataFrame(rows, "family string, run int, split string, sample_file string, fold int, "
                                      "prob double, written_at timestamp")
    samples = spark.createDataFrame([("a",)], "sample_file string")
    with pytest.raises(sc.IncompleteRunsError):
        sc.test_family_scores(cur, samples)


def test_exact_auc_matches_pairs(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(300):
            p = rnd.choice([0.0, 0.25, 0.5, 0.75, 1.0]) if g == 0 else rnd.random()
            rows.append((g, p, int(rnd.random() < p * 0.8 + 0.1)))
    df = spark.createDataFrame(rows, "g int, prob double, label int")
    got = {r["g"]: r["auc"] for r in mt.auc(df, ["g"]).collect()}
    approx = {r["g"]: r["auc_estimate"] for r in mt.approx_auc(df, ["g"]).collect()}
    for g in range(3):
        pos = [p for gg, p, y in rows if gg == g and y == 1]
        neg = [p for gg, p, y in rows if gg == g and y == 0]
        brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        assert abs(got[g] - brute) < 1e-12
        assert abs(approx[g] - brute) <= 0.005


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(1, 0.3, 1), (1, 0.4, 1)], "g int, prob double, label int")
    assert mt.auc(df, ["g"]).first()["auc"] is None


def test_order_statistics_match_numpy(spark):
    rnd = np.random.default_rng(3)
    groups = {f"g{i}": rnd.normal(size=int(rnd.integers(1, 40))).round(2) for i in range(30)}
    groups["big"] = rnd.integers(0, 500, size=30000).astype(float)
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    n = F.col("n")
    st = order_statistics(df, ["g"], "v", {"a": F.floor((n + 1) / 2), "b": F.floor(n / 2) + 1})
    for r in st.collect():
        assert (r["a"] + r["b"]) / 2 == pytest.approx(float(np.median(groups[r["g"]])), abs=1e-12)


def test_global_row_number_is_dense_per_group(spark):
    rows = [(i % 3, f"k{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "grp int, key string").repartition(13)
    got = global_row_number(df, ["key"], ["grp"], "rn").toPandas()
    for grp, g in got.groupby("grp"):
        g = g.sort_values("key")
        assert g["rn"].tolist() == list(range(1, len(g) + 1))


def test_correlation_of_constant_columns_is_null(spark):
    rows = [(g, 0.1 * g + 0.3, float(i)) for g in range(200) for i in range(20)]
    frame = spark.createDataFrame(rows, "g int, x double, y double").repartition(16)
    assert frame.groupBy("g").agg(safe_corr(F.col("x"), F.col("y")).alias("c")).where("c is not null").count() == 0


def test_a_large_group_of_ties_is_counted_and_cut_into_ranges(spark):
    rows = spark.range(60000).select(F.lit("long").alias("g"), F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(30000).cast("double").alias("value"))
    ranked = ranked_values(rows.union(spark.createDataFrame([("short", 2.0), ("short", -0.0), ("short", 0.0)], rows.schema)), ["g"])
    got = ranked.orderBy("g", "value").collect()
    expected = sorted(i if i % 3 == 0 else 30000 for i in range(60000))
    assert sum(r.copies for r in got if r.g == "long") == 60000 and {r.n for r in got if r.g == "long"} == {60000}
    assert all(expected[r.through - 1] == r.value and expected[r.through - r.copies] == r.value for r in got if r.g == "long")
    assert [(r.value, r.copies, r.through) for r in got if r.g == "short"] == [(0.0, 2, 2), (2.0, 1, 3)]


def test_order_statistics_keep_groups_without_values(spark):
    frame = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0)], "g string, v double")
    got = {r.g: (r.n, r.mid) for r in order_statistics(frame, ["g"], "v", {"mid": F.floor((F.col("n") + 1) / 2)}).collect()}
    assert got == {"a": (0, None), "b": (1, 2.0)}


def test_a_missing_fold_stops_the_average(spark):
    runs = {"rf": (1,)}
    rows = [("s", "test", "rf", 1, fold, 0.5) for fold in range(1, 6)]
    columns = "sample_file string, split string, family string, run int, fold int, prob double"
    samples = spark.createDataFrame([("s",)], "sample_file string")
    assert sc.test_family_scores(spark.createDataFrame(rows, columns), samples, runs, ("rf",)).first().rf == 0.5
    with pytest.raises(sc.IncompleteRunsError):
        sc.test_family_scores(spark.createDataFrame(rows[1:], columns), samples, runs, ("rf",))


def test_kth_smallest_equals_sorting(spark):
    rng = random.Random(4)
    values = [rng.choice([0.25, 1e-300, -1e9, rng.random(), rng.random() / 1e12]) for _ in range(300)]
    table = spark.createDataFrame([(v,) for v in values + [None] * 5], "v double").cache()
    for k in (1, 2, 77, 150, 299, 300):
        assert kth_smallest(table, "v", k, buckets=8) == sorted(values)[k - 1]
    assert kth_smallest(table, "v", 301) is None and kth_smallest(table.where("v is null"), "v", 1) is None
