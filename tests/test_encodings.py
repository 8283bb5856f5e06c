import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pumpguard.functions.encoding import double_text
from pumpguard.operators.encoding import feature_sets, stratified_folds
from pumpguard.plans import encodings as enc
from tests.oracle import assert_same, duck


def _py_text(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return "nan"
    r = repr(float(x))
    if "e" in r or "E" in r:
        from decimal import Decimal
        d = format(Decimal(r), "f")
        return d if "." in d else d + ".0"
    return r


def test_double_text_is_shortest_round_trip(spark, sf_dir):
    hand = [0.0, -0.0, 1.0, 12.5, 3879.0, 0.1, 1e-05, 1.5e-7, 123456789.0, 1e16, 2.5e22, -3.25, 0.001,
            1e7, 9999999.0, 65535.0, 1 / 3, None, float("nan")]
    data = [r[0] for r in pd.read_parquet(f"{sf_dir}/pump_readings.parquet", columns=["work_hours"])
            .drop_duplicates().itertuples(index=False)]
    values = hand + data
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text("x")).collect()]
    expected = [_py_text(v) for v in values]
    bad = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
    assert not bad, bad[:10]


def test_machine_ids_match_sql(spark, sf_dir):
    assert_same(enc.machine_ids(spark, sf_dir), duck(sf_dir, enc.MACHINE_IDS_SQL), ["split", "sample_file"])


def test_machine_label_spread_match_sql(spark, sf_dir):
    assert_same(enc.machine_label_spread(spark, sf_dir), duck(sf_dir, enc.MACHINE_LABEL_SPREAD_SQL), ["machine_id"])


def test_machine_key_keeps_missing_parts_apart(spark):
    rows = [("a", 1.0, None, 0, 1), ("b", 1.0, 0, None, 1), ("c", 10.0, 0, 0, 1), ("d", 9.0, 0, 0, 1),
            ("e", 9.0, 0, 0, 1)]
    df = spark.createDataFrame(rows, "sample_file string, work_hours double, device_type int, "
                                     "low_switch int, forward_pump int")
    from pumpguard.operators.encoding import machine_ids
    got = {r["sample_file"]: (r["machine_key"], r["machine_id"]) for r in machine_ids(df).collect()}
    assert got["a"][0] == "1.0#nan#0#1" and got["b"][0] == "1.0#0#nan#1"
    keys = sorted({k for k, _ in got.values()})
    assert {k: i for i, k in enumerate(keys)} == {k: i for k, i in got.values()}
    assert got["d"][1] == got["e"][1]


def test_stratified_folds_laws(spark):
    rows = [(f"s{i:02d}", 1 if i < 7 else 0) for i in range(20)]
    df = spark.createDataFrame(rows, "sample_file string, label int")
    a = stratified_folds(df, [1, 2], 5).toPandas()
    b = stratified_folds(df.repartition(7).orderBy(F.rand(3)), [1, 2], 5).toPandas()
    key = ["split_seed", "sample_file"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    for (seed, label), g in a.groupby(["split_seed", "label"]):
        sizes = g["fold"].value_counts().reindex(range(1, 6), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    s1 = a[a.split_seed == 1].set_index("sample_file")["fold"]
    s2 = a[a.split_seed == 2].set_index("sample_file")["fold"]
    assert not s1.sort_index().equals(s2.sort_index())


def test_design_matrix_matches_features(spark, sf_dir):
    dm = enc.design_matrix(spark, sf_dir).toPandas()
    rows = enc.encoded_rows(spark, sf_dir).toPandas().set_index(["split", "sample_file"])
    sets = feature_sets()
    assert {k: len(v) for k, v in sets.items()} == {"base": 33, "with_id": 34, "onehot": 39, "onehot_id": 40}
    assert len(dm) == 4 * len(rows)
    for r in dm.sample(200, random_state=1).itertuples():
        src = rows.loc[(r.split, r.sample_file)]
        want = [None if pd.isna(src[c]) else float(src[c]) for c in sets[r.feature_set]]
        got = [None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in r.features]
        assert got == pytest.approx(want, nan_ok=True) or got == want
