import tempfile

import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F
from pumpguard.operators import metrics as mt
from pumpguard.plans import training as tr
from pumpguard.plans.encodings import modelling_rows
from pumpguard.presets import RunSpec


def test_kfold_classifier_scores_every_row_once(spark, sf_dir):
    out = tr.kfold_any_classifier(spark, sf_dir).toPandas()
    val = out[out.split == "val"]
    test = out[out.split == "test"]
    from pumpguard.plans.ensemble import labelled_train_samples
    lab = labelled_train_samples(spark, sf_dir).toPandas()
    assert sorted(val.sample_file) == sorted(lab.sample_file)
    assert test.sample_file.is_unique and val.sample_file.is_unique
    assert ((out.prob >= 0) & (out.prob <= 1)).all()
    scored = spark.createDataFrame(val.merge(lab, on="sample_file")[["sample_file", "prob", "label"]])
    auc = mt.auc(scored.withColumn("g", F.lit(1)), ["g"]).first()["auc"]
    assert auc > 0.6


def test_kfold_takes_any_classifier(spark, tiny_dir):
    out = tr.kfold_any_classifier(spark, tiny_dir, make_estimator=lambda fold: DecisionTreeClassifier(maxDepth=2, seed=fold),
                                  family="tree", n_folds=3, seed=7).toPandas()
    assert set(out.family) == {"tree"} and set(out.split) == {"val", "test"}
    assert out.sample_file.is_unique and out.prob.between(0, 1).all()


def test_forest_family_on_tiny_data(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = tr.stored_rows(modelling_rows(spark, tiny_dir))
    fam = tr.run_family(rows, [RunSpec("rf", 1, 8888, 8888, {"num_trees": 20})], "onehot", {}, tr.forest)
    stored = tr.store_runs(spark, fam, f"{work}/scores")
    counts = {r["split"]: r["count"] for r in stored.groupBy("split").count().collect()}
    from pumpguard.plans.ensemble import labelled_train_samples
    from pumpguard.plans.ensemble import test_samples
    assert counts["val"] == labelled_train_samples(spark, tiny_dir).count()
    assert counts["test"] == 5 * test_samples(spark, tiny_dir).count()
    out = tr.run_outputs(stored)
    assert out.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0


def test_boosted_run_with_machine_ids_scores_every_sample(spark, tiny_dir):
    rows = tr.stored_rows(modelling_rows(spark, tiny_dir))
    spec = RunSpec("gbt_id", 1, 1997, 8888, {"max_depth": 2, "min_leaf_rows": 2})
    runs = tr.boosted_runs(rows, [(spec, "with_id")], max_rounds=3)
    scores = tr.score_writes(runs).groupBy("split").agg(F.count("*").alias("n"), F.count_distinct("sample_file").alias("samples"),
                                                       F.min("prob").alias("low"), F.max("prob").alias("high")).collect()
    by_split = {r["split"]: r for r in scores}
    n = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert by_split["val"]["n"] == by_split["val"]["samples"] == n["train"]
    assert by_split["test"]["n"] == 5 * n["test"] and by_split["test"]["samples"] == n["test"]
    assert all(0 <= r["low"] <= r["high"] <= 1 for r in scores)
    assert [m.stop_round for m in runs[0].folds] == [3] * 5
    assert len(runs[0].folds[0].features) == 34


def test_unknown_settings_are_rejected():
    with pytest.raises(TypeError):
        tr.boost_settings(RunSpec("gbt", 1, 0, 0, {"leaves": 3}))
    with pytest.raises(ValueError):
        tr.boost_settings(RunSpec("gbt", 1, 0, 0), row_sampling=1.5)


def _checked_outputs(spark, data_dir, out, runs):
    """Every run scores each labelled training and each test sample once."""
    from pumpguard.plans.ensemble import labelled_train_samples
    from pumpguard.plans.ensemble import test_samples
    want = {"val": sorted(r[0] for r in labelled_train_samples(spark, data_dir).select("sample_file").collect()),
            "test": sorted(r[0] for r in test_samples(spark, data_dir).select("sample_file").collect())}
    out = out.toPandas()
    assert set(out.family + out.run.astype(str)) == runs and out.prob.between(0, 1).all()
    for (_, _, split), part in out.groupby(["family", "run", "split"]):
        assert sorted(part.sample_file) == want[split]
    assert len(out) == len(runs) * sum(map(len, want.values()))


def test_boosted_presets_train_whole_runs(spark, tiny_dir):
    _checked_outputs(spark, tiny_dir, tr.train_gbt_runs(spark, tiny_dir), {f"gbt{k}" for k in range(1, 7)})
    _checked_outputs(spark, tiny_dir, tr.train_gbt_id_runs(spark, tiny_dir), {f"gbt_id{k}" for k in range(1, 7)})
    _checked_outputs(spark, tiny_dir, tr.kfold_depthwise_gbt(spark, tiny_dir), {"gbt_depthwise1"})


def test_readings_to_submission(spark, tiny_dir):
    from pumpguard.plans.ensemble import test_samples
    out = tr.raw_to_submission(spark, tiny_dir).collect()
    assert sorted(r.sample_file for r in out) == sorted(r[0] for r in test_samples(spark, tiny_dir).select("sample_file").collect())
    assert {r.label for r in out} <= {0, 1}
