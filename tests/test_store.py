import tempfile

import pytest
from pyspark.sql import functions as F
from pumpguard.operators import scores as sc
from pumpguard.plans import ensemble
from pumpguard.sources import tables


@pytest.mark.parametrize("damage,kind", [
    ("not (family = 'rf' and run = 2 and split = 'val' and sample_file = '{0}')", "1 missing"),
    ("not (family = 'gbt' and run = 1 and split = 'test' and fold = 3)", "wrong folds")])
def test_incomplete_runs_stop_the_ensemble(spark, tiny_dir, monkeypatch, damage, kind):
    scores = tables.run_scores(spark, tiny_dir)
    some = scores.where("split = 'val'").agg(F.min("sample_file")).first()[0]
    monkeypatch.setattr(tables, "run_scores", lambda *_: scores.where(damage.format(some)))
    with pytest.raises(sc.IncompleteRunsError, match=kind):
        ensemble.blend_submission(spark, tiny_dir)


def test_extra_samples_stop_the_ensemble(spark, tiny_dir, monkeypatch):
    scores = tables.run_scores(spark, tiny_dir)
    extra = scores.where("family = 'rf' and run = 1 and split = 'val'").limit(1).withColumn("sample_file", F.lit("unknown.csv"))
    latest = scores.where("family = 'rf' and run = 1").agg(F.max("written_at")).first()[0]
    monkeypatch.setattr(tables, "run_scores", lambda *_: scores.unionByName(extra.withColumn("written_at", F.lit(latest))))
    with pytest.raises(sc.IncompleteRunsError, match="1 extra"):
        ensemble.blend_submission(spark, tiny_dir)
