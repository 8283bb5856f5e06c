import numpy as np
import pytest
from pumpguard.operators.encoding import feature_sets
from pumpguard.plans.encodings import modelling_rows
from pumpguard.plans.training import forest_runs, score_by_fold, stored_rows
from pumpguard.presets import RunSpec


def made_up(n, width=4, seed=3):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 40, (n, width)).astype(np.uint8)
    return bins, ((bins[:, 0] > 20) ^ (rng.random(n) < 0.2)).astype(int)


def test_runs_grow_in_tasks_and_large_ones_by_mllib(spark, tiny_dir):
    rows = stored_rows(modelling_rows(spark, tiny_dir))
    specs = [RunSpec("rf", k, k, 8888 + k, {"num_trees": 4}) for k in (1, 2)]
    n = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    for run in [*forest_runs(rows, specs), *forest_runs(rows, specs[:1], n_folds=5, task_rows=0)]:
        scored = {(r.split, r.sample_file, r.fold): r.prob for r in run.scores.collect()}
        assert len(scored) == run.scores.count() == n["train"] + 5 * n["test"] and all(0 <= p <= 1 for p in scored.values())
        held_out = run.scores.where("split = 'val'").join(rows, "sample_file").select("sample_file", "fold", *feature_sets()["onehot"])
        again = {r.sample_file: r.prob for r in score_by_fold(run, held_out, feature_sets()["onehot"]).collect()}
        assert again == {sample: p for (split, sample, _), p in scored.items() if split == "val"}
