"""Training jobs: the preset boosted and forest runs, the depth-limited second trainer,
the early-stopping curves and the end-to-end job from readings to submission.

Scores are stored as the score writes of a run: one val row per labelled training
sample (fold = the fold model that scored it) and one test row per test sample and fold.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.models.boosted_trees import BoostSettings
from pumpguard.models.forests import Forests, grow_forests
from pumpguard.models.kfold import FoldResult, assemble, fit_fold, positive_prob, random_forest
from pumpguard.models.shared_boosting import Features, FoldModel, binned_table, boost, fit_features, fold_scores, with_bins
from pumpguard.models.stored import store_models
from pumpguard.operators import metrics as mt
from pumpguard.operators.encoding import feature_sets, machine_ids, stratified_folds, with_indicators
from pumpguard.plans.encodings import modelling_rows
from pumpguard.presets import (DEPTHWISE_FOLDS, DEPTHWISE_RUN, GBT_COMMON, GBT_ID_RUNS, GBT_RUNS, KEY, N_FOLDS,
                               REPORT_THRESHOLD, RF_RUNS, SUBMISSION_THRESHOLD, RunSpec)
from pumpguard.session import materialize, new_work_dir
from pumpguard.sources.predictions import publish_scores, read_current_store

log = logging.getLogger(__name__)

SCORE_COLUMNS = ["sample_file", "split", "family", "run", "prob"]
# Features whose values are unordered; all others are numbers.
CATEGORIES = ("device_type", "machine_id")
# Labelled samples whose forests grow in tasks.
FOREST_ROWS = 2_000_000


def _partitions(n_rows: int, rows_per_partition: int = 200_000) -> int:
    return max(1, n_rows // rows_per_partition + 1)


def stored_rows(feature_table: DataFrame) -> DataFrame:
    """The feature table with machine ids and device indicators, written once for all families."""
    return materialize(with_indicators(machine_ids(feature_table)), "encoded_rows")


def training_table(rows: DataFrame, cols: Sequence[str], categorical: dict[str, int]) -> DataFrame:
    """(sample_file, split, label, features) for labelled training and all test samples.

    Written and read back, so every fit reads a short lineage; sized to a partition per couple of
    hundred thousand samples.
    """
    table = assemble(rows.select(KEY, "split", "label", *cols), cols, categorical)
    return materialize(table.repartition(_partitions(rows.count())), "design")


@dataclass
class FamilyRun:
    """A trained run: its fold models, and (sample_file, split, fold, prob) of every score.

    A boosted run also has the ``samples`` as its models read them, and their ``features``. Forests that grew in tasks, one for each
    fold, are in ``forests`` instead of ``folds``.
    """

    spec: RunSpec
    folds: list[FoldModel | FoldResult]
    scores: DataFrame
    samples: DataFrame | None = None
    features: Features | None = None
    forests: Forests | None = None


def _fold_frame(train_all: DataFrame, seed: int, n_folds: int) -> DataFrame:
    labelled = train_all.select(KEY, "label")
    folds = stratified_folds(labelled, [seed], n_folds).select(KEY, "fold")
    # Binary label metadata: every fold model knows both classes, even if a fold lacks one.
    meta = {"ml_attr": {"type": "nominal", "name": "label", "num_vals": 2}}
    return train_all.join(folds, KEY).withColumn("label", F.col("label").cast("double").alias("label", metadata=meta))


def run_family(rows: DataFrame, runs: Sequence[RunSpec], feature_set: str | Sequence[str], categorical: dict[str, int],
               make_estimator: Callable[[RunSpec], Callable[[int], Estimator]], n_folds: int = N_FOLDS, parallelism: int = 8) -> list[FamilyRun]:
    """Fit every (run, fold) of a family concurrently; ``make_estimator`` gives a run's function from a fold to a classifier.

    ``feature_set`` is the name of a preset one, or a list of columns.
    """
    table = training_table(rows, feature_sets()[feature_set] if isinstance(feature_set, str) else feature_set, categorical)
    train_all = table.where(F.col("split") == "train")
    test = table.where(F.col("split") == "test").drop("split", "label")
    frames = {spec.run: materialize(_fold_frame(train_all, spec.split_seed, n_folds), "folds") for spec in runs}
    jobs = [(spec, f) for spec in runs for f in range(1, n_folds + 1)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        results = list(pool.map(lambda job: fit_fold(frames[job[0].run], test, job[1], make_estimator(job[0])), jobs))
    out = []
    for spec in runs:
        folds = [r for (s, _), r in zip(jobs, results) if s.run == spec.run]
        parts = [df.select(KEY, F.lit(split).alias("split"), "fold", "prob") for r in folds for split, df in (("val", r.val), ("test", r.test))]
        out.append(FamilyRun(spec, folds, reduce(DataFrame.unionByName, parts)))
    return out


def boost_settings(spec: RunSpec, **others) -> BoostSettings:
    """A run's boosting settings: the shared ones, then ``others``, then its own. An unknown one is an error."""
    return BoostSettings(**{**GBT_COMMON, **others, **spec.params, "seed": spec.model_seed})


def boosted_runs(rows: DataFrame, runs: Sequence[tuple[RunSpec, str]], n_folds: int = N_FOLDS, categories: Sequence[str] = CATEGORIES,
                 folds: DataFrame | None = None, **settings) -> list[FamilyRun]:
    """Boost all (run, feature set) pairs with early stopping, in jobs that they share.

    Runs with equal split seeds share their folds. ``folds`` (split_seed, sample_file, fold) replaces the label-stratified ones.
    """
    used = [c for c in dict.fromkeys(c for _, name in runs for c in feature_sets()[name])]
    numeric, categories = [c for c in used if c not in categories], [c for c in categories if c in used]
    seeds = list(dict.fromkeys(spec.split_seed for spec, _ in runs))
    train = rows.where(F.col("split") == "train")
    features = fit_features(train, numeric, categories)
    folds = stratified_folds(train.select(KEY, "label"), seeds, n_folds) if folds is None else folds
    table = binned_table(rows, features, folds, seeds)
    models = [FoldModel(spec.family, spec.run, fold, seeds.index(spec.split_seed), features.positions(feature_sets()[name]), boost_settings(spec, **settings))
              for spec, name in runs for fold in range(1, n_folds + 1)]
    boost(table, models, features)
    out = []
    for k, (spec, _) in enumerate(runs):
        own = models[k * n_folds:(k + 1) * n_folds]
        scores = fold_scores(table, own, len(categories))
        out.append(FamilyRun(spec, own, scores.withColumn("split", F.when(F.col("split") == "train", "val").otherwise("test")), table, features))
    return out


def forest(spec: RunSpec) -> Callable[[int], Estimator]:
    return random_forest(spec.params["num_trees"], spec.model_seed)


def forest_runs(rows: DataFrame, runs: Sequence[RunSpec], feature_set: str | Sequence[str] = "onehot", n_folds: int = N_FOLDS,
                task_rows: int = FOREST_ROWS) -> list[FamilyRun]:
    """Random forests of all runs and folds. Their trees grow in tasks; over more than ``task_rows`` labelled samples, MLlib grows them."""
    cols = feature_sets()[feature_set] if isinstance(feature_set, str) else feature_set
    train = rows.where("split = 'train'")
    if train.count() > task_rows:
        return run_family(rows, runs, cols, {}, forest, n_folds)
    seeds = list(dict.fromkeys(spec.split_seed for spec in runs))
    features = fit_features(train, cols, ())
    table = binned_table(rows, features, stratified_folds(train.select(KEY, "label"), seeds, n_folds), seeds)
    at = [seeds.index(spec.split_seed) for spec in runs]
    size, = {spec.params["num_trees"] for spec in runs}
    forests = grow_forests(table, features, list(zip(at, (spec.model_seed for spec in runs))), n_folds, size)
    held_out = F.array(*[k * n_folds + F.col("folds")[seed_at] - 1 for k, seed_at in enumerate(at)])
    by = F.when(F.col("split") == "train", held_out).otherwise(F.sequence(F.lit(0), F.lit(len(runs) * n_folds - 1)))
    scores = materialize(forests.scores(table.select(KEY, "split", "folds", "bins"), by), "forest_scores")
    split, fold = F.when(F.col("split") == "train", "val").otherwise("test").alias("split"), (F.col("forest") % n_folds + 1).alias("fold")
    return [FamilyRun(spec, [], scores.where(F.expr(f"forest div {n_folds} = {k}")).select(KEY, split, fold, "prob"),
                      forests=forests.part(k * n_folds, n_folds)) for k, spec in enumerate(runs)]


def score_by_fold(run: FamilyRun, table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The table with ``prob`` in place of the features ``cols``: each row is scored by the forest that did not train on its ``fold``."""
    kept = [c for c in table.columns if c not in cols]
    if run.forests:
        return run.forests.scores(with_bins(table, run.forests.features, kept), F.array(F.col("fold") - 1)).select(*kept, "prob")
    table = materialize(assemble(table, cols), "features_by_fold")
    return reduce(DataFrame.unionByName, (positive_prob(f.model.transform(table.where(F.col("fold") == f.fold))).select(*kept, "prob") for f in run.folds))


def score_writes(runs: list[FamilyRun]) -> DataFrame:
    """The runs' scores in the store layout (family, run, split, sample_file, fold, prob, written_at)."""
    written = datetime.now(timezone.utc).replace(tzinfo=None)
    parts = [r.scores.select(F.lit(r.spec.family).alias("family"), F.lit(r.spec.run).alias("run"), "split", KEY, F.col("fold").cast("int"),
                             F.col("prob").cast("double"), F.lit(written).cast("timestamp").alias("written_at")) for r in runs]
    return reduce(DataFrame.unionByName, parts)


def store_runs(spark: SparkSession, runs: list[FamilyRun], store: str) -> DataFrame:
    """Write the runs to the prediction store and return their current rows."""
    # Written first: publishing reads the scores more than once, and the models should score once.
    publish_scores(materialize(score_writes(runs), "run_scores"), store)
    return read_current_store(spark, store)


def run_outputs(stored: DataFrame) -> DataFrame:
    """Per run: val prob per training sample, test prob averaged over fold models."""
    return stored.groupBy("family", "run", "split", KEY).agg(F.avg("prob").alias("prob")).select(*SCORE_COLUMNS)


def report_oof_f1(spark: SparkSession, data_dir: str, stored: DataFrame) -> list:
    """Log (and return) each run's out-of-fold micro-F1 at 0.46."""
    from pumpguard.operators.features import distinct_labels
    from pumpguard.sources import tables

    val = stored.where(F.col("split") == "val").join(distinct_labels(tables.labels(spark, data_dir)), KEY)
    rows = val.groupBy("family", "run").agg(
        mt.micro_f1(F.col("label"), F.col("prob"), REPORT_THRESHOLD).alias("f1")).orderBy("family", "run").collect()
    for r in rows:
        log.info("%s run %d: out-of-fold micro-F1 at %.2f = %.6f", r["family"], r["run"], REPORT_THRESHOLD, r["f1"])
    return rows


def _finish(spark: SparkSession, data_dir: str, runs: list[FamilyRun], store: str | None) -> DataFrame:
    """Store the runs' scores, report their out-of-fold micro-F1, and return one score per run and sample."""
    stored = store_runs(spark, runs, store or f"{new_work_dir(spark, f'train_{runs[0].spec.family}')}/scores")
    report_oof_f1(spark, data_dir, stored)
    return run_outputs(stored)


def train_gbt_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Six five-fold boosted runs on the base features (device type categorical)."""
    rows = stored_rows(modelling_rows(spark, data_dir))
    return _finish(spark, data_dir, boosted_runs(rows, [(spec, "base") for spec in GBT_RUNS]), store)


def train_gbt_id_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Six five-fold boosted runs with the synthetic machine id, split as a category like the device type."""
    rows = stored_rows(modelling_rows(spark, data_dir))
    return _finish(spark, data_dir, boosted_runs(rows, [(spec, "with_id") for spec in GBT_ID_RUNS]), store)


def train_rf_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Three five-fold random forests of 250 trees on the one-hot device features."""
    rows = stored_rows(modelling_rows(spark, data_dir))
    return _finish(spark, data_dir, forest_runs(rows, RF_RUNS), store)


def kfold_depthwise_gbt(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The second boosting trainer (outside the blend): ten folds, device type as a number, scored by the rounds before the best one."""
    rows = stored_rows(modelling_rows(spark, data_dir))
    runs = boosted_runs(rows, [(DEPTHWISE_RUN, "base")], DEPTHWISE_FOLDS, categories=())
    return _finish(spark, data_dir, runs, store)


def store_warning_models(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train the five fold models of the first forest run and keep them at ``path``, for scoring in operation."""
    run = forest_runs(stored_rows(modelling_rows(spark, data_dir)), RF_RUNS[:1])[0]
    if run.forests:
        run.forests.store(path)
    else:
        store_models(spark, [f.model for f in run.folds], path)


def logistic_regression(_fold: int) -> Estimator:
    return LogisticRegression(maxIter=100, regParam=0.01)


def kfold_any_classifier(spark: SparkSession, data_dir: str, store: str | None = None,
                         make_estimator: Callable[[int], Estimator] = logistic_regression, family: str = "logreg",
                         n_folds: int = N_FOLDS, seed: int = 8888) -> DataFrame:
    """Any probabilistic MLlib classifier over seeded stratified folds; ``make_estimator`` returns that of a fold."""
    rows = stored_rows(modelling_rows(spark, data_dir))
    return _finish(spark, data_dir, run_family(rows, [RunSpec(family, 1, 0, seed)], "onehot", {}, lambda _: make_estimator, n_folds), store)


BOOSTED_RUNS = [(spec, "base") for spec in GBT_RUNS] + [(spec, "with_id") for spec in GBT_ID_RUNS]


def preset_runs(feature_table: DataFrame) -> list[FamilyRun]:
    """All fifteen preset runs; the forests train beside the boosted runs."""
    rows = stored_rows(feature_table)
    with ThreadPoolExecutor(max_workers=2) as pool:
        boosted = pool.submit(boosted_runs, rows, BOOSTED_RUNS)
        forests = pool.submit(forest_runs, rows, RF_RUNS)
        return boosted.result() + forests.result()


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boosted preset run and fold: metrics after every round and the round kept."""
    runs = boosted_runs(stored_rows(modelling_rows(spark, data_dir)), BOOSTED_RUNS)
    rows = [(m.family, m.run, m.fold, c["round"], c["train_auc"], c["valid_auc"], c["valid_f1"], m.best_round)
            for r in runs for m in r.folds for c in m.curve]
    return spark.createDataFrame(rows, "family string, run int, fold int, round int, train_auc double, "
                                       "valid_auc double, valid_f1 double, best_round int")


def raw_to_submission(spark: SparkSession, data_dir: str, threshold: float | None = SUBMISSION_THRESHOLD,
                      target_positives: int | None = None) -> DataFrame:
    """Readings and labels to features, fifteen runs, blend, threshold and exported submission."""
    from pumpguard.operators import scores as sc
    from pumpguard.plans.ensemble import _export, test_samples
    from pumpguard.plans.features import build_feature_tables

    work = new_work_dir(spark, "raw_to_submission")
    table = build_feature_tables(spark, data_dir, f"{work}/features")
    store = f"{work}/scores"
    stored = store_runs(spark, preset_runs(table), store)
    report_oof_f1(spark, data_dir, stored)
    blended = sc.test_family_scores(stored, test_samples(spark, data_dir)).select(KEY, sc.blend().alias("blend"))
    if target_positives is not None:
        blended = materialize(blended, "blended_scores")
        total = blended.count()
        threshold = sc.threshold_for_count(blended, "blend", target_positives, total)
    sub = blended.select(KEY, sc.threshold_label(F.col("blend"), F.lit(threshold).cast("double")).alias("label"))
    return _export(sub, spark, "raw_to_submission", f"{work}/submission")
