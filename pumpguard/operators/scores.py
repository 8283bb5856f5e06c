"""Stored model scores: latest writes, fold and run averages, family blend and thresholds.

The score store holds one row per (family, run, split, sample_file, fold). A run may be
written several times; only its latest write is current. Every average is keyed by the
sample, never by position, and averaging fails loudly when a run lacks a sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpguard.operators.ranking import kth_smallest
from pumpguard.presets import FAMILY_RUNS, FAMILY_WEIGHTS, KEY, N_FOLDS

SCORE_KEY = ["family", "run", "split", KEY, "fold"]


def stable_mean(col: str) -> Column:
    """Aggregate: mean summed in ascending value order, so it never depends on row arrival.

    Equal sets of scores then give bit-identical means, which keeps ties (and AUC) exact.
    Used for averages over a bounded number of runs or folds per sample.
    """
    vals = F.array_sort(F.collect_list(F.col(col)))
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total / F.size(vals))


class IncompleteRunsError(ValueError):
    """A run lacks scores for samples it should cover."""


def current_scores(scores: DataFrame) -> DataFrame:
    """Rows of each (family, run)'s latest write, exact repeats counted once.

    The latest-write table has one row per (family, run), so broadcasting it is bounded
    by the number of training runs, not by the data.
    """
    latest = scores.groupBy("family", "run").agg(F.max("written_at").alias("written_at"))
    cur = scores.join(F.broadcast(latest), ["family", "run", "written_at"])
    return cur.dropDuplicates(SCORE_KEY)


def preset_runs_only(scores: DataFrame, family_runs: Mapping[str, Sequence[int]] = FAMILY_RUNS) -> DataFrame:
    cond = F.lit(False)
    for fam, runs in family_runs.items():
        cond = cond | ((F.col("family") == fam) & F.col("run").isin(list(runs)))
    return scores.where(cond)


def fold_average(cur: DataFrame) -> DataFrame:
    """Test scores: per (family, run, sample) the mean over fold models and the fold count."""
    return cur.where(F.col("split") == "test").groupBy("family", "run", KEY).agg(
        F.count_distinct("fold").alias("folds"), stable_mean("prob").alias("prob"))


def run_scores_per_sample(cur: DataFrame) -> DataFrame:
    """One score per (split, family, run, sample): the val prob, or the test fold mean."""
    return cur.groupBy("split", "family", "run", KEY).agg(stable_mean("prob").alias("prob"))


def seed_average(per_run: DataFrame, family_runs: Mapping[str, Sequence[int]] = FAMILY_RUNS,
                 check: bool = True) -> DataFrame:
    """Per (split, family, sample): mean over the family's runs; fails if a run is missing."""
    per_run = preset_runs_only(per_run, family_runs)
    avg = per_run.groupBy("split", "family", KEY).agg(
        F.count_distinct("run").alias("runs"), stable_mean("prob").alias("prob"))
    if check:
        need = F.create_map(*[x for fam, runs in family_runs.items() for x in (F.lit(fam), F.lit(len(runs)))])
        short = avg.where(F.col("runs") < F.element_at(need, F.col("family"))).count()
        if short:
            raise IncompleteRunsError(f"{short} (split, family, sample) rows lack a score from some run")
    return avg


def family_matrix(family_scores: DataFrame, families: Sequence[str] = tuple(FAMILY_WEIGHTS)) -> DataFrame:
    """Families side by side per sample, matched by key."""
    return family_scores.groupBy(KEY).pivot("family", list(families)).agg(F.first("prob"))


def check_test_coverage(test_samples: DataFrame, fold_avg: DataFrame,
                        family_runs: Mapping[str, Sequence[int]] = FAMILY_RUNS) -> None:
    """Fail unless every test sample has a score from every fold model of every preset run."""
    n_runs = sum(len(r) for r in family_runs.values())
    have = preset_runs_only(fold_avg, family_runs).where(F.col("folds") >= N_FOLDS).groupBy(KEY).agg(
        F.count_distinct("family", "run").alias("_runs"))
    short = test_samples.join(have, KEY, "left").where(F.coalesce(F.col("_runs"), F.lit(0)) < n_runs).count()
    if short:
        raise IncompleteRunsError(f"{short} test samples lack a fold's score from at least one of {n_runs} runs")


def test_family_scores(cur: DataFrame, test_samples: DataFrame,
                       family_runs: Mapping[str, Sequence[int]] = FAMILY_RUNS,
                       families: Sequence[str] = tuple(FAMILY_WEIGHTS), check: bool = True) -> DataFrame:
    """(sample_file, one column per family) for every test sample; ``check`` their coverage unless that is done."""
    fa = fold_average(cur)
    if check:
        check_test_coverage(test_samples, fa, family_runs)
    fam = seed_average(fa.withColumn("split", F.lit("test")), family_runs, check=False)
    return test_samples.join(family_matrix(fam, families), KEY, "left")


def blend(weights: Mapping[str, float] = FAMILY_WEIGHTS) -> Column:
    """Weighted sum of the family columns."""
    expr = None
    for fam, w in weights.items():
        term = F.lit(w) * F.col(fam)
        expr = term if expr is None else expr + term
    return expr


def threshold_label(score: Column, threshold: float | Column) -> Column:
    """1 when the score is strictly above the threshold, else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(t.isNull(), F.lit(1)).otherwise((score > t).cast("int"))


def target_positives(test_count: int, target: int, target_total: int) -> int:
    """The wanted positive count scaled to this test set: floor(target * T / total)."""
    return (target * test_count) // target_total


def threshold_for_count(scored: DataFrame, score_col: str, n_positive: int, total: int) -> float | None:
    """The (N+1)-th largest score, so that at most N rows are strictly above it.

    That is the (T - N)-th smallest of the T scores. None when N >= T. ``scored`` is read several times, so it should be a stored table.
    """
    return None if n_positive >= total else kth_smallest(scored, score_col, total - n_positive)


def run_completeness(cur: DataFrame, val_expected: DataFrame, test_expected: DataFrame,
                     family_runs: Mapping[str, Sequence[int]] = FAMILY_RUNS) -> DataFrame:
    """Per preset (family, run, split): latest write, expected, covered, missing, extra, bad folds.

    A covered val sample must have exactly one row; a covered test sample exactly folds 1
    to 5 once each.
    """
    spark = cur.sparkSession
    grid = spark.createDataFrame(
        [(fam, run, split) for fam, runs in family_runs.items() for run in runs for split in ("val", "test")],
        "family string, run int, split string")
    expected = (val_expected.select(KEY).withColumn("split", F.lit("val"))
                .unionByName(test_expected.select(KEY).withColumn("split", F.lit("test"))))
    per = preset_runs_only(cur, family_runs).groupBy("family", "run", "split", KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("fold").alias("_folds"),
        F.min("fold").alias("_min"), F.max("fold").alias("_max"))
    good = F.when(F.col("split") == "val", F.col("_rows") == 1).otherwise(
        (F.col("_rows") == 5) & (F.col("_folds") == 5) & (F.col("_min") == 1) & (F.col("_max") == 5))
    tagged = per.join(expected.withColumn("_exp", F.lit(True)), ["split", KEY], "left")
    exp = F.col("_exp").isNotNull()
    cover = tagged.groupBy("family", "run", "split").agg(
        F.count_if(exp).alias("covered"), F.count_if(~exp).alias("extra"),
        F.count_if(exp & ~good).alias("bad_folds"))
    totals = expected.groupBy("split").agg(F.count(F.lit(1)).alias("expected"))
    written = cur.groupBy("family", "run").agg(F.max("written_at").alias("written_at"))
    out = (grid.join(written, ["family", "run"], "left").join(totals, "split", "left")
           .join(cover, ["family", "run", "split"], "left"))
    z = F.lit(0).cast("bigint")
    out = out.select("family", "run", "split", "written_at",
                     F.coalesce("expected", z).alias("expected"), F.coalesce("covered", z).alias("covered"),
                     F.coalesce("extra", z).alias("extra"), F.coalesce("bad_folds", z).alias("bad_folds"))
    out = out.withColumn("missing", F.col("expected") - F.col("covered"))
    complete = (F.col("missing") == 0) & (F.col("extra") == 0) & (F.col("bad_folds") == 0)
    return out.select("family", "run", "split", "written_at", "expected", "covered", "missing", "extra",
                      "bad_folds", complete.alias("complete"))


def check_complete(coverage: DataFrame) -> None:
    """Fail if ``run_completeness`` found a run without exactly the expected samples and folds."""
    # Two rows for each run at most.
    short = coverage.where(~F.col("complete")).orderBy("family", "run", "split").collect()
    if short:
        listed = "; ".join(f"{r.family} {r.run} {r.split}: {r.missing} missing, {r.extra} extra, {r.bad_folds} with wrong folds" for r in short)
        raise IncompleteRunsError(f"incomplete runs: {listed}")
