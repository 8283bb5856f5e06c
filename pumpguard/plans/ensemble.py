"""Ensemble jobs over the score store: publish, check, average, blend, threshold, export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.functions.stats import safe_corr
from pumpguard.operators import scores as sc
from pumpguard.operators.features import distinct_labels
from pumpguard.presets import (FAMILY_WEIGHTS, KEY, SUBMISSION_THRESHOLD, TARGET_POSITIVES,
                               TARGET_TEST_SAMPLES)
from pumpguard.session import materialize, new_work_dir
from pumpguard.sources import tables
from pumpguard.sources.predictions import publish_scores, read_current_store
from pumpguard.sources.sinks import write_csv

log = logging.getLogger(__name__)

FAMILIES = tuple(FAMILY_WEIGHTS)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.current_scores(tables.run_scores(spark, data_dir))


def test_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test samples of the landed readings."""
    return tables.readings(spark, data_dir).where(F.col("split") == "test").select(KEY).distinct()


def labelled_train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training samples that have a label."""
    train = tables.readings(spark, data_dir).where(F.col("split") == "train").select(KEY).distinct()
    return train.join(distinct_labels(tables.labels(spark, data_dir)), KEY)


def publish_run_scores(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply the score writes to a store partitioned by family, run and split; read it back."""
    path = store or new_work_dir(spark, "prediction_store")
    publish_scores(tables.run_scores(spark, data_dir), path)
    return read_current_store(spark, path)


def run_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of every preset run's latest write: expected, covered, missing, extra, bad folds."""
    return sc.run_completeness(_current(spark, data_dir), labelled_train_samples(spark, data_dir).select(KEY),
                               test_samples(spark, data_dir))


def fold_average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's fold-model test scores averaged per sample."""
    return sc.fold_average(_current(spark, data_dir))


def seed_average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's runs averaged per sample, for val and test; fails if a run is missing."""
    return sc.seed_average(sc.run_scores_per_sample(_current(spark, data_dir)))


def family_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of the three families side by side, keyed by sample; fails if any run is incomplete."""
    sc.check_complete(run_completeness_check(spark, data_dir))
    return sc.test_family_scores(_current(spark, data_dir), test_samples(spark, data_dir), check=False)


def blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset-weighted blend of the family scores per test sample."""
    return family_score_matrix(spark, data_dir).select(KEY, sc.blend().alias("blend"))


def family_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of families over the test samples."""
    m = family_score_matrix(spark, data_dir)
    pairs = [(a, b) for a in FAMILIES for b in FAMILIES]
    agg = m.agg(*[safe_corr(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs])
    rows = F.array(*[F.struct(F.lit(a).alias("family_a"), F.lit(b).alias("family_b"),
                              F.col(f"`{a}|{b}`").alias("corr")) for a, b in pairs])
    return agg.select(F.inline(rows))


AGREEMENT_PAIRS = (("gbt", "rf"), ("gbt", "gbt_id"), ("gbt_id", "rf"))


def family_agreement_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts of test samples per binned score cell for each pair of families."""
    m = family_score_matrix(spark, data_dir)

    def b(c):
        return F.least(F.floor(F.col(c) * bins), F.lit(bins - 1)).cast("int")

    cells = F.array(*[F.struct(F.lit(x).alias("x_family"), F.lit(y).alias("y_family"),
                               b(x).alias("x_bin"), b(y).alias("y_bin")) for x, y in AGREEMENT_PAIRS])
    return m.select(F.inline(cells)).groupBy("x_family", "y_family", "x_bin", "y_bin") \
        .agg(F.count(F.lit(1)).alias("samples"))


def _submission(spark: SparkSession, data_dir: str, threshold: float | None = SUBMISSION_THRESHOLD) -> DataFrame:
    blended = blended_scores(spark, data_dir)
    return blended.select(KEY, sc.threshold_label(F.col("blend"), F.lit(threshold)).alias("label"))


def predicted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test samples per predicted label of the preset submission, most frequent first."""
    return _submission(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("samples")) \
        .orderBy(F.desc("samples"), "label")


def _export(sub: DataFrame, spark: SparkSession, job: str, out_dir: str | None) -> DataFrame:
    path = out_dir or new_work_dir(spark, job)
    write_csv(sub, path)
    exported = spark.read.schema(tables.SUBMISSION_SCHEMA).option("header", True).option("escape", '"').csv(path)
    for r in exported.groupBy("label").count().collect():
        log.info("%s: label %s on %s samples", job, r["label"], r["count"])
    return exported


def blend_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average folds and runs, blend, threshold at 0.4588, export a headed CSV."""
    return _export(_submission(spark, data_dir), spark, "submission", out_dir)


def compare_prior_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels changed and keys unmatched between the new submission and the prior one."""
    new = _submission(spark, data_dir).select(KEY, F.col("label").alias("_new"))
    old = tables.prior_submission(spark, data_dir).select(KEY, F.col("label").alias("_old"))
    j = new.join(old, KEY, "full_outer")
    n, o = F.col("_new"), F.col("_old")
    both = n.isNotNull() & o.isNotNull()
    return j.agg(F.count_if(both).alias("both"), F.count_if(both & (n != o)).alias("changed"),
                 F.count_if(o.isNull()).alias("only_new"), F.count_if(n.isNull()).alias("only_prior"))


def _count_threshold(spark: SparkSession, data_dir: str):
    blended = materialize(blended_scores(spark, data_dir), "blended_scores")
    total = blended.count()
    target = sc.target_positives(total, TARGET_POSITIVES, TARGET_TEST_SAMPLES)
    return blended, total, target, sc.threshold_for_count(blended, "blend", target, total)


def threshold_for_positive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (N+1)-th largest blend, N scaled from 23,900 of 52,250, and the positives it gives."""
    blended, total, target, thr = _count_threshold(spark, data_dir)
    return blended.agg(
        F.lit(total).cast("bigint").alias("test_samples"), F.lit(target).cast("bigint").alias("target"),
        F.lit(thr).cast("double").alias("threshold"),
        F.sum(sc.threshold_label(F.col("blend"), F.lit(thr).cast("double"))).cast("bigint").alias("positives"))


def count_targeted_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The submission thresholded to yield the target count of positives, exported as CSV."""
    blended, _, _, thr = _count_threshold(spark, data_dir)
    sub = blended.select(KEY, sc.threshold_label(F.col("blend"), F.lit(thr).cast("double")).alias("label"))
    return _export(sub, spark, "count_targeted_submission", out_dir)


def approx_threshold_for_positive_count(spark: SparkSession, data_dir: str, accuracy: int = 100000) -> DataFrame:
    """A sketch quantile of the blend giving about the target count of positives."""
    blended = materialize(blended_scores(spark, data_dir), "blended_scores")
    total = blended.count()
    target = sc.target_positives(total, TARGET_POSITIVES, TARGET_TEST_SAMPLES)
    frac = 1.0 - target / total if total else 0.5
    thr = blended.agg(F.percentile_approx("blend", frac, accuracy)).first()[0]
    return blended.agg(
        F.lit(total).cast("bigint").alias("test_samples"), F.lit(target).cast("bigint").alias("target"),
        F.lit(thr).cast("double").alias("threshold"),
        F.count_if(F.col("blend") > F.lit(thr)).alias("positives"))


# Reference SQL (DuckDB) of the score store views used by the ensemble jobs.
SCORES_SQL = """
cur AS (
  SELECT DISTINCT s.family, s.run, s.split, s.sample_file, s.fold, s.prob + 0.0 AS prob, s.written_at
  FROM run_scores s JOIN (SELECT family, run, max(written_at) AS w FROM run_scores GROUP BY ALL) l
    ON s.family = l.family AND s.run = l.run AND s.written_at = l.w),
preset AS (SELECT * FROM cur WHERE (family IN ('gbt', 'gbt_id') AND run BETWEEN 1 AND 6)
                                OR (family = 'rf' AND run BETWEEN 1 AND 3)),
ts AS (SELECT DISTINCT sample_file FROM pump_readings WHERE split = 'test'),
fa AS (SELECT family, run, sample_file, count(DISTINCT fold) AS folds,
              list_sum(list_sort(list(prob))) / count(*) AS prob
       FROM cur WHERE split = 'test' GROUP BY ALL),
fam AS (SELECT family, sample_file, list_sum(list_sort(list(prob))) / count(*) AS prob FROM fa
        WHERE (family IN ('gbt', 'gbt_id') AND run BETWEEN 1 AND 6) OR (family = 'rf' AND run BETWEEN 1 AND 3)
        GROUP BY ALL),
matrix AS (SELECT ts.sample_file, g.prob AS gbt, gi.prob AS gbt_id, r.prob AS rf FROM ts
           LEFT JOIN fam g ON g.sample_file = ts.sample_file AND g.family = 'gbt'
           LEFT JOIN fam gi ON gi.sample_file = ts.sample_file AND gi.family = 'gbt_id'
           LEFT JOIN fam r ON r.sample_file = ts.sample_file AND r.family = 'rf'),
blended AS (SELECT sample_file, 0.45 * gbt + 0.15 * gbt_id + 0.40 * rf AS blend FROM matrix),
sub AS (SELECT sample_file, CAST(blend > 0.4588 AS INTEGER) AS label FROM blended)"""

FOLD_AVERAGE_SCORES_SQL = "WITH" + SCORES_SQL + "\nSELECT * FROM fa"
SEED_AVERAGE_SCORES_SQL = "WITH" + SCORES_SQL + """,
pr AS (SELECT split, family, run, sample_file, list_sum(list_sort(list(prob))) / count(*) AS prob
       FROM preset GROUP BY ALL)
SELECT split, family, sample_file, count(DISTINCT run) AS runs, list_sum(list_sort(list(prob))) / count(*) AS prob
FROM pr GROUP BY ALL"""
FAMILY_SCORE_MATRIX_SQL = "WITH" + SCORES_SQL + "\nSELECT * FROM matrix"
BLENDED_SCORES_SQL = "WITH" + SCORES_SQL + "\nSELECT * FROM blended"
BLEND_SUBMISSION_SQL = "WITH" + SCORES_SQL + "\nSELECT * FROM sub"
PREDICTED_LABEL_COUNTS_SQL = "WITH" + SCORES_SQL + "\nSELECT label, count(*) AS samples FROM sub GROUP BY label"
COMPARE_PRIOR_SUBMISSION_SQL = "WITH" + SCORES_SQL + """
SELECT count(*) FILTER (WHERE s.sample_file IS NOT NULL AND p.sample_file IS NOT NULL) AS both,
       count(*) FILTER (WHERE s.sample_file IS NOT NULL AND p.sample_file IS NOT NULL AND s.label <> p.label) AS changed,
       count(*) FILTER (WHERE p.sample_file IS NULL) AS only_new,
       count(*) FILTER (WHERE s.sample_file IS NULL) AS only_prior
FROM sub s FULL OUTER JOIN prior_submission p ON s.sample_file = p.sample_file"""
FAMILY_CORRELATION_SQL = "WITH" + SCORES_SQL + """,
fams AS (SELECT * FROM (VALUES ('gbt'), ('gbt_id'), ('rf')) t(f)),
long AS (SELECT sample_file, 'gbt' AS f, gbt AS v FROM matrix UNION ALL SELECT sample_file, 'gbt_id', gbt_id FROM matrix
         UNION ALL SELECT sample_file, 'rf', rf FROM matrix)
SELECT a.f AS family_a, b.f AS family_b,
       CASE WHEN var_pop(a.v) = 0 OR var_pop(b.v) = 0 THEN NULL ELSE corr(a.v, b.v) END AS corr
FROM long a JOIN long b ON a.sample_file = b.sample_file GROUP BY ALL"""
FAMILY_AGREEMENT_GRID_SQL = "WITH" + SCORES_SQL + """,
cells AS (SELECT 'gbt' AS x_family, 'rf' AS y_family, gbt AS x, rf AS y FROM matrix
          UNION ALL SELECT 'gbt', 'gbt_id', gbt, gbt_id FROM matrix
          UNION ALL SELECT 'gbt_id', 'rf', gbt_id, rf FROM matrix)
SELECT x_family, y_family, CAST(least(floor(20 * x), 19) AS INTEGER) AS x_bin,
       CAST(least(floor(20 * y), 19) AS INTEGER) AS y_bin, count(*) AS samples
FROM cells GROUP BY ALL"""
THRESHOLD_FOR_POSITIVE_COUNT_SQL = "WITH" + SCORES_SQL + """,
t AS (SELECT count(*) AS T, CAST(floor(23900 * count(*) / 52250) AS BIGINT) AS N FROM blended),
r AS (SELECT blend, row_number() OVER (ORDER BY blend DESC) AS k FROM blended),
th AS (SELECT (SELECT blend FROM r WHERE k = t.N + 1) AS threshold FROM t)
SELECT t.T AS test_samples, t.N AS target, th.threshold,
       CASE WHEN th.threshold IS NULL THEN t.T
            ELSE (SELECT count(*) FROM blended WHERE blend > th.threshold) END AS positives
FROM t, th"""
COUNT_TARGETED_SUBMISSION_SQL = "WITH" + SCORES_SQL + """,
t AS (SELECT CAST(floor(23900 * count(*) / 52250) AS BIGINT) AS N FROM blended),
r AS (SELECT blend, row_number() OVER (ORDER BY blend DESC) AS k FROM blended),
th AS (SELECT (SELECT blend FROM r WHERE k = t.N + 1) AS threshold FROM t)
SELECT sample_file, CAST(CASE WHEN th.threshold IS NULL THEN TRUE ELSE blend > th.threshold END AS INTEGER) AS label
FROM blended, th"""
RUN_COMPLETENESS_CHECK_SQL = "WITH" + SCORES_SQL + """,
grid AS (SELECT f AS family, r AS run, s AS split FROM (VALUES ('gbt'), ('gbt_id')) a(f), range(1, 7) b(r),
           (VALUES ('val'), ('test')) c(s)
         UNION ALL SELECT 'rf', r, s FROM range(1, 4) b(r), (VALUES ('val'), ('test')) c(s)),
expected AS (SELECT DISTINCT 'val' AS split, p.sample_file FROM pump_readings p
               JOIN failure_labels l ON l.sample_file = p.sample_file WHERE p.split = 'train'
             UNION ALL SELECT 'test', sample_file FROM ts),
per AS (SELECT family, run, split, sample_file, count(*) AS n, count(DISTINCT fold) AS nf, min(fold) AS lo,
               max(fold) AS hi FROM preset GROUP BY ALL),
cov AS (SELECT per.family, per.run, per.split,
               count(*) FILTER (WHERE e.sample_file IS NOT NULL) AS covered,
               count(*) FILTER (WHERE e.sample_file IS NULL) AS extra,
               count(*) FILTER (WHERE e.sample_file IS NOT NULL AND NOT (CASE WHEN per.split = 'val' THEN n = 1
                                ELSE n = 5 AND nf = 5 AND lo = 1 AND hi = 5 END)) AS bad_folds
        FROM per LEFT JOIN expected e ON e.split = per.split AND e.sample_file = per.sample_file GROUP BY ALL),
w AS (SELECT family, run, max(written_at) AS written_at FROM cur GROUP BY ALL),
tot AS (SELECT split, count(*) AS expected FROM expected GROUP BY split)
SELECT g.family, CAST(g.run AS INTEGER) AS run, g.split, w.written_at, coalesce(tot.expected, 0) AS expected,
       coalesce(covered, 0) AS covered, coalesce(tot.expected, 0) - coalesce(covered, 0) AS missing,
       coalesce(extra, 0) AS extra, coalesce(bad_folds, 0) AS bad_folds,
       coalesce(tot.expected, 0) - coalesce(covered, 0) = 0 AND coalesce(extra, 0) = 0
         AND coalesce(bad_folds, 0) = 0 AS complete
FROM grid g LEFT JOIN w USING (family, run) LEFT JOIN tot USING (split) LEFT JOIN cov USING (family, run, split)"""
PUBLISH_RUN_SCORES_SQL = "WITH" + SCORES_SQL + """
SELECT family, run, split, sample_file, fold, prob, written_at FROM cur"""
