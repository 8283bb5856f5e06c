"""Encoding jobs: synthetic machine ids, stratified folds and the preset design matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.operators.encoding import feature_array, feature_sets, machine_ids as add_machine_ids
from pumpguard.operators.encoding import stratified_folds, with_indicators
from pumpguard.operators.features import attach_labels
from pumpguard.plans.common import CLEAN_READINGS_SQL, FEATURES_SQL, LABELS_SQL, features
from pumpguard.plans.ensemble import labelled_train_samples
from pumpguard.presets import KEY, SPLIT_SEEDS
from pumpguard.sources import tables


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training samples and all test samples, with features and label."""
    return attach_labels(features(spark, data_dir), tables.labels(spark, data_dir))


def encoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows with machine ids (fitted on both splits) and device indicators."""
    return with_indicators(add_machine_ids(modelling_rows(spark, data_dir)))


def machine_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: the machine key and its dense id over both splits in code-point order."""
    return add_machine_ids(modelling_rows(spark, data_dir)).select("split", KEY, "machine_key", "machine_id")


def machine_label_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine id: samples in train and test, positives and failure rate."""
    rows = add_machine_ids(modelling_rows(spark, data_dir))
    train = F.col("split") == "train"
    out = rows.groupBy("machine_id", "machine_key").agg(
        F.count_if(train).alias("train_samples"), F.count_if(~train).alias("test_samples"),
        F.count_if(train & (F.col("label") == 1)).alias("positives"))
    return out.withColumn("positive_rate", F.when(F.col("train_samples") > 0,
                                                  F.col("positives") / F.col("train_samples")))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four preset feature sets as one ARRAY<DOUBLE> per (feature_set, split, sample)."""
    rows = encoded_rows(spark, data_dir)
    sets = feature_sets()
    per_set = F.array(*[F.struct(F.lit(name).alias("feature_set"), feature_array(cols).alias("features"))
                        for name, cols in sets.items()])
    return rows.select("split", KEY, "label", F.inline(per_set)) \
        .select("feature_set", "split", KEY, "features", "label")


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five label-stratified folds of the labelled training samples for each preset split seed."""
    return stratified_folds(labelled_train_samples(spark, data_dir), SPLIT_SEEDS)


# Reference SQL (DuckDB) of the machine ids: Python-style shortest doubles, code-point ranks.
MACHINE_IDS_SQL = "WITH" + CLEAN_READINGS_SQL + "," + FEATURES_SQL + "," + LABELS_SQL + """,
rows AS (SELECT f.* FROM features f JOIN labels USING (sample_file) WHERE f.split = 'train'
         UNION ALL SELECT * FROM features WHERE split = 'test'),
k AS (SELECT split, sample_file,
             concat_ws('#', coalesce(CASE WHEN work_hours = floor(work_hours) AND abs(work_hours) < 1e15
                                          THEN CAST(CAST(work_hours AS BIGINT) AS VARCHAR) || '.0'
                                          ELSE CAST(work_hours AS VARCHAR) END, 'nan'),
                       coalesce(CAST(device_type AS VARCHAR), 'nan'), coalesce(CAST(low_switch AS VARCHAR), 'nan'),
                       coalesce(CAST(forward_pump AS VARCHAR), 'nan')) AS machine_key
      FROM rows)
SELECT split, sample_file, machine_key,
       CAST(dense_rank() OVER (ORDER BY machine_key) - 1 AS BIGINT) AS machine_id FROM k"""

MACHINE_LABEL_SPREAD_SQL = "WITH ids AS (" + MACHINE_IDS_SQL + """),
lab AS (SELECT DISTINCT sample_file, label FROM failure_labels)
SELECT machine_id, machine_key, count(*) FILTER (WHERE split = 'train') AS train_samples,
       count(*) FILTER (WHERE split = 'test') AS test_samples,
       count(*) FILTER (WHERE split = 'train' AND label = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE split = 'train') > 0
            THEN count(*) FILTER (WHERE split = 'train' AND label = 1) / count(*) FILTER (WHERE split = 'train')
       END AS positive_rate
FROM ids LEFT JOIN lab ON lab.sample_file = ids.sample_file AND ids.split = 'train'
GROUP BY machine_id, machine_key"""
