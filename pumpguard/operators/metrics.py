"""Binary-classification metrics as grouped aggregates: micro-F1 and ROC AUC.

AUC is the chance that a random positive outscores a random negative, ties counting one
half. It is computed from per-score class counts: scores fall into fine equal-width
buckets; negatives below a score are the negatives of earlier buckets (a running sum
over at most ``BUCKETS`` rows per group) plus those earlier in the same bucket (a window
over that bucket's distinct scores only). No group is ever sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def micro_f1(label: Column, score: Column, threshold: float) -> Column:
    """Aggregate: share of rows whose label equals (score > threshold); equals accuracy."""
    return F.avg((label == (score > F.lit(threshold)).cast("int")).cast("double"))


def correct_count(label: Column, score: Column, threshold: float) -> Column:
    return F.count_if(label == (score > F.lit(threshold)).cast("int"))


def _bucket(score: Column) -> Column:
    return F.floor(score * BUCKETS).cast("long")


def class_counts(scored: DataFrame, group_cols: Sequence[str], score_col: str = "prob",
                 label_col: str = "label") -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    lab = F.col(label_col)
    return scored.groupBy(*group_cols, score_col).agg(
        F.count_if(lab == 1).alias("_pos"), F.count_if(lab == 0).alias("_neg"))


def auc(scored: DataFrame, group_cols: Sequence[str], score_col: str = "prob",
        label_col: str = "label", out: str = "auc") -> DataFrame:
    """Exact AUC per group with ties as one half; null when a class is empty.

    Returns ``group_cols``, ``positives``, ``negatives`` and ``out``.
    """
    g = list(group_cols)
    s = F.col(score_col)
    counts = class_counts(scored, g, score_col, label_col).withColumn("_b", _bucket(s))
    per_bucket = counts.groupBy(*g, "_b").agg(F.sum("_neg").alias("_bneg"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_below_b", F.coalesce(F.sum("_bneg").over(earlier), F.lit(0)))
    within = Window.partitionBy(*g, "_b").orderBy(s).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below_s", F.coalesce(F.sum("_neg").over(within), F.lit(0)))
    joined = counts.join(per_bucket.select(*g, "_b", "_below_b"), [*g, "_b"])
    wins = F.col("_pos") * (F.col("_below_b") + F.col("_below_s") + 0.5 * F.col("_neg"))
    return _finish(joined.groupBy(*g).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(wins).alias("_wins")), g, out)


def approx_auc(scored: DataFrame, group_cols: Sequence[str], score_col: str = "prob",
               label_col: str = "label", out: str = "auc_estimate", buckets: int = BUCKETS) -> DataFrame:
    """AUC from bucket counts only: pairs sharing a bucket count one half.

    One aggregation and a running sum over at most ``buckets`` rows per group; the error
    is at most half the share of positive-negative pairs that share a bucket.
    """
    g = list(group_cols)
    lab = F.col(label_col)
    b = F.floor(F.col(score_col) * buckets).cast("long")
    per_bucket = scored.groupBy(*g, b.alias("_b")).agg(
        F.count_if(lab == 1).alias("_pos"), F.count_if(lab == 0).alias("_neg"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_below", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)))
    wins = F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))
    return _finish(per_bucket.groupBy(*g).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(wins).alias("_wins")), g, out)


def _finish(agg: DataFrame, g: list[str], out: str) -> DataFrame:
    p, n = F.col("positives"), F.col("negatives")
    value = F.when((p == 0) | (n == 0), F.lit(None).cast("double")).otherwise(
        F.col("_wins") / (p.cast("double") * n.cast("double")))
    return agg.select(*g, p.cast("bigint").alias("positives"), n.cast("bigint").alias("negatives"), value.alias(out))
