"""How far two samples of a feature differ: the largest gap between their empirical distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpguard.session import materialize

# Values this close, relative to their size, differ by rounding alone.
ROUNDING = 1e-9


def _same(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= ROUNDING * F.greatest(F.abs(a), F.abs(b))


def distribution_gaps(rows: DataFrame, features: Sequence[str], first: Column) -> DataFrame:
    """Per feature: how many values are in the ``first`` part of the rows and in the rest, and the largest gap between the parts.

    The gap is the largest difference, over all x, between the shares of values up to x. It is null if a part has no values.
    Both parts' counts are merged by value, laid out in value order over all tasks, and summed up in each task; the sums of
    earlier tasks are then added, so no task holds a whole feature.
    """
    named = F.array(*(F.struct(F.lit(f).alias("feature"), (F.col(f).cast("double") + 0.0).alias("value")) for f in features))
    long = rows.select(first.alias("_first"), F.inline(named)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = long.groupBy("feature", "value").agg(F.count_if("_first").alias("a"), F.count_if(~F.col("_first")).alias("b"))
    ordered = counts.repartitionByRange("feature", "value").withColumn("_part", F.spark_partition_id())
    # Which task holds a value depends on the run, so it is settled by writing.
    ordered = materialize(ordered, "value_counts")

    blocks = ordered.groupBy("feature", "_part").agg(F.sum("a").alias("_a"), F.sum("b").alias("_b"), F.min("value").alias("_low"))
    by_part = Window.partitionBy("feature").orderBy("_part")
    every, before = Window.partitionBy("feature"), by_part.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    # One row for each feature and task that holds some of it.
    blocks = blocks.select("feature", "_part", F.sum("_a").over(every).alias("all_a"), F.sum("_b").over(every).alias("all_b"),
                           F.coalesce(F.sum("_a").over(before), zero).alias("before_a"), F.coalesce(F.sum("_b").over(before), zero).alias("before_b"),
                           F.lead("_low").over(by_part).alias("next_low"))
    inside = Window.partitionBy("feature", "_part").orderBy("value")
    up_to = inside.rowsBetween(Window.unboundedPreceding, 0)
    steps = ordered.withColumn("sum_a", F.sum("a").over(up_to)).withColumn("sum_b", F.sum("b").over(up_to)) \
        .withColumn("next", F.lead("value").over(inside)).join(F.broadcast(blocks), ["feature", "_part"])
    following = F.coalesce("next", "next_low")
    gap = F.abs((F.col("before_a") + F.col("sum_a")) / F.nullif("all_a", zero) - (F.col("before_b") + F.col("sum_b")) / F.nullif("all_b", zero))
    # Between values that differ by rounding alone there is no x to compare at.
    gap = F.when(following.isNull() | ~_same(F.col("value"), following), gap)
    found = steps.groupBy("feature").agg(F.max("all_a").alias("n_first"), F.max("all_b").alias("n_rest"), F.max(gap).alias("gap"))
    listed = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return listed.join(found, "feature", "left").select("feature", F.coalesce("n_first", zero).cast("long").alias("n_first"),
                                                        F.coalesce("n_rest", zero).cast("long").alias("n_rest"), "gap")
