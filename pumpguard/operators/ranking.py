"""Distributed ranking: row numbers and order statistics without a single-task window.

A window partitioned by a handful of values (a binary label, a split, nothing at all)
runs on one task per value. These operators instead range-partition the rows, number
them within each partition and add the counts of earlier partitions, taken from a table
whose size is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpguard.session import materialize

_ID_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33


def global_row_number(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                      out: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... within each group in ascending ``order_cols``.

    ``group_cols + order_cols`` must identify rows uniquely, so that numbering does not
    depend on arrival order. Meant for few groups; many small groups are better served
    by an ordinary window partitioned by the group.
    """
    cols = list(group_cols) + list(order_cols)
    parted = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = (parted
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * _ID_SHIFT))
    # Positions depend on the physical partitioning, so they are materialised once
    # (a table in the shared folder) before being counted and joined.
    tagged = materialize(tagged, "row_positions")
    gkeys = ["_pid", *group_cols]
    blocks = tagged.groupBy(*gkeys).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group) range: bounded by partitions plus groups.
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = tagged.join(F.broadcast(offsets), gkeys)
    return numbered.withColumn(out, F.col("_offset") + F.col("_local") - F.col("_first") + 1) \
        .drop("_pid", "_local", "_first", "_offset")


def with_partner(df: DataFrame, group: str, key: str, cols: Sequence[str], seed: int = 0) -> DataFrame:
    """Add ``partner_{c}`` for each of ``cols``: its value in another row of the group, drawn at random.

    Every row serves exactly one other as partner, so a group's values are exchanged, none repeated or lost. A row alone in its
    group is its own partner. ``key`` identifies rows. Meant for few groups, which may be large.
    """
    drawn = df.withColumn("_draw", F.xxhash64(F.lit(seed), key))
    placed = materialize(global_row_number(drawn, ["_draw", key], [group], "_place"), "partners")
    # One row for each group.
    last = F.broadcast(placed.groupBy(group).agg(F.max("_place").alias("_last")))
    partners = placed.join(last, group).select(group, F.when(F.col("_place") == 1, F.col("_last")).otherwise(F.col("_place") - 1).alias("_place"),
                                               *[F.col(c).alias(f"partner_{c}") for c in cols])
    return placed.join(partners, [group, "_place"]).drop("_place", "_draw")


def running_total(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: str, out: str) -> DataFrame:
    """Add the sum of ``amount`` over a group's earlier rows; ``group_cols + order_cols`` must identify rows uniquely.

    Each task sums up its own range of the order, and the totals of earlier ranges are added.
    """
    cols = [*group_cols, *order_cols]
    # Which task holds a row depends on the run, so it is settled by writing.
    parted = materialize(df.repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id()), "row_ranges")
    inside = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group) range: bounded by partitions plus groups.
    offsets = parted.groupBy("_pid", *group_cols).agg(F.sum(amount).alias("_all")) \
        .withColumn("_offset", F.coalesce(F.sum("_all").over(earlier), F.lit(0))).drop("_all")
    return parted.withColumn(out, F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(F.broadcast(offsets), ["_pid", *group_cols]) \
        .withColumn(out, F.col(out) + F.col("_offset")).drop("_pid", "_offset")


def dense_ids(keys: DataFrame, key_col: str, out: str = "id") -> DataFrame:
    """Give each distinct value of ``key_col`` its 0-based position in code-point order."""
    distinct = keys.select(key_col).distinct()
    return global_row_number(distinct, [key_col], out=out).withColumn(out, F.col(out) - 1)


def ranked_values(values: DataFrame, group_cols: Sequence[str], value_col: str = "value", whole: bool = False) -> DataFrame:
    """Every distinct value of every group once, with its place among the group's values.

    Columns: ``group_cols``, the value, ``copies`` (rows that hold it), ``through`` (values up to and including it) and, equal
    throughout a group, ``n``, ``low``, ``high`` and ``mean``. A group's null rows become one row without copies, so that a group
    of nulls alone stays. ``group_cols`` must not be null.

    Copies are counted before rows move. The distinct values are cut into ranges, which may divide a group, and each range is
    finished in its own task from the sums of the others. No task therefore gets a whole group because of its size.
    With ``whole``, each group fits in a task and is finished there; if its rows lie together already, none are moved.
    """
    g, v = list(group_cols), F.col(value_col)
    counts = values.groupBy(*g, value_col).agg(F.count(v).alias("copies"))
    if whole:
        group = Window.partitionBy(*g).orderBy(value_col)
        every = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return counts.select(*g, value_col, "copies", F.sum("copies").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("through"),
                             F.sum("copies").over(every).alias("n"), F.min(v).over(every).alias("low"), F.max(v).over(every).alias("high"),
                             F.try_divide(F.sum(v.cast("double") * F.col("copies")).over(every), F.sum("copies").over(every)).alias("mean"))
    # Which range holds a value depends on the run, so it is settled by writing.
    placed = materialize(counts.repartitionByRange(*g, value_col).withColumn("_range", F.spark_partition_id()), "value_counts")
    whole = Window.partitionBy(*g)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_range", *g).agg(F.sum("copies").alias("_n"), F.min(v).alias("_low"), F.max(v).alias("_high"),
                                            F.sum(v.cast("double") * F.col("copies")).alias("_sum"))
    sums = sums.select("_range", *g, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("n"),
                       F.min("_low").over(whole).alias("low"), F.max("_high").over(whole).alias("high"),
                       F.try_divide(F.sum("_sum").over(whole), F.sum("_n").over(whole)).alias("mean"))
    inside = Window.partitionBy("_range", *g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(sums, ["_range", *g]) \
        .withColumn("through", F.col("_before") + F.sum("copies").over(inside)) \
        .select(*g, value_col, "copies", "through", "n", "low", "high", "mean")


def value_at_rank(rank: Column, value_col: str = "value") -> Column:
    """Aggregate over ``ranked_values``: the group's value at a rank counted from 1; null outside 1..n."""
    return F.min(F.when((rank >= 1) & (F.col("through") >= rank), F.col(value_col)))


def order_statistics(values: DataFrame, group_cols: Sequence[str], value_col: str, ranks: dict[str, Column], whole: bool = False) -> DataFrame:
    """Exact k-th smallest values: ``group_cols``, ``n`` and a column for each rank (null outside 1..n).

    ``ranks`` maps an output name to a rank, counted from 1, as an expression over ``n``, the group's number of non-null values.
    ``whole`` is as in ``ranked_values``.
    """
    return ranked_values(values, group_cols, value_col, whole).groupBy(*group_cols).agg(
        F.max("n").alias("n"), *[value_at_rank(k, value_col).alias(name) for name, k in ranks.items()])


def kth_smallest(values: DataFrame, value_col: str, k: int, buckets: int = 4096) -> float | None:
    """The ``k``-th smallest value of a whole table, counted from 1; None if it has fewer. Nulls don't count.

    Each pass counts the values of the range that holds the answer in equal buckets, and goes on inside the right one until all its
    values are equal. At most ``buckets`` rows come back from a pass; nothing is sorted or shuffled by a constant key.
    """
    v = F.col(value_col)
    low, high, n = values.agg(F.min(v), F.max(v), F.count(v)).first()
    if not 1 <= k <= n:
        return None
    while low < high:
        place = F.least(F.floor((v - F.lit(low)) / (high - low) * buckets), F.lit(buckets - 1))
        counts = values.where(v.between(low, high)).groupBy(place.alias("_bucket")).agg(F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"))
        for row in sorted(counts.collect(), key=lambda r: r["_bucket"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low
