"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.work_tables import WorkTables


def _pull_up(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _pull_in(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame, tables: WorkTables) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``root``.

    ``edges`` has two long columns, in any direction, repeats and loops included. The rounds turn the
    graph into stars; each writes its edges, which never outnumber the first ones by much, and the
    loop ends when a round changes nothing. Nulls are ignored. Roots themselves are in the result.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = tables.write(edges.where(a.isNotNull() & b.isNotNull() & (a != b))
                       .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if found == state or found[0] == 0:
            break
        state, before = found, now
        now = tables.write(_pull_in(_pull_up(before)))
        tables.drop(before)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v").distinct())
