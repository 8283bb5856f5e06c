"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.llm.work_tables import WorkTables


class DigestIndex:
    """A table of the digests of all texts kept so far, bucketed and sorted by digest.

    ``path`` is a shared folder; a later session that opens it goes on with the same index. ``buckets`` must stay the same for a
    folder and should leave each bucket small enough to sort in a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.name = f"digests_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        spark.catalog.refreshTable(self.name)

    def add(self, docs: DataFrame) -> DataFrame:
        """Decide on each row of ``docs``, add the digests of new texts to the index, and return the decisions.

        Texts are equal when they are identical without white space (space and U+0009 to U+000D); null counts as empty.
        A text that the index knows keeps its earlier row. Of equal new texts the one with the most characters stays, then the
        smallest ``doc_id``. Columns: ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text), ``kept``,
        ``text_sha256``. Every row gets one, repeated rows too. A run that was cut off can be repeated: rows that the
        index already holds are kept again. Rows with a null ``doc_id`` yield to others and are not indexed.
        """
        tables = WorkTables(self.spark, "digest-index")
        text = F.coalesce("text", F.lit(""))
        rows = tables.write(docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("size"),
            F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]", "").cast("binary"), 256).alias("digest")))
        best = F.min_by("doc_id", F.struct(F.col("doc_id").isNull(), -F.col("size"), "doc_id"))
        groups = tables.write(rows.groupBy("digest").agg(best.alias("own"), F.count("*").alias("group_size"))
                              .repartition(self.buckets, "digest"))
        known = self.spark.table(self.name)
        fresh = groups.where("own is not null").hint("merge").join(known, "digest", "left_anti")
        fresh = tables.write(fresh.select("digest", F.col("own").alias("keep_id")))
        held = tables.write(groups.join(known.hint("merge"), "digest", "left")
                            .select("digest", "group_size", F.coalesce("keep_id", "own").alias("keep_id")))
        fresh.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.name)
        tables.drop(groups, fresh)
        return rows.join(held, "digest").select("doc_id", "keep_id", "group_size",
                                                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                                                F.col("digest").alias("text_sha256"))
