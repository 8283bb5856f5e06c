"""Remove repeated runs of lines: later copies go, the first one stays.

The lines of all documents form sequences of line ids. Prefix doubling ranks their suffixes: a suffix's rank over 2n
lines comes from its rank over n lines and that of the suffix n lines further on. Ranks are 64-bit hashes, so equal
prefixes get equal ranks on every machine without an exchange. A run counts as repeated from ``min_words`` words on,
and a line has at least one, so the doubling ends at that many lines. Suffixes that share the shortest prefix with
enough words form an interval of the suffix array; all but its first member begin a later copy. The last lines of a copy
have too few words after them to begin such a prefix, so the shortest runs with enough words that end at each line are
compared as well. Both kinds, joined where they touch, are the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]+"


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines that occurred before: ``doc_id``, ``text_hash``, ``first_line``, ``last_line`` (from 0, inclusive).

    "Before" means in a document with a smaller ``doc_id``, or further up in the same one. Lines without words are passed over;
    they go along if they lie inside a run. Null texts have no lines.
    """
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n")).alias("line", "content"))
    n_words = F.size(F.split(F.trim(F.regexp_replace("content", _BLANK, " ")), " "))
    lines = (lines.where(F.col("content").rlike(r"[^\x20\x09-\x0D]"))
             .select("doc_id", "text_hash", "line", F.xxhash64("content").alias("rank0"), n_words.alias("words"))
             .groupBy("doc_id", "text_hash", "line").agg(F.first("rank0").alias("rank0"), F.first("words").alias("words")))

    order = Window.partitionBy("doc_id", "text_hash").orderBy("line")
    levels = max(min_words - 1, 1).bit_length()
    for k in range(1, levels):
        lines = lines.withColumn(f"rank{k}", F.xxhash64(f"rank{k - 1}", F.lead(f"rank{k - 1}", 1 << (k - 1)).over(order)))
    # The rank of the 2^k lines that end at a line is that of the suffix 2^k - 1 lines earlier.
    lines = lines.select("doc_id", "text_hash", "line", "words", F.array(*(f"rank{k}" for k in range(levels))).alias("starting"),
                         F.array(*(F.lag(f"rank{k}", (1 << k) - 1).over(order) for k in range(levels))).alias("ending"),
                         F.sum("words").over(order).alias("through")).withColumn("before", F.col("through") - F.col("words"))
    onward = Window.partitionBy("doc_id", "text_hash").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc_id", "text_hash").orderBy("through").rangeBetween(1 - min_words, 0)

    def shortest(reach: Window, enough: Column, starting: Column, ending: Column) -> Column:
        length = F.count("*").over(reach)
        level = F.least(F.floor(F.log2(length) + 1e-9), F.lit(levels - 1)).cast("int")
        return F.when(enough, F.struct(F.min("line").over(reach).alias("line"), F.max("line").over(reach).alias("last_line"),
                                       F.xxhash64(length, F.get(starting, level), F.get(ending, level)).alias("prefix")))

    begun = shortest(onward, F.sum("words").over(onward) >= min_words, F.col("starting"), F.last("ending").over(onward))
    # A run that has too few words without its last line is already the shortest from its first line on.
    ended = shortest(back, F.sum("words").over(back) - F.col("words") >= min_words, F.first("starting").over(back), F.col("ending"))
    suffixes = (lines.select("doc_id", "text_hash", F.array(begun, ended).alias("runs"))
                .select("doc_id", "text_hash", F.explode("runs").alias("run")).where("run is not null")
                .select("doc_id", "text_hash", "run.*"))

    place = F.struct("doc_id", "text_hash", "line", "last_line")
    intervals = suffixes.groupBy("prefix").agg(F.min(place).alias("first"), F.count("*").alias("members")).where("members > 1")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    copies = (suffixes.join(intervals, "prefix").where(~(same & (F.col("line") == F.col("first.line"))))
              .withColumn("line", F.when(same, F.greatest("line", F.col("first.last_line") + 1)).otherwise(F.col("line")))
              .where("line <= last_line"))
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("line", "last_line").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("line") > F.max("last_line").over(earlier) + 1, F.lit(True)).cast("int")
    return (copies.withColumn("begins", begins)
            .withColumn("run", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_hash", "run").agg(F.min("line").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("run"))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``, and these in ``removed_runs`` (an empty array if none).

    A run needs ``min_words`` words. Every row stays, also one that loses its whole text; its text is then empty. Null
    texts stay null. Rows that repeat both ``doc_id`` and ``text`` count as one document and lose the same lines;
    a null ``doc_id`` comes before all others. A column of the name ``removed_runs`` is replaced.
    """
    runs = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")) \
        .agg(F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("_runs"))
    inside = lambda i: F.exists("_runs", lambda r: (i >= r["first_line"]) & (i <= r["last_line"]))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~inside(i)), "\n")
    joined = docs.drop("removed_runs").join(
        runs, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")
    return (joined.withColumn("text", F.when(F.col("_runs").isNull(), F.col("text")).otherwise(kept))
            .withColumn("removed_runs", F.coalesce("_runs", F.expr("array()").cast("array<struct<first_line:int,last_line:int>>")))
            .drop("_doc", "_hash", "_runs"))
