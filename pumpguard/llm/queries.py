"""The corpus jobs with production settings, each over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpguard.llm import toxicity
from pumpguard.llm.byte_bpe import encode_and_decode
from pumpguard.llm.decontamination import benchmark_passages
from pumpguard.llm.digest_index import DigestIndex
from pumpguard.llm.jaccard_join import near_duplicate_groups
from pumpguard.llm.line_dedup import without_repeated_lines
from pumpguard.llm.merkle_manifest import LEAF_COLUMNS, folded, leaf_digest, merkle_manifest, proof_text
from pumpguard.llm.packing import packed_rows
from pumpguard.llm.secret_scan import find_secrets
from pumpguard.llm.simhash_join import simhash_groups
from pumpguard.llm.vector_codes import compress_vectors
from pumpguard.llm.work_tables import WorkTables
from pumpguard.session import new_work_dir

TOXIC_FROM = 0.3


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold whole or edited benchmark items, with the passage and its score."""
    return benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token rows of one length."""
    return packed_rows(_table(spark, data_dir, "documents"), _ranks())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when texts that differ in white space alone are merged, by a new digest index."""
    return DigestIndex(spark, new_work_dir(spark, "digests")).add(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of which kind."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    spans = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["begins"], s["ends"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"), spans("secrets").alias("spans"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without later copies of repeated runs of lines, and which lines these were."""
    return without_repeated_lines(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of the held-out quarter."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~_held_out()))
    return toxicity.score(docs, model).select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, to compare vocabularies and runs."""
    coded = encode_and_decode(_table(spark, data_dir, "documents"), _ranks())
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place under the corpus digest, and whether a received copy still leads to that digest.

    As an exercise of the check, the received copy of every fifth document has its capital letters A-Z lowered.
    """
    docs = _table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = docs.withColumn("received", F.when(altered, leaf_digest([*LEAF_COLUMNS[:-1], small])))
    rows = merkle_manifest(docs, carry=["received"])
    rows = rows.withColumn("folded_root", folded(F.coalesce("received", "leaf"), F.col("path")))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each vector and of each label's vectors."""
    codes, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"))
    # Written, so that its size is known and decides how it is joined.
    by_label = WorkTables(spark, "label-errors").write(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most two bits."""
    groups = simhash_groups(_table(spark, data_dir, "documents"), shingle_words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
