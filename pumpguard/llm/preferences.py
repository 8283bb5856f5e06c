"""Format preference pairs: one prompt, and two completions with the tokens to learn from marked."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.byte_bpe import read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
IGNORED = -100


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _tokens(ranks: dict[bytes, int]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            out = {"pair_id": batch.column("pair_id"), "shared_turns": batch.column("shared_turns"), "prompt": batch.column("prompt"),
                   "prompt_ids": pa.array([coder.encode_ordinary(p) for p in batch.column("prompt").to_pylist()], pa.list_(pa.int32()))}
            for side in ("chosen", "rejected"):
                texts, ids, labels = [], [], []
                for turns in batch.column(side).to_pylist():
                    texts.append("".join(t["head"] + t["body"] for t in turns))
                    own, marks = [], []
                    for turn in turns:
                        head, body = coder.encode_ordinary(turn["head"]), coder.encode_ordinary(turn["body"])
                        own += head + body
                        marks += [IGNORED] * len(head) + (body if turn["learn"] else [IGNORED] * len(body))
                    ids.append(own)
                    labels.append(marks)
                out |= {side: pa.array(texts, pa.string()), f"{side}_ids": pa.array(ids, pa.list_(pa.int32())),
                        f"{side}_labels": pa.array(labels, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(out)
    return encode


def preference_rows(pairs: DataFrame, rank_file: str) -> DataFrame:
    """Prompt and completions of each pair of conversations.

    ``pairs`` has ``pair_id`` and the arrays ``chosen`` and ``rejected`` of turns (``role``, ``text``). The longest run of equal first
    turns is the prompt, rendered once; what follows on each side is its completion, and may be empty. ``*_ids`` are token
    ids; in ``*_labels`` only the text of assistant turns keeps its ids, all else is -100. Null conversations count as
    empty, null roles and texts as empty strings. Other columns are ignored; repeated rows give repeated results.
    """
    chosen, rejected = (F.coalesce(F.transform(c, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))),
        F.array().cast("array<struct<role:string,text:string>>")).alias(c) for c in ("chosen", "rejected"))
    differ = F.transform(F.arrays_zip("chosen", "rejected"), lambda both: ~both["chosen"].eqNullSafe(both["rejected"]))
    shared = F.array_position(F.concat(differ, F.array(F.lit(True))), True).cast("int") - 1
    rest = lambda side: F.transform(F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1))), lambda t: F.struct(
        F.concat(F.lit("<|"), t["role"], F.lit("|>\n")).alias("head"), F.concat(t["text"], F.lit("\n")).alias("body"),
        (t["role"] == "assistant").alias("learn")))
    split = (pairs.select("pair_id", chosen, rejected).withColumn("shared_turns", shared)
             .select("pair_id", "shared_turns", F.array_join(F.transform(F.slice("chosen", 1, F.col("shared_turns")), _rendered), "").alias("prompt"),
                     rest("chosen").alias("chosen"), rest("rejected").alias("rejected")))
    kind = dict(pairs.dtypes)["pair_id"]
    return split.mapInArrow(_tokens(read_ranks(rank_file)), (
        f"pair_id {kind}, shared_turns int, prompt string, prompt_ids array<int>, chosen string, chosen_ids array<int>, "
        "chosen_labels array<int>, rejected string, rejected_ids array<int>, rejected_labels array<int>"))
