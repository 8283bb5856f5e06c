import os
import random

import numpy as np
import pytest
import tiktoken

from pumpguard.llm.byte_bpe import encode_and_decode, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def made_up_texts():
    rng = random.Random(5)
    parts = ["'", "'s", "'re", "'ll", "don", "t", " ", "  ", "\n", "\t", "é", "12", "२", "!", "?!", " ", "　", "𝒳", "中文", "\x1c",
             "😀", "the", " quick", "ing", "Straße", "<|endoftext|>", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    return [None, "", "a", "a" * 700, " " * 300, "".join(rng.choice("abcdef ") for _ in range(200_000)), *texts, texts[0]]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library_and_decode_to_the_text(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = [(None if i == 9 else i % 300, t, i) for i, t in enumerate(made_up_texts())]
    got = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, decoded long"), path).collect()
    want = sorted((str(d), np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for d, t, _ in rows)
    assert sorted((str(r.doc_id), bytes(r.token_ids), bytes(r.decoded)) for r in got) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])).count() == 0
