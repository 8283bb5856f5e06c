import os
import random
import tempfile

import numpy as np
import tiktoken
from pumpguard.llm.byte_bpe import read_ranks
from pumpguard.llm.packing import best_fit_decreasing, packed_rows
from pumpguard.llm.preferences import PATTERN, preference_rows
from pumpguard.llm.html_text import read_page
from pumpguard.llm.warc_derivatives import derivative_records

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_best_fit_equals_a_plain_search():
    rng = random.Random(3)
    lengths = np.array([rng.randint(1, 50) for _ in range(400)])
    space, rows = [], []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [s for s in space if s >= lengths[i]]
        at = space.index(min(fits)) if fits else len(space)
        if not fits:
            space.append(50)
        space[at] -= lengths[i]
    rows = best_fit_decreasing(lengths, 50)
    assert sorted(i for r in rows for i in r) == list(range(400))
    assert sorted(50 - sum(lengths[r]) for r in rows) == sorted(space)


def test_packed_rows_give_back_every_document(spark):
    texts = [None, "", "Short one.", "word " * 900, "é中 " * 40, *(f"text {i} " * (i % 30) for i in range(200))]
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = {}
    for row in packed_rows(docs, RANKS, length=128).collect():
        ids, positions, begin = np.frombuffer(row.token_ids, "<u4"), np.frombuffer(row.position_ids, "<u4"), 0
        assert len(ids) == len(positions) == 128
        for end, doc, offset in zip(row.segment_ends, row.doc_ids, row.doc_offsets):
            assert positions[begin:end].tolist() == list(range(end - begin))
            parts.setdefault(doc, []).append((offset, ids[begin:end].tolist()))
            begin = end
        assert (ids[begin:] == 50256).all()
    for doc, text in enumerate(texts):
        assert [t for _, p in sorted(parts.get(doc, [])) for t in p] == library.encode_ordinary(text or "")


def test_preferences_share_the_prompt_and_mask_all_but_answers(spark):
    # Chat turns made up for the test.
    ask, good, bad = ("user", "Name a colour."), ("assistant", "Blue."), ("assistant", "Seven.")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [ask, good, ask, good], [ask, good, ask]),
            (5, [(None, None), good], [(None, ""), bad])]
    turns = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in preference_rows(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}"), RANKS).collect()}
    assert {k: r.shared_turns for k, r in got.items()} == {1: 1, 2: 2, 3: 0, 4: 3, 5: 1}
    assert got[1].prompt == "<|user|>\nName a colour.\n" and got[1].chosen == "<|assistant|>\nBlue.\n" and got[1].rejected == "<|assistant|>\nSeven.\n"
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    assert library.decode([t for t in got[1].chosen_labels if t >= 0]) == "Blue.\n" and len(got[1].chosen_labels) == len(got[1].chosen_ids)
    assert got[2].chosen == "" and got[3].prompt == "" and set(got[3].rejected_labels) == {-100}


def test_derived_records_link_back(spark):
    page = ('<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One <b>bold</b> word</p><script>var t="</p>";</script>'
            '<a href="/next" title="a > b">on</a><!-- gone --></body>')
    rows = [("<urn:uuid:1>", "http://x.org/a/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", page, None, 1),
            (None, None, None, None, None, "sha1:X", 2)]
    docs = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, record int")
    got = derivative_records(docs).collect()
    meta, text = (next(r for r in got if r.refers_to and r.record_type == kind) for kind in ("metadata", "conversion"))
    assert text.content == "One bold word\non" == read_page(page).text
    assert "title: A & B\r\n" in meta.content and "outlink: http://x.org/next\r\n" in meta.content and "source-header: Server: s" in meta.content
    head, _, block = bytes(text.record).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and f"Content-Length: {len(text.content)}".encode() in head
    assert block == text.content.encode() + b"\r\n\r\n" and meta.source_digest == text.source_digest != "sha1:X" and len(got) == 4
