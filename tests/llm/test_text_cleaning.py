import hashlib
import random
import re

from pumpguard.llm import toxicity
from pumpguard.llm.decontamination import benchmark_passages
from pumpguard.llm.digest_index import DigestIndex
from pumpguard.llm.line_dedup import without_repeated_lines
from pumpguard.llm.secret_scan import FormatAutomaton, find_secrets
from pumpguard.session import new_work_dir

DOCS = "doc_id long, text string, score double"


def sentence(seed, n, tag="w"):
    return " ".join(f"{tag}{hashlib.md5(f'{seed} {i}'.encode()).hexdigest()[:5]}" for i in range(n))


def test_line_runs_keep_their_first_copy(spark):
    a, b, short = sentence(1, 30), sentence(2, 30), sentence(3, 10)
    own = [sentence(10 + i, 20) for i in range(6)]
    rows = [(1, f"{own[0]}\n{a}\n\n{b}\n{short}", 0.0), (2, f"{short}\n{own[1]}\n{a}\n\n{b}\n{own[2]}", 0.0), (3, f"{a}\n{own[3]}", 0.0),
            (4, f"{own[4]}\n{sentence(9, 60)}\n{own[5]}\n{sentence(9, 60)}", 0.0), (5, None, 0.0), (6, "", 0.0), (7, " \n", 0.0),
            (8, f"{a}\n\n{b}", 0.0), (8, f"{a}\n\n{b}", 0.0), (None, sentence(50, 70), 0.0)]
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    texts = {d: t for d, t, _ in rows}
    assert got[2].text == f"{short}\n{own[1]}\n{own[2]}" and [tuple(r) for r in got[2].removed_runs] == [(2, 4)]
    assert got[4].text == f"{own[4]}\n{sentence(9, 60)}\n{own[5]}"
    assert got[8].text == ""
    for d in (1, 3, 5, 6, 7, None):
        assert got[d].text == texts[d] and got[d].removed_runs == []


def test_line_runs_go_to_their_last_line(spark):
    run = [sentence(20 + i, n) for i, n in enumerate((25, 25, 3, 4))]
    own = [sentence(30 + i, 20) for i in range(4)]
    rows = [(1, "\n".join([own[0], *run, own[1]]), 0.0), (2, "\n".join([own[2], *run, own[3]]), 0.0), (3, "\n".join(run[1:]), 0.0)]
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[2].text == f"{own[2]}\n{own[3]}" and [tuple(r) for r in got[2].removed_runs] == [(1, 4)]
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]


def test_removed_lines_equal_a_plain_search(spark):
    rng = random.Random(5)
    pool = [sentence(60 + i, rng.choice((1, 2, 3, 5, 9))) for i in range(12)]
    passages = [[rng.choice(pool) for _ in range(9)] for _ in range(4)]
    texts = []
    for d in range(60):
        parts = [[sentence(1000 * d + k, 4)] + rng.choice(passages)[rng.randint(0, 3):rng.randint(5, 9)] for k in range(3)]
        texts.append([line for part in parts for line in part])
    seen, expected = set(), {}
    for d, lines in enumerate(texts):
        spans = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= 12]
        # Passages lie apart within a text, so a run that comes up again there never overlaps itself.
        again = [(a, b) for a, b in spans if tuple(lines[a:b]) in seen or any(lines[i:i + b - a] == lines[a:b] for i in range(a))]
        expected[d] = {i for a, b in again for i in range(a, b)}
        seen |= {tuple(lines[a:b]) for a, b in spans}
    docs = spark.createDataFrame([(d, "\n".join(lines), 0.0) for d, lines in enumerate(texts)], DOCS)
    got = {r.doc_id: {i for run in r.removed_runs for i in range(run.first_line, run.last_line + 1)}
           for r in without_repeated_lines(docs, min_words=12).collect()}
    assert got == expected and any(expected.values())


def test_line_dedup_of_periodic_text_and_empty_table(spark):
    text = "\n".join(["ha"] * 200)
    row = without_repeated_lines(spark.createDataFrame([(1, text, 0.0)], DOCS), min_words=50).first()
    assert row.text == "\n".join(["ha"] * 50)
    assert without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_digest_index_over_several_batches(spark):
    path = new_work_dir(spark, "test-digests")
    first = [(5, "a b", 0.0), (3, "ab", 0.0), (4, "a  b", 0.0), (9, None, 0.0), (8, "", 0.0), (7, "x", 0.0), (7, "x", 0.0), (None, "n", 0.0)]
    got = DigestIndex(spark, path, 4).add(spark.createDataFrame(first, DOCS)).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in got) == [
        ("3", 4, 3, False), ("4", 4, 3, True), ("5", 4, 3, False), ("7", 7, 2, True), ("7", 7, 2, True), ("8", 8, 2, True), ("9", 8, 2, False),
        ("None", None, 1, True)]
    assert {r.text_sha256 for r in got if r.doc_id == 5} == {hashlib.sha256(b"ab").hexdigest()}
    again = DigestIndex(spark, path, 4)
    later = again.add(spark.createDataFrame([(1, "a b   ", 0.0), (2, "new", 0.0), (4, "a  b", 0.0)], DOCS)).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {1: (4, False), 2: (2, True), 4: (4, True)}
    assert spark.table(again.name).count() == 4


def test_benchmark_copies_are_found_and_clean_texts_are_not(spark):
    items = [(1, sentence(1, 40)), (2, sentence(2, 25)), (3, "two words"), (4, None), (5, "")]
    words = items[0][1].split()
    edited = " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(words) if i % 13 != 7)
    rows = [(1, f"{sentence(5, 90)} {items[0][1].upper()}! {sentence(6, 9)}", 0.0), (2, f"é {edited}", 0.0), (3, sentence(7, 500), 0.0),
            (4, None, 0.0), (5, "two words", 0.0), (6, items[1][1].replace(" ", ", "), 0.0), (7, " ".join(words[:12]) + sentence(8, 40), 0.0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found.keys() == {(1, 1), (2, 1), (6, 2)}
    assert found[1, 1].score == 1 and found[1, 1].passage.rstrip("!") == items[0][1].upper()
    assert rows[0][1][found[1, 1].begins:].startswith(found[1, 1].passage) and 0.5 < found[2, 1].score < 1 and found[2, 1].begins == 2
    sliced = benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), slice_items=1)
    assert {(r.doc_id, r.item_id) for r in sliced.collect()} == found.keys()
    assert benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_secrets_equal_the_patterns_and_learned_formats_add_to_them(spark):
    # Credentials made up for the test.
    key = lambda i: hashlib.md5(f"key {i}".encode()).hexdigest()
    rows = [(i, f"é😀 words {i} password={key(i)[:18]} and more", 0.0) for i in range(60)]
    rows += [(100, f"found {key(7)[:20]} on its own", 0.0), (101, "averyverylongordinaryword of prose", 0.0), (102, None, 0.0),
             (103, f'API_KEY": "{key(1)}" AKIA{"Q7" * 8} AKIA12 ſecret=abcdefghijk secret=token=abc', 0.0)]
    got = {r.doc_id: r.secrets for r in find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert [s.kind for s in got[100]] == ["format"] and got[101] == [] and got[102] == []
    text = rows[-1][1]
    assert [(s.kind, text[s.begins:s.ends]) for s in got[103]] == [
        ("assign", f'API_KEY": "{key(1)}'), ("hex", key(1)), ("access", "AKIA" + "Q7" * 8), ("assign", "secret=token=abc")]
    assert all(re.fullmatch(r"password=[0-9a-f]{18}", rows[i][1][got[i][0].begins:got[i][0].ends]) for i in range(60))


def test_automaton_prefers_the_learned_format():
    learned = FormatAutomaton([hashlib.md5(str(i).encode()).hexdigest()[:20] for i in range(200)])
    assert len(learned.next[0]) == 2
    assert learned.score("0a1b2c3d4e5f6a7b8c9d") > learned.threshold > learned.score("hello-world-this-is-x")


def test_toxicity_on_held_out_texts(spark):
    # Insults made up for the test.
    bad = ["zorgbrain", "flimwit", "grunkhead"]
    rows = [(i, f"{sentence(i, 60)} {bad[i % 3] if i % 4 == 0 else sentence(-i - 900, 1)} {sentence(-i, 30)}", 0.5) for i in range(600)]
    rows += [(1000, None, 0.0), (1001, "", 0.0), (1002, sentence(5, 20_000), 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (500, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert got[1000] == got[1001] < 0.3 and got[1002] < 0.3
    untaught = toxicity.fit(docs, labels.where("false"))
    assert {r.toxicity for r in toxicity.score(docs, untaught).collect()} == {0.5}


def test_learned_formats_find_planted_keys_and_no_numbers(spark):
    # Credentials and numbers made up for the test: 300 keys with a keyword teach the format of 150 that stand alone.
    key = lambda i: hashlib.md5(f"planted {i}".encode()).hexdigest()[:24]
    number = lambda i: str(int(hashlib.md5(f"number {i}".encode()).hexdigest(), 16))[:16 + i % 9]
    words = ["internationalisation", "www.example.org/a/page", "2024-01-01T00:00:00", "----------------", "some_long_variable_name", "responsibilities"]
    rows = [(i, f"token={key(i)} and text", 0.0) for i in range(300)]
    rows += [(1000 + i, f"see {key(1000 + i)} here", 0.0) for i in range(150)]
    rows += [(2000 + i, f"order {number(i)} of {words[i % 6]}{'s' * (i % 5)} x", 0.0) for i in range(600)]
    found = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, DOCS)).collect() if any(s.kind == "format" for s in r.secrets)}
    caught = sum(1000 <= d < 2000 for d in found)
    assert caught / 150 >= 0.8 and caught / len(found) >= 0.95
    assert not any(s.isdigit() for d in found if d >= 2000 for s in rows[d - 2000 + 450][1].split())
