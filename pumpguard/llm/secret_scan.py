"""Find credentials in texts: by fixed patterns, and by formats learned from what these find.

Learning follows grammar inference: the credentials of a kind form a prefix tree with counts, and states of the tree whose
futures differ no more than chance allows are merged, until a small probabilistic automaton is left. Another token counts
as a secret when an automaton finds it as likely as the credentials it was learned from, neither less nor more (a row of
digits is likelier than any real hex key), and likelier than an automaton of ordinary tokens does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "format")
MAX_EXAMPLES = 1000
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_SYMBOLS = str.maketrans("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "9" * 10 + "f" * 6 + "z" * 20 + "Z" * 26)
_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("begins", pa.int32()), ("ends", pa.int32()), ("value", pa.string())]))


def _find(text: str) -> list[tuple[str, int, int, str]]:
    """Spans of the fixed patterns, and as ``format`` the other tokens long enough to be a credential."""
    found = []
    folded = text.lower()
    if any(k in folded for k in _KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    for token in _TOKEN.finditer(text):
        # Access keys and hex strings consist of a token's characters, so they lie within one.
        inner = [(kind, *m.span(), m[0]) for kind, pattern in (("access", _ACCESS), ("hex", _HEX))
                 for m in pattern.finditer(text, *token.span())]
        found += inner
        if not inner and not any(k == "assign" and a < token.end() and token.start() < b for k, a, b, _ in found):
            found.append(("format", *token.span(), token[0]))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("kind", "begins", "ends", "value"), f)) for f in _find(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _FOUND)], names=["doc_id", "found"])


class FormatAutomaton:
    """A probabilistic automaton over kinds of characters, learned from example strings."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.arrive, self.end, self.next = [0], [0], [{}]
        for example in examples:
            state = 0
            self.arrive[0] += 1
            for symbol in example.translate(_SYMBOLS):
                edge = self.next[state].setdefault(symbol, [0, len(self.next)])
                if edge[1] == len(self.next):
                    self.arrive.append(0)
                    self.end.append(0)
                    self.next.append({})
                edge[0] += 1
                state = edge[1]
                self.arrive[state] += 1
            self.end[state] += 1
        self._merge_states()
        scores = sorted(self.score(e) for e in examples)
        self.threshold, self.highest = scores[len(scores) // 20], scores[-1 - len(scores) // 100]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            edge = next((e for s in settled for _, e in sorted(self.next[s].items()) if e[1] not in settled), None)
            if edge is None:
                return
            same = next((s for s in settled if self._compatible(s, edge[1])), None)
            if same is None:
                settled.append(edge[1])
            else:
                state, edge[1] = edge[1], same
                self._fold(same, state)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them agree within the Hoeffding bound."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.arrive[a], self.arrive[b]
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.end[a] / n - self.end[b] / m) > limit:
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                if abs((x[0] if x else 0) / n - (y[0] if y else 0) / m) > limit:
                    return False
                if x and y:
                    open_pairs.append((x[1], y[1]))
        return True

    def _fold(self, into: int, state: int) -> None:
        open_pairs = [(into, state)]
        while open_pairs:
            into, state = open_pairs.pop()
            self.arrive[into] += self.arrive[state]
            self.end[into] += self.end[state]
            for symbol, (count, target) in self.next[state].items():
                own = self.next[into].get(symbol)
                if own is None:
                    self.next[into][symbol] = [count, target]
                else:
                    own[0] += count
                    open_pairs.append((own[1], target))

    def score(self, text: str) -> float:
        """Mean log-likelihood of each character and of the end."""
        state, total = 0, 0.0
        for symbol in text.translate(_SYMBOLS):
            edge = self.next[state].get(symbol)
            if edge is None:
                return -math.inf
            total += math.log(edge[0] / self.arrive[state])
            state = edge[1]
        return (total + math.log(self.end[state] / self.arrive[state])) / (len(text) + 1) if self.end[state] else -math.inf


def is_secret(token: str, automata: list[FormatAutomaton], ordinary: FormatAutomaton | None) -> bool:
    """Whether a token has one of the learned formats rather than that of an ``ordinary`` one."""
    usual = ordinary.score(token) if ordinary else -math.inf
    return any(a.threshold <= score <= a.highest and score > usual for a, score in ((a, a.score(token)) for a in automata))


def _judge(automata: list[FormatAutomaton], ordinary: FormatAutomaton | None):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _scan(batches):
            kept = [[f for f in found if f["kind"] != "format" or is_secret(f["value"], automata, ordinary)] for found in batch.column("found").to_pylist()]
            for found in kept:
                found.sort(key=lambda f: (f["begins"], KINDS.index(f["kind"])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, _FOUND)], names=["doc_id", "secrets"])
    return judge


def find_secrets(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Each document's secrets: ``doc_id`` and the array ``secrets`` of ``kind``, ``begins``, ``ends``, ``value``.

    Positions count characters; ``ends`` is exclusive. Kinds are ``assign`` (a password, secret, token or key that is given a value of
    eight or more characters), ``access`` (cloud access keys), ``hex`` (32 or more lower-case hex digits) and ``format`` (tokens of 16
    or more characters that look like one of the others). Formats are learned from at most ``max_examples``
    different values of a kind, chosen by hash; a kind with fewer than 20 teaches nothing, as states can't be told apart by so few.
    Null texts count as empty. Every row gives one row; other columns are ignored. The texts are scanned once to learn and once to judge,
    so that no table of credentials is ever written.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    values = texts.mapInArrow(_scan, "doc_id long, found array<struct<kind:string,begins:int,ends:int,value:string>>") \
        .select(F.inline("found")).groupBy("kind", "value").agg(F.xxhash64("value").alias("draw"))
    first = values.withColumn("at", F.row_number().over(Window.partitionBy("kind").orderBy("draw", "value"))).where(F.col("at") <= max_examples)
    examples: dict[str, list[str]] = {}
    for row in first.collect():
        examples.setdefault(row.kind, []).append(row.value)
    learned = {kind: FormatAutomaton(own) for kind, own in sorted(examples.items()) if len(own) >= 20}
    ordinary = learned.pop("format", None)
    return texts.mapInArrow(_judge(list(learned.values()), ordinary), "doc_id long, secrets array<struct<kind:string,begins:int,ends:int,value:string>>")
