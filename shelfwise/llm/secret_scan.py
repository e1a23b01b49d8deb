"""Finding passwords, access keys and hashes in texts through a trigram index.

Each rule is a regular expression. From its syntax tree follows a Boolean
query of three-character strings that any match must contain. Every slice of
a table's texts gets an inverted index of the trigrams that the queries name;
intersecting and joining its posting lists leaves few candidate texts, and
only those are searched with the expression. A rule whose matches need not
contain any fixed trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import documents, map_texts

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` (ASCII) whose ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    shortest: int
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
        for match in pattern.finditer(text):
            if match.end(self.group) - match.start(self.group) >= self.shortest:
                yield match.span()


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6, group=2, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]{24,}", shortest=24),
)

# A query is a list of alternatives, each a set of trigrams that all must occur.
Query = list[frozenset[bytes]]


def strings_of(node: tuple) -> list[str] | None:
    """All strings that a part of a syntax tree matches, or None if they are many or unbounded."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return [chr(value)]
    if kind == "SUBPATTERN":
        return strings_of_sequence(value[-1])
    if kind == "BRANCH":
        options = [strings_of_sequence(option) for option in value[1]]
        return None if None in options else [s for option in options for s in option]
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return [chr(v) for _, v in value]
    if kind == "MAX_REPEAT" and value[1] == 1:
        once = strings_of_sequence(value[2])
        return None if once is None else [*([] if value[0] else [""]), *once]
    return None


def strings_of_sequence(nodes: Sequence[tuple]) -> list[str] | None:
    parts = [strings_of(node) for node in nodes]
    if None in parts or np.prod([len(p) for p in parts]) > MOST_STRINGS:
        return None
    return ["".join(chosen) for chosen in product(*parts)]


def trigram_query(pattern: str) -> Query | None:
    """Which trigrams, in lower case, every match contains; None if none is mandatory."""
    queries: list[Query] = []
    run: list[str] = [""]
    for node in [*re._parser.parse(pattern), None]:
        strings = strings_of(node) if node else None
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = [a + b for a in run for b in strings]
            continue
        parts = [s.lower().encode() for s in run]
        options = {frozenset(p[i : i + 3] for i in range(len(p) - 2)) for p in parts}
        if all(options):
            queries.append([o for o in options if not any(other < o for other in options)])
        run = strings or [""]
    return min(queries, key=len, default=None)


class TrigramIndex:
    """Posting lists of chosen trigrams over a list of texts, letters in lower case."""

    def __init__(self, wanted: Sequence[bytes]):
        self.codes = np.sort(np.array([int.from_bytes(t) for t in wanted], np.uint32))
        self.is_wanted = np.zeros(1 << 24, bool)
        self.is_wanted[self.codes] = True

    def build(self, texts: Sequence[str]) -> None:
        parts = [t.encode().lower() for t in texts]
        starts = np.cumsum([0, *[len(p) + 2 for p in parts]])
        letters = np.frombuffer(b"\0\0".join([*parts, b""]), np.uint8).astype(np.uint32)
        codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        places = np.flatnonzero(self.is_wanted[codes])
        found, rows = codes[places], np.searchsorted(starts, places, side="right") - 1
        self.postings = {int(c): np.unique(rows[found == c]) for c in self.codes}

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that satisfy the query."""
        met = []
        for needed in query:
            lists = sorted((self.postings[int.from_bytes(t)] for t in needed), key=len)
            rows = lists[0]
            for other in lists[1:]:
                rows = np.intersect1d(rows, other, assume_unique=True)
            met.append(rows)
        return np.unique(np.concatenate(met))


def with_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Per row: the ``keep`` columns and ``secrets``, an array of (kind, start, stop).

    Offsets are code points, the end exclusive. Matches of one rule do not
    overlap; those of different rules may. They are sorted by start, then by
    the order of the rules. NULL and empty texts have none.
    """

    def prepare():
        queries = [trigram_query(rule.pattern) for rule in rules]
        patterns = [rule.compiled() for rule in rules]
        index = TrigramIndex(sorted({t for q in queries if q for needed in q for t in needed}))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

        def run(texts: pa.Array) -> list[pa.Array]:
            values = texts.to_pylist()
            index.build(values)
            found: list[list[tuple[int, int, int]]] = [[] for _ in values]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for i in range(len(values)) if query is None else index.candidates(query):
                    found[i].extend((start, order, stop) for start, stop in rule.spans(values[i], pattern))
            named = [[{"kind": rules[o].kind, "start": a, "stop": b} for a, o, b in sorted(f)] for f in found]
            return [pa.array(named, kind)]

        return run

    outputs = "secrets array<struct<kind: string, start: long, stop: long>>"
    return map_texts(docs, outputs, prepare, keep=keep, text=text)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds what looks like a password, access key or hash, for masking before training."""
    found = with_secrets(documents(spark, base))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select(
        "doc_id", *[count(rule.kind) for rule in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )
