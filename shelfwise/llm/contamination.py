"""Finding benchmark passages in training documents.

Texts are normalised to words: A-Z lower-cased, every other ASCII character
but letters and digits a separator. Each run of ``WINDOW`` consecutive words of a
test item (the whole item if it is shorter) is one pattern, and one
Aho-Corasick automaton over all patterns reads each document once. Hit words
are mapped back to code-point offsets of the original text.

The automaton is shipped to every task, so a large test set is taken in parts
of bounded size, one after another; what they hit is united before anything is
counted. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import documents, map_texts
from shelfwise.plans.common import fresh_folder, store_table
from shelfwise.sources.tables import read_table

WINDOW = 13
#: Bytes of test items that one automaton holds, on average.
PART_BYTES = 16 << 20
LEAST_SHARE = 20  # a document is contaminated when at least one word in twenty is hit
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
NORMALISED = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Runs of hit words: their first and last place among the text's words, and the code points they cover.
RUN_FIELDS = ("first", "last", "start", "stop")
RUNS = f"array<struct<{', '.join(f'{name}: long' for name in RUN_FIELDS)}>>"
RUN_LIST = pa.list_(pa.struct([(name, pa.int64()) for name in RUN_FIELDS]))


def normalised_words(text: str) -> list[bytes]:
    return text.encode().lower().translate(NORMALISED).split()


def item_windows(items: Iterable[tuple[str, str]], window: int = WINDOW) -> dict[str, tuple[int, list[str]]]:
    """Every pattern of the items: its number of words and the ids of the items that hold it."""
    windows: dict[str, tuple[int, list[str]]] = {}
    for item_id, text in items:
        words = normalised_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            ids = windows.setdefault(f" {b' '.join(part).decode('latin-1')} ", (len(part), []))[1]
            if item_id not in ids:
                ids.append(item_id)
    return windows


@lru_cache(maxsize=2)
def automaton_of(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, (n_words, ids) in item_windows(items, window).items():
        automaton.add_word(pattern, (len(pattern), n_words, ids))
    automaton.make_automaton()
    return automaton


def hit_runs(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    at = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist()
    return [dict(zip(RUN_FIELDS, (a, b - 1, at[a][0], at[b - 1][1]))) for a, b in zip(edges[::2], edges[1::2])]


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[str], list[dict[str, int]]]:
    """Number of words, ids of the items found, and the runs of hit words of one text."""
    words = normalised_words(text)
    plain = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(plain)) if len(automaton) else []
    if not found:
        return len(words), [], []
    gaps = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
    firsts = np.searchsorted(gaps, [stop - length + 1 for stop, (length, _, _) in found])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, firsts + [n for _, (_, n, _) in found], -1)
    hit = (np.cumsum(change)[:-1] > 0).astype(np.int8)
    return len(words), sorted({i for _, (_, _, ids) in found for i in ids}), hit_runs(text, hit)


def item_parts(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """The test items as (id, text), in parts of about ``part_bytes`` each; one empty part for an empty test set."""
    named = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    parts = 1 + named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // part_bytes
    return [named.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part) for part in range(parts)]


def united(runs: Column) -> Column:
    """Runs sorted and joined where they overlap or touch."""

    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
            last["start"].alias("start"), F.greatest(last["stop"], run["stop"]).alias("stop"),
        )
        return (
            F.when(F.size(done) == 0, F.array(run))
            .when(run["first"] <= last["last"] + 1, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
            .otherwise(F.concat(done, F.array(run)))
        )

    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS), add)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), window: int = WINDOW, text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Per row: the ``keep`` columns, ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated``.

    ``items`` are the ids of test items with a window in the text, sorted as
    strings; ``spans`` are the hit ranges of the original text (end
    exclusive). NULL and empty texts have no words and are clean, as is every
    text when the test set is empty. Items without words match nothing, and
    an item listed twice counts once. A test set above ``part_bytes`` takes
    one pass over the documents for each part, with the same result.
    """
    made = {"n_words", "n_hit", "items", "spans", "contaminated"}
    kept = [c for c in keep if c.lower() not in made]
    folder = fresh_folder(docs.sparkSession, "contamination")
    scanned = docs.select(*[F.col(c).alias(f"own_{i}") for i, c in enumerate(kept)], F.col(text).alias("scanned_text"))
    parts = item_parts(benchmark, part_bytes)
    for part, chosen in enumerate(parts):
        items = tuple(sorted((row[0], row[1]) for row in chosen.collect()))

        def prepare(items: tuple[tuple[str, str], ...] = items):
            automaton = automaton_of(items, window)

            def run(texts: pa.Array) -> list[pa.Array]:
                n_words, ids, runs = zip(*[scan(t, automaton) for t in texts.to_pylist()])
                return [pa.array(n_words, pa.int64()), pa.array(ids, pa.list_(pa.string())), pa.array(runs, RUN_LIST)]

            return run

        outputs = f"n_words long, items_{part} array<string>, runs_{part} {RUNS}"
        given = [c for c in scanned.columns if c != "scanned_text" or part < len(parts) - 1]
        scanned = map_texts(scanned, outputs, prepare, keep=given, text="scanned_text")
        if part < len(parts) - 1:  # written in between, so that no task holds two automata
            scanned = store_table(scanned, f"{folder}/{part}")
    runs = F.concat(*[f"runs_{part}" for part in range(len(parts))])
    items = F.array_sort(F.array_distinct(F.concat(*[f"items_{part}" for part in range(len(parts))])))
    found = scanned.select(
        *[F.col(f"own_{i}").alias(c) for i, c in enumerate(kept)], "n_words", items.alias("items"),
        (united(runs) if len(parts) > 1 else runs).alias("runs"),
    )
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)
    spans = F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["stop"].alias("stop")))
    counted = found.select(*kept, "n_words", n_hit.alias("n_hit"), "items", spans.alias("spans"))
    hit = (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words"))
    return counted.withColumn("contaminated", hit)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document comes from the benchmark's test items, so that contaminated ones can be left out."""
    scanned = with_contamination(documents(spark, base), read_table(spark, base, "benchmark"))
    return scanned.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
