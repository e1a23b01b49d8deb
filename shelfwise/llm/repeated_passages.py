"""Removing passages that occur elsewhere, by sorting suffixes across the cluster.

A byte goes when a string of ``SHORTEST`` bytes around it also starts at
another place. Sorting every suffix would move hundreds of bytes for each
byte of text, so only suffixes at anchors are sorted: the places whose next
``GRAM`` bytes have the smallest hash within some window of ``SHORTEST`` bytes. Equal windows
have equal anchors, so each repeated string holds an anchor at the same
offset in all its copies, and all repeats are found.

1. A Bloom filter of grams seen twice leaves the anchors that can repeat.
2. An anchor's surroundings are all bytes that a window around it can reach.
   Where another anchor has the same ones, all of them go.
3. Of the other anchors, and one example of each repeated surrounding, the
   suffixes are sorted into runs, front-coded and exchanged. Loser trees that
   never compare a known prefix again merge them, which gives the prefix that
   neighbours share. From that and the text before each anchor follows how
   far the longest repeats around it reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.loser_tree import front_coded, merge_runs, shared_length
from shelfwise.llm.near_duplicates import scrambled
from shelfwise.llm.seen_twice import marked, twice_seen, unpacked_filter
from shelfwise.llm.texts import documents, map_texts, slices
from shelfwise.plans.common import fresh_folder, store_table

SHORTEST = 200
GRAM = 100
BEFORE = SHORTEST - GRAM
FILTER_BITS = 1 << 28
RUN_BYTES = 16 << 20
SUFFIXES_PER_TASK = 20_000
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def over_windows(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    count, reach, out = len(values) - width + 1, 1, values
    while 2 * reach <= width:
        out = choose(out[:-reach], out[reach:])
        reach *= 2
    return choose(out[:count], out[width - reach :][:count])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, hashes of their grams and of their surroundings."""
    size = len(text)
    if size < SHORTEST:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    room = 1 << size.bit_length()
    shift, back = powers(FACTOR, room), powers(pow(FACTOR, -1, 1 << 64), room)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)] * back[:size], out=sums[1:])
    grams = scrambled((sums[GRAM:] - sums[:-GRAM]) * shift[: size - GRAM + 1])
    width = BEFORE + 1
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate([edge, over_windows(grams, width, np.minimum), edge])
    at = np.flatnonzero(over_windows(least, width, np.maximum) == grams)
    start, stop = np.maximum(at - BEFORE, 0), np.minimum(at + SHORTEST, size)
    around = (sums[stop] - sums[start]) * shift[start]
    ends = ((at - start) * 1024 + stop - at).astype(np.uint64)
    return at, grams[at], scrambled(around + scrambled(ends))


def repeatable_anchors(docs: DataFrame) -> DataFrame:
    """Anchors whose gram may occur twice: ``id``, ``at``, ``gram`` and ``around``, a hash of the surroundings."""
    packed = docs.sparkSession.sparkContext.broadcast(twice_seen(docs, lambda t: anchors(t.encode())[1], FILTER_BITS))
    kind = pa.list_(pa.struct([("at", pa.int64()), ("gram", pa.int64()), ("around", pa.int64())]))

    def prepare():
        twice = unpacked_filter(packed.value, FILTER_BITS)

        def run(texts: pa.Array) -> list[pa.Array]:
            found = []
            for text in texts.to_pylist():
                at, gram, around = anchors(text.encode())
                keep = marked(twice, gram)
                found.append((at[keep], gram[keep].view(np.int64), around[keep].view(np.int64)))
            offsets = pa.array(np.cumsum([0, *[len(f[0]) for f in found]]), pa.int32())
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            return [pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(kind.value_type)))]

        return run

    listed = map_texts(docs, "anchors array<struct<at: long, gram: long, around: long>>", prepare, ["id"])
    return listed.select("id", F.inline("anchors"))


def suffix_runs(cut: DataFrame, parts: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes at chosen anchors, dealt out by gram to ``parts`` parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, size = TaskContext.get().partitionId(), 0, {}, 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for part, suffixes in held.items():
                rows = [
                    (part, task << 20 | number, order, shared, rest, *value)
                    for order, (shared, rest, value) in enumerate(front_coded(suffixes))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SUFFIX)], schema=SUFFIX)

        for batch in (part for whole in batches for part in slices(whole, 1)):
            for row, places in zip(batch.column(0).to_pylist(), zip(*[c.to_pylist() for c in batch.columns[1:]])):
                text, chosen = places[0].encode(), places[1]
                for place in chosen:
                    at = place["at"]
                    suffix, before = text[at : at + SHORTEST], text[max(0, at - BEFORE) : at]
                    value = (before[::-1], row, at, place["alone"])
                    held.setdefault(place["gram"] % parts, []).append((suffix, value))
                    size += SHORTEST + BEFORE
                if size > RUN_BYTES:
                    yield from flushed()
                    number, held, size = number + 1, {}, 0
        yield from flushed()

    return cut.mapInArrow(run, "part long, run long, place long, shared long, rest binary, before binary, id long, at long, alone boolean")


SUFFIX = pa.schema(
    [(n, pa.int64()) for n in ("part", "run", "place", "shared")]
    + [("rest", pa.binary()), ("before", pa.binary()), ("id", pa.int64()), ("at", pa.int64()), ("alone", pa.bool_())]
)


def reaches(shared: Sequence[int], befores: Sequence[bytes], alone: Sequence[bool]) -> Iterator[tuple[int, int, int]]:
    """For sorted suffixes of one gram: (place, bytes before, bytes after) that the longest repeats around it cover.

    ``shared`` has the prefix each suffix shares with the one before it. Each
    suffix looks outward at the others, blockwise, until no other could
    reach further.
    """
    count = len(shared)
    lengths = np.array([len(b) for b in befores])
    table = np.zeros((count, BEFORE), np.int16) - 1
    for row, before in enumerate(befores):
        table[row, : len(before)] = np.frombuffer(before, np.uint8)
    order = sorted(range(count), key=befores.__getitem__)
    most_before = np.zeros(count, np.int64)
    for a, b in zip(order, order[1:]):
        common = shared_length(befores[a], befores[b])
        most_before[a], most_before[b] = max(most_before[a], common), max(most_before[b], common)
    links = np.array([0, *shared[1:], 0])
    for i in range(count):
        if not alone[i]:
            continue
        best_before = best_after = 0
        above, below, step = int(links[i]), int(links[i + 1]), 16
        up, down = i, i + 1
        while (up > 0 or down < count) and (best_before < most_before[i] or best_after < max(links[i], links[i + 1])):
            top, bottom = max(0, up - step), min(count, down + step)
            after_up = np.minimum.accumulate(np.minimum(links[top + 1 : up + 1][::-1], above))[::-1]
            after_down = np.minimum.accumulate(np.minimum(links[down:bottom], below))
            rows = np.r_[top:up, down:bottom]
            after = np.concatenate([after_up, after_down])
            unequal = table[rows] != table[i]
            before = np.where(unequal.any(axis=1), unequal.argmax(axis=1), BEFORE)
            before = np.minimum(before, np.minimum(lengths[rows], lengths[i]))
            whole = before + after >= SHORTEST
            if whole.any():
                best_before, best_after = max(best_before, before[whole].max()), max(best_after, after[whole].max())
            above, below = int(after_up.min(initial=above)), int(after_down.min(initial=below))
            up, down, step = top, bottom, step * 2
        if best_after:
            yield i, int(best_before), int(best_after)


def merged_part(table: pa.Table) -> pa.Table:
    """Spans (id, start, stop) of the repeats around the suffixes of one part."""
    table = table.sort_by([("run", "ascending"), ("place", "ascending")])
    shared, rest = table["shared"].to_pylist(), table["rest"].to_pylist()
    runs = table["run"].to_numpy()
    edges = np.flatnonzero(np.diff(runs, prepend=-1, append=-1)).tolist()
    merged = merge_runs([zip(shared[a:b], rest[a:b], range(a, b)) for a, b in zip(edges, edges[1:])])
    befores, ids, places, alone = (table[c].to_pylist() for c in ("before", "id", "at", "alone"))
    out: list[tuple[int, int, int]] = []
    group: list[tuple[int, int]] = []

    def close() -> None:
        if len(group) > 1:
            rows = [row for _, row in group]
            for i, before, after in reaches([s for s, _ in group], [befores[r] for r in rows], [alone[r] for r in rows]):
                out.append((ids[rows[i]], places[rows[i]] - before, places[rows[i]] + after))

    for common, _, row in merged:
        if common < GRAM:
            close()
            group = []
        group.append((common, row))
    close()
    columns = list(zip(*out)) or [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["id", "start", "stop"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges (id, start, stop) of ``docs`` (id, text) that cover every repeated string; they may overlap."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "repeated_passages")
    found = store_table(repeatable_anchors(docs), f"{folder}/anchors")
    kinds = found.groupBy("gram", "around").agg(F.count("*").alias("copies"), F.min(F.struct("id", "at")).alias("first"))
    kinds = store_table(kinds, f"{folder}/surroundings")
    repeated = found.join(kinds.where("copies > 1").select("gram", "around"), ["gram", "around"])
    whole = repeated.select("id", F.greatest(F.col("at") - BEFORE, F.lit(0)).alias("start"), (F.col("at") + SHORTEST).alias("stop"))
    open_grams = kinds.groupBy("gram").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    chosen = kinds.join(open_grams.select("gram"), "gram", "left_semi").select(
        "first.id", F.struct("first.at", "gram", (F.col("copies") == 1).alias("alone")).alias("place")
    )
    parts = 1 + chosen.count() // SUFFIXES_PER_TASK
    cut = docs.join(chosen.groupBy("id").agg(F.collect_list("place").alias("places")), "id")
    runs = suffix_runs(cut.select("id", "text", "places"), parts)
    partial = runs.groupBy("part").applyInArrow(merged_part, "id long, start long, stop long")
    return whole.union(partial)


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes``, ``kept`` (the UTF-8 bytes left) and ``removed``, the ranges taken out.

    Every byte covered by a string of ``SHORTEST`` bytes that also starts
    elsewhere, in the same text or another, is removed; matches are judged on
    the input. NULL texts count as empty. Ids must be unique integers; rows
    without one are left whole and not compared. An empty table gives no rows.
    """
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    spans = repeated_spans(named.where("id is not null"))
    listed = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows = []
            for value, spans_of in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, at, kept, removed = value.encode(), 0, [], []
                for span in spans_of or []:
                    start, stop = span["start"], min(span["stop"], len(data))
                    if removed and start <= removed[-1]["stop"]:
                        removed[-1]["stop"] = max(stop, removed[-1]["stop"])
                    else:
                        removed.append({"start": start, "stop": stop})
                for span in removed:
                    kept.append(data[at : span["start"]])
                    at = span["stop"]
                rows.append((len(data), b"".join([*kept, data[at:]]), removed))
            sizes, left, gone = zip(*rows) if rows else ([], [], [])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(left, pa.binary()), pa.array(gone, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "kept", "removed"])

    schema = "id long, n_bytes long, kept binary, removed array<struct<start: long, stop: long>>"
    done = named.join(listed, "id", "left").select("id", "text", "spans").mapInArrow(cut, schema)
    return done.withColumnRenamed("id", id_column)


def document_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats elsewhere word for word, and a digest of the rest."""
    left = without_repeated_passages(documents(spark, base))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return left.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
