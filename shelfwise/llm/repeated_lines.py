"""Dropping lines that other documents already hold.

Most lines of a corpus occur once, so shuffling them all to find the few that
repeat would be waste. A first pass marks the hash of every line in two Bloom
filters: one for hashes seen, one for hashes seen again. Filters of separate
tasks combine bit by bit: what both have seen was seen twice. In a second
pass only lines in the second filter, the suspected repeats, are shuffled;
grouping them by a 128-bit digest tells true repeats from chance hits and
finds the first document of each.

The filters have a fixed size. With more lines than they hold well, more
lines are suspected and shuffled; the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.polynomials import let
from shelfwise.llm.seen_twice import marked, twice_seen, unpacked_filter
from shelfwise.llm.texts import documents, map_texts
from shelfwise.plans.common import fresh_folder, store_table

SHORTEST = 10
FILTER_BITS = 1 << 27
SPREAD = 64
BLANK = b" \t\n\x0b\x0c\r"


def line_keys(text: str, shortest: int) -> Iterator[tuple[int, bytes]]:
    """Place and key (stripped, A-Z in lower case) of the lines whose key has ``shortest`` characters or more."""
    for place, line in enumerate(text.encode().lower().split(b"\n")):
        key = line.strip(BLANK)
        if len(key) >= 4 * shortest or len(key) >= shortest and len(key.decode()) >= shortest:
            yield place, key


def suspected_lines(docs: DataFrame, id_column: str, text: str, shortest: int, bits: int) -> DataFrame:
    """Per document and suspected key: the document's id, the key's digest and the places of its lines."""

    def hashes_of(value: str) -> np.ndarray:
        return np.fromiter({xxhash.xxh3_64_intdigest(key) for _, key in line_keys(value, shortest)}, np.uint64)

    packed = docs.sparkSession.sparkContext.broadcast(twice_seen(docs, hashes_of, bits, text))

    def prepare():
        twice = unpacked_filter(packed.value, bits)

        def suspects(value: str) -> list[dict]:
            keys = list(line_keys(value, shortest))
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(key) for _, key in keys), np.uint64, len(keys))
            found: dict[bytes, list[int]] = {}
            for i in np.flatnonzero(marked(twice, hashes)):
                found.setdefault(keys[i][1], []).append(keys[i][0])
            return [{"digest": blake2b(k, digest_size=16).digest(), "places": at} for k, at in found.items()]

        kind = pa.list_(pa.struct([("digest", pa.binary()), ("places", pa.list_(pa.int32()))]))
        return lambda texts: [pa.array([suspects(t) for t in texts.to_pylist()], kind)]

    outputs = "suspects array<struct<digest: binary, places: array<int>>>"
    return map_texts(docs, outputs, prepare, [id_column], text).select(id_column, F.inline("suspects"))


def without_places(values: Column, drops: Column) -> Column:
    """An array without the places in ``drops`` (ascending, from 0): the stretches between them, joined in one pass."""

    def stretch(stop: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(drops, i - 1) + 1).otherwise(0)
        return F.slice(values, start + 1, stop - start)

    return F.flatten(F.transform(F.concat(drops, F.array(F.size(values))), stretch))


def without_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shortest: int = SHORTEST, bits: int = FILTER_BITS
) -> DataFrame:
    """Every row with its repeated lines dropped from the text, and ``n_lines`` and ``n_dropped`` added.

    A line repeats when another document with a smaller id holds a line with
    the same key: the line stripped of blanks, A-Z in lower case, at least
    ``shortest`` characters long. Repeats within one document stay. A NULL
    text counts as one empty line; ids must be unique and comparable, and rows
    without one keep all lines; an empty table gives no rows. A column named
    like an added one gives way to it.
    """
    spark = docs.sparkSession
    named = docs.where(F.col(id_column).isNotNull())
    suspects = store_table(
        suspected_lines(named, id_column, text, shortest, bits), fresh_folder(spark, "suspected_lines")
    )
    # A line that very many documents hold is dealt over SPREAD keys, each of which learns its first document.
    spread = suspects.withColumn("_share", F.pmod(F.xxhash64(id_column), F.lit(SPREAD)))
    shares = spread.groupBy("digest", "_share").agg(F.min(id_column).alias("_first"), F.max(id_column).alias("_last"))
    every = Window.partitionBy("digest")
    keys = shares.select(
        "digest", "_share", F.min("_first").over(every).alias("_first"), F.max("_last").over(every).alias("_last")
    )
    drops = (
        spread.join(keys.where("_first < _last"), ["digest", "_share"])
        .where(F.col(id_column) > F.col("_first"))
        .groupBy(id_column)
        .agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("_drops"))
    )
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    rest = F.array_join(let(lines, lambda all_lines: without_places(all_lines, F.col("_drops"))), "\n")
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return (
        docs.select(*columns)
        .join(drops, id_column, "left")
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_drops"), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("_drops").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(rest))
        .select(*columns, "n_lines", "n_dropped")
    )


def document_line_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of every document repeat earlier documents, and a digest of what is left."""
    left = without_repeated_lines(documents(spark, base).select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
