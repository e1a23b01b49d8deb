"""Groups of near-duplicate texts, by MinHash buckets and exact confirmation.

A text's set holds its distinct shingles of ``SHINGLE`` lower-cased words, hashed to 64 bits.
Texts whose sets share three quarters of their union are linked, and linked
texts form groups. The steps, each small next to the texts:

1. One hash per shingle fills ``BINS`` bins with their smallest values
   (one-permutation hashing); an empty bin takes the value of the first full
   one in its own fixed order of bins, so short texts compare as well as long
   ones. Each ``ROWS`` bins make a band, and each band's values a bucket.
2. Texts with equal sets collapse into their smallest id, so a thousand
   copies cost no more than one.
3. In each bucket only edges from the smallest id to the others are proposed:
   a star, not all pairs. Equal edges of several bands count once.
4. Full sets, made again from the proposed texts only, confirm each edge.
5. Where a bucket then still holds several groups, its members are compared
   by their rarest shingles, which misses no link and brings few pairs.

Two texts at the threshold share a bucket with a probability above 0.99999.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.texts import documents, map_texts
from shelfwise.plans.common import fresh_folder, store_table

SHINGLE = 5
BINS = 128
ROWS = 4
SIMILARITY_PERCENT = 75


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


def combined(rows: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each column of a table, depending on the order of its rows."""
    out = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        out = scrambled(out * np.uint64(0x9E3779B97F4A7C15) + row)
    return out


#: For every bin, all bins in an order of its own.
FILL_ORDER = np.argsort(scrambled(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def shingle_hashes(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words has none."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE, len(words))
    count = len(words) - length + 1
    return np.unique(combined(np.stack([hashes[i : i + count] for i in range(length)])))


def band_hashes(hashes: np.ndarray) -> np.ndarray:
    """The bucket of every band for a set of shingle hashes."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # hashes are sorted: a bin's first is its smallest
    least, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[bins[first]], full[bins[first]] = hashes[first], True
    empty = np.flatnonzero(~full)
    order = FILL_ORDER[empty]
    least[empty] = least[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    bands = np.arange(BINS // ROWS, dtype=np.uint64)
    return combined(np.vstack([bands, least.reshape(-1, ROWS).T]))


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    values = np.concatenate([*rows, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def signatures(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per row: its id, ``n_shingles``, ``content`` (a digest of the set, NULL for an empty one) and ``buckets``."""

    def prepare():
        def run(texts: pa.Array) -> list[pa.Array]:
            sets = [shingle_hashes(t) for t in texts.to_pylist()]
            content = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            buckets = [band_hashes(s) if len(s) else s for s in sets]
            return [pa.array(map(len, sets), pa.int64()), pa.array(content, pa.binary()), long_lists(buckets)]

        return run

    return map_texts(docs, "n_shingles long, content binary, buckets array<long>", prepare, [id_column], text)


def full_sets(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    def prepare():
        return lambda texts: [long_lists([shingle_hashes(t) for t in texts.to_pylist()])]

    return map_texts(docs, "shingles array<long>", prepare, [id_column], text)


def confirmed(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """The edges (a, b, ...) whose full sets share enough of their union."""
    left, right = sets.toDF("a", "sa"), sets.toDF("b", "sb")
    both = edges.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - shared
    return both.where(100 * shared >= SIMILARITY_PERCENT * union).select(*edges.columns)


def least_shared(n: Column, m: Column) -> Column:
    """How many shingles sets of ``n`` and ``m`` must share to be similar."""
    return F.ceil(SIMILARITY_PERCENT * (n + m) / (100 + SIMILARITY_PERCENT))


def rare_pairs(members: DataFrame, sets: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar, judged by their rarest shingles; none is missed.

    ``members`` has (id, n, component). With every set sorted from the rarest
    shingle to the commonest, two sets that must share k shingles have one in
    common before either set's last k - 1, so only the first part of each set
    is compared. Words that many texts share stand last and bring no pairs.
    Of the groups around a shingle the largest is not compared with itself.
    """
    shingles = store(
        members.join(sets, "id").select("id", "n", "component", F.explode("shingles").alias("shingle")), "shingles"
    )
    counts = shingles.groupBy("shingle").count().where("count > 1")
    rarest_first = Window.partitionBy("id").orderBy(F.coalesce("count", F.lit(1)), "shingle")
    first_part = store(
        shingles.join(counts, "shingle", "left").withColumn("place", F.row_number().over(rarest_first))
        .where(F.col("count").isNotNull() & (100 * (F.col("place") - 1) <= (100 - SIMILARITY_PERCENT) * F.col("n")))
        .drop("count"),
        "rare",
    )
    sizes = first_part.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("groups"))
    others = first_part.join(largest.where("groups > 1"), "shingle").where("component != largest")
    x, y = others.alias("x"), first_part.alias("y")
    shared = least_shared(F.col("x.n"), F.col("y.n"))
    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
    meet &= (F.col("x.place") <= F.col("x.n") - shared + 1) & (F.col("y.place") <= F.col("y.n") - shared + 1)
    return x.join(y, meet).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicate_links(members: DataFrame, sets: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Group of every text that is linked with another: ``id`` and ``component``, its smallest id.

    ``members`` has (bucket, id, n), n being the size of the id's set. Stars
    around each bucket's smallest id find most links. Members of buckets that
    then still hold several groups are compared by their rarest shingles.
    """
    stars = members.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("star"))
    alike = 100 * F.least("n", "star.n") >= SIMILARITY_PERCENT * F.greatest("n", "star.n")
    rays = members.join(stars, "bucket").where((F.col("id") > F.col("star.id")) & alike)
    edges = store(rays.select(F.col("star.id").alias("a"), F.col("id").alias("b")).distinct(), "edges")
    groups = store(connected_components(confirmed(edges, sets), store), "groups")
    named = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = store(named, "members")
    mixed = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_members = store(named.join(mixed, "bucket", "left_semi").select("id", "n", "component").distinct(), "open")
    found = confirmed(store(rare_pairs(open_members, sets, store), "pairs"), sets)
    of = open_members.select("id", "component")
    joined = found.join(of.toDF("a", "of_a"), "a").join(of.toDF("b", "of_b"), "b")
    joined = connected_components(joined.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")), store)
    moved = groups.join(joined.toDF("component", "to"), "component", "left")
    return moved.select("id", F.coalesce("to", "component").alias("component")).union(joined)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept`` (whether it is that one).

    NULL, empty and blank texts have an empty set and stand alone. Ids must
    be integers and unique; a row without an id stands alone with a NULL
    component and is kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near_duplicates")
    written = iter(range(1_000_000))

    def store(df: DataFrame, name: str) -> DataFrame:
        return store_table(df, f"{folder}/{next(written)}_{name}")

    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    signed = store(signatures(docs, "id", "text"), "signatures")
    classes = signed.where("content is not null").groupBy("content").agg(F.min("id").alias("first"))
    members = (
        signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
        .select("id", F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket"))
    )
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = store(members.join(shared.select("bucket"), "bucket", "left_semi"), "shared")
    proposed = docs.join(members.select("id").distinct(), "id", "left_semi")
    groups = near_duplicate_links(members, store(full_sets(proposed, "id", "text"), "sets"), store)
    return (
        signed.select("id", "n_shingles", "content")
        .join(classes, "content", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(groups.toDF("first", "component_id"), "first", "left")
        .select(
            F.col("id").alias(id_column), "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group to keep for training."""
    return near_duplicate_groups(documents(spark, base))
